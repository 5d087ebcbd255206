-- uses: age_fees, valid_members
SELECT a.period, age, if(band_count = 0, 'gap', 'overlap') AS problem, band_count,
    count(*) AS member_count, count(p.member_id) AS payer_count
FROM age_fees a JOIN valid_members m USING (age)
LEFT JOIN (SELECT DISTINCT member_id, period FROM payments) p ON p.member_id = m.member_id AND p.period = a.period
WHERE band_count <> 1 GROUP BY ALL
