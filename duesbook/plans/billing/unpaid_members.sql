-- uses: valid_members, age_fees
SELECT member_id, age, fee, max(p.period) FILTER (p.period < 2024) AS last_period, max(paid_date) AS last_paid_date
FROM valid_members JOIN age_fees a USING (age) LEFT JOIN (FROM payments WHERE amount > 0) p USING (member_id)
WHERE a.period = 2024 AND fee IS NOT NULL
GROUP BY member_id, age, fee HAVING count(*) FILTER (p.period = 2024) = 0
