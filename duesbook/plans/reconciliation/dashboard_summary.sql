-- uses: reconcile_fees
SELECT period, expected_type, city,
    grouping(period) = 1 AS all_periods, grouping(expected_type) = 1 AS all_types, grouping(city) = 1 AS all_cities,
    count(*) AS row_count, count(DISTINCT member_id) AS member_count,
    count(*) FILTER (wrong_type) AS wrong_type_rows, count(*) FILTER (wrong_amount) AS wrong_amount_rows,
    sum(greatest(balance, 0))::DECIMAL(22, 2) AS underpaid, sum(greatest(-balance, 0))::DECIMAL(22, 2) AS overpaid
FROM reconcile_fees
GROUP BY CUBE (period, expected_type, city) HAVING count(*) > 0
