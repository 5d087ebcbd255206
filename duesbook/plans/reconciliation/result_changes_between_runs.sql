-- uses: clean_payments, clean_member_register, load_fee_bands
WITH aged AS (
    SELECT member_id, member_type, age, true AS is_new FROM clean_member_register
    UNION ALL
    SELECT member_id, member_type, (DATE '2024-01-01' - birth_date) // 365, false
    FROM clean_member_register WHERE birth_date <= DATE '2024-01-01'
)
SELECT member_id, period, b.member_type AS expected_type,
    coalesce(aged.member_type <> b.member_type, true) AS wrong_type, fee, (fee - amount)::DECIMAL(13, 2) AS balance,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
FROM clean_payments JOIN aged USING (member_id) JOIN load_fee_bands b USING (period)
WHERE age BETWEEN min_age AND coalesce(max_age, age)
GROUP BY ALL HAVING old_rows <> new_rows
