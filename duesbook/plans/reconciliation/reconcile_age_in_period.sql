-- uses: counted_payments, clean_member_register, load_fee_bands
WITH aged AS (
    SELECT m.member_id, p.period, p.paid_date, coalesce(p.amount, -1)::DECIMAL(12, 2) AS amount,
        floor((try(make_date(p.period, 1, 1)) - m.birth_date) / 365)::INT AS age
    FROM counted_payments p JOIN clean_member_register m ON m.member_id = coalesce(p.member_id, -1)
    WHERE p.period_rows = 1 AND p.period BETWEEN 1000 AND 9999
)
SELECT member_id, period, paid_date, age, member_type AS expected_type, fee, amount,
    fee <> amount AS wrong_amount, (fee - amount)::DECIMAL(13, 2) AS balance
FROM aged JOIN load_fee_bands USING (period)
WHERE age BETWEEN min_age AND coalesce(max_age, age)
