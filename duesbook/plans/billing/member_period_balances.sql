-- uses: valid_members, age_fees
SELECT member_id, period, age, count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid, fee,
    (fee - paid)::DECIMAL(22, 2) AS balance
FROM payments JOIN valid_members USING (member_id) LEFT JOIN age_fees USING (period, age)
WHERE period IS NOT NULL GROUP BY member_id, period, age, fee
