-- uses: valid_members, age_fees
SELECT DISTINCT message_id, member_id, period, amount, age, fee, (fee - amount)::DECIMAL(13, 2) AS balance,
    CASE WHEN age IS NULL THEN 'no_member' WHEN fee IS NULL THEN 'no_fee' WHEN amount IS NULL THEN 'no_amount'
        WHEN fee > amount THEN 'underpaid' WHEN fee < amount THEN 'overpaid' ELSE 'correct' END AS status
FROM payment_feed LEFT JOIN valid_members USING (member_id) LEFT JOIN age_fees USING (period, age)
