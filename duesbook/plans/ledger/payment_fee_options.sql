-- uses: clean_payments, load_fee_bands
SELECT p.*, member_type, age_group, fee, coalesce(amount <> fee, true) AS wrong_amount
FROM clean_payments p LEFT JOIN load_fee_bands USING (period)
