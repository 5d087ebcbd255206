-- uses: enrich_payments, load_fee_bands
SELECT member_id, period, paid_date, age, age_group, min_age, max_age, member_type AS expected_type, fee
FROM enrich_payments JOIN load_fee_bands USING (period) WHERE age BETWEEN min_age AND coalesce(max_age, age)
