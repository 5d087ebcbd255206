-- Every payment of a clean member against each fee that covers the member's age, before repeats are removed.
-- uses: counted_payments, clean_member_register, load_fee_bands
SELECT p.paid_date, b.period, m.member_id, m.birth_date, m.age, b.age_group,
    m.first_name, m.last_name, m.gender, m.street, m.postcode, m.city,
    m.member_type AS registered_type, b.member_type AS expected_type,
    coalesce(m.member_type <> b.member_type, true) AS wrong_type,
    b.fee, coalesce(p.amount, -1)::DECIMAL(12, 2) AS amount,
    b.fee <> coalesce(p.amount, -1) AS wrong_amount,
    (b.fee - coalesce(p.amount, -1))::DECIMAL(13, 2) AS balance,
    p.member_rows, p.period_rows
FROM counted_payments p
JOIN clean_member_register m ON m.member_id = coalesce(p.member_id, -1)
JOIN load_fee_bands b ON b.period = coalesce(p.period, -1) AND m.age BETWEEN b.min_age AND coalesce(b.max_age, m.age)
