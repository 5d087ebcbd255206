-- uses: clean_member_register
SELECT coalesce(p.member_id, -1) AS member_id, coalesce(amount, -1)::DECIMAL(12, 2) AS amount,
    coalesce(period, -1) AS period, paid_date, first_name, last_name, birth_date, gender,
    member_type AS registered_type, street, postcode, city, coalesce(age, -1) AS age
FROM payments p LEFT JOIN clean_member_register m ON m.member_id = coalesce(p.member_id, -1)
