-- uses: standard_members
SELECT member_id, first_name, last_name, born AS birth_date, gender, member_type, street, postcode, city,
    ((DATE '2025-01-01' - born) // 365)::INT AS age
FROM standard_members WHERE copies = 1 AND is_born AND member_id IS NOT NULL
