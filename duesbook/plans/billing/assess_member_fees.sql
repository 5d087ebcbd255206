-- uses: valid_members, fee_bands
SELECT member_id, age, m.member_type AS registered_type, b.member_type AS expected_type, fee,
    (count(min_age) OVER (PARTITION BY member_id))::INT AS band_count,
    coalesce(m.member_type <> b.member_type, true) AS wrong_type
FROM valid_members m LEFT JOIN fee_bands b ON period = 2025 AND age BETWEEN min_age AND coalesce(max_age, age)
