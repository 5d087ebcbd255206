-- uses: valid_members, fee_bands
SELECT member_id, birth_date + 365 * (age + 1) AS change_date, age + 1 AS new_age, b.member_type AS new_type,
    fee AS new_fee
FROM valid_members JOIN fee_bands b ON min_age = age + 1
WHERE period = 2025 AND min_age <= coalesce(max_age, min_age)
