-- uses: valid_members, fee_bands
WITH aged AS (
    SELECT member_id, birth_date, age,
        (2025 - year(birth_date) - if(dayofyear(birth_date) = 1, 0, 1))::INT AS calendar_age
    FROM valid_members
)
SELECT *, EXISTS (
    SELECT 1 FROM fee_bands WHERE period = 2025
    AND (age BETWEEN min_age AND coalesce(max_age, age)) <> (calendar_age BETWEEN min_age AND coalesce(max_age, age))
) AS band_differs
FROM aged WHERE age <> calendar_age
