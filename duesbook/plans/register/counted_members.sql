-- The raw register, with each number's count of rows and the birth date parsed.
SELECT *, coalesce(born <= DATE '2025-01-01', false) AS is_born
FROM (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS copies,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') AND birth_date NOT LIKE '%0000'
            THEN try_strptime(birth_date, '%d.%m.%Y')::DATE END AS born
    FROM members
)
