-- uses: counted_members
SELECT CASE WHEN birth_date IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(birth_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN 'format'
        WHEN born IS NULL THEN 'impossible' ELSE 'future' END AS fault,
    regexp_replace(birth_date, '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT birth_date) AS value_count, min(birth_date) AS example
FROM counted_members WHERE NOT is_born GROUP BY ALL
