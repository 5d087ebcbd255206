WITH spellings AS (
    SELECT column_name, spelling, replace(spelling, ' ', '') AS squeezed, count(*) AS n
    FROM (SELECT first_name, last_name, gender, member_type, street, city FROM members)
    UNPIVOT (spelling FOR column_name IN (first_name, last_name, gender, member_type, street, city))
    GROUP BY ALL
)
SELECT column_name, upper(left(squeezed, 1)) || lower(substr(squeezed, 2)) AS cleaned_value,
    count(*) AS variant_count, sum(n)::BIGINT AS row_count,
    first(spelling ORDER BY n DESC, spelling) AS usual_spelling, max(n) AS usual_rows
FROM spellings GROUP BY ALL HAVING count(*) > 1
