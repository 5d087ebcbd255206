-- uses: standard_members
WITH known AS (
    SELECT member_id, nullif(COLUMNS('name|gender|type|street|city'), ''),
        if(is_born, born, NULL) AS birth_date, postcode
    FROM standard_members WHERE copies > 1 AND member_id IS NOT NULL
)
SELECT member_id, max(first_name) AS first_name, max(last_name) AS last_name, max(birth_date) AS birth_date,
    max(gender) AS gender, max(member_type) AS member_type, max(street) AS street,
    coalesce(max(postcode), -1) AS postcode, max(city) AS city, count(*) AS row_count
FROM known k GROUP BY member_id
HAVING count(DISTINCT k.birth_date) = 1 AND greatest(
    count(DISTINCT k.first_name), count(DISTINCT k.last_name), count(DISTINCT k.gender), count(DISTINCT k.member_type),
    count(DISTINCT k.street), count(DISTINCT k.postcode), count(DISTINCT k.city)) <= 1
