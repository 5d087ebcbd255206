-- uses: standard_members, payment_totals
WITH cases AS (
    SELECT member_id, count(*) AS row_count,
        count(DISTINCT (first_name, last_name, birth_date, gender, member_type, street, postcode, city))
            AS version_count,
        concat_ws(',',
            if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
            if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
            if(count(DISTINCT [birth_date]) > 1, 'birth_date', NULL),
            if(count(DISTINCT [gender]) > 1, 'gender', NULL),
            if(count(DISTINCT [member_type]) > 1, 'member_type', NULL),
            if(count(DISTINCT [street]) > 1, 'street', NULL),
            if(count(DISTINCT [postcode]) > 1, 'postcode', NULL),
            if(count(DISTINCT [city]) > 1, 'city', NULL)) AS differing_columns
    FROM standard_members WHERE copies > 1 AND member_id IS NOT NULL GROUP BY member_id
)
SELECT cases.*, coalesce(payment_count, 0) AS payment_count, coalesce(paid, 0)::DECIMAL(22, 2) AS paid
FROM cases LEFT JOIN payment_totals USING (member_id)
