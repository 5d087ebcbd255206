WITH winners AS (
    SELECT * FROM member_changes WHERE change_type IN ('upsert', 'delete', 'merge')
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::TIMESTAMP AS changed_at FROM members ANTI JOIN winners USING (member_id)
UNION ALL
SELECT member_id, first_name, last_name, birth_date, gender, member_type, street, postcode, city, changed_at
FROM winners WHERE change_type = 'upsert'
