-- The counted register with all text in standard form.
-- uses: counted_members
SELECT member_id, postcode, copies, born, is_born,
    upper(left(COLUMNS('name|date|gender|type|street|city'), 1))
        || lower(substr(COLUMNS('name|date|gender|type|street|city'), 2))
FROM (
    SELECT member_id, postcode, copies, born, is_born, replace(COLUMNS('name|date|gender|type|street|city'), ' ', '')
    FROM counted_members
)
