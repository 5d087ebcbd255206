-- uses: counted_members, rows_with_keys
SELECT if(copies > 1, 'duplicate_members', 'invalid_birth_dates') AS quarantine, member_id,
    nullif(COLUMNS('name|street'), ''), if(copies > 1, nullif(birth_date, ''), NULL) AS birth_text,
    if(copies = 1, born, NULL) AS birth_date
FROM counted_members WHERE copies > 1 OR NOT is_born
UNION ALL BY NAME
SELECT 'duplicate_payments' AS quarantine, * FROM rows_with_keys
