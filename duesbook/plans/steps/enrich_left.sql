-- uses: unique_rows
SELECT p.*, m.* EXCLUDE (member_id)
FROM payments p LEFT JOIN unique_rows m ON m.member_id IS NOT DISTINCT FROM p.member_id
