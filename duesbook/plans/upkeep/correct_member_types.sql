-- uses: reconcile_fees, counted_members
WITH corrections AS (
    SELECT member_id AS corrected_id, expected_type FROM reconcile_fees
    QUALIFY count(*) OVER (PARTITION BY member_id) = 1 AND wrong_type AND expected_type IS NOT NULL
)
SELECT m.* EXCLUDE (copies, born, is_born) REPLACE (coalesce(expected_type, member_type) AS member_type),
    if(corrected_id IS NULL, NULL, m.member_type) AS previous_type, corrected_id IS NOT NULL AS corrected
FROM counted_members m LEFT JOIN corrections ON corrected_id = if(copies = 1, member_id, NULL)
