-- uses: standard_members
WITH changes AS (
    SELECT *, replace(member_type, ' ', '') AS squeezed FROM member_changes
    WHERE change_type IN ('upsert', 'delete', 'merge')
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1
), states AS (
    -- A state is a list of the one type, or an empty list for an absent member.
    SELECT member_id, NULL::TIMESTAMP AS valid_from, [member_type] AS state
    FROM standard_members WHERE copies = 1 AND member_id IS NOT NULL
    UNION ALL
    SELECT member_id, changed_at,
        if(change_type = 'upsert', [upper(left(squeezed, 1)) || lower(substr(squeezed, 2))], [])
    FROM changes
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
)
SELECT member_id, state[1] AS member_type, valid_from,
    lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM turns QUALIFY len(state) = 1
