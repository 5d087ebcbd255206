-- uses: merge_member_changes
SELECT upper(left(squeezed, 1)) || lower(substr(squeezed, 2)) AS member_type,
    count(*) FILTER (at_start) AS opening_count, count(*) FILTER (NOT at_start) AS closing_count
FROM (
    SELECT replace(member_type, ' ', '') AS squeezed, true AS at_start FROM members
    UNION ALL SELECT replace(member_type, ' ', ''), false FROM merge_member_changes
)
GROUP BY ALL
