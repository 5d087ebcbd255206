-- uses: payment_totals
WITH RECURSIVE pointers AS (
    SELECT member_id, merged_into FROM member_changes WHERE change_type = 'merge' AND merged_into <> member_id
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
), walks AS (
    SELECT member_id, merged_into AS final_id, 1 AS hops FROM pointers
    WHERE merged_into NOT IN (SELECT member_id FROM pointers)
    UNION ALL
    SELECT p.member_id, final_id, hops + 1 FROM pointers p JOIN walks w ON w.member_id = p.merged_into
)
SELECT member_id, final_id, hops, final_id IS NULL AS looped, coalesce(payment_count, 0) AS payment_count,
    coalesce(paid, 0)::DECIMAL(22, 2) AS paid
FROM pointers LEFT JOIN walks USING (member_id) LEFT JOIN payment_totals USING (member_id)
