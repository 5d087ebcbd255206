SELECT *, 'clean' AS bucket FROM payments QUALIFY count(*) OVER (PARTITION BY member_id) = 1
UNION ALL
SELECT p.*, 'rejected' FROM payments p
SEMI JOIN (SELECT member_id FROM members GROUP BY ALL HAVING count(*) > 1) m
    ON m.member_id IS NOT DISTINCT FROM p.member_id
