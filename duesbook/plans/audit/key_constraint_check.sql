WITH checked AS (
    SELECT 'members_key' AS rule_name, member_id IS NULL AS has_null,
        count(*) OVER (PARTITION BY member_id) > 1 AS broken
    FROM members
    UNION ALL
    SELECT 'fees_key', member_type IS NULL OR period IS NULL,
        count(*) OVER (PARTITION BY lower(replace(member_type, ' ', '')), period) > 1
    FROM fees
    UNION ALL
    SELECT 'payments_member', member_id IS NULL, NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = p.member_id)
    FROM payments p
    UNION ALL
    SELECT 'payments_period', period IS NULL, NOT EXISTS (SELECT 1 FROM fees f WHERE f.period = p.period)
    FROM payments p
    UNION ALL
    SELECT 'members_type', member_type IS NULL, NOT EXISTS (
        SELECT 1 FROM fees f WHERE lower(replace(f.member_type, ' ', '')) = lower(replace(m.member_type, ' ', '')))
    FROM members m
)
SELECT rule_name, count(has_null) AS row_count, count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (broken AND NOT has_null) AS broken_rows, null_rows + broken_rows = 0 AS passed
FROM unnest(['members_key', 'fees_key', 'payments_member', 'payments_period', 'members_type']) rules(rule_name)
LEFT JOIN checked USING (rule_name) GROUP BY rule_name
