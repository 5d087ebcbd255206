WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'members' AS table_name, column_name FROM (DESCRIBE members)
    UNION ALL SELECT 'payments', column_name FROM (DESCRIBE payments)
    UNION ALL SELECT 'fees', column_name FROM (DESCRIBE fees)
), counted AS (
    SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS null_count,
        count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count
    FROM declared LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
)
SELECT *, max(null_count) OVER (PARTITION BY table_name) > 0 AS table_has_missing FROM counted
