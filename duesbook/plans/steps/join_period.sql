SELECT p.*, f.* EXCLUDE (period) FROM payments p LEFT JOIN fees f ON f.period IS NOT DISTINCT FROM p.period
