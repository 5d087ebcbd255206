SELECT * FROM payments QUALIFY count(*) OVER (PARTITION BY member_id) > 1
