SELECT *, if(count(*) OVER (PARTITION BY member_id, period) = 1, 'clean', 'rejected') AS bucket FROM payments
