SELECT *, if(count(*) OVER (PARTITION BY member_id) = 1, 'clean', 'rejected') AS bucket FROM members
