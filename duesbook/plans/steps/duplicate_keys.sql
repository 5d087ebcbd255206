SELECT member_id FROM members QUALIFY count(*) OVER (PARTITION BY member_id) > 1
