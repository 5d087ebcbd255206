SELECT * EXCLUDE (booked_at), if(count(*) OVER (PARTITION BY member_id) = 1, 'clean', 'rejected') AS bucket
FROM (SELECT DISTINCT * FROM payment_feed)
