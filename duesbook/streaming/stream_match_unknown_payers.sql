SELECT message_id, f.member_id, booked_at, amount, change_id, changed_at
FROM (SELECT * FROM payment_feed ANTI JOIN members USING (member_id) WHERE member_id IS NOT NULL) f
LEFT JOIN (SELECT * FROM member_changes WHERE change_type = 'upsert') c ON c.member_id = f.member_id
    AND changed_at BETWEEN booked_at - INTERVAL 168 HOURS AND booked_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY changed_at, change_id) = 1
