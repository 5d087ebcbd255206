SELECT coalesce(COLUMNS('member_id|amount|period'), -1), paid_date FROM payments
