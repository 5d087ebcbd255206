SELECT paid_date, count(*) AS message_count, count(DISTINCT member_id) AS payer_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS received,
    count(*) FILTER (booked_at::DATE - paid_date > 7) AS late_count
FROM (SELECT DISTINCT * FROM payment_feed) GROUP BY paid_date
