-- uses: valid_members, age_fees, member_period_balances
WITH fed AS (
    SELECT member_id, period, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS feed_paid, count(*) AS message_count,
        max(booked_at) AS last_booked_at
    FROM (SELECT DISTINCT * FROM payment_feed) WHERE period IS NOT NULL GROUP BY ALL
)
SELECT member_id, period, coalesce(paid, 0)::DECIMAL(22, 2) AS opening_paid, feed_paid, message_count, last_booked_at,
    a.fee, (a.fee - opening_paid - feed_paid)::DECIMAL(22, 2) AS balance
FROM fed JOIN valid_members USING (member_id) LEFT JOIN age_fees a USING (period, age)
LEFT JOIN member_period_balances USING (member_id, period)
