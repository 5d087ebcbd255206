WITH dated AS (
    SELECT *, paid_date = min(paid_date) OVER (PARTITION BY member_id, period) AS is_first
    FROM payments WHERE period IS NOT NULL AND paid_date IS NOT NULL
), months AS (
    SELECT period, date_trunc('month', paid_date)::DATE AS paid_month, count(*) AS payment_count,
        count(DISTINCT member_id) FILTER (is_first) AS new_payers, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS received
    FROM dated GROUP BY ALL
)
SELECT *, (sum(received) OVER (PARTITION BY period ORDER BY paid_month))::DECIMAL(22, 2) AS received_to_date,
    received_to_date::DOUBLE / nullif(sum(received) OVER (PARTITION BY period), 0)::DOUBLE AS share_to_date
FROM months
