WITH lines AS (
    SELECT member_id, period, paid_date, count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid
    FROM payments WHERE member_id IS NOT NULL AND period IS NOT NULL AND paid_date IS NOT NULL GROUP BY ALL
)
SELECT member_id, period, paid_date, (row_number() OVER overall)::INT AS line_no, payment_count, paid,
    (sum(paid) OVER (PARTITION BY member_id, period ORDER BY paid_date))::DECIMAL(22, 2) AS period_to_date,
    (sum(paid) OVER overall)::DECIMAL(22, 2) AS total_to_date
FROM lines WINDOW overall AS (PARTITION BY member_id ORDER BY paid_date, period)
