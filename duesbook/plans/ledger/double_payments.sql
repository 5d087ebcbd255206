WITH series AS (
    SELECT *, lag(paid_date) OVER (PARTITION BY member_id, period, amount ORDER BY paid_date) AS before
    FROM payments WHERE member_id IS NOT NULL AND period IS NOT NULL AND paid_date IS NOT NULL AND amount > 0
)
SELECT member_id, period, amount, paid_date, max(before) FILTER (before < paid_date) AS previous_date,
    count(*) FILTER (paid_date - before <= 14) AS suspect_rows,
    (sum(amount) FILTER (paid_date - before <= 14))::DECIMAL(22, 2) AS suspect_amount
FROM series GROUP BY member_id, period, amount, paid_date HAVING suspect_rows > 0
