WITH reversals AS (
    SELECT member_id, period, -amount AS amount, count(*) AS reversal_count FROM payments
    WHERE payments.amount < 0 AND member_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL
)
SELECT r.*, count(p.amount) AS payment_count,
    ((reversal_count - payment_count) * r.amount)::DECIMAL(22, 2) AS unmatched_amount
FROM reversals r LEFT JOIN payments p USING (member_id, period, amount)
GROUP BY r.member_id, r.period, r.amount, reversal_count HAVING reversal_count > payment_count
