-- uses: member_period_balances
SELECT member_id, if(sum(balance) > 0, 'claim', 'refund') AS action, abs(sum(balance))::DECIMAL(22, 2) AS amount,
    (count(*) FILTER (balance <> 0))::INT AS open_periods, min(period) FILTER (balance <> 0) AS oldest_period
FROM member_period_balances GROUP BY member_id HAVING sum(balance) <> 0
