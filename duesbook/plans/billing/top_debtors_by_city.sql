-- uses: member_period_balances, valid_members
WITH debtors AS (
    SELECT city, member_id, sum(balance)::DECIMAL(22, 2) AS debt
    FROM member_period_balances JOIN valid_members USING (member_id) GROUP BY ALL HAVING debt > 0
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY debt DESC, member_id))::INT AS place, member_id, debt,
    (sum(debt) OVER (PARTITION BY city))::DECIMAL(22, 2) AS city_debt
FROM debtors QUALIFY place <= 10
