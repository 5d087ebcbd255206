-- The raw ledger, with each payer's count of rows overall and in the period.
SELECT *, count(*) OVER (PARTITION BY member_id) AS member_rows,
    count(*) OVER (PARTITION BY member_id, period) AS period_rows
FROM payments
