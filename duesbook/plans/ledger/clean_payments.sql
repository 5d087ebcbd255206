-- uses: counted_payments
SELECT coalesce(member_id, -1) AS member_id, coalesce(amount, -1)::DECIMAL(12, 2) AS amount,
    coalesce(period, -1) AS period, paid_date
FROM counted_payments WHERE member_rows = 1
