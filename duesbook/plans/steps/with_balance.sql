-- uses: rated_payments
SELECT member_id, period, paid_date, fee, amount, balance FROM rated_payments
