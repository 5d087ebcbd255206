-- uses: rated_payments
SELECT member_id, period, paid_date, fee, amount, wrong_amount FROM rated_payments
