-- uses: rated_payments
SELECT * EXCLUDE (member_rows, period_rows) FROM rated_payments WHERE member_rows = 1
