-- uses: rated_payments
SELECT member_id, period, paid_date, registered_type, expected_type, wrong_type FROM rated_payments
