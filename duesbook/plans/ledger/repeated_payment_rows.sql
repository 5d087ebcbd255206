-- uses: counted_payments
SELECT * FROM counted_payments WHERE member_rows > 1
