-- uses: clean_payments
SELECT * FROM clean_payments
