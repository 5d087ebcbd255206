-- uses: split_duplicate_payments
SELECT * EXCLUDE (bucket) FROM split_duplicate_payments WHERE bucket = 'rejected'
