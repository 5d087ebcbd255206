-- uses: split_invalid_birth_dates
SELECT * EXCLUDE (bucket) FROM split_invalid_birth_dates WHERE bucket = 'rejected'
