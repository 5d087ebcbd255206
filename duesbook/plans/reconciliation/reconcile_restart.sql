-- uses: reconcile_fees, counted_members, split_duplicate_payments
SELECT 'result' AS output_name, count(*) AS row_count, count(DISTINCT member_id) AS member_count,
    sum(amount)::DECIMAL(22, 2) AS amount
FROM reconcile_fees
UNION ALL
SELECT 'duplicate_members', count(*), count(DISTINCT member_id), NULL FROM counted_members WHERE copies > 1
UNION ALL
SELECT 'duplicate_payments', count(*), count(DISTINCT member_id), sum(amount)::DECIMAL(22, 2)
FROM split_duplicate_payments WHERE bucket = 'rejected'
UNION ALL
SELECT 'invalid_birth_dates', count(*), count(DISTINCT member_id), NULL
FROM counted_members WHERE copies = 1 AND NOT is_born
