-- uses: reconcile_fees
SELECT registered_type, expected_type, count(*) AS row_count, count(*) FILTER (wrong_amount) AS wrong_amount_rows,
    sum(balance)::DECIMAL(22, 2) AS balance, count(*) / sum(count(*)) OVER (PARTITION BY registered_type) AS share
FROM reconcile_fees GROUP BY registered_type, expected_type
