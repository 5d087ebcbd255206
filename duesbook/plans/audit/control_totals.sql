-- uses: payment_dispositions
WITH classed AS (
    SELECT *, outcome = 'reconciled' AS reconciled, outcome = 'duplicate_member' AS quarantined,
        NOT (reconciled OR quarantined) AS dropped
    FROM payment_dispositions
)
SELECT period, count(*) AS input_rows, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS input_amount,
    count(*) FILTER (reconciled) AS reconciled_rows,
    coalesce(sum(amount) FILTER (reconciled), 0)::DECIMAL(22, 2) AS reconciled_amount,
    count(*) FILTER (quarantined) AS quarantined_rows,
    coalesce(sum(amount) FILTER (quarantined), 0)::DECIMAL(22, 2) AS quarantined_amount,
    count(*) FILTER (dropped) AS dropped_rows,
    coalesce(sum(amount) FILTER (dropped), 0)::DECIMAL(22, 2) AS dropped_amount,
    (sum(result_rows) - reconciled_rows)::BIGINT AS extra_result_rows
FROM classed GROUP BY period
