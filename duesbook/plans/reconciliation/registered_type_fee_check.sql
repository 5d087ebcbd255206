-- uses: reconcile_fees, fee_bands
WITH priced AS (
    SELECT member_id, period, registered_type, expected_type, amount, fee,
        (SELECT min(b.fee) FROM fee_bands b
         WHERE coalesce(b.period, -1) = r.period AND b.member_type = r.registered_type) AS registered_fee
    FROM reconcile_fees r WHERE wrong_amount
)
SELECT *, CASE WHEN -1 IN (amount, fee) THEN 'missing_value'
    WHEN amount = registered_fee THEN 'paid_registered_type' ELSE 'other' END AS cause
FROM priced
