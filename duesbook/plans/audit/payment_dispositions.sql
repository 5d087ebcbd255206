-- uses: counted_payments, counted_members, clean_member_register, load_fee_bands
WITH matches AS (
    SELECT member_id AS number, period AS fee_period, count(*) AS bands
    FROM clean_member_register JOIN load_fee_bands ON age >= min_age AND age <= coalesce(max_age, 9999) GROUP BY ALL
), judged AS (
    SELECT p.* EXCLUDE (member_rows, period_rows), bands,
        CASE WHEN EXISTS (SELECT 1 FROM counted_members m
                WHERE copies > 1 AND m.member_id IS NOT DISTINCT FROM p.member_id) THEN 'duplicate_member'
            WHEN member_rows > 1 THEN 'repeated_payer'
            WHEN coalesce(member_id, -1) NOT IN (SELECT coalesce(member_id, -1) FROM counted_members WHERE copies = 1)
                THEN 'unknown_member'
            WHEN coalesce(member_id, -1) NOT IN (SELECT member_id FROM clean_member_register) THEN 'invalid_birth_date'
            WHEN coalesce(period, -1) NOT IN (SELECT period FROM load_fee_bands) THEN 'no_fees'
            WHEN bands IS NULL THEN 'no_band' ELSE 'reconciled' END AS outcome
    FROM counted_payments p LEFT JOIN matches ON number = coalesce(member_id, -1) AND fee_period = coalesce(period, -1)
)
SELECT * EXCLUDE (bands), if(outcome = 'reconciled', bands, 0)::INT AS result_rows FROM judged
