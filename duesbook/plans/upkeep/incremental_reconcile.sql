-- The reconciliation of the final register and the final ledger.
-- uses: merge_member_changes, merge_payment_feed, load_fee_bands
WITH sole_members AS (
    SELECT member_id, postcode, replace(COLUMNS('name|gender|type|street|city'), ' ', ''),
        CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') AND birth_date NOT LIKE '%0000'
            THEN try_strptime(birth_date, '%d.%m.%Y')::DATE END AS born
    FROM merge_member_changes QUALIFY count(*) OVER (PARTITION BY member_id) = 1
), register AS (
    SELECT coalesce(member_id, -1) AS member_id, coalesce(postcode, -1) AS postcode, born AS birth_date,
        ((DATE '2025-01-01' - born) // 365)::INT AS age,
        upper(left(COLUMNS('name|gender|type|street|city'), 1))
            || lower(substr(COLUMNS('name|gender|type|street|city'), 2))
    FROM sole_members WHERE born <= DATE '2025-01-01'
), ledger AS (
    SELECT coalesce(COLUMNS('member_id|amount|period'), -1), paid_date
    FROM (SELECT * FROM merge_payment_feed QUALIFY count(*) OVER (PARTITION BY member_id) = 1)
)
SELECT paid_date, period, member_id, birth_date, age, age_group, first_name, last_name, gender, street, postcode, city,
    m.member_type AS registered_type, b.member_type AS expected_type,
    coalesce(m.member_type <> b.member_type, true) AS wrong_type, fee, amount::DECIMAL(12, 2) AS amount,
    fee <> amount AS wrong_amount, (fee - amount)::DECIMAL(13, 2) AS balance
FROM ledger JOIN register m USING (member_id) JOIN load_fee_bands b USING (period)
WHERE age BETWEEN min_age AND coalesce(max_age, age)
