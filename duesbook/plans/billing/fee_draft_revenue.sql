-- uses: valid_members, rejected_fee_drafts
WITH bands AS (
    SELECT draft_id, period, fee,
        regexp_extract(squeezed, '[0-9]+')::INT + if(contains(squeezed, '-'), 0, 1) AS min_age,
        nullif(split_part(squeezed, '-', 2), '')::INT AS max_age
    FROM (SELECT *, replace(age_group, ' ', '') AS squeezed FROM fee_drafts)
    ANTI JOIN rejected_fee_drafts USING (draft_id)
    WHERE period IS NOT NULL
), covered AS (
    SELECT draft_id, period, member_id, min(fee) AS fee, count(*) AS band_count
    FROM bands JOIN valid_members ON age >= min_age AND age <= coalesce(max_age, 9999) GROUP BY ALL
)
SELECT draft_id, period, count(fee) AS priced_members,
    (SELECT count(*) FROM valid_members) - count(fee) AS unpriced_members,
    count(*) FILTER (band_count > 1) AS overlap_members, coalesce(sum(fee), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT draft_id, period FROM bands) LEFT JOIN covered USING (draft_id, period)
GROUP BY draft_id, period
