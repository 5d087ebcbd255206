-- For each period and each age that a valid member has, the lowest fee and the number of covering bands.
-- uses: fee_bands, valid_members
SELECT period, age, min(fee) FILTER (age BETWEEN min_age AND coalesce(max_age, age)) AS fee,
    (count(*) FILTER (age BETWEEN min_age AND coalesce(max_age, age)))::INT AS band_count
FROM fee_bands, (SELECT DISTINCT age FROM valid_members)
WHERE period IS NOT NULL GROUP BY period, age
