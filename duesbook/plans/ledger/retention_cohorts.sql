WITH payers AS (
    SELECT DISTINCT member_id, period, min(period) OVER (PARTITION BY member_id) AS cohort
    FROM payments WHERE member_id IS NOT NULL AND amount > 0 AND period IN (SELECT period FROM fees)
), cohorts AS (
    SELECT cohort, count(DISTINCT member_id) AS cohort_size FROM payers GROUP BY cohort
)
SELECT p.cohort, p.period, count(*) AS payer_count, cohort_size,
    count(*) FILTER (p.period > p.cohort AND before.member_id IS NULL) AS returned_count,
    count(*) / cohort_size AS retention
FROM payers p JOIN cohorts USING (cohort)
LEFT JOIN payers before ON before.member_id = p.member_id AND before.period = p.period - 1
GROUP BY p.cohort, p.period, cohort_size
