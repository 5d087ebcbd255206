-- uses: valid_members, fee_bands
WITH strays AS (
    SELECT DISTINCT member_id AS typed_id, period, amount FROM payments ANTI JOIN members USING (member_id)
    WHERE member_id IS NOT NULL
), digits AS (
    SELECT id, id::VARCHAR AS text, unnest(generate_series(if(id < 0, 2, 1), length(id::VARCHAR))) AS place
    FROM (SELECT typed_id AS id FROM strays UNION SELECT member_id FROM valid_members)
), patterns AS (
    -- Two numbers are one slip apart if they look alike with a digit hidden, or with two neighbours put in order.
    SELECT id, left(text, place - 1) || '?' || substr(text, place + 1) AS pattern FROM digits
    UNION
    SELECT id, left(text, place - 1) || list_sort([text[place], text[place + 1]])::VARCHAR || substr(text, place + 2)
    FROM digits
), near AS (
    SELECT DISTINCT a.id AS typed_id, b.id AS member_id
    FROM (SELECT * FROM patterns SEMI JOIN strays ON id = typed_id) a JOIN patterns b USING (pattern)
), candidates AS (
    SELECT DISTINCT typed_id, period, amount, member_id AS candidate_id
    FROM strays JOIN near USING (typed_id) JOIN valid_members USING (member_id) JOIN fee_bands USING (period)
    ANTI JOIN (SELECT member_id, period FROM payments) USING (member_id, period)
    WHERE fee = amount AND age BETWEEN min_age AND coalesce(max_age, age)
)
SELECT *, (count(*) OVER (PARTITION BY typed_id, period, amount))::INT AS candidate_count FROM candidates
