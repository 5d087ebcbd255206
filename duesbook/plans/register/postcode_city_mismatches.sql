-- uses: standard_members
WITH placed AS (
    SELECT member_id, postcode, city FROM standard_members WHERE postcode IS NOT NULL AND city <> ''
), cities AS (
    SELECT postcode, city AS usual_city, count(*) AS usual_rows,
        sum(count(*)) OVER (PARTITION BY postcode)::BIGINT AS postcode_rows
    FROM placed GROUP BY postcode, city
)
SELECT * FROM placed JOIN cities USING (postcode) WHERE 2 * usual_rows > postcode_rows AND city <> usual_city
