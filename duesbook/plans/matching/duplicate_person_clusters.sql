-- uses: valid_members
WITH RECURSIVE links AS (
    SELECT a.member_id, b.member_id AS other
    FROM valid_members a JOIN valid_members b USING (first_name)
    WHERE first_name <> '' AND a.member_id <> b.member_id
        AND if(a.last_name = b.last_name AND a.last_name <> '', 1, 0) + if(a.birth_date = b.birth_date, 1, 0)
            + if(a.street = b.street AND a.street <> '' AND a.postcode = b.postcode, 1, 0) >= 2
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.member_id, l.other FROM reach r JOIN links l ON l.member_id = r.other
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY member_id
