-- uses: valid_members
WITH named AS (
    SELECT member_id, birth_date, lower(first_name || last_name) AS name
    FROM valid_members WHERE first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT a.member_id AS member_id_a, b.member_id AS member_id_b, birth_date, a.name AS one, b.name AS other,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters
    FROM named a JOIN named b USING (birth_date) WHERE a.member_id < b.member_id
)
-- DuckDB counts edits in bytes, so each letter of a pair is first mapped to one byte.
SELECT member_id_a, member_id_b, birth_date,
    levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))::INT AS distance
FROM pairs, (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) codes(code))
WHERE distance <= 2
