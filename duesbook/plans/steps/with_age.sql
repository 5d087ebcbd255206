-- uses: counted_members
SELECT * EXCLUDE (copies, born, is_born), coalesce(floor((DATE '2025-01-01' - born) / 365), -1)::INT AS age
FROM counted_members
