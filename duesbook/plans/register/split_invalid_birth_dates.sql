-- uses: counted_members
SELECT * EXCLUDE (copies, born, is_born) REPLACE (born AS birth_date), if(is_born, 'clean', 'rejected') AS bucket
FROM counted_members
