-- uses: standard_members
SELECT member_id, first_name, last_name, birth_date, gender, member_type, street, postcode, city FROM standard_members
