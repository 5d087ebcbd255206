-- uses: normalize_strings
SELECT * FROM (
    SELECT * REPLACE (coalesce(member_id, -1) AS member_id, coalesce(postcode, -1) AS postcode) FROM normalize_strings
) AS m("Member_id", "First_name", "Last_name", "Birth_date", "Gender", "Member_type", "Street", "Postcode", "City")
