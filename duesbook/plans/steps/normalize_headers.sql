SELECT * FROM members AS m("Member_id", "First_name", "Last_name", "Birth_date", "Gender", "Member_type", "Street",
    "Postcode", "City")
