-- The schedule with standard text and numeric bounds. Missing numbers stay null.
SELECT upper(left(member_type, 1)) || lower(substr(member_type, 2)) AS member_type, period, fee,
    upper(left(age_group, 1)) || lower(substr(age_group, 2)) AS age_group,
    regexp_extract(age_group, '[0-9]+')::INT + if(contains(age_group, '-'), 0, 1) AS min_age,
    nullif(split_part(age_group, '-', 2), '')::INT AS max_age
FROM (SELECT period, fee, replace(COLUMNS('member_type|age_group'), ' ', '') FROM fees)
