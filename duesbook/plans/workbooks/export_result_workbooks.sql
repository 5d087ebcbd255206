-- uses: reconcile_fees
SELECT * REPLACE (
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(gender, '') AS gender,
    nullif(street, '') AS street, nullif(city, '') AS city, nullif(registered_type, '') AS registered_type,
    nullif(expected_type, '') AS expected_type)
FROM reconcile_fees
