-- uses: missing_value_profile
SELECT DISTINCT table_name, table_has_missing AS has_missing FROM missing_value_profile
