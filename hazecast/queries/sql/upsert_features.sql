-- uses: enforce_schema
SELECT * EXCLUDE (write_id)
FROM (SELECT * FROM enforce_schema UNION ALL BY NAME SELECT * FROM hourly_features)
QUALIFY row_number() OVER (PARTITION BY city_name, timestamp ORDER BY write_id DESC NULLS LAST) = 1
