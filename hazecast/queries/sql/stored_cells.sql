-- One row per stored row and measured column, with NaN as null.
WITH numbers AS (
    SELECT city_name, timestamp,
           COLUMNS(* EXCLUDE (city_name, timestamp, hour, day, month, dominant_pollutant))::DOUBLE
    FROM hourly_features
)
SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (city_name, timestamp))))
