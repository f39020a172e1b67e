WITH numbers AS (
    SELECT city_name, length(dominant_pollutant)::DOUBLE AS dominant_pollutant,
           COLUMNS(* EXCLUDE (city_name, timestamp, dominant_pollutant))::DOUBLE
    FROM hourly_features
)
SELECT city_name, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL OR isnan(value)) AS n_null
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (city_name))))
GROUP BY ALL
