-- uses: stored_cells, hourly_ingest
WITH live_numbers AS (
    SELECT city_name, COLUMNS(* EXCLUDE (city_name, timestamp, hour, day, month, dominant_pollutant))::DOUBLE
    FROM hourly_ingest
), live AS (
    SELECT city_name, column_name, count(value) AS n_live, avg(value) AS mean_live, stddev_samp(value) AS std_live
    FROM live_numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (city_name))))
    GROUP BY ALL
), history AS (
    SELECT city_name, column_name, count(value) AS n_stored, avg(value) AS mean_stored,
           stddev_samp(value) * (min(value) < max(value))::INT AS std_stored
    FROM stored_cells
    GROUP BY ALL
)
SELECT city_name, column_name, n_stored, n_live, mean_stored, mean_live, std_stored, std_live,
       std_live / nullif(std_stored, 0) AS std_ratio
FROM history JOIN live USING (city_name, column_name)
