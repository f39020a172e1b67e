-- uses: null_counts, hourly_grid, dominant_counts
SELECT city_name, count(*) AS n_rows, min(timestamp) AS first_at, max(timestamp) AS last_at,
       (SELECT sum(n_null)::BIGINT FROM null_counts WHERE city_name = f.city_name) AS null_cells,
       count(*) FILTER (epoch_us(timestamp) % 3600000000 != 0) AS off_hour_rows,
       count(*) - count(DISTINCT floor(epoch(timestamp) / 3600)) AS extra_rows,
       (SELECT count(*) FROM hourly_grid WHERE city_name = f.city_name) AS expected_hours,
       (SELECT count(*) FROM hourly_grid WHERE city_name = f.city_name AND NOT is_observed) AS missing_hours,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       (SELECT dominant_pollutant FROM dominant_counts WHERE city_name = f.city_name AND frequency_rank = 1)
           AS top_pollutant
FROM hourly_features f
GROUP BY city_name
