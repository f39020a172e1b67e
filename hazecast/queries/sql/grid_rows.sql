-- uses: on_hour_rows
SELECT city_name, slot, to_timestamp(slot * 3600) AS timestamp, stored.timestamp IS NOT NULL AS is_observed,
       stored.* EXCLUDE (city_name, slot, timestamp, hour, day, month, dominant_pollutant)
FROM (SELECT city_name, unnest(generate_series(min(slot), max(slot))) AS slot FROM on_hour_rows GROUP BY city_name)
LEFT JOIN on_hour_rows AS stored USING (city_name, slot)
