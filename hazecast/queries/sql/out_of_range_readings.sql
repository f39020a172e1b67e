-- uses: convert_units
SELECT city_name, pollutant, count(*) AS n,
       count(*) FILTER (converted < 0) AS n_negative, count(*) FILTER (converted > top) AS n_above_scale,
       min(converted) AS min_converted, max(converted) AS max_converted
FROM convert_units
JOIN read_pollution_history USING (fetch_id, entry_no)
JOIN (SELECT DISTINCT pollutant, top FROM index_scale) USING (pollutant)
GROUP BY ALL
