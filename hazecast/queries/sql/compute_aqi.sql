-- uses: sub_index
SELECT fetch_id, entry_no, city_name, timestamp, max(s.sub_index) AS aqi,
       first(pollutant ORDER BY s.sub_index DESC, tie_order) AS dominant_pollutant,
       max(s.sub_index) FILTER (pollutant = 'co') AS co_index,
       max(s.sub_index) FILTER (pollutant = 'no2') AS no2_index,
       max(s.sub_index) FILTER (pollutant = 'o3') AS o3_index,
       max(s.sub_index) FILTER (pollutant = 'so2') AS so2_index,
       max(s.sub_index) FILTER (pollutant = 'pm2_5') AS pm2_5_index,
       max(s.sub_index) FILTER (pollutant = 'pm10') AS pm10_index
FROM read_pollution_history
LEFT JOIN sub_index s USING (fetch_id, entry_no)
LEFT JOIN (SELECT DISTINCT pollutant, tie_order FROM index_scale) USING (pollutant)
GROUP BY ALL
