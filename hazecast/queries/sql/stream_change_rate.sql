-- uses: stream_hourly_dedupe
SELECT h.city_name, h.timestamp, h.aqi, earlier.aqi AS previous_aqi,
       coalesce(h.aqi - earlier.aqi, 0)::DOUBLE AS aqi_change_rate
FROM stream_hourly_dedupe h
LEFT JOIN stream_hourly_dedupe earlier
    ON earlier.city_name = h.city_name AND epoch(earlier.timestamp) = epoch(h.timestamp) - 3600
