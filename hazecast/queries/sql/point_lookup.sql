WITH probes AS (
    SELECT DISTINCT poll_id, city_name, to_timestamp(floor(epoch(polled_at) / 3600) * 3600 - 3600) AS lookup_at
    FROM live_polls
)
SELECT probes.*, f.timestamp IS NOT NULL AS found, aqi
FROM probes LEFT JOIN hourly_features f ON f.city_name = probes.city_name AND f.timestamp = lookup_at
