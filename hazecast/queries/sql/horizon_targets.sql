SELECT f.city_name, f.timestamp, f.aqi,
       a.aqi AS target_24, a.aqi - f.aqi AS delta_24,
       b.aqi AS target_48, b.aqi - f.aqi AS delta_48,
       c.aqi AS target_72, c.aqi - f.aqi AS delta_72
FROM hourly_features f
LEFT JOIN hourly_features a ON a.city_name = f.city_name AND a.timestamp = f.timestamp + INTERVAL 24 HOUR
LEFT JOIN hourly_features b ON b.city_name = f.city_name AND b.timestamp = f.timestamp + INTERVAL 48 HOUR
LEFT JOIN hourly_features c ON c.city_name = f.city_name AND c.timestamp = f.timestamp + INTERVAL 72 HOUR
