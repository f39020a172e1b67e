SELECT city_name, timestamp, row_number() OVER series AS row_no, aqi,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER series)) / 3600e6 AS hours_since_previous
FROM hourly_features
WINDOW series AS (PARTITION BY city_name ORDER BY timestamp)
