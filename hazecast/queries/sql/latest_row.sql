SELECT * FROM hourly_features QUALIFY timestamp = max(timestamp) OVER (PARTITION BY city_name)
