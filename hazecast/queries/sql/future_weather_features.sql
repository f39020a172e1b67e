-- uses: training_frame
SELECT f.city_name, f.timestamp, f.aqi, aqi_target, w.temp AS future_temp, w.feels_like AS future_feels_like,
       w.humidity AS future_humidity, w.pressure AS future_pressure, w.wind_speed AS future_wind_speed,
       w.wind_deg AS future_wind_deg, w.clouds AS future_clouds
FROM training_frame f
JOIN interpolate_limited w ON w.city_name = f.city_name AND w.timestamp = f.timestamp + INTERVAL 72 HOUR
