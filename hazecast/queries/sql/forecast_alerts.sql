-- uses: forecast_latest
SELECT city_name, issued_at, horizon_hours, aqi, category, severity,
       if(severity = 'critical', 'error', 'warning') AS level,
       category || ' air quality expected ' || if(horizon_hours = 0, 'now', 'in ' || horizon_hours || 'h')
           || ' (AQI ' || aqi || ')' AS headline,
       CASE severity
           WHEN 'warning'
           THEN 'Children, older people and anyone with a heart or lung condition should keep outdoor effort short.'
           WHEN 'serious' THEN 'The air can affect anyone. Move long or hard exercise indoors.'
           ELSE 'The air is dangerous for everyone. Stay indoors and keep the windows closed.'
       END AS advice
FROM forecast_latest JOIN health_categories USING (category, severity)
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY severity_rank DESC, horizon_hours) = 1
