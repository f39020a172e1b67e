SELECT city_name, dominant_pollutant, count(*) AS n, n / sum(n) OVER (PARTITION BY city_name) AS share,
       row_number() OVER (PARTITION BY city_name ORDER BY n DESC, dominant_pollutant)::INT AS frequency_rank
FROM hourly_features
WHERE dominant_pollutant IS NOT NULL
GROUP BY city_name, dominant_pollutant
