WITH bins AS (
    SELECT city_name, unnest(range(30))::INT AS bin,
           min(aqi) - if(min(aqi) = max(aqi), 0.5e0, 0) AS lo, max(aqi) + if(min(aqi) = max(aqi), 0.5e0, 0) AS hi
    FROM hourly_features
    WHERE aqi IS NOT NULL
    GROUP BY city_name
)
SELECT city_name, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       count(aqi) FILTER (least(floor(30 * (aqi - lo) / (hi - lo)), 29) = bin) AS n
FROM bins JOIN hourly_features USING (city_name)
GROUP BY ALL
