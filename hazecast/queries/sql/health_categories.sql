-- The EPA health categories, open at both ends of the scale.
SELECT * FROM (
    VALUES ('-inf'::DOUBLE, 50e0, 'Good', NULL, '#00e400', 0),
           (51, 100, 'Moderate', NULL, '#f2c200', 0),
           (101, 150, 'Unhealthy for Sensitive Groups', 'warning', '#ff7e00', 1),
           (151, 200, 'Unhealthy', 'serious', '#ff0000', 2),
           (201, 300, 'Very Unhealthy', 'critical', '#8f3f97', 3),
           (301, 'inf'::DOUBLE, 'Hazardous', 'critical', '#7e0023', 3)
) bands (low, high, category, severity, color, severity_rank)
