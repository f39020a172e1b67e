-- The EPA breakpoints, expanded to one row per pollutant and truncated concentration with its score.
WITH scales (pollutant, tie_order, unit, molar_mass, steps, segments) AS (
    VALUES
    ('co', 1, 'ppm', 28.01e0, 10, [[0, 4.4], [4.5, 9.4], [9.5, 12.4], [12.5, 15.4], [15.5, 30.4], [30.5, 50.4]]),
    ('no2', 2, 'ppb', 46.0055e0, 1, [[0, 53], [54, 100], [101, 360], [361, 649], [650, 1249], [1250, 2049]]),
    ('o3', 3, 'ppb', 48.00e0, 1, [[0, 54], [55, 70], [71, 85], [86, 105], [106, 200]]),
    ('so2', 4, 'ppb', 64.066e0, 1, [[0, 35], [36, 75], [76, 185], [186, 304], [305, 604], [605, 1004]]),
    ('pm2_5', 5, 'ug/m3', NULL, 10,
        [[0, 9.0], [9.1, 35.4], [35.5, 55.4], [55.5, 125.4], [125.5, 225.4], [225.5, 325.4]]),
    ('pm10', 6, 'ug/m3', NULL, 1, [[0, 54], [55, 154], [155, 254], [255, 354], [355, 424], [425, 604]])
), lines AS (
    SELECT * EXCLUDE (segments), segments[-1][2]::DOUBLE AS top, unnest(segments)::DOUBLE[] AS c,
           unnest([[0, 50], [51, 100], [101, 150], [151, 200], [201, 300], [301, 500]]) AS i
    FROM scales
), points AS (
    SELECT *, unnest(generate_series(round(c[1] * steps)::BIGINT, round(c[2] * steps)::BIGINT)) AS step FROM lines
)
SELECT pollutant, tie_order, unit, steps, top, step, step / steps AS truncated,
       if(molar_mass IS NULL, 1, 24.45e0) AS volume, coalesce(molar_mass, 1) AS mass,
       if(unit = 'ppm', 1000, 1) AS divisor,
       round_even((i[2] - i[1]) / (c[2] - c[1]) * (step / steps - c[1]) + i[1], 0)::BIGINT AS sub_index
FROM points
