-- uses: model_inputs
WITH RECURSIVE inputs AS (
    UNPIVOT (SELECT * EXCLUDE (is_imputed) FROM model_inputs WHERE COLUMNS(*) IS NOT NULL)
    ON COLUMNS(* EXCLUDE (city_name, timestamp)) INTO NAME feature VALUE value
), served AS (
    SELECT h AS horizon_hours, version, nodes
    FROM model_versions JOIN (VALUES (24), (48), (72)) horizons (h) ON name = 'aqi_random_forest_' || h || 'h'
    QUALIFY version = max(version) OVER (PARTITION BY name)
), tree_nodes AS (
    SELECT horizon_hours, version, unnest(nodes, recursive := true) FROM served
), visits AS (
    SELECT city_name, timestamp, horizon_hours, tree_no, node_no
    FROM (SELECT city_name, timestamp, unnest([24, 48, 72]) AS horizon_hours FROM inputs WHERE feature = 'aqi')
    JOIN tree_nodes USING (horizon_hours)
    WHERE node_no = 0
    UNION ALL
    SELECT city_name, timestamp, horizon_hours, tree_no, if(value <= threshold, left_no, right_no)
    FROM visits JOIN tree_nodes USING (horizon_hours, tree_no, node_no)
    JOIN inputs USING (city_name, timestamp, feature)
), predictions AS (
    SELECT city_name, timestamp, horizon_hours, version, avg(leaf_value) AS predicted
    FROM visits JOIN tree_nodes USING (horizon_hours, tree_no, node_no)
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT city_name, timestamp AS issued_at, horizon_hours, timestamp + to_hours(horizon_hours) AS target_at,
       aqi AS current_aqi, coalesce(predicted, aqi) AS predicted_aqi, version AS model_version,
       predicted IS NULL AS is_fallback
FROM (SELECT city_name, timestamp, aqi, unnest([24, 48, 72]) AS horizon_hours FROM on_hour_rows WHERE aqi IS NOT NULL)
LEFT JOIN predictions USING (city_name, timestamp, horizon_hours)
