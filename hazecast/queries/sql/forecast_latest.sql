-- uses: model_inputs, health_categories
WITH RECURSIVE newest AS (
    SELECT city_name, timestamp, aqi AS current_aqi
    FROM on_hour_rows
    WHERE aqi IS NOT NULL
    QUALIFY slot = max(slot) OVER (PARTITION BY city_name)
), inputs AS (
    UNPIVOT (
        SELECT * EXCLUDE (timestamp, is_imputed)
        FROM model_inputs SEMI JOIN newest USING (city_name, timestamp)
        WHERE COLUMNS(*) IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (city_name)) INTO NAME feature VALUE value
), served AS (
    SELECT h AS horizon_hours, version, nodes
    FROM model_versions JOIN (VALUES (24), (48), (72)) horizons (h) ON name = 'aqi_random_forest_' || h || 'h'
    QUALIFY version = max(version) OVER (PARTITION BY name)
), tree_nodes AS (
    SELECT horizon_hours, version, unnest(nodes, recursive := true) FROM served
), visits AS (
    SELECT city_name, horizon_hours, tree_no, node_no
    FROM (SELECT DISTINCT city_name, unnest([24, 48, 72]) AS horizon_hours FROM inputs)
    JOIN tree_nodes USING (horizon_hours)
    WHERE node_no = 0
    UNION ALL
    SELECT city_name, horizon_hours, tree_no, if(value <= threshold, left_no, right_no)
    FROM visits JOIN tree_nodes USING (horizon_hours, tree_no, node_no) JOIN inputs USING (city_name, feature)
), predictions AS (
    SELECT city_name, horizon_hours, version,
           round_even(sum(leaf_value ORDER BY tree_no) / count(*), 0)::BIGINT AS predicted
    FROM visits JOIN tree_nodes USING (horizon_hours, tree_no, node_no)
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT city_name, timestamp AS issued_at, horizon_hours, coalesce(predicted, current_aqi) AS aqi,
       category, severity, color, version AS model_version, horizon_hours > 0 AND predicted IS NULL AS is_fallback
FROM (SELECT *, unnest([0, 24, 48, 72]) AS horizon_hours FROM newest)
LEFT JOIN predictions USING (city_name, horizon_hours)
JOIN health_categories ON coalesce(predicted, current_aqi) BETWEEN low AND high
