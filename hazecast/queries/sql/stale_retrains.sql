WITH flagged AS (
    SELECT name, version, lag(version) OVER history AS previous_version,
           coalesce(
               NOT isnan(rmse) AND NOT isnan(mae) AND NOT isnan(r2)
               AND [rmse, mae, r2] = lag([rmse, mae, r2]) OVER history,
               false
           ) AS is_stale
    FROM model_versions
    WINDOW history AS (PARTITION BY name ORDER BY version)
), runs AS (
    SELECT *, count(*) FILTER (NOT is_stale) OVER (PARTITION BY name ORDER BY version) AS run FROM flagged
)
SELECT * EXCLUDE (run), row_number() OVER (PARTITION BY name, run ORDER BY version) - 1 AS stale_streak FROM runs
