SELECT name, model_id, version, count(*) OVER (PARTITION BY name) AS n_versions, registered_at, rmse, mae, r2
FROM model_versions
QUALIFY version = max(version) OVER (PARTITION BY name)
