"""Fit user-defined learners across all cities, evaluate them against the persistence baseline and register the best."""

import logging
from collections.abc import Callable, Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import stats
from hazecast.models.trials import SupervisedSet, Trial, supervised_set
from hazecast.operators.features import FEATURES, LEVEL
from hazecast.parallel import parallel_map
from hazecast.schema import DEFAULT_HORIZON
from hazecast.sources.registry import ModelRegistry
from hazecast.sources.scratch import staged
from hazecast.sources.tables import OverwriteTable

CUSTOM_MODEL_NAME_TEMPLATE = "aqi_custom_%sh"

# A Spark ML estimator, or a function equivalent to its ``fit``. It receives a DataFrame of the features and ``label``.
# The returned transformer must support saving and add a ``prediction`` column given only the feature columns.
Learner = Estimator | Callable[[DataFrame], Transformer]

_REPORT_SCHEMA = """learner string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, rmse_persistence double,
             version bigint, refit_rmse double"""

log = logging.getLogger(__name__)


def _fit_learner(learner: Learner, df: DataFrame) -> Transformer:
    train_df = df.selectExpr(*FEATURES, f"{LEVEL} AS label")
    return (
        learner.fit(train_df) if isinstance(learner, Estimator) else learner(train_df)
    )


def _score_model(name: str, model: Transformer, df: DataFrame) -> dict[str, float]:
    """A model's scores on rows with a ``row_id``. It sees no label, and must give each row one finite prediction."""
    predictions_df = model.transform(df.select("row_id", *FEATURES)).selectExpr(
        "row_id", "double(prediction) AS value"
    )
    per_row_df = predictions_df.groupBy("row_id").agg(
        F.count("*").alias("n"), F.max("value").alias("prediction")
    )
    joined_df = df.select("row_id", "aqi", LEVEL).join(per_row_df, "row_id", "full")
    is_valid = f"n = 1 AND {LEVEL} IS NOT NULL AND abs(prediction) < double('inf')"
    metrics = joined_df.agg(
        F.expr(f"count_if(({is_valid}) IS NOT TRUE) AS n_unsound"),
        *stats.regression_scores(LEVEL, "prediction"),
        stats.rmse(LEVEL, "aqi").alias("rmse_persistence"),
    )
    metrics = metrics.first().asDict()
    if n_invalid := metrics.pop("n_unsound"):
        raise ValueError(
            f"Learner {name!r} did not return exactly one finite prediction for {n_invalid} rows"
        )
    return metrics


def _register_model(
    name: str,
    model: Transformer,
    metrics: Mapping,
    dataset: SupervisedSet,
    registry: ModelRegistry,
) -> int:
    [split] = dataset.cuts
    metadata = {
        "kind": name,
        "horizon_hours": split.horizon,
        "description": f"Learner {name} for the AQI of any city in {split.horizon} hours, scored before its refit.",
        "input_example": dataset.example,
        "n_train": split.n_train,
        "n_purged": split.n_purged,
        "n_test": split.n_test,
        "n_refit": Trial.refit(split).n_train,
    }
    version = registry.publish_transformer(
        CUSTOM_MODEL_NAME_TEMPLATE % split.horizon, model, FEATURES, metadata | metrics
    )
    log.info(
        "Published %s as %s version %d with %s",
        name,
        CUSTOM_MODEL_NAME_TEMPLATE % split.horizon,
        version,
        metrics,
    )
    return version


def _select_and_register_best(
    dataset: SupervisedSet, learners: Mapping[str, Learner], registry: ModelRegistry
) -> list[dict]:
    [split] = dataset.cuts
    with staged(
        dataset.split(split.horizon).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
        "examples",
    ) as examples_df:

        def evaluate_on_holdout(name: str) -> dict[str, float]:
            return _score_model(
                name,
                _fit_learner(learners[name], examples_df.filter("split = 'train'")),
                examples_df.filter("split = 'test'"),
            )

        results = dict(
            zip(
                learners,
                parallel_map(registry.spark, evaluate_on_holdout, list(learners)),
            )
        )
        best_name = min(results, key=lambda name: (results[name]["rmse"], name))
        version = _register_model(
            best_name,
            _fit_learner(learners[best_name], examples_df),
            results[best_name],
            dataset,
            registry,
        )
        reloaded_model = registry.load_transformer(
            CUSTOM_MODEL_NAME_TEMPLATE % split.horizon, version
        )
        results[best_name] |= {
            "version": version,
            "refit_rmse": _score_model(best_name, reloaded_model, examples_df)["rmse"],
        }
    return [
        {"learner": name, "n_train": split.n_train, "n_test": split.n_test, **metrics}
        for name, metrics in results.items()
    ]


def run_user_models(
    features_df: DataFrame,
    registry: ModelRegistry,
    output_table: OverwriteTable,
    learners: Mapping[str, Learner],
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Evaluate each learner on one purged split, refit the best on all rows and register it with its holdout metrics.

    Ties are broken alphabetically by name. If there are no training rows, nothing is evaluated or registered.

    Returns:
        The contents of ``output_table``, one row per learner. The best learner's row also has its ``version`` and
        ``refit_rmse``, the RMSE on all rows of the model reloaded from the registry.
    """
    if not learners:
        raise ValueError("Name at least one learner")
    with supervised_set(features_df, [horizon]) as dataset:
        report_rows = (
            _select_and_register_best(dataset, learners, registry)
            if dataset.holdouts()
            else []
        )
    return output_table.write(
        registry.spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1)
    )
