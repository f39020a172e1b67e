import json

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from hazecast.models.ensembles import make_mllib_model
from hazecast.models.trials import persistence, supervised_set
from hazecast.operators.features import FEATURES, LEVEL, training_frame
from hazecast.plans.backtests import compare_models_by_horizon
from hazecast.plans.user_models import run_user_models
from hazecast.queries import models
from tests import builders as build
from tests.brute_force import compute_metrics
from tests.compare import to_pandas


def make_sql_learner(statement):
    return lambda train_df: SQLTransformer(statement=statement)


@pytest.fixture(scope="module")
def features(spark):
    return build.make_df(
        spark, "hourly_features", build.make_cyclic_series("A", range(500), 100, seed=0)
    )


def test_mllib_pipeline_is_registered_and_can_be_reloaded(spark, warehouse, features):
    warehouse.registry.add(
        build.make_df(
            spark, "model_versions", [build.model_version(1, "aqi_custom_12h", 6)]
        )
    )
    tree = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            DecisionTreeRegressor(),
        ]
    )
    learners = {
        "tree": tree,
        "as_now": make_sql_learner("SELECT *, aqi AS prediction FROM __THIS__"),
    }
    report = run_user_models(
        features, warehouse.registry, warehouse.table("report"), learners, 12
    )
    best, baseline = report.orderBy("rmse").collect()
    assert (best.learner, best.version, baseline.rmse) == (
        "tree",
        7,
        baseline.rmse_persistence,
    )

    previous_entry, new_entry = (
        warehouse.registry.entries().orderBy("version").collect()
    )
    assert (previous_entry.version, new_entry.kind, new_entry.rmse) == (
        6,
        "tree",
        best.rmse,
    )
    assert (
        new_entry.features
        == list(json.loads(new_entry.input_example))
        == list(FEATURES)
    )
    scored_df = warehouse.registry.load_transformer("aqi_custom_12h").transform(
        training_frame(features, 12)
    )
    predictions = to_pandas(scored_df.select(LEVEL, "prediction"))
    assert compute_metrics(predictions[LEVEL], predictions.prediction)[
        "rmse"
    ] == pytest.approx(best.refit_rmse)


@pytest.mark.parametrize(
    "select",
    [
        "SELECT *, aqi AS prediction FROM __THIS__ WHERE hour > 0",
        "SELECT *, explode(array(1, 2)) AS prediction FROM __THIS__",
        "SELECT *, double('nan') AS prediction FROM __THIS__",
    ],
)
def test_learner_must_return_one_finite_prediction_per_row(warehouse, features, select):
    with pytest.raises(
        ValueError, match="'faulty' did not return exactly one finite prediction"
    ):
        run_user_models(
            features,
            warehouse.registry,
            warehouse.table("report"),
            {"faulty": make_sql_learner(select)},
            12,
        )
    assert warehouse.registry.entries().isEmpty()


def test_model_comparison_supports_mllib_regressors(features):
    with supervised_set(features, [6, 12]) as data:
        comparison_df = compare_models_by_horizon(
            data,
            {
                "Tree": make_mllib_model(DecisionTreeRegressor),
                "Persistence": persistence,
            },
        )
        assert sorted(
            comparison_df.where("is_best").select("horizon_hours", "model").collect()
        ) == [(6, "Tree"), (12, "Tree")]
