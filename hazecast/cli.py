"""Command-line interface for the jobs: ``hazecast <job> --warehouse ROOT [--data FOLDER]``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.changes import ModelSettings
from hazecast.models.ensembles import TreeSettings
from hazecast.models.trials import supervised_set
from hazecast.operators.features import DELTA, LEVEL
from hazecast.plans import (
    backtests,
    bulk_scoring,
    forecasting,
    ingest,
    promotion,
    refresh,
    reports,
    system,
    training,
    tree_exports,
    window_tuning,
)
from hazecast.schema import DEFAULT_HORIZON, HORIZONS
from hazecast.sources.feature_store import (
    CURRENT_VERSION,
    DEFAULT_PERIOD,
    PERIOD_PREFIX_LENGTHS,
    REPAIRED_VERSION,
)
from hazecast.sources.inputs import read_table, table_path
from hazecast.sources.tables import KeyedTable
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import features as live_jobs
from hazecast.streaming.polls import run_available_now, read_poll_stream
from hazecast.tuning import TUNING_CONF

SERVED_MODEL_NAMES = {"blend": promotion.BLEND_NAME, "winners": promotion.WINNER_NAME}
EXPERIMENTS = {
    "blends": backtests.walk_forward_blends,
    "windows": backtests.trailing_window_sweep,
    "learning": backtests.learning_curve,
    "ablation": backtests.feature_ablation,
    "leakage": backtests.leakage_report,
}


@dataclass(frozen=True)
class Run:
    warehouse: Warehouse
    options: argparse.Namespace

    def inputs(self, *names: str) -> list[DataFrame]:
        return [
            read_table(self.warehouse.spark, self.options.data, name) for name in names
        ]

    def features(self) -> DataFrame:
        if vars(self.options).get("bucketed"):
            return self.warehouse.series.read()
        return self.warehouse.features(
            REPAIRED_VERSION if self.options.repaired else CURRENT_VERSION
        ).read()

    def with_depth(self, settings: TreeSettings) -> TreeSettings:
        return (
            settings
            if self.options.depth is None
            else replace(settings, depth=self.options.depth)
        )

    def model_settings(self) -> ModelSettings:
        defaults = ModelSettings()
        return replace(
            defaults,
            forest=self.with_depth(defaults.forest),
            boosting=self.with_depth(defaults.boosting),
        )

    def polls(self) -> DataFrame:
        return read_poll_stream(
            self.warehouse.spark, table_path(self.options.data, "live_polls")
        )

    def previous_hours(self) -> KeyedTable:
        return live_jobs.update_previous_hours(
            self.warehouse, table_path(self.options.data, "pollution_archive")
        )


def adopt(run: Run) -> None:
    """Initialize a warehouse from an existing feature table and model registry."""
    features_df, model_versions_df = run.inputs("hourly_features", "model_versions")
    run.warehouse.features().create(features_df)
    run.warehouse.registry.add(model_versions_df)


def upgrade(run: Run) -> None:
    """Initialize the feature table by migrating version 1 rows."""
    ingest.run_upgrade(*run.inputs("legacy_features"), run.warehouse.features())


def backfill(run: Run) -> None:
    """Backfill the requested history from the archive responses."""
    inputs = run.inputs("backfill_requests", "pollution_archive", "weather_archive")
    ingest.run_backfill(*inputs, run.warehouse.features(), run.warehouse.quarantine)


def hourly(run: Run) -> None:
    """Ingest the polls that landed since the last run, and correct hours with late-arriving archive responses."""
    landing_paths = [
        table_path(run.options.data, name)
        for name in ("live_polls", "pollution_archive")
    ]
    live_jobs.run_recurring_ingest(run.warehouse, *landing_paths)


def apply_writes(run: Run) -> None:
    """Validate and apply pending writes from other writers."""
    table = run.warehouse.features()
    quarantine = run.warehouse.quarantine
    ingest.run_pending_writes(
        *run.inputs("feature_writes"), table, quarantine, run.options.strict
    )


def refresh_set(run: Run) -> None:
    """Apply pending writes from other writers, and refresh the stored training set with them."""
    tables = (
        run.warehouse.features(),
        run.warehouse.training_set(run.options.horizon),
        run.warehouse.quarantine,
    )
    refresh.run_refresh(*run.inputs("feature_writes"), *tables)


def bucket(run: Run) -> None:
    """Write a copy of the feature table bucketed by city, so features can be built without a shuffle."""
    run.warehouse.series.write(run.features(), run.options.buckets)


def repair(run: Run) -> None:
    """Write the repaired version of the feature table, with every row aligned to the hour."""
    ingest.run_repair(
        run.warehouse.features().read(), run.warehouse.features(REPAIRED_VERSION)
    )


def profile(run: Run) -> None:
    """Write the data quality checks and summary tables."""
    reports.run_profile(run.features(), run.warehouse.path("reports"))


def monitor(run: Run) -> None:
    """Write the monitoring reports that detect silent ingest and training failures."""
    inputs = run.inputs("live_polls", "pollution_archive")
    registry_df = run.warehouse.registry.entries()
    reports.run_monitoring(
        run.features(), *inputs, registry_df, run.warehouse.path("reports")
    )


def evaluate(run: Run) -> None:
    """Evaluate the logged forecasts against observed values."""
    reports.run_evaluation(
        *run.inputs("forecast_log"), run.features(), run.warehouse.path("reports")
    )


def training_frame(run: Run) -> None:
    """Write the training set for one horizon."""
    output = run.warehouse.table(f"training_frame_{run.options.horizon}h")
    training.run_training_frame(
        run.features(), output, run.options.horizon, run.options.label
    )


def compare(run: Run) -> None:
    """Compare the candidate models with the persistence baseline."""
    training.run_comparison(
        run.features(), run.warehouse.table("reports/comparison"), run.options.horizon
    ).show()


def backtest(run: Run) -> None:
    """Backtest a model against the persistence baseline with monthly retraining."""
    models = {
        name: backtests.ALL_MODELS[name] for name in (run.options.model, "Persistence")
    }
    with supervised_set(run.features(), run.options.horizons) as dataset:
        run.warehouse.table("reports/walk_forward").write(
            backtests.walk_forward(dataset, models, run.options.folds)
        )


def experiment(run: Run) -> None:
    """Run an experiment that measures what affects a model's score."""
    name = run.options.name
    model = backtests.ALL_MODELS[run.options.model]
    with supervised_set(run.features(), run.options.horizons) as dataset:
        run.warehouse.table(f"reports/{name}").write(
            EXPERIMENTS[name](dataset, model)
        ).show()


def tune_window(run: Run) -> None:
    """Select each horizon's model and training window on the validation set, then evaluate on the test set."""
    output = run.warehouse.table("reports/window_tuning")
    window_tuning.run_window_tuning(
        run.features(), output, run.options.horizons, settings=run.model_settings()
    ).show()


def export_trees(run: Run) -> None:
    """Export the boosted trees that predict the AQI delta as a table."""
    output = run.warehouse.table(f"models/boosted_trees_{run.options.horizon}h")
    settings = run.with_depth(tree_exports.FULL_BOOSTING)
    tree_exports.run_boosted_export(
        run.features(), output, run.options.horizon, settings=settings
    )


def grow_forest(run: Run) -> None:
    """Save a random forest without a depth limit, and report its error by number of trees."""
    outputs = [
        run.warehouse.table(f"{kind}/full_forest_{run.options.horizon}h")
        for kind in ("models", "reports")
    ]
    settings = run.with_depth(tree_exports.FULL_FOREST)
    tree_exports.run_full_forest(
        run.features(), *outputs, run.options.horizon, settings
    )


def retrain(run: Run) -> None:
    """Train and publish a new random forest for each horizon."""
    training.run_retraining(
        run.features(),
        run.warehouse.registry,
        run.options.horizons,
        run.model_settings().forest,
    )


def audit(run: Run) -> None:
    """Evaluate every registered random forest over the hours it served."""
    output = run.warehouse.table("reports/served_models")
    reports.run_audit(
        run.features(), run.warehouse.registry.entries(), output, run.options.horizons
    )


def explain(run: Run) -> None:
    """Fit a random forest and rank its features by importance."""
    output = run.warehouse.table("reports/feature_importance")
    training.run_explanation(run.features(), output, run.options.horizon).orderBy(
        "importance_rank"
    ).show()


def forecast(run: Run) -> None:
    """Overwrite the forecast and alert tables."""
    warehouse = run.warehouse
    forecasts = forecasting.run_forecast(
        run.features(), warehouse.registry.entries(), warehouse.table("forecasts")
    )
    forecasting.run_alerts(forecasts, warehouse.table("alerts"))


def save_forecasters(run: Run) -> None:
    """Save each horizon's latest random forest and its feature stages as a Spark ML pipeline."""
    bulk_scoring.save_forecasters(
        run.warehouse.registry.entries(),
        run.warehouse.forecasters,
        run.options.horizons,
    )


def score_history(run: Run) -> None:
    """Batch-score every stored hour with the saved forecasters."""
    bulk_scoring.run_bulk_scoring(
        run.features(),
        run.warehouse.forecasters,
        run.warehouse.table("hourly_forecasts"),
    )


def dashboard(run: Run) -> None:
    """Overwrite the dashboard table of forecasts and their display details."""
    forecasting.run_dashboard(
        run.features(),
        run.warehouse.registry.entries(),
        run.warehouse.table("dashboard"),
    )


def blend(run: Run) -> None:
    """Publish a boosted delta model for each horizon, to be blended with the persistence baseline."""
    promotion.run_blend_training(
        run.features(),
        run.warehouse.registry,
        run.options.horizons,
        run.model_settings(),
    )


def promote(run: Run) -> None:
    """Backtest all models and publish the best one for each horizon."""
    outputs = run.warehouse.registry, run.warehouse.table("reports/bakeoff")
    promotion.run_promotion(
        run.features(),
        *outputs,
        run.options.horizons,
        run.model_settings(),
        run.options.folds,
    )


def serve(run: Run) -> None:
    """Overwrite the forecast and alert tables for the published blend or winning models."""
    name = run.options.serving
    registry_df = run.warehouse.registry.entries()
    outputs = run.warehouse.table(f"{name}_forecasts"), run.warehouse.table(
        f"{name}_alerts"
    )
    promotion.run_serving(
        run.features(),
        registry_df,
        SERVED_MODEL_NAMES[name],
        *outputs,
        run.options.horizons,
    )


def stream(run: Run) -> None:
    """Ingest the polls that landed since the last run and refresh the affected cities' forecasts."""
    warehouse = run.warehouse
    forecaster = forecasting.Forecaster(warehouse.registry.entries())
    forecasts_table = live_jobs.open_forecasts_table(
        warehouse.spark, warehouse.path("live_forecasts")
    )
    job = live_jobs.ingest_and_forecast(
        run.polls(),
        run.previous_hours(),
        warehouse.features(),
        warehouse.quarantine,
        forecaster,
        forecasts_table,
    )
    run_available_now(job, warehouse.path("checkpoints/live_forecasts"))


def everything(run: Run) -> None:
    """Backfill, ingest, retrain, forecast and alert in one run."""
    inputs = run.inputs(
        "backfill_requests", "pollution_archive", "weather_archive", "live_polls"
    )
    system.run_all(*inputs, run.warehouse)


OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--period": {
        "choices": PERIOD_PREFIX_LENGTHS,
        "default": DEFAULT_PERIOD,
        "help": "partitioning of a new feature table",
    },
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as <name>.parquet",
    },
    "--horizon": {"type": int, "default": DEFAULT_HORIZON, "help": "hours ahead"},
    "--horizons": {
        "type": int,
        "nargs": "+",
        "default": HORIZONS,
        "help": "hours ahead",
    },
    "--label": {
        "choices": (LEVEL, DELTA),
        "default": LEVEL,
        "help": "learn the level or the change",
    },
    "--strict": {"action": "store_true", "help": "fail on a rejected row"},
    "--repaired": {
        "action": "store_true",
        "help": "read the repaired version of the feature table",
    },
    "--bucketed": {
        "action": "store_true",
        "help": "read the copy of the feature table that the bucket job made",
    },
    "--buckets": {
        "type": int,
        "help": "number of buckets; by default that of the shuffle partitions",
    },
    "--model": {
        "choices": backtests.ALL_MODELS,
        "default": "Ridge",
        "help": "the model to test",
    },
    "--folds": {"type": int, "default": backtests.FOLDS, "help": "months to backtest"},
    "--depth": {"type": int, "help": "depth limit of the trees"},
    "name": {"choices": EXPERIMENTS, "help": "the experiment to run"},
    "serving": {"choices": SERVED_MODEL_NAMES, "help": "the models to serve"},
}

JOBS: dict[Callable[[Run], None], tuple[str, ...]] = {
    adopt: ("--data",),
    upgrade: ("--data",),
    backfill: ("--data",),
    hourly: ("--data",),
    apply_writes: ("--data", "--strict"),
    refresh_set: ("--data", "--horizon"),
    bucket: ("--repaired", "--buckets"),
    repair: (),
    profile: ("--repaired",),
    monitor: ("--data", "--repaired"),
    evaluate: ("--data", "--repaired"),
    training_frame: ("--repaired", "--bucketed", "--horizon", "--label"),
    compare: ("--repaired", "--bucketed", "--horizon"),
    backtest: ("--repaired", "--bucketed", "--horizons", "--model", "--folds"),
    experiment: ("name", "--repaired", "--bucketed", "--horizons", "--model"),
    tune_window: ("--repaired", "--bucketed", "--horizons", "--depth"),
    export_trees: ("--repaired", "--bucketed", "--horizon", "--depth"),
    grow_forest: ("--repaired", "--bucketed", "--horizon", "--depth"),
    retrain: ("--repaired", "--bucketed", "--horizons", "--depth"),
    audit: ("--repaired", "--bucketed", "--horizons"),
    explain: ("--repaired", "--bucketed", "--horizon"),
    forecast: ("--repaired",),
    save_forecasters: ("--horizons",),
    score_history: ("--repaired", "--bucketed"),
    dashboard: ("--repaired",),
    blend: ("--repaired", "--bucketed", "--horizons", "--depth"),
    promote: ("--repaired", "--bucketed", "--horizons", "--depth", "--folds"),
    serve: ("serving", "--repaired", "--bucketed", "--horizons"),
    stream: ("--data",),
    everything: ("--data",),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--warehouse", "--period", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"hazecast {options.job.__name__}")
        .config(map=TUNING_CONF)
        .getOrCreate()
    )
    options.job(Run(Warehouse(spark, options.warehouse, options.period), options))
