"""Shared framework for experiments on data pooled across cities.

An experiment is a list of trials, each defining a training set and a test set. A model is a function
that maps the supervised rows and those trials to predictions. It receives all trials at once, so it
can share computation between them.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.stats import regression_scores
from hazecast.operators.features import (
    DELTA,
    FEATURES,
    LEVEL,
    build_feature_rows,
    labelled,
    target_column,
)
from hazecast.operators.splits import SplitCutoff, compute_pooled_cutoffs, with_split
from hazecast.parallel import parallel_map
from hazecast.sources.scratch import staged

HELD_OUT_COLUMNS = ("trial", "city_name", "timestamp", "aqi", LEVEL)

_SATURATION_ROWS_PER_CORE = 100_000


@dataclass(frozen=True)
class Trial:
    """Configuration for one model fit and its evaluation.

    Attributes:
        train, test: SQL predicates that select the training and test rows.
        label: ``aqi_target`` to predict the AQI level, or ``aqi_delta`` to predict the change from the current AQI.
        tags: Values that identify the trial in a score table.
    """

    horizon: int
    train: str
    test: str
    label: str = LEVEL
    features: tuple[str, ...] = FEATURES
    tags: Mapping[str, object] = field(default_factory=dict)
    n_train: int = 0
    n_test: int = 0

    @classmethod
    def of(cls, cutoff: SplitCutoff, **overrides) -> "Trial":
        """Create a trial from the train/test split defined by ``cutoff``."""
        return replace(
            cls(
                cutoff.horizon,
                cutoff.train,
                cutoff.test,
                n_train=cutoff.n_train,
                n_test=cutoff.n_test,
            ),
            **overrides,
        )

    @classmethod
    def refit(cls, cutoff: SplitCutoff, **overrides) -> "Trial":
        """Create a trial that trains on all rows for the cutoff's horizon and has no test set."""
        return cls(
            cutoff.horizon,
            "true",
            "false",
            n_train=cutoff.n_train + cutoff.n_purged + cutoff.n_test,
            **overrides,
        )

    @property
    def is_train(self) -> str:
        return f"({self.train}) AND {target_column(self.horizon)} IS NOT NULL"

    @property
    def is_test(self) -> str:
        return f"({self.test}) AND {target_column(self.horizon)} IS NOT NULL"

    @property
    def anchor(self) -> str:
        """SQL expression for the offset added to the model output to get the predicted AQI."""
        return "aqi" if self.label == DELTA else "0D"

    @property
    def label_value(self) -> str:
        return f"{target_column(self.horizon)} - {self.anchor}"


Model = Callable[[DataFrame, Sequence[Trial]], DataFrame]


@dataclass(frozen=True)
class SupervisedSet:
    """Complete feature rows for all cities, with one label column per horizon."""

    rows: DataFrame
    horizons: Sequence[int]

    @cached_property
    def cuts(self) -> list[SplitCutoff]:
        return compute_pooled_cutoffs(
            self.rows, {horizon: target_column(horizon) for horizon in self.horizons}
        )

    @cached_property
    def example(self) -> str | None:
        """One row's features as JSON, used as the input example when registering a model."""
        return next(
            (
                row[0]
                for row in self.rows.select(F.to_json(F.struct(*FEATURES))).take(1)
            ),
            None,
        )

    def split(self, horizon: int) -> DataFrame:
        """Return the labeled rows for one horizon, with a ``split`` column."""
        test_slot = next(
            (cutoff.test_slot for cutoff in self.cuts if cutoff.horizon == horizon), 0
        )
        return with_split(labelled(self.rows, horizon), test_slot, horizon)

    def holdouts(self, **overrides) -> list[Trial]:
        """Return one holdout trial for each horizon that has training rows."""
        return [Trial.of(cutoff, **overrides) for cutoff in self.cuts if cutoff.n_train]

    def sized(self, trials: Sequence[Trial]) -> list[Trial]:
        """Populate ``n_train`` and ``n_test``, dropping trials with an empty training or test set."""
        count_exprs = ", ".join(
            f"array(count_if({trial.is_train}), count_if({trial.is_test}))"
            for trial in trials
        )
        sizes = (
            self.rows.selectExpr(f"array({count_exprs})").first()[0] if trials else []
        )
        return [
            replace(trial, n_train=size[0], n_test=size[1])
            for trial, size in zip(trials, sizes)
            if all(size)
        ]


@contextmanager
def supervised_set(
    features: DataFrame,
    horizons: Sequence[int],
    future_weather_at: int | Sequence[int] | None = None,
) -> Iterator[SupervisedSet]:
    """Build the features once for all horizons and keep them materialized until the context exits."""
    has_label = " OR ".join(
        f"{target_column(horizon)} IS NOT NULL" for horizon in horizons
    )
    rows = build_feature_rows(features, horizons, future_weather_at).filter(
        f"is_complete AND ({has_label})"
    )
    with staged(rows.drop("is_complete"), "supervised") as staged_df:
        yield SupervisedSet(staged_df, horizons)


def get_trial_features(trials: Sequence[Trial]) -> tuple[str, ...]:
    """Return the distinct features used across the trials."""
    return tuple(dict.fromkeys(name for trial in trials for name in trial.features))


def held_out(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Explode to one row per test row and trial, adding the ``trial`` index and its ``aqi_target``."""
    target_exprs = ", ".join(
        f"IF({trial.test}, {target_column(trial.horizon)}, NULL)" for trial in trials
    )
    return (
        rows.filter(
            " OR ".join(dict.fromkeys(f"({trial.test})" for trial in trials)) or "false"
        )
        .selectExpr(
            "*",
            f"posexplode(CAST(array({target_exprs}) AS array<double>)) AS (trial, {LEVEL})",
        )
        .filter(f"{LEVEL} IS NOT NULL")
    )


def persistence(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Predict that the AQI stays unchanged. This is the baseline for all other models."""
    return held_out(rows, trials).selectExpr(*HELD_OUT_COLUMNS, "aqi AS predicted_aqi")


def union_predictions(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the predictions of several models, adding a ``model`` column with each model's name."""
    dfs = [
        df.select(*HELD_OUT_COLUMNS, "predicted_aqi", F.lit(name).alias("model"))
        for name, df in predictions.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), dfs)


def fit_learners(
    rows: DataFrame, trials: Iterable[Trial], fit: Callable, learners: Sequence
) -> list:
    """Apply ``fit`` to each learner concurrently, or sequentially if the trials have enough rows to saturate all cores.

    Boosting caches its rows on the executors that ran its first tasks. Alongside another learner's long tasks, those
    would be skewed onto whichever executors are free, causing stragglers in every later pass.
    """
    spark = rows.sparkSession
    if (
        sum(trial.n_train for trial in trials)
        >= _SATURATION_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return [fit(learner) for learner in learners]
    return parallel_map(spark, fit, learners)


def run_models(
    rows: DataFrame, trials: Sequence[Trial], models: Mapping[str, Model]
) -> dict[str, DataFrame]:
    """Run each model on the trials and return the predictions keyed by model name."""
    return dict(
        zip(
            models,
            fit_learners(
                rows, trials, lambda model: model(rows, trials), [*models.values()]
            ),
        )
    )


def lookup_by_trial(
    records: Sequence[Mapping[str, object]], field_types: Mapping[str, str]
) -> Column:
    """Look up each row's record by ``trial`` as a struct with the given SQL types. Records are inlined as one literal."""
    schema = f"array<struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in field_types.items())}>>"
    return F.get(F.from_json(F.lit(json.dumps(records)), schema), "trial")


def with_trial_metadata(
    rows: DataFrame, trials: Sequence[Trial], **tag_types: str
) -> DataFrame:
    """Add the ``horizon_hours``, tags (in the given SQL types), ``n_train`` and ``n_test`` of each row's trial."""
    field_types = {
        "horizon_hours": "int",
        **tag_types,
        "n_train": "bigint",
        "n_test": "bigint",
    }
    metadata = [
        {"horizon_hours": t.horizon, **t.tags, "n_train": t.n_train, "n_test": t.n_test}
        for t in trials
    ]
    return rows.withColumn("_trial", lookup_by_trial(metadata, field_types)).select(
        "_trial.*", *rows.columns
    )


def score_trials(
    predictions: Mapping[str, DataFrame], trials: Sequence[Trial], **tag_types: str
) -> DataFrame:
    """Compute regression metrics, with one row per trial and model."""
    scores = (
        union_predictions(predictions)
        .groupBy("trial", "model")
        .agg(*regression_scores(LEVEL, "predicted_aqi"))
    )
    return with_trial_metadata(scores, trials, **tag_types).drop("trial")
