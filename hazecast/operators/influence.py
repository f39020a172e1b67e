"""Find the training rows affected by an updated feature row, and the stored rows needed to recompute them.

A reading affects later rows through lags and rolling windows, and earlier rows through labels. It is also the
interpolation anchor for the gap after each column's previous reading, however old that reading is. These dependencies
are tracked in whole UTC days, using an index with one narrow row per series and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.features import INFLUENCE_HOURS, training_frame
from hazecast.operators.grid import on_hour_rows
from hazecast.schema import READING_COLUMNS, SERIES_KEY

SERIES_DAY_KEY = [*SERIES_KEY, "day_no"]

_STRETCH = "shiftright(day_no, 6)"
_DAY_BIT = "shiftleft(1L, int(day_no & 63))"

# After a series' last reading the grid only extends to its last stored hour, so any row also counts as an anchor.
_ANCHOR_CONDITIONS = (
    "true",
    *[f"nanvl(double({name}), NULL) IS NOT NULL" for name in READING_COLUMNS],
)


def with_day_no(df: DataFrame) -> DataFrame:
    return df.withColumn("day_no", clock.to_time_bucket("timestamp", 24))


def build_day_index(features: DataFrame) -> DataFrame:
    """For each series and day with on-the-hour rows, list the nearest days ``before`` and ``after`` with data per column."""
    bitmask = " | ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(_ANCHOR_CONDITIONS)
    )
    days = (
        with_day_no(on_hour_rows(features))
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.expr(f"bit_or({bitmask}) AS has"))
    )

    def nearest_days_sql(agg_fn: str, direction: str) -> str:
        window_spec = (
            f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY day_no {direction}"
        )
        over_clause = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        day_exprs = [
            f"{agg_fn}(IF(has & {1 << bit} > 0, day_no, NULL)) {over_clause}"
            for bit in range(len(_ANCHOR_CONDITIONS))
        ]
        return f"array_distinct(array_compact(array({', '.join(day_exprs)})))"

    return days.selectExpr(
        *SERIES_DAY_KEY,
        f"{nearest_days_sql('max', 'ASC')} AS before",
        f"{nearest_days_sql('min', 'DESC')} AS after",
    )


def _expand_days(days: DataFrame, hours_back: int, hours_ahead: int) -> DataFrame:
    day_range = (
        f"sequence(day_no - ceil({hours_back} / 24), day_no + ceil({hours_ahead} / 24))"
    )
    return days.selectExpr(*SERIES_KEY, f"explode({day_range}) AS day_no").distinct()


def _with_anchor_days(
    days: DataFrame, day_index: DataFrame, anchor_column: str
) -> DataFrame:
    matched_days = day_index.join(days, SERIES_DAY_KEY, "left_semi")
    return matched_days.selectExpr(
        *SERIES_KEY, f"explode(array_append({anchor_column}, day_no)) AS day_no"
    )


def find_affected_days(
    written_df: DataFrame, day_index: DataFrame, horizon: int
) -> DataFrame:
    """Return the days whose training rows ``written_df`` may change. ``day_index`` must be built after the write."""
    changed_days = _with_anchor_days(
        with_day_no(on_hour_rows(written_df)), day_index, "before"
    )
    return _expand_days(changed_days, horizon, INFLUENCE_HOURS)


def find_input_days(
    affected_days: DataFrame, day_index: DataFrame, horizon: int
) -> DataFrame:
    """Return the stored days needed to recompute the training rows of ``affected_days``."""
    return _with_anchor_days(
        _expand_days(affected_days, INFLUENCE_HOURS, horizon), day_index, "after"
    ).distinct()


def to_day_bitmaps(days: DataFrame) -> DataFrame:
    """Pack days into bitmaps, 64 per row, so they are small enough to broadcast and filtering by them needs no shuffle."""
    return days.groupBy(*SERIES_KEY, F.expr(_STRETCH).alias("stretch")).agg(
        F.expr(f"bit_or({_DAY_BIT}) AS day_bits")
    )


def filter_by_day_bitmaps(
    df: DataFrame, day_bitmaps: DataFrame, inside: bool = True
) -> DataFrame:
    """Keep rows whose day is set in ``day_bitmaps`` (from ``to_day_bitmaps``), or all other rows if ``inside`` is false."""
    joined_df = (
        with_day_no(df)
        .withColumn("stretch", F.expr(_STRETCH))
        .join(day_bitmaps, [*SERIES_KEY, "stretch"], "left")
    )
    return joined_df.filter(
        f"(zeroifnull(day_bits) & {_DAY_BIT} != 0) = {inside}"
    ).select(*df.columns)


def recompute_rows(
    features: DataFrame,
    input_bitmaps: DataFrame,
    affected_bitmaps: DataFrame,
    horizon: int,
) -> DataFrame:
    """Recompute the training rows of the affected days from the input days only. Both bitmaps come from ``to_day_bitmaps``."""
    return filter_by_day_bitmaps(
        training_frame(filter_by_day_bitmaps(features, input_bitmaps), horizon),
        affected_bitmaps,
    )
