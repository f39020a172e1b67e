"""Lag features and rolling statistics for a column on the hourly grid.

Spark recomputes a sliding window frame for every row, which for 72 hours costs more than all other
features combined. Rolling windows are therefore built from blocks of a few hours: each row pre-aggregates
the block just before it, and a window combines the partial aggregates of the blocks that it covers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.operators.grid import series_window_sql
from hazecast.schema import SERIES_KEY

LAG_HOURS = (1, 2, 3, 6, 12, 24)
ROLLING_HOURS = (3, 24, 72)

_MAX_BLOCK_HOURS = 12


def with_history(
    grid: DataFrame,
    column: str = "aqi",
    lags: Sequence[int] = LAG_HOURS,
    windows: Sequence[int] = ROLLING_HOURS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, rolling mean ``<column>_rmean_<w>`` and sample standard deviation ``<column>_rstd_<w>``.

    Rolling statistics exclude the current hour and are null unless every hour in the window has a value.
    """
    series_window = series_window_sql(keys)
    block_sizes = sorted({_block_size(hours) for hours in windows})
    required_lags = sorted({*lags, *range(1, max(block_sizes, default=0) + 1)})
    output_columns = [*grid.columns, *[f"{column}_lag_{hours}" for hours in lags]]
    lagged_block_exprs = {
        f"lag({names[0]}, {block_index * _block_size(hours)}) {series_window} AS {names[block_index]}"
        for hours in windows
        for names in _block_columns(hours)
        for block_index in range(1, len(names))
    }
    return (
        grid.selectExpr(
            "*",
            *[
                f"lag({column}, {hours}) {series_window} AS {column}_lag_{hours}"
                for hours in required_lags
            ],
        )
        .selectExpr(
            *output_columns,
            *[
                summary
                for size in block_sizes
                for summary in _block_summary_sql(column, size)
            ],
        )
        .selectExpr("*", *sorted(lagged_block_exprs))
        .selectExpr(
            *output_columns,
            *[
                statistic
                for hours in windows
                for statistic in _window_statistics_sql(column, hours)
            ],
        )
    )


def _block_size(hours: int) -> int:
    return max(size for size in range(1, _MAX_BLOCK_HOURS + 1) if hours % size == 0)


def _block_columns(hours: int) -> tuple[list[str], list[str]]:
    """Return the column names for the sums and squared deviations of a window's blocks, most recent first."""
    size = _block_size(hours)
    suffixes = [f"{size}_{block_index}" for block_index in range(hours // size)]
    return [f"_sum_{suffix}" for suffix in suffixes], [
        f"_squares_{suffix}" for suffix in suffixes
    ]


def _block_summary_sql(column: str, size: int) -> list[str]:
    lag_columns = [f"{column}_lag_{hours}" for hours in range(1, size + 1)]
    [sum_column], [squares_column] = _block_columns(size)
    return [
        f"{_sum_sql(lag_columns)} AS {sum_column}",
        f"{_squared_deviations_sql(lag_columns)} AS {squares_column}",
    ]


def _window_statistics_sql(column: str, hours: int) -> list[str]:
    sum_columns, squares_columns = _block_columns(hours)
    within_blocks = _sum_sql(squares_columns)
    between_blocks = f"{_squared_deviations_sql(sum_columns)} / {_block_size(hours)}D"
    return [
        f"{_sum_sql(sum_columns)} / {hours}D AS {column}_rmean_{hours}",
        f"sqrt(try_divide({within_blocks} + {between_blocks}, {hours - 1}D)) AS {column}_rstd_{hours}",
    ]


def _sum_sql(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"


def _squared_deviations_sql(values: Sequence[str]) -> str:
    """Return SQL for the sum of squared deviations from the mean.

    Shifting by the first value keeps the result numerically stable, and exactly 0 when all values are equal.
    """
    deltas = [f"({value} - {values[0]})" for value in values]
    squared_deltas = [f"pow({delta}, 2D)" for delta in deltas]
    return (
        f"({_sum_sql(squared_deltas)} - pow({_sum_sql(deltas)}, 2D) / {len(values)}D)"
    )
