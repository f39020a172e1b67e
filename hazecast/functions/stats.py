"""Rounding, and aggregate expressions for standard deviation, correlation and forecast error.

The aggregates take column names or SQL expressions, and all support partial aggregation before a shuffle.
Merging partial variances can leave floating-point error when all values are equal, so that case is
detected by comparing the minimum with the maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_long(value: Column | str) -> Column:
    """Round half to even and return a bigint. Values outside the 64-bit range are clamped to it."""
    return F.floor(F.rint(value))


def sample_std(value: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return F.expr(
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
    )


def pearson_corr(left: str, right: str) -> Column:
    """Return ``struct<n_pairs, correlation>`` over the rows where both values are non-null.

    The correlation is null if either side is constant, a case where Spark's ``corr`` fails in ANSI mode.
    """
    x = f"nvl2({right}, {left}, NULL)"
    y = f"nvl2({left}, {right}, NULL)"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    raw_corr = f"try_divide(covar_pop({left}, {right}), sqrt(var_pop({x})) * sqrt(var_pop({y})))"
    # Floating-point error can leave a perfect correlation slightly below or above 1 in magnitude.
    correlation = f"CASE WHEN {has_variance} THEN IF(abs({raw_corr}) > 1 - 1e-13, sign({raw_corr}), {raw_corr}) END"
    return F.expr(f"named_struct('n_pairs', count({x}), 'correlation', {correlation})")


def rmse(label: str, prediction: str) -> Column:
    return F.expr(f"sqrt({_mean_squared_error_sql(label, prediction)})")


def mae(label: str, prediction: str) -> Column:
    return F.expr(f"avg(abs({_error_sql(label, prediction)}))")


def r2(label: str, prediction: str) -> Column:
    """Return the coefficient of determination, which is negative if predicting the label mean would do better.

    Null for a single row. Constant labels have no variance, so the score is 1 if every prediction is exact, else 0.
    """
    mean_squared_error = _mean_squared_error_sql(label, prediction)
    return F.expr(f"""
        CASE WHEN count({label}) < 2 THEN NULL
             WHEN min({label}) = max({label}) THEN IF({mean_squared_error} = 0D, 1D, 0D)
             ELSE 1D - try_divide({mean_squared_error}, var_pop({label}))
        END""")


def regression_scores(label: str, prediction: str) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` columns of a metrics table."""
    return [
        metric(label, prediction).alias(metric.__name__) for metric in (rmse, mae, r2)
    ]


def _error_sql(label: str, prediction: str) -> str:
    return f"(double({prediction}) - double({label}))"


def _mean_squared_error_sql(label: str, prediction: str) -> str:
    error = _error_sql(label, prediction)
    return f"avg({error} * {error})"
