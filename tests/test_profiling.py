import pandas as pd
import pytest

from hazecast.plans.reports import run_profile
from hazecast.queries import profiling
from hazecast.schema import MEASURE_COLUMNS
from hazecast.sources.inputs import read_table, table_path
from tests.compare import assert_same_table, sql_result, to_pandas


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_stored_features(data_dir):
    return pd.read_parquet(table_path(data_dir, "hourly_features"))


def test_profile_job_writes_all_reports(spark, warehouse, awkward_dir):
    reports = run_profile(
        read_table(spark, awkward_dir, "hourly_features"), warehouse.root
    )
    assert len(reports) == 8
    for name in reports:
        expected = sql_result(
            "profile_feature_table" if name == "summary" else name, awkward_dir
        )
        assert_same_table(warehouse.table(name).read(), expected)


def test_nan_counts_as_null(spark, data_dir):
    counts = (
        to_pandas(profiling.null_counts(spark, data_dir))
        .groupby("column_name")
        .n_null.sum()
    )
    assert (
        counts.to_dict()
        == read_stored_features(data_dir)[counts.index].isna().sum().to_dict()
    )


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    pdf = read_stored_features(data_dir)
    groups = (
        pdf.assign(year=pdf.timestamp.dt.year)
        .melt("year", MEASURE_COLUMNS)
        .dropna()
        .groupby(["year", "variable"])
        .value
    )
    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.year, row.column_name))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < estimate).sum() <= (probability + 0.01) * row.n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * row.n - 1


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    pdf = read_stored_features(data_dir)
    monthly_groups = pdf.assign(timestamp=pdf.timestamp.dt.floor("h")).groupby(
        pdf.timestamp.dt.strftime("%Y-%m-01")
    )
    estimates = profiling.approx_coverage(spark, data_dir).collect()
    assert len(estimates) == monthly_groups.ngroups
    for row in estimates:
        month_pdf = monthly_groups.get_group(str(row.month_start))
        exact_counts = month_pdf.city_name.nunique(), len(
            month_pdf.drop_duplicates(["city_name", "timestamp"])
        )
        assert row.n_rows == len(month_pdf)
        assert (row.approx_cities, row.approx_city_hours) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
