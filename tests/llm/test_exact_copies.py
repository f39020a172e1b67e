import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm.exact_copies import drop_exact_copies, find_exact_duplicates, sha256
from hazecast.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows_by,
    make_documents_df,
    get_executed_plan,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, "hot") for doc_id in range(300)],
    *enumerate(["Hot", "hot ", "é", "e\u0301", "cat", "cat"], 400),
    (None, "cat"),
    (None, "no id"),
    (None, "no id"),
]


def expected_duplicate_groups(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for ids in ids_by_text.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "digest", [sha256, F.length], ids=["strong digest", "colliding digest"]
)
def test_groups_documents_by_identical_text(spark, digest):
    groups_df = find_exact_duplicates(make_documents_df(spark, ROWS), digest)
    assert count_rows_by(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_duplicate_groups(ROWS)


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_deduplication_keeps_one_row_per_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("hazecast.sources.scratch.BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in expected_duplicate_groups(ROWS).elements() if row[-1]
    )


def test_handles_empty_input(spark):
    assert drop_exact_copies(make_documents_df(spark, [])).count() == 0


def test_skewed_text_is_distributed_across_partitions(spark, fixed_partitions):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    partition_counts = count_rows_by(
        find_exact_duplicates(docs_df).select(
            "kept", F.spark_partition_id().alias("task")
        ),
        "task",
        "kept",
    )
    assert (
        max(count for (_, is_kept), count in partition_counts.items() if not is_kept)
        < 10_000 / 3
    )


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(EXACT_DUPLICATE_GROUPS_SQL))
    groups_df = exact_duplicate_groups(spark, small_dir)
    assert_same_table(groups_df, expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(groups_df))
