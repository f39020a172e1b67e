from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.llm.frames import hash_to_unit_interval
from hazecast.llm.queries import stratified_shards
from hazecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows_by, make_documents_df


@pytest.fixture(scope="module")
def mixture(spark):
    """Return a skewed dataset with one dominant source, three smaller ones, a null source and 200 single-row sources."""
    source_expr = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 2400 THEN string(id % 3) WHEN id >= 2803 THEN string(id) END"
    return spark.range(3003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_shards_match_reference_sort_by_fractional_rank(mixture):
    hash_columns = {
        "draw": hash_to_unit_interval(F.lit(42), "doc_id"),
        "phase": hash_to_unit_interval(F.lit(42), "source"),
    }
    pdf = mixture.withColumns(hash_columns).toPandas().fillna({"source": ""})
    draws_by_source = pdf.groupby("source").draw
    pdf["fraction"] = (
        draws_by_source.rank() - 1 + pdf.phase
    ) / draws_by_source.transform("size")
    pdf = pdf.sort_values(["fraction", "source"], ignore_index=True)
    pdf["shard"] = pdf.index * 7 // len(pdf)
    expected = Counter(zip(pdf.doc_id, pdf.shard, pdf.groupby("shard").cumcount()))
    assert (
        count_rows_by(assign_shards(mixture, 7), "doc_id", "shard", "slot") == expected
    )


def test_preserves_source_distribution_across_and_within_shards(mixture):
    pdf = assign_shards(mixture, 10).toPandas()
    assert sorted(pdf.doc_id) == list(range(3003))
    assert set(pdf.groupby("shard").size()) == {300, 301}
    for _, shard in pdf.fillna({"source": "null"}).groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        counts = Counter(shard.source)
        assert [
            counts[name] for name in ("hot", "0", "1", "2", "null")
        ] == pytest.approx([150, 30, 30, 30, 40], abs=6)
        assert 8 <= (shard.doc_id >= 2803).sum() <= 32
        assert (shard[shard.slot < 40].source == "hot").sum() == pytest.approx(
            20, abs=3
        )
        assert shard[shard.source == "hot"].doc_id.mean() == pytest.approx(750, abs=150)


def test_assignments_depend_on_seed_but_not_partitioning(mixture, fixed_partitions):
    assignments = count_rows_by(assign_shards(mixture, 7), "*")
    assert count_rows_by(assign_shards(mixture.repartition(5), 7), "*") == assignments
    assert len(count_rows_by(assign_shards(mixture, 7, seed=1), "*") & assignments) < 50


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr("*", "'stale' AS shard")
    sharded_df = assign_shards(docs, 40)
    assert sharded_df.columns == [*docs.columns, "slot"]
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({row.shard for row in rows}) == len(rows)
    assert {(row.slot, row.rank) for row in rows} == {(0, "extra")}


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(make_documents_df(spark, []), 0)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard_id}").to_pylist()
        for shard_id in range(3)
    ]
    assert [[row["slot"] for row in shard] for shard in shards] == [
        list(range(size)) for size in (5, 4, 4)
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == Counter(EDGE_CASE_ROWS)


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    pdf = stratified_shards(spark, small_dir).toPandas()
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    assert sorted(pdf["size"]) == sorted(len(text.encode()) + 16 for text in texts)
    counts = pdf.groupby(["shard", "source"]).size().unstack(fill_value=0)
    assert list(counts.sum(axis=1)) == [len(texts) // 40] * 40
    assert (counts - counts.mean()).abs().max(axis=None) < 3
