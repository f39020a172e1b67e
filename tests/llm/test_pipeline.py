from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from hazecast.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows_by,
    make_documents_df,
    make_unique_text,
)

LONG = make_unique_text(3000, "long")
PASSAGE = make_unique_text(60, "passage")
ROWS = [
    (1, "spam and eggs " * 40),
    (2, make_unique_text(80, "copied")),
    (3, make_unique_text(80, "copied")),
    (4, LONG),
    (5, f"{LONG.upper()} more"),
    (6, f"{make_unique_text(40, 6)} {PASSAGE}"),
    (7, f"{PASSAGE} {make_unique_text(40, 7)}"),
    (8, PASSAGE),
    *EDGE_CASE_ROWS,
]


def test_each_stage_processes_previous_stage_output(spark):
    docs = make_documents_df(spark, ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    dropped_by_stage = {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(run_stage(spark, docs, "unused"), name)
        assert output_df.dtypes == docs.dtypes
        dropped_by_stage[name] = Counter(
            doc_id
            for (doc_id,) in (
                count_rows_by(docs, "doc_id") - count_rows_by(output_df, "doc_id")
            ).elements()
        )
        docs = output_df
    assert dropped_by_stage == {
        "quality_rules": Counter([1, 900, 901, 902, 903, 904, None, -(2**63)]),
        "exact_dedup": Counter([2, 905]),
        "near_dedup": Counter([5]),
        "substring_dedup": Counter([8]),
    }
    assert count_rows_by(docs.filter("doc_id = 7"), "text", "n_chars", "row") == {
        (make_unique_text(40, 7), 319, "extra"): 1
    }
    packed_df = corpus_pipeline.packing(spark, docs, "unused")
    assert count_rows_by(packed_df.filter("start = 0"), "doc_id") == count_rows_by(
        docs, "doc_id"
    )


def test_pipeline_completes_when_first_stage_drops_all_documents(spark, tmp_path):
    pq.write_table(
        make_documents_df(spark, [(1, None), (2, "short")]).toArrow(),
        tmp_path / "documents.parquet",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0
