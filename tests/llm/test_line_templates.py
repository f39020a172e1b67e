import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hazecast.llm.line_templates import WILDCARD, drop_template_lines, mine_templates
from hazecast.llm.queries import texts_without_template_lines
from hazecast.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows_by,
    make_documents_df,
    make_unique_text,
    words_of,
)

LONG_LINE = make_unique_text(20_000, "long line")


def make_labelled_lines(doc_id: int) -> list[tuple[str, bool]]:
    """Return the (line, is_boilerplate) pairs for a synthetic document."""
    return [
        (f"Page {doc_id} of 30 printed 2024-01-{doc_id:02}", True),
        (make_unique_text(9, doc_id), False),
        ("", False),
        (
            f"Posted by {make_unique_text(1, doc_id % 4)} in the {make_unique_text(1, ('forum', doc_id))} forum",
            True,
        ),
        (
            f"Posted by {make_unique_text(5, ('only the start is shared', doc_id))}",
            False,
        ),
        (f"{doc_id} {doc_id + 1} {doc_id + 2}", False),
        *[(" All  rights reserved.\r" if doc_id % 2 else "All rights reserved.", True)]
        * (doc_id < 5),
        *[("In just four documents.", False)] * 3 * (doc_id < 4),
        *[(f"Step {step} of one recipe", False) for step in range(9 * (doc_id == 0))],
        *[(LONG_LINE, True)] * (doc_id >= 25),
    ]


ROWS = [
    (doc_id, "\n".join(line for line, _ in make_labelled_lines(doc_id)))
    for doc_id in (*range(30), 0, 3)
]


def test_templates_generalise_numbers_and_names(spark):
    templates_df, lines_df = mine_templates(make_documents_df(spark, ROWS))
    assert set(count_rows_by(templates_df, "template", "n_documents")) == {
        ("Page <*> of <*> printed <*>", 30),
        ("Posted by <*> in the <*> forum", 30),
        ("All rights reserved.", 5),
        (LONG_LINE, 5),
    }
    assert count_rows_by(lines_df.filter("doc_id = 4"), "line_no") == {
        (0,): 1,
        (3,): 1,
        (6,): 1,
    }


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_drops_only_lines_matching_recurring_templates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hazecast.sources.scratch.BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(
        spark, [*ROWS, *EDGE_CASE_ROWS, (None, "All rights reserved.")]
    )
    expected = Counter([(None, "", 1), *[(*row, 0) for row in EDGE_CASE_ROWS]])
    for doc_id, _ in ROWS:
        content_lines = [
            line
            for line, is_boilerplate in make_labelled_lines(doc_id)
            if not is_boilerplate
        ]
        expected[
            doc_id,
            "\n".join(content_lines),
            len(make_labelled_lines(doc_id)) - len(content_lines),
        ] += 1
    cleaned_df = drop_template_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped_lines"]
    assert count_rows_by(cleaned_df, "doc_id", "text", "n_dropped_lines") == expected


def test_keeps_duplicate_documents_and_short_sentences_but_drops_name_prefixed_templates(
    spark,
):
    duplicate_rows = [
        (n, f"{make_unique_text(20, 'copied')}\n{make_unique_text(8, 'copied too')}")
        for n in range(9)
    ]
    short_sentence_rows = [
        (
            10 + n,
            f"{make_unique_text(9, n)}\nIt was a {make_unique_text(1, ('verdict', n))}.",
        )
        for n in range(9)
    ]
    name_prefixed_rows = [
        (
            20 + n,
            f"{make_unique_text(1, ('name', n))} shared this article with all friends on the site",
        )
        for n in range(8)
    ]
    expected = Counter(
        [
            *duplicate_rows,
            *short_sentence_rows,
            *[(doc_id, "") for doc_id, _ in name_prefixed_rows],
        ]
    )
    assert (
        count_rows_by(
            drop_template_lines(
                make_documents_df(
                    spark, duplicate_rows + short_sentence_rows + name_prefixed_rows
                )
            ),
            "doc_id",
            "text",
        )
        == expected
    )


def test_empty_table(spark):
    assert drop_template_lines(make_documents_df(spark, [])).count() == 0


def test_query_drops_lines_shared_by_five_documents_and_keeps_most_others(
    spark, small_dir
):
    def count_documents_per_line(texts) -> Counter:
        return Counter(
            line
            for text in set(texts)
            for line in set(text.split("\n"))
            if line.strip()
        )

    counts_before = count_documents_per_line(
        pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    )
    counts_after = count_documents_per_line(
        row.text for row in texts_without_template_lines(spark, small_dir).collect()
    )
    assert max(counts_after.values()) < 5 <= max(counts_before.values())
    assert set(counts_after) <= set(counts_before) and len(counts_after) > 0.99 * len(
        counts_before
    )


def shape_of(line: str) -> tuple[str, ...]:
    return tuple(
        WILDCARD if re.search("[0-9]", token) else token for token in words_of(line)
    )


def reference_boilerplate(texts: list[str]) -> set[tuple[str, ...]]:
    """Return the line shapes dropped under the default settings, computed in memory without Spark."""
    texts_by_shape = defaultdict(set)
    support = Counter()
    shapes_by_template = defaultdict(list)
    for text in texts:
        for shape in filter(None, map(shape_of, text.split("\n"))):
            texts_by_shape[shape].add(text)

    def filter_frequent_leaves(candidate_leaves: dict) -> dict:
        leaf_counts = Counter(
            leaf
            for shape, leaf in candidate_leaves.items()
            for _ in texts_by_shape[shape]
        )
        return {
            shape: leaf
            for shape, leaf in candidate_leaves.items()
            if leaf_counts[leaf] >= 5
        }

    leaf_by_shape = filter_frequent_leaves(
        {shape: (len(shape), shape[:2]) for shape in texts_by_shape}
    )
    leaf_by_shape |= filter_frequent_leaves(
        {
            shape: (len(shape), WILDCARD, shape[2:4])
            for shape in texts_by_shape
            if shape not in leaf_by_shape
        }
    )
    for shape, leaf in leaf_by_shape.items():
        support.update(
            {(leaf, field): len(texts_by_shape[shape]) for field in enumerate(shape)}
        )
    for shape, leaf in leaf_by_shape.items():
        token_supports = [support[leaf, field] for field in enumerate(shape)]
        cutoff_support = sorted(token_supports)[
            -min(len(shape), max(2 + math.ceil((len(shape) - 2) / 2), 5))
        ]
        template = tuple(
            token if count >= 5 and 2 * count > cutoff_support else WILDCARD
            for token, count in zip(shape, token_supports)
        )
        if cutoff_support >= 5 and set(template) != {WILDCARD}:
            shapes_by_template[template].append(shape)
    return {
        shape
        for shapes in shapes_by_template.values()
        if len(set().union(*map(texts_by_shape.get, shapes))) >= 5
        for shape in shapes
    }


def test_query_matches_reference_implementation(spark, small_dir, tmp_path):
    corpus_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    name_prefixed_texts = [
        f"{make_unique_text(1, ('name', n))} shared this article with all friends on the site"
        for n in range(8)
    ]
    texts = [*corpus_texts, *name_prefixed_texts, *[text for _, text in ROWS]]
    make_documents_df(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    boilerplate_shapes = reference_boilerplate(texts)
    expected = [
        "\n".join(
            line
            for line in text.split("\n")
            if shape_of(line) not in boilerplate_shapes
        )
        for text in texts
    ]
    assert expected != texts
    assert count_rows_by(
        texts_without_template_lines(spark, str(tmp_path)), "doc_id", "text"
    ) == Counter(enumerate(expected))


def test_cleans_up_unneeded_intermediate_files(spark, monkeypatch):
    cleanup_conf_key = scratch._SHUFFLE_CLEANUP_CONF
    original_write_through = scratch.write_through
    writes = []

    def record_write(df, folder):
        writes.append((folder, spark.conf.get(cleanup_conf_key)))
        return original_write_through(df, folder)

    monkeypatch.setattr(scratch, "write_through", record_write)
    original_setting = spark.conf.get(cleanup_conf_key)
    cleaned_df = drop_template_lines(make_documents_df(spark, ROWS))
    assert {setting for _, setting in writes} == {"true"} and spark.conf.get(
        cleanup_conf_key
    ) == original_setting
    remaining_datasets = [
        re.search(r"hazecast-([a-z-]+)-\w+/rows$", folder.path)[1]
        for folder, _ in writes
        if folder.exists()
    ]
    assert remaining_datasets == ["templates", "template-lines", "dropped-lines"]
    expected = Counter(
        (
            doc_id,
            sum(is_boilerplate for _, is_boilerplate in make_labelled_lines(doc_id)),
        )
        for doc_id, _ in ROWS
    )
    assert count_rows_by(cleaned_df, "doc_id", "n_dropped_lines") == expected
