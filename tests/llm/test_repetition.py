from collections import Counter

import pytest

from hazecast.llm.queries import repetition_filter_results
from hazecast.llm.repetition import (
    MAX_DUPLICATE_NGRAM_FRACTIONS,
    drop_repetitive,
    build_repetition_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_repetitive_text,
    count_rows_by,
    make_documents_df,
    get_executed_plan,
    make_unique_text,
    words_of,
)


def reference_repetition_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    duplicate_lines = [
        line for i, line in enumerate(lines) if words_of(line) and line in lines[:i]
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        "dup_line_share": sum(
            len(word) for line in duplicate_lines for word in words_of(line)
        )
        / max(word_chars, 1),
    }
    for n in MAX_DUPLICATE_NGRAM_FRACTIONS:
        first_positions = {}
        duplicate_starts = [
            i
            for i in range(len(words) - n + 1)
            if first_positions.setdefault(tuple(words[i : i + n]), i) < i
        ]
        covered = {i + offset for i in duplicate_starts for offset in range(n)}
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in covered) / max(
            word_chars, 1
        )
    return metrics


def test_metrics_match_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(seed, make_repetitive_text(20 * seed, seed)) for seed in range(25)],
    ]
    rows += [(seed, make_repetitive_text(200, seed, "x yy")) for seed in range(30, 35)]
    expected = sorted(
        ((str(doc_id), reference_repetition_metrics(text)) for doc_id, text in rows),
        key=lambda row: row[1]["word_chars"],
    )
    report = build_repetition_report(make_documents_df(spark, rows)).collect()
    actual = sorted(report, key=lambda row: (str(row.doc_id), row.word_chars))
    for row, (doc_id, expected_metrics) in zip(
        actual, sorted(expected, key=lambda row: row[0]), strict=True
    ):
        assert (str(row.doc_id), {name: row[name] for name in expected_metrics}) == (
            doc_id,
            pytest.approx(expected_metrics),
        )


def test_kept_flag_matches_metric_thresholds(spark):
    # The repeated block is inside a line, so the exemption for a single repeated sentence never applies.
    rows = [
        (
            n,
            f"{make_unique_text(60, n)} {make_unique_text(n, 'block')} {make_unique_text(40, -n)} {make_unique_text(n, 'block')} end",
        )
        for n in range(1, 60)
    ]
    thresholds = {
        "dup_line_share": 0.2,
        **{
            f"dup_{n}gram_share": threshold
            for n, threshold in MAX_DUPLICATE_NGRAM_FRACTIONS.items()
        },
    }
    doc_metrics = [
        (doc_id, reference_repetition_metrics(text)) for doc_id, text in rows
    ]
    expected = {
        doc_id: not metrics["base_failed"]
        and all(metrics[key] <= thresholds[key] for key in thresholds)
        for doc_id, metrics in doc_metrics
    }
    assert 5 < sum(expected.values()) < 30
    assert (
        dict(
            build_repetition_report(make_documents_df(spark, rows))
            .select("doc_id", "kept")
            .collect()
        )
        == expected
    )


def test_filter_drops_failing_documents_and_preserves_columns(spark):
    sentence = make_unique_text(12, "sentence")
    paragraph = make_unique_text(60, "paragraph")
    passing_texts = {
        1: make_unique_text(50, "just long enough"),
        2: f"{sentence}\n{make_unique_text(50, 2)}\n{sentence}",
    }
    failing_texts = {
        3: f"{make_unique_text(25, 3)} {make_unique_text(50, 'half repeats')} {make_unique_text(25, 3)}",
        4: make_unique_text(49, "too short"),
        5: f"{paragraph} {make_unique_text(200, 5)} {paragraph}",
        6: "\n".join(
            f"{make_unique_text(4, line)}\nadvertisement" for line in range(40)
        ),
        7: f"{make_unique_text(25, 3)} {make_unique_text(49, 'over half repeats')} {make_unique_text(25, 3)}",
        8: None,
    }
    docs = make_documents_df(
        spark,
        [
            *passing_texts.items(),
            *failing_texts.items(),
            (None, passing_texts[1]),
            (1, passing_texts[1]),
        ],
    )
    filtered_df = drop_repetitive(docs)
    assert count_rows_by(filtered_df, "doc_id", "kept") == {
        (1, "extra"): 2,
        (2, "extra"): 1,
        (None, "extra"): 1,
    }
    assert filtered_df.columns == docs.columns
    assert count_rows_by(
        build_repetition_report(docs).filter("NOT kept AND NOT base_failed"), "doc_id"
    ) == {(3,): 1, (5,): 1, (6,): 1}


def test_short_text_allows_at_most_one_repeated_title_or_sentence(spark):
    title = make_unique_text(9, "title")
    long_line = make_unique_text(30, "long line")
    first = f"{make_unique_text(9, 'first')}."
    second = f"{make_unique_text(7, 'second')}?"
    body = f"{make_unique_text(30, 'body')}."
    rest = f"{make_unique_text(30, 'rest')}."
    passing_texts = [
        f"{title}\n{body}\n{title}\n{rest}",
        f"{first} {body} {first} {rest}",
        f"{first} The {body} {first} The {rest}",
    ]
    failing_texts = [
        f"{title}\n{body}\n{title}\n{rest}\n{title}",
        f"{title}\n{title}\n{title}\n{body} {rest}",
        f"{first} {second} {body} {first} {second} {rest}",
        f"{first} {body} {first} {second} {rest} {second}",
        f"{long_line}\n{body} {rest}\n{long_line}",
    ]
    report = (
        build_repetition_report(
            make_documents_df(spark, enumerate([*passing_texts, *failing_texts]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in report)
    assert all(
        any(
            row[f"dup_{n}gram_share"] > threshold
            for n, threshold in MAX_DUPLICATE_NGRAM_FRACTIONS.items()
        )
        for row in report
    )
    assert [row.kept for row in report] == [True] * len(passing_texts) + [False] * len(
        failing_texts
    )


def test_handles_empty_input(spark):
    assert (
        build_repetition_report(make_documents_df(spark, [])).count()
        == drop_repetitive(make_documents_df(spark, [])).count()
        == 0
    )


def test_keeps_high_quality_documents_passing_base_rules_without_shuffle(
    spark, small_dir
):
    results_df = repetition_filter_results(spark, small_dir)
    assert "Exchange" not in get_executed_plan(results_df)
    high_quality_df = spark.read.parquet(f"{small_dir}/labels.parquet").filter(
        "quality = 1"
    )
    assert set(
        count_rows_by(
            results_df.join(high_quality_df, "doc_id").filter("NOT base_failed"), "kept"
        )
    ) == {(True,)}
