"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. Convert each text to compact windows, each an interval of subsequences that share a min-hash.
2. Link each window to the earliest occurrence of its min-hash. A passage that appears in a million documents then
   produces a million links rather than all pairs.
3. Use an interval join to find candidates: ranges where enough links to the same region of a document overlap.
4. Verify each candidate against the words of its source.
5. The earliest occurrence of a min-hash may mask a later, more similar one, so compare the context of unresolved
   windows with the context of all postings (occurrences) of their min-hashes. A few rare probe keys retrieve every
   posting that could remove more words. Verify these, earliest first, until all spans are resolved or no postings
   remain. Spans and postings are joined in tiles, so individual pairs are never shuffled. Within a tile, each span is
   prefiltered against all its postings at once and aligned only with those that might match.

Documents are ordered by id. Repetition within a single document is left to the repetition rules.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm import passage_search as search
from hazecast.llm.alignment import PassageMatchConfig
from hazecast.llm.arrays import (
    WordSpans,
    build_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
    concat_aranges,
)
from hazecast.llm.frames import (
    DOC_KEY_COLUMNS,
    salted_join,
    flatten_row_struct,
    join_annotations,
)
from hazecast.llm.shared_keys import estimate_bucket_count, map_shared_keys
from hazecast.llm.sheets import (
    OFFSET_BITS,
    Sheet,
    extract_excerpts,
    map_blocks,
    stored_sheets,
    join_block_columns,
)
from hazecast.llm.verification import (
    MATCH_SCHEMA,
    PASSAGE_COLUMNS,
    passages_of_lot,
    passages_of_tile,
)
from hazecast.sources.scratch import (
    coalesce_small_result,
    materialize_lookup_table,
    prompt_shuffle_cleanup,
    materialize,
    staged,
)
from hazecast.sources.tables import create_empty_df

# Remaining postings are searched in rounds that grow by this factor. There is no cap, so none are skipped.
INITIAL_POSTING_LIMIT = 8
POSTING_LIMIT_GROWTH = 128
# Approximate number of words a task processes at a time on each side of a tile: unresolved spans and their postings.
TILE_WORDS = 250_000

_BATCH_BITS = 11
_PART_WORDS = 512
_PROBES_PER_REPLICA = 256


def _numbers(*names: str) -> str:
    return ", ".join(f"`{name}` long" for name in names)


def _build_block_schema(*array_columns: str) -> str:
    return ", ".join(
        ["sheet long", *[f"{name} binary" for name in ("bounds", *array_columns)]]
    )


def _to_removal_ranges(matches: DataFrame) -> DataFrame:
    """Convert each match to its block id (``sheet``) and removal range (``cut``): start, end and exact-match flag."""
    range_expr = "array(place, place + end - start, bigint(similarity = 1)) AS cut"
    return matches.selectExpr(f"shiftright(place, {OFFSET_BITS}) AS sheet", range_expr)


def _with_removal_ranges(rows: DataFrame, matches: DataFrame) -> DataFrame:
    removal_ranges = (
        _to_removal_ranges(matches)
        .groupBy("sheet")
        .agg(F.collect_set("cut").alias("cuts"))
    )
    return coalesce_small_result(
        rows.join(removal_ranges.hint("shuffle_hash"), "sheet", "left")
    )


def _verify_batches(
    blocks: DataFrame,
    batches: DataFrame,
    word_ranges: DataFrame,
    matches: DataFrame,
    verify: Callable,
) -> DataFrame:
    """Run ``verify`` on each batch with excerpts of its ``word_ranges``, and union the results with ``matches``."""

    def verify_batch(batch_rows: pa.Table, batch_excerpts: pa.Table) -> pa.Table:
        return verify(batch_rows, batch_excerpts)

    merged_ranges = word_ranges.groupBy("lot", "anchor").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    cogrouped = batches.groupBy("lot").cogroup(
        extract_excerpts(
            blocks, coalesce_small_result(merged_ranges), _to_removal_ranges(matches)
        ).groupBy("lot")
    )
    return matches.union(
        materialize(
            coalesce_small_result(cogrouped.applyInArrow(verify_batch, matches.schema)),
            "passages",
        )
    )


def _verify_candidates(
    blocks: DataFrame,
    candidates: DataFrame,
    matches: DataFrame,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Verify the candidates and union the confirmed passages with ``matches``.

    Adjacent candidates are verified in one batch (``lot``), so words that several of them need are shuffled only once.
    """
    batch_id = F.shiftright(F.monotonically_increasing_id(), _BATCH_BITS)
    with staged(
        coalesce_small_result(candidates).withColumn("lot", batch_id), "lots"
    ) as batches:
        word_ranges = batches.selectExpr(
            "lot",
            f"stack(2, {', '.join(search.CANDIDATE_COLUMNS)}) AS (anchor, start, end)",
        )
        return _verify_batches(
            blocks, batches, word_ranges, matches, partial(passages_of_lot, rules=rules)
        )


def _find_colliding_windows(
    blocks: DataFrame, n_buckets: int, rules: PassageMatchConfig
) -> DataFrame:
    steps = (
        partial(search.min_hashes, rules),
        search.WINDOW_DTYPE,
        partial(search.agreeing_windows, rules),
    )
    return map_shared_keys(
        blocks.drop(*DOC_KEY_COLUMNS),
        n_buckets,
        *steps,
        _build_block_schema("windows", "earliest"),
    )


def _find_unresolved_postings(
    windows: DataFrame, matches: DataFrame, n_buckets: int, rules: PassageMatchConfig
) -> DataFrame:
    """Return, per block, the ``offsets`` of min-hashes that have an unresolved window anywhere in the corpus."""

    def collect_offsets(sheet: Sheet, shared: np.ndarray) -> dict:
        return sheet.row(offsets=np.unique(shared["detail"]["at"]))

    steps = partial(search.open_windows, rules), search.POSITION_DTYPE, collect_offsets
    return map_shared_keys(
        _with_removal_ranges(windows, matches),
        n_buckets,
        *steps,
        _build_block_schema("offsets"),
        on_request=True,
    )


def _find_candidate_context(
    blocks: DataFrame, holders: DataFrame, n_buckets: int, rules: PassageMatchConfig
) -> DataFrame:
    """Return, per block, the shingles around the postings in ``holders`` that could be part of another passage."""
    steps = (
        partial(search.surrounding_shingles, rules),
        search.POSITION_DTYPE,
        partial(search.dense_shingles, rules),
    )
    return map_shared_keys(
        join_block_columns(blocks.drop(*DOC_KEY_COLUMNS), holders),
        n_buckets,
        *steps,
        _build_block_schema("steps"),
    )


def _build_probe_links(
    context_shingles: DataFrame,
    matches: DataFrame,
    n_buckets: int,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Return, per block, the links between context shingles that also occur elsewhere, and the selected ``probes``."""
    steps = partial(search.links, rules), search.LINK_DTYPE, search.shared_links
    shared_links = map_shared_keys(
        context_shingles,
        n_buckets,
        *steps,
        _build_block_schema("keys", "links", "ranks", "earliest"),
    )
    annotated_links = _with_removal_ranges(shared_links, matches)
    return map_blocks(
        annotated_links,
        partial(search.with_probes, rules),
        _build_block_schema("keys", "offsets", "probes"),
    )


def _rank_postings(links: DataFrame, n_buckets: int) -> DataFrame:
    """Return the postings of each probed ``key``, with position (``source_anchor``) and ``rank``, earliest first."""
    steps = search.probed_links, search.POSITION_DTYPE, search.holders
    return materialize(
        map_shared_keys(
            links, n_buckets, *steps, _numbers(*search.POSTING_COLUMNS), on_request=True
        ),
        "holders",
    )


def _join_earlier_postings(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join each probe to the postings of its key in earlier documents.

    Probes at neighbouring occurrences of a key share a salt, and so one replica of its postings. Salting each probe
    separately would shuffle every probe-posting pair before the join.
    """
    probes = probes.withColumn("cohort", F.expr(f"n_earlier DIV {_PROBES_PER_REPLICA}"))
    return salted_join(probes, holders, "key", ["cohort"]).where(
        "source_anchor < `limit`"
    )


def _group_probes_by_span(probes: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Return one row per span, with its probes as ``links`` and the ``family`` of the most frequent one.

    ``slack`` is how much longer than the span a source may be.
    """
    links = F.expr("collect_list(struct(key, anchor AS place, n_earlier)) AS links")
    spans = probes.groupBy("start", "end", "limit").agg(
        links, F.expr("max((n_earlier, family)).family AS family")
    )
    max_insertion_ratio = 1 / max(rules.min_similarity, 1 / (rules.max_gap + 1)) - 1
    return spans.selectExpr(
        "*", f"ceil((end - start) * {max_insertion_ratio}D) + {rules.max_gap} AS slack"
    )


def _compute_split_counts(ranges: DataFrame, group_col: str) -> DataFrame:
    """Return the number of splits (``shares``) for each group that has too many words for one side of a tile."""
    split_counts = ranges.groupBy(group_col).agg(
        F.expr(f"ceil(sum(end - start) / {TILE_WORDS}) AS shares")
    )
    return materialize_lookup_table(
        coalesce_small_result(split_counts.where("shares > 1")), "shares"
    )


def _find_source_parts(spans: DataFrame, holders: DataFrame) -> DataFrame:
    """Return, per batch, the distinct parts of earlier documents that contain its ``links``, with the ranges to read."""
    probes = spans.selectExpr(
        "lot", "limit", "start - slack AS start", "end + slack AS end", "inline(links)"
    )
    probes = probes.withColumns(
        {"lead": F.expr("place - start"), "trail": F.expr("end - place")}
    )
    max_aggs = [
        F.max(name).alias(name) for name in ("limit", "n_earlier", "lead", "trail")
    ]
    matched_postings = coalesce_small_result(
        _join_earlier_postings(
            coalesce_small_result(probes.groupBy("lot", "key").agg(*max_aggs)), holders
        )
    )
    part_anchor = F.expr(
        f"source_anchor - (source_anchor - source_document) % {_PART_WORDS} AS anchor"
    )
    return matched_postings.groupBy("lot", part_anchor).agg(
        F.expr("min(source_anchor - lead) AS start"),
        F.expr("max(source_anchor + trail) AS end"),
        F.expr(
            "collect_list(struct(key, source_anchor AS place, rank AS n_earlier)) AS links"
        ),
    )


@contextmanager
def _build_join_tiles(
    spans: DataFrame, n_words: int, holders: DataFrame
) -> Iterator[DataFrame]:
    """Partition spans and the source parts containing their links so that each pair is in exactly one tile (``lot``).

    Near duplicates of a text probe the same links, so spans in a family are colocated and receive each posting once.
    If the postings are too many for one task, they are split and the spans are replicated. Only spans have a ``limit``.
    """
    n_batches = max(
        -(-n_words // TILE_WORDS), spans.sparkSession.sparkContext.defaultParallelism
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("anchor"), "shares"))
    spans = spans.withColumn("anchor", F.col("start")).join(
        _compute_split_counts(spans, "family"), "family", "left"
    )
    spans = spans.withColumn(
        "lot", (F.pmod(F.xxhash64("family"), n_batches) + salt) % n_batches
    ).drop("family", "shares")
    with staged(
        coalesce_small_result(_find_source_parts(spans, holders)), "held-parts"
    ) as source_parts:
        split_counts = _compute_split_counts(source_parts, "lot")
        all_salts = F.expr("explode(sequence(0L, coalesce(shares, 1) - 1))")
        spans = spans.join(split_counts, "lot", "left").withColumn("share", all_salts)
        source_parts = source_parts.join(split_counts, "lot", "left").withColumn(
            "share", salt
        )
        tile_rows = spans.unionByName(source_parts, allowMissingColumns=True)
        yield tile_rows.withColumn(
            "lot", F.col("lot") + n_batches * F.col("share")
        ).drop("share", "shares")


def _search_remaining_postings(
    blocks: DataFrame,
    links: DataFrame,
    matches: DataFrame,
    n_buckets: int,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Extend ``matches`` with passages whose source is masked by the earliest occurrences of their min-hashes."""
    postings = _rank_postings(links, n_buckets)
    n_searched = 0
    limit = INITIAL_POSTING_LIMIT
    while True:
        annotated_links = _with_removal_ranges(
            links.select("sheet", "bounds", "probes"), matches
        )
        probes = map_blocks(
            annotated_links, search.open_probes, _numbers(*search.PROBE_COLUMNS)
        ).where(F.col("n_earlier") > n_searched)
        with staged(
            coalesce_small_result(_group_probes_by_span(probes, rules)), "spans"
        ) as spans:
            if not (n_words := spans.selectExpr("sum(end - start)").first()[0]):
                return matches
            with _build_join_tiles(
                spans,
                n_words,
                postings.where(F.col("rank").between(n_searched, limit - 1)),
            ) as tiles:
                matches = _verify_batches(
                    blocks,
                    tiles,
                    tiles,
                    matches,
                    partial(passages_of_tile, rules=rules),
                )
        n_searched = limit
        limit = limit * POSTING_LIMIT_GROWTH


def find_duplicate_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find all passages that duplicate one in an earlier document. Passages may overlap but are never nested.

    Rows with the same id and text count as one document. Different texts with the same id are ordered by a hash.
    Texts shorter than ``rules.min_words`` yield no passages.

    Returns:
        The ``DOC_KEY_COLUMNS``; ``start`` and ``end`` as zero-based word offsets, end exclusive; ``source_id``,
        ``source_start`` and ``source_end`` for the source passage; and the ``similarity`` between the two.
    """
    empty_matches = create_empty_df(docs.sparkSession, from_arrow_schema(MATCH_SCHEMA))
    with (
        prompt_shuffle_cleanup(docs.sparkSession),
        stored_sheets(docs, rules.max_gap + 1) as blocks,
    ):
        n_buckets = estimate_bucket_count(blocks)
        with staged(
            _find_colliding_windows(blocks, n_buckets, rules), "agreeing-windows"
        ) as windows:
            candidates = map_blocks(
                windows,
                partial(search.first_candidates, rules),
                _numbers(*search.CANDIDATE_COLUMNS),
            )
            matches = _verify_candidates(blocks, candidates, empty_matches, rules)
            postings = materialize(
                _find_unresolved_postings(windows, matches, n_buckets, rules),
                "open-holders",
            )
        with (
            staged(
                _find_candidate_context(blocks, postings, n_buckets, rules),
                "surroundings",
            ) as context_shingles,
            staged(
                _build_probe_links(context_shingles, matches, n_buckets, rules), "links"
            ) as links,
        ):
            matches = _search_remaining_postings(
                blocks, links, matches, n_buckets, rules
            )
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        "start", F.desc("end"), "source_id", "source_start", "source_end"
    )
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("reached", F.zeroifnull(max_previous_end))
        .where("end > reached")
        .select(*PASSAGE_COLUMNS)
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    doc_starts = np.repeat(words.bounds[:-1], passages.value_lengths().to_numpy())
    spans = passages.flatten()
    start_counts, end_counts = (
        np.bincount(
            doc_starts + spans.field(name).to_numpy(), minlength=len(words.starts) + 1
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_kept_before = lengths_to_offsets(~is_removed)
    doc_indices = words.owners()[is_removed]
    # Remove each word with its trailing whitespace, or with its leading whitespace if no kept word follows it.
    is_tail = (
        n_kept_before[:-1][is_removed] == n_kept_before[words.bounds[doc_indices + 1]]
    )
    previous_ends = np.maximum(
        np.append(0, words.ends)[:-1][is_removed], words.text_offsets[doc_indices]
    )
    next_starts = np.append(words.starts, 0)[1:][is_removed]
    starts = np.where(is_tail, previous_ends, words.starts[is_removed])
    lengths = np.where(is_tail, words.ends[is_removed], next_starts) - starts
    data = np.delete(words.data, np.repeat(starts, lengths) + concat_aranges(lengths))
    offsets = (
        words.text_offsets
        - lengths_to_offsets(lengths)[np.searchsorted(starts, words.text_offsets)]
    )
    cleaned_texts = build_binary_array(data, offsets).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.per_text(is_removed)], ["text", "n_cut_words"]
    )


def cut_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return all rows of ``docs`` with duplicate passages removed from ``text``, except in the earliest document.

    Null texts and texts without duplicate passages are unchanged, and duplicate rows get the same result. Other columns
    are preserved. Adds or overwrites ``n_cut_words`` and ``passages``, an array of the removed passages as described
    in ``find_duplicate_passages``.
    """

    @F.arrow_udf("text binary, n_cut_words long")
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts, "passages": passages})], "text"
        )
        return pa.concat_arrays(
            [_remove_passages(batch["text"], batch["passages"]) for batch in batches]
        )

    sorted_passages = F.sort_array(
        F.collect_list(F.struct(*PASSAGE_COLUMNS[len(DOC_KEY_COLUMNS) :]))
    )
    annotations = (
        find_duplicate_passages(docs, rules)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_passages.alias("note"))
    )
    has_duplicates = F.col("note").isNotNull()
    passages = F.coalesce("note", F.array())
    removal_result = remove_passages_udf(
        F.when(has_duplicates, F.col("row.text")).otherwise(""), passages
    )
    results = (
        join_annotations(docs, annotations.hint("shuffle_hash"))
        .withColumn("cut", removal_result)
        .select(
            "row",
            F.when(has_duplicates, F.col("cut.text").cast("string"))
            .otherwise(F.col("row.text"))
            .alias("text"),
            "cut.n_cut_words",
            passages.alias("passages"),
        )
    )
    return flatten_row_struct(results, "text", "n_cut_words", "passages")
