"""Score texts with a fitted language model and an exact unigram baseline."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    find_in_sorted,
    find_run_starts,
    split_batches_by_bytes,
)
from hazecast.llm.count_filter import (
    FilterPart,
    compute_token_probabilities,
    get_segment_ids,
)
from hazecast.llm.frames import limit_arrow_batch_size, salted_join, texts
from hazecast.llm.language_model import LanguageModel, TokenizedTexts
from hazecast.sources.scratch import materialize

SEGMENTS_PER_PARTITION = 8
MAX_BROADCAST_FILTER_BYTES = 128 * 2**20
MAX_BROADCAST_WORDS = 2_000_000
# Words below this count are looked up too rarely to justify broadcasting them.
MIN_BROADCAST_COUNT = 3

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, score double, log_counts double, rare array<long>"
)

_Scorer = Callable[[pa.RecordBatch, Callable[[np.ndarray], np.ndarray]], pa.RecordBatch]


def _broadcast_frequent_words(model: LanguageModel, max_words: int) -> Broadcast:
    """Broadcast the sorted keys and exact counts of up to ``max_words`` tokens from the highest count levels."""
    min_level = int((np.cumsum(model.words_by_level[::-1]) > max_words).sum())
    frequent_df = model.vocabulary.filter(
        (F.col("level") >= min_level) & (F.col("count") >= MIN_BROADCAST_COUNT)
    )
    table = frequent_df.select("key", "count").toArrow().sort_by("key")
    return model.vocabulary.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["count"].to_numpy())
    )


def _make_scorer(model: LanguageModel, max_words: int) -> _Scorer:
    """Build a function that scores a batch, given a callback that looks up its distinct keys in the filter.

    Along with ``score``, it returns the summed add-one log counts of the frequent tokens (``log_counts``) and the
    keys of the remaining tokens (``rare``).
    """
    settings = model.settings
    frequent_words = _broadcast_frequent_words(model, max_words)
    unigram_total = int(model.words_by_level @ (settings.floors + 1)) + 1

    def score_batch(
        batch: pa.RecordBatch, lookup: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        tokens, (frequent_keys, frequent_counts) = (
            TokenizedTexts(batch["text"]),
            frequent_words.value,
        )
        keys, inverse = tokens.distinct_keys(settings.order)
        probs = compute_token_probabilities(
            lookup(keys)[inverse], tokens.positions, unigram_total, settings
        )
        idx = find_in_sorted(frequent_keys, keys.view(np.int64))[inverse[:, 0]]
        counts = np.zeros(len(inverse))
        counts[idx >= 0] = frequent_counts[idx[idx >= 0]]
        rare_keys = pa.ListArray.from_arrays(
            lengths_to_offsets(idx < 0)[tokens.bounds],
            tokens.hashes[idx < 0].view(np.int64),
        )
        sums = {
            "score": tokens.per_text(np.log10(probs)),
            "log_counts": tokens.per_text(np.log10(counts + 1)),
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                **sums,
                "rare": rare_keys,
            }
        )

    return score_batch


def _score_by_broadcast(
    docs: DataFrame, model: LanguageModel, score: _Scorer
) -> DataFrame:
    """Score texts by broadcasting the entire filter to the executors."""
    segments = model.segments.orderBy("segment").toLocalIterator()
    full_filter = FilterPart.of(model.n_segments, range(model.n_segments), segments)
    settings = model.settings
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(tuple(full_filter))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield score(
                batch,
                lambda keys: FilterPart(*broadcast_filter.value).read(keys, settings),
            )

    return docs.mapInArrow(score_batches, _SCORES_SCHEMA)


def _probe_by_shuffle(bundles_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up each bundle's distinct keys in the filter and return ``answers`` per ``bundle_no``, in key order.

    Keys are shuffled to the filter partition that covers them, sorted after its segments and streamed. A task
    therefore holds only one filter partition in memory at a time, regardless of the number of texts.
    """
    settings = model.settings
    n_segments = model.n_segments

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_no, rows in zip(batch["bundle_no"], batch["rows"]):
                keys, _ = TokenizedTexts(rows.values.field("text")).distinct_keys(
                    settings.order
                )
                part_ids = get_segment_ids(keys, n_segments) // SEGMENTS_PER_PARTITION
                starts = find_run_starts(part_ids)
                packed_keys = build_binary_array(
                    keys, np.append(starts, len(keys))
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "part": part_ids[starts],
                        "no": pa.repeat(bundle_no, len(starts)),
                        "data": packed_keys,
                    }
                )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in split_batches_by_bytes(batches, "data"):
                run_keys = 2 * batch["part"].to_numpy() + batch["asks"].to_numpy()
                for start, end in pairwise([*find_run_starts(run_keys), len(run_keys)]):
                    yield int(run_keys[start]), batch[start:end]

        for part_id, part_runs in groupby(iter_runs(), lambda run: run[0] // 2):
            segment_ids = range(
                part_id * SEGMENTS_PER_PARTITION, (part_id + 1) * SEGMENTS_PER_PARTITION
            )
            segments = []
            filter_part = None
            for run_key, rows in part_runs:
                if run_key % 2 == 0:
                    segments += zip(rows["no"].to_pylist(), rows["data"].to_pylist())
                    continue
                filter_part, (keys, offsets) = filter_part or FilterPart.of(
                    n_segments, segment_ids, segments
                ), get_binary_buffers(rows["data"])
                codes = build_binary_array(
                    filter_part.read(keys.view(np.uint64), settings)
                    .view(np.uint16)
                    .ravel(),
                    offsets // 8,
                )
                yield rows.select(["part", "no"]).append_column(
                    "data", codes.cast(pa.binary())
                )

    message_schema = "part long, no long, data binary"
    segments_df = model.segments.selectExpr(
        f"segment DIV {SEGMENTS_PER_PARTITION}", "segment", "bits", "0"
    )
    messages_df = (
        bundles_df.mapInArrow(build_requests, message_schema)
        .withColumn("asks", F.lit(1))
        .union(segments_df)
    )
    responses_df = (
        messages_df.repartition("part")
        .sortWithinPartitions("part", "asks", "no")
        .mapInArrow(probe_filter, message_schema)
    )
    sorted_responses = F.sort_array(F.collect_list(F.struct("part", "data")))["data"]
    return responses_df.groupBy(F.col("no").alias("bundle_no")).agg(
        sorted_responses.alias("answers")
    )


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, score: _Scorer
) -> DataFrame:
    """Score bundles of texts by shuffling their keys to the filter partitions and joining the results back."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch.to_struct_array()
                    )
                }
            )

    def score_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, responses in zip(batch["rows"], batch["answers"]):
                codes = get_binary_buffers(responses.values)[0].reshape(-1, 2)
                yield score(
                    pa.RecordBatch.from_struct_array(rows.values),
                    lambda keys, codes=codes: codes,
                )

    bundles_df = docs.mapInArrow(
        build_bundles, "rows array<struct<doc_id long, text string>>"
    )
    # Unlike Parquet, a checkpoint is read one row at a time, which suits rows this large.
    bundles_df = bundles_df.withColumn(
        "bundle_no", F.monotonically_increasing_id()
    ).checkpoint()
    return bundles_df.join(
        _probe_by_shuffle(bundles_df, model), "bundle_no"
    ).mapInArrow(score_bundles, _SCORES_SCHEMA)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    filter_bytes: int = MAX_BROADCAST_FILTER_BYTES,
    max_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return one row of scores for each row of ``docs``, including duplicates. Extra columns are ignored.

    Texts are scored in full. A null or empty text is scored as a single end token.

    Args:
        filter_bytes: Maximum filter size to broadcast. Larger filters are probed via a shuffle, with identical scores.
        max_words: Maximum number of exact token counts to broadcast. Rarer tokens are looked up with a join.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
        probability under an exact add-one unigram baseline) and ``score`` (the log10 probability under the model).
        A model fitted on an empty corpus contains only the unknown token, so both scores are 0.
    """
    can_broadcast = (
        model.segments.agg(F.sum(F.length("bits"))).first()[0] or 0
    ) <= filter_bytes
    score_docs = _score_by_broadcast if can_broadcast else _score_by_shuffle
    scored_df = score_docs(
        limit_arrow_batch_size(texts(docs)), model, _make_scorer(model, max_words)
    )
    scored_df = materialize(
        scored_df.withColumn("row_no", F.monotonically_increasing_id()), "scores"
    )

    rare_df = salted_join(
        scored_df.select("row_no", F.explode("rare").alias("key")),
        model.vocabulary,
        "key",
        ["row_no"],
    )
    rare_totals_df = rare_df.groupBy("row_no").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(rare_df["count"] + 1)).alias("found"),
    )
    smoothed_total = model.train_tokens + int(model.words_by_level.sum()) + 1
    return scored_df.join(rare_totals_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("n_found")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.zeroifnull("found")
            - F.col("n_tokens") * np.log10(smoothed_total)
        ).alias("base_score"),
        "score",
    )
