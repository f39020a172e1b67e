"""SimHash near-duplicate detection, using an anchor-point similarity join to find close fingerprints.

The anchors are the codewords of a Hamming code: the 64-bit values whose set-bit positions XOR to zero. The code's
covering radius is 1, so every fingerprint has a home anchor at most one bit away. The build side of the join (``host``)
keys each fingerprint by its home anchor. The probe side (``visitor``) replicates it to every anchor within the covering
radius plus the distance threshold, which includes the home anchor of every match. The two sides are then joined on
the anchor and compared (Afrati et al., 2012).

Fingerprints are deduplicated first, so each anchor has at most 65 build rows and a bounded number of probe rows,
regardless of how many duplicates the corpus contains.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazecast.llm import bloom
from hazecast.llm.arrays import (
    WordSpans,
    is_whitespace,
    mix64,
    lengths_to_offsets,
    split_batches_by_bytes,
    concat_aranges,
)
from hazecast.llm.components import connected_components
from hazecast.llm.frames import (
    DOC_KEY_COLUMNS,
    limit_arrow_batch_size,
    filter_kept_documents,
    select_keyed_texts,
    salted_join,
)
from hazecast.sources.scratch import BROADCAST_BYTES, materialize, materialize_small

SEED = 42
COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 3

_FILTER_BYTES_PER_ANCHOR = 4
_PROBE_BATCH_SIZE = 2**16


def _hash_shingles(
    words: WordSpans, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each shingle (words joined by single spaces) and the shingle count of each text."""
    is_space = is_whitespace(words.data)
    has_separator = np.append(words.starts[1:], 0) > words.ends
    keep_mask = ~is_space
    keep_mask[words.ends[has_separator]] = True
    normalized = np.where(is_space, ord(" "), words.data)[keep_mask].tobytes()
    starts = lengths_to_offsets(words.ends - words.starts + has_separator)[:-1]
    ends = starts + words.ends - words.starts

    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    first_word = np.repeat(words.bounds[:-1], counts) + concat_aranges(counts)
    last_word = first_word + np.repeat(
        np.minimum(words.counts, shingle_words) - 1, counts
    )
    spans = zip(starts[first_word].tolist(), ends[last_word].tolist())
    return (
        np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            "<u8",
        ),
        counts,
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = _hash_shingles(WordSpans(pc.ascii_lower(texts)), shingle_words)
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    histogram_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(counts) * 256).reshape(
            -1, 256
        )
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view("<i8")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``DOC_KEY_COLUMNS`` and 64-bit SimHash ``fingerprint`` of each row, after ASCII lowercasing.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield batch.select(DOC_KEY_COLUMNS).append_column(
                "fingerprint", _compute_simhashes(batch["text"], shingle_words)
            )

    return limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        fingerprint_batches, "doc_id long, text_key long, fingerprint long"
    )


def compute_syndromes(values: np.ndarray) -> np.ndarray:
    """Return the XOR of each value's set-bit positions, which is 0 if and only if the value is an anchor."""
    masks = [
        np.uint64(sum(1 << position for position in range(64) if position >> bit & 1))
        for bit in range(6)
    ]
    return sum(
        (np.bitwise_count(values & mask) & 1) << bit for bit, mask in enumerate(masks)
    )


def build_anchor_flip_masks(radius: int) -> list[np.ndarray]:
    """For each syndrome, return all XOR masks of at most ``radius`` bits that map a value to an anchor."""
    bits = [1 << position for position in range(64)]
    masks = np.array(
        [
            sum(flipped_bits)
            for n in range(radius + 1)
            for flipped_bits in combinations(bits, n)
        ],
        np.uint64,
    )
    mask_syndromes = compute_syndromes(masks)
    return [masks[mask_syndromes == syndrome] for syndrome in range(64)]


def _explode_to_anchors(
    distinct_df: DataFrame, radius: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Emit each ``fingerprint`` once per ``anchor`` within ``radius`` that passes the optional Bloom filter."""
    masks_by_syndrome = build_anchor_flip_masks(radius)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.array([len(masks) for masks in masks_by_syndrome])
        masks = np.concatenate(masks_by_syndrome)
        mask_offsets = lengths_to_offsets(counts)
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for chunk in np.array_split(
                fingerprints, len(fingerprints) * counts.max() // _PROBE_BATCH_SIZE + 1
            ):
                syndromes = compute_syndromes(chunk)
                replicated = np.repeat(chunk, counts[syndromes])
                anchors = (
                    replicated
                    ^ masks[
                        np.repeat(mask_offsets[syndromes], counts[syndromes])
                        + concat_aranges(counts[syndromes])
                    ]
                )
                if bloom_filter is not None:
                    might_match = bloom.might_contain(
                        bloom_filter.value, mix64(anchors), 0, len(bloom_filter.value)
                    )
                    anchors = anchors[might_match]
                    replicated = replicated[might_match]
                yield pa.record_batch(
                    {
                        "anchor": anchors.view(np.int64),
                        "fingerprint": replicated.view(np.int64),
                    }
                )

    return distinct_df.select("fingerprint").mapInArrow(
        replicate, "anchor long, fingerprint long"
    )


def _broadcast_anchor_filter(build_df: DataFrame, n_words: int) -> Broadcast:
    def to_word_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = bloom.compute_word_masks(
                mix64(batch["anchor"].to_numpy().view(np.uint64)), n_words
            )
            yield pa.record_batch({"at": word_indices, "bits": masks.view(np.int64)})

    masks_df = build_df.mapInArrow(to_word_masks, "at long, bits long")
    merged_masks = masks_df.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filter_words = np.zeros(n_words, np.int64)
    filter_words[merged_masks["at"].to_numpy()] = merged_masks["bits"].to_numpy()
    return build_df.sparkSession.sparkContext.broadcast(filter_words.view(np.uint64))


def find_near_duplicate_pairs(
    distinct_df: DataFrame, max_distance: int, filter_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return all pairs ``host < visitor`` of distinct fingerprints within Hamming distance ``max_distance``.

    Almost all anchors have no build-side row. If a Bloom filter of the build-side anchors fits in ``filter_bytes``,
    it prunes unmatched probe rows before the shuffle. Otherwise the search radius is split between the two sides.
    That finds the same pairs, some of them twice, and replicates each fingerprint 33 times per side rather than 684
    times (at distance 2).
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_HAMMING_DISTANCE}; the anchors to visit grow steeply with it"
        )
    n_words = distinct_df.count() * _FILTER_BYTES_PER_ANCHOR // 8 + 1
    filter_fits = 8 * n_words <= filter_bytes
    build_distance = 0 if filter_fits else max_distance // 2
    build_df = _explode_to_anchors(distinct_df, COVERING_RADIUS + build_distance)
    bloom_filter = _broadcast_anchor_filter(build_df, n_words) if filter_fits else None
    probe_df = _explode_to_anchors(
        distinct_df, COVERING_RADIUS + max_distance - build_distance, bloom_filter
    )
    candidates_df = build_df.toDF("anchor", "host").join(
        probe_df.toDF("anchor", "visitor"), "anchor"
    )
    return candidates_df.filter(
        f"host < visitor AND bit_count(host ^ visitor) <= {max_distance}"
    ).drop("anchor")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate cluster: a connected component of close fingerprints.

    Null and empty texts share fingerprint 0. Null ids sort first, and extra columns are ignored.

    Returns:
        The ``DOC_KEY_COLUMNS``, ``fingerprint``, ``component_id`` (the cluster's smallest id), ``component_size``
        and ``kept``, which is true for exactly one row with that id. Rows are not clustered just for sharing an id.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    doc_key = F.struct(*DOC_KEY_COLUMNS)
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("size")
    )
    distinct_df = materialize_small(distinct_df, "distinct-fingerprints")
    roots_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    labelled_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = labelled_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("component_size")
    )
    component_lookup_df = salted_join(
        labelled_df.select("fingerprint", "root"),
        components_df,
        "root",
        ["fingerprint"],
    )

    is_first_for_key = (
        F.row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("fingerprint"))
        == 1
    )
    return salted_join(
        fingerprints_df, component_lookup_df, "fingerprint", DOC_KEY_COLUMNS
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        ((doc_key == F.col("first")) & is_first_for_key).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate cluster and all its columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
