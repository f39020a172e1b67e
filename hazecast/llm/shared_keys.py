"""Find repeated keys across sheets, and the first occurrence of each, without creating a row per key.

Each sheet deduplicates its keys and sends them as one packed request per hash bucket. This limits skew: even a key
found in a third of all documents reaches its bucket only once per sheet. Buckets respond only for shared keys, and
each sheet propagates a response to its remaining occurrences of that key.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    find_in_sorted,
    find_run_starts,
)
from hazecast.llm.frames import fan_out
from hazecast.llm.sheets import OFFSET_BITS, Sheet, map_blocks
from hazecast.sources.scratch import coalesce_small_result

PLACES_PER_BUCKET = 350_000

# A record with non-null ``bounds`` is passed through to its own sheet and carries the duplicates left out of requests.
_MESSAGE_SCHEMA = "bucket long, sheet long, bounds binary, entries binary"


class KeyOccurrences(NamedTuple):
    """Key occurrences in one sheet, sorted by offset. The offsets are stored in the ``at`` field of ``details``."""

    keys: np.ndarray
    details: np.ndarray
    is_wanted: np.ndarray | None = None


def _request_dtype(detail_dtype: np.dtype) -> np.dtype:
    return np.dtype(
        [("key", "u8"), ("is_wanted", "?"), ("count", "u4"), ("detail", detail_dtype)]
    )


def _response_dtype(detail_dtype: np.dtype) -> np.dtype:
    return np.dtype(
        [("key", "u8"), ("rank", "i8"), ("earliest", "i8"), ("detail", detail_dtype)]
    )


def build_structured_array(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    result = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields, strict=True):
        result[name] = values
    return result


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first occurrence."""
    return (
        pa.array(np.ascontiguousarray(keys))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )


def _build_requests(sheet: Sheet, occurrences: KeyOccurrences, n_buckets: int) -> dict:
    keys = occurrences.keys.astype(np.uint64)
    codes = _factorize_keys(keys)
    is_wanted = (
        False
        if occurrences.is_wanted is None
        else np.bincount(codes, occurrences.is_wanted)[codes] > 0
    )
    entries = build_structured_array(
        _request_dtype(occurrences.details.dtype),
        keys,
        is_wanted,
        np.bincount(codes)[codes],
        occurrences.details,
    )
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    buckets = np.where(is_first, mix64(keys) % n_buckets + 1, 0).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(np.append(0, buckets[order]))[1:] - 1
    return {
        "bucket": np.append(sheet.number % n_buckets + 1, buckets[order[starts]]),
        "sheet": np.full(len(starts) + 1, sheet.number),
        "bounds": [sheet.bounds.tobytes(), *[None] * len(starts)],
        "entries": build_binary_array(
            entries.take(order), np.concatenate([[0], starts, [len(order)]])
        ),
    }


def _exclusive_cumsum_by_group(group_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of ``sizes`` within each group. Group ids must be small integers."""
    sort_keys = np.sort(group_ids << 32 | np.arange(len(group_ids)))
    order = sort_keys & 2**32 - 1
    prefix_sums = lengths_to_offsets(sizes[order])[:-1]
    starts = find_run_starts(sort_keys >> 32)
    totals = np.empty_like(prefix_sums)
    totals[order] = prefix_sums - np.repeat(
        prefix_sums[starts], np.diff(starts, append=len(order))
    )
    return totals


def _build_responses(
    messages: pa.Table, detail_dtype: np.dtype, on_request: bool
) -> pa.Table:
    passthrough = messages.filter(messages["bounds"].is_valid())
    requests = messages.filter(messages["bounds"].is_null()).sort_by("sheet")
    data, offsets = get_binary_buffers(requests["entries"].combine_chunks())
    entries = data.view(_request_dtype(detail_dtype))
    offsets = offsets // _request_dtype(detail_dtype).itemsize
    codes = _factorize_keys(entries["key"])
    is_shared = (
        np.bincount(codes, 2 * entries["is_wanted"] if on_request else entries["count"])
        >= 2
    )
    shared_indices = np.flatnonzero(is_shared[codes])
    entries = entries.take(shared_indices)
    codes = codes[shared_indices]
    offsets = np.searchsorted(shared_indices, offsets)

    positions = (
        np.repeat(requests["sheet"].to_numpy() << OFFSET_BITS, np.diff(offsets))
        + entries["detail"]["at"]
    )
    earliest = np.full(len(is_shared), np.iinfo(np.int64).max)
    np.minimum.at(earliest, codes, positions)
    ranks = _exclusive_cumsum_by_group(codes, entries["count"])
    response_entries = build_structured_array(
        _response_dtype(detail_dtype),
        entries["key"],
        ranks,
        earliest[codes],
        entries["detail"],
    )
    responses = requests.drop_columns("entries").append_column(
        "entries", build_binary_array(response_entries, offsets)
    )
    return pa.concat_tables(
        [passthrough, responses.cast(passthrough.schema).filter(np.diff(offsets) > 0)]
    )


def _gather_responses(
    messages: pa.Table, detail_dtype: np.dtype
) -> tuple[Sheet, np.ndarray]:
    """Return the sheet and one response for each of its shared-key occurrences, sorted by offset."""
    [passthrough] = messages.filter(messages["bounds"].is_valid()).to_pylist()
    responses = get_binary_buffers(
        messages.filter(messages["bounds"].is_null())["entries"].combine_chunks()
    )[0]
    responses = responses.view(_response_dtype(detail_dtype))
    duplicates = np.frombuffer(passthrough["entries"], _request_dtype(detail_dtype))
    key_order = np.argsort(responses["key"])
    match_indices = find_in_sorted(responses["key"][key_order], duplicates["key"])
    duplicates = duplicates.compress(match_indices >= 0)
    match_indices = match_indices[match_indices >= 0]
    duplicate_responses = responses.take(key_order[match_indices])
    duplicate_responses["detail"] = duplicates["detail"]
    duplicate_responses["rank"] += 1 + _exclusive_cumsum_by_group(
        match_indices, np.ones_like(match_indices)
    )
    responses = np.concatenate([responses, duplicate_responses])
    return Sheet.of(passthrough), responses.take(np.argsort(responses["detail"]["at"]))


def estimate_bucket_count(sheets_df: DataFrame) -> int:
    """Estimate the number of key buckets from the size of the corpus.

    Every partition has a sheet, and every sheet emits a record per bucket. If the bucket count also followed the
    partition count, a small corpus would shuffle a quadratic number of nearly empty records.
    """
    required_buckets = -(
        -(sheets_df.groupBy().sum("n_places").first()[0] or 0) // PLACES_PER_BUCKET
    )
    return min(
        max(required_buckets, sheets_df.sparkSession.sparkContext.defaultParallelism),
        fan_out(sheets_df),
    )


def map_shared_keys(
    rows: DataFrame,
    n_buckets: int,
    extract_keys: Callable[[Sheet, dict], KeyOccurrences],
    detail_dtype: np.dtype,
    use: Callable[[Sheet, np.ndarray], dict],
    schema: str,
    on_request: bool = False,
) -> DataFrame:
    """Apply ``use`` to the shared keys of each sheet in ``rows`` and return the columns it produces.

    The callback receives the sheet and one record per occurrence of a shared ``key`` in it. Each record holds the
    occurrence's ``detail``, the key's ``earliest`` global position, and the occurrence's zero-based ``rank`` among
    all occurrences of the key.

    Args:
        on_request: Treat a key as shared if any occurrence has ``is_wanted`` set, rather than if it occurs at least
            twice.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(messages: pa.Table) -> pa.Table:
        return _build_responses(messages, detail_dtype, on_request)

    def process_sheet(messages: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            use(*_gather_responses(messages, detail_dtype)), arrow_schema
        )

    requests_df = map_blocks(
        rows,
        lambda sheet, row: _build_requests(sheet, extract_keys(sheet, row), n_buckets),
        _MESSAGE_SCHEMA,
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        process_bucket, _MESSAGE_SCHEMA
    )
    return coalesce_small_result(
        responses_df.groupBy("sheet").applyInArrow(process_sheet, schema)
    )
