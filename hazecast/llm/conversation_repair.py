"""Detect structural errors in conversations and repair them with minimum-cost edits.

Rows are range-partitioned, sorted and split into segments, each from one conversation and at most one batch long. A
segment that is a complete conversation is repaired locally. The segments of a longer conversation stay distributed
with their texts: only two characters per row are shuffled to a single task to plan the edits, which themselves take
one character per row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    SOUND,
    TRUNCATED,
    EditCosts,
    cheapest_edits,
)
from hazecast.llm.turns import (
    hash_concatenated_pieces,
    enumerate_batches,
    normalize_turns,
)
from hazecast.sources.scratch import materialize, materialize_small

REPORT_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_SENTENCE_TERMINATORS = (b".", b"!", b"?")
_MAX_LONG = 2**63 - 1
_PLAN_CACHE_SIZE = 256

_SEGMENT_KEY_FIELDS = [("conv_id", pa.int64()), ("part", pa.int64())]
_SELECTED_ROWS_TYPE = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
_PLAN_SCHEMA = pa.schema(
    [
        *_SEGMENT_KEY_FIELDS,
        *[(name, pa.int64()) for name in REPORT_COUNT_COLUMNS],
        ("audit", pa.string()),
        ("picks", _SELECTED_ROWS_TYPE),
    ]
)
_TURN_RANGE_FIELDS = [
    (name, pa.int64()) for name in ("first_turn", "last_turn", "n_turns")
]
_SUMMARY_SCHEMA = pa.schema(
    [
        ("is_whole", pa.bool_()),
        ("initials", pa.string()),
        ("faults", pa.string()),
        *_TURN_RANGE_FIELDS,
    ]
)
_CONTENT_SCHEMA = pa.schema(
    [(name, pa.list_(pa.string())) for name in ("roles", "texts")]
)


class RepairResult(NamedTuple):
    """The result of ``repair_conversations``.

    Attributes:
        report: One row per ``conv_id`` with ``gaps``, the count of missing turn numbers between its minimum and
            maximum; the counts of ``blank``, ``duplicate`` and ``truncated`` rows; ``illegal``, the count of invalid
            role transitions; the ``cost`` of the repair; and ``audit``, a string with one letter per edit.
        stretches: The repaired segments, with ``messages`` as a list of ``role`` and ``text``. A conversation flagged
            ``is_whole`` is a single row; for any other, order its rows by ``part``.
    """

    report: DataFrame
    stretches: DataFrame


def _summarise_segment(
    turns: Sequence[int | None], roles: Sequence[bytes], texts: Sequence[bytes]
) -> dict:
    """Summarise a segment for repair planning. Only duplicates within the segment are flagged."""
    error_codes, seen = [], set()
    for message in zip(roles, texts):
        if not (text := message[1].rstrip()):
            error_codes.append(BLANK)
        else:
            error_codes.append(
                DUPLICATE
                if message in seen
                else SOUND if text.endswith(_SENTENCE_TERMINATORS) else TRUNCATED
            )
        seen.add(message)
    turn_numbers = set(turns) - {None}
    return {
        "initials": "".join(chr(role[0]) if role else " " for role in roles),
        "faults": "".join(error_codes),
        "first_turn": min(turn_numbers, default=None),
        "last_turn": max(turn_numbers, default=None),
        "n_turns": len(turn_numbers),
    }


def _count_missing_turns(segments: Sequence[dict]) -> int:
    if not (ranges := [segment for segment in segments if segment["n_turns"]]):
        return 0
    n_overlaps = sum(
        prev["last_turn"] == curr["first_turn"] for prev, curr in pairwise(ranges)
    )
    n_turns = sum(segment["n_turns"] for segment in ranges) - n_overlaps
    return min(
        ranges[-1]["last_turn"] - ranges[0]["first_turn"] + 1 - n_turns, _MAX_LONG
    )


def _plan_repairs(
    segments: Sequence[dict], find_edits: Callable[[str, str], Iterable[tuple]]
) -> Iterator[dict]:
    """Yield each segment of one conversation with its partial report and ``picks``, the rows and roles to output."""
    edits = iter(
        find_edits(
            *(
                "".join(segment[name] for segment in segments)
                for name in ("initials", "faults")
            )
        )
    )
    gaps, prev_initial = _count_missing_turns(segments), ""
    for segment in segments:
        initials, error_codes = segment["initials"], segment["faults"]
        audit = []
        selected_rows = []
        total_cost = 0
        row_idx = 0
        for edit, role, cost in edits:
            audit.append(edit)
            if edit != DELETE:
                selected_rows.append((None if edit == INSERT else row_idx, role))
            total_cost = total_cost + cost
            row_idx = row_idx + (edit != INSERT)
            if row_idx == len(error_codes) and segment is not segments[-1]:
                break
        n_invalid_transitions = sum(
            pair not in _VALID_ROLE_TRANSITIONS
            for pair in pairwise(prev_initial + initials)
        )
        counts = (
            gaps,
            *map(error_codes.count, (BLANK, DUPLICATE, TRUNCATED)),
            n_invalid_transitions,
            total_cost,
        )
        yield segment | dict(
            zip(REPORT_COUNT_COLUMNS, counts), audit="".join(audit), picks=selected_rows
        )
        gaps, prev_initial = 0, initials[-1]


def _build_segments(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Split turns into segments with their content and summary, plus a repair plan for complete conversations."""
    schema = pa.schema([*_PLAN_SCHEMA, *_SUMMARY_SCHEMA, *_CONTENT_SCHEMA])

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache the edits, since most conversations share a few patterns of roles and errors.
        find_edits = lru_cache(_PLAN_CACHE_SIZE)(
            lambda *pattern: list(cheapest_edits(*pattern, costs))
        )
        for part, batch in enumerate_batches(batches):
            content = [batch[name].cast(pa.string()) for name in ("role", "text")]
            columns = [
                column.to_pylist()
                for column in (batch["turn"], *[c.cast(pa.binary()) for c in content])
            ]
            segments, offsets = [], [0]
            for conv_id, rows in groupby(batch["conv_id"].to_pylist()):
                start, stop = offsets[-1], offsets[-1] + len(list(rows))
                segment = {
                    "conv_id": conv_id,
                    "part": part,
                    "is_whole": 0 < start and stop < batch.num_rows,
                }
                segment |= _summarise_segment(
                    *(column[start:stop] for column in columns)
                )
                segments += (
                    _plan_repairs([segment], find_edits)
                    if segment["is_whole"]
                    else [segment]
                )
                offsets.append(stop)
            metadata = pa.RecordBatch.from_pylist(
                segments, pa.schema([*_PLAN_SCHEMA, *_SUMMARY_SCHEMA])
            )
            content_lists = [
                pa.ListArray.from_arrays(offsets, column) for column in content
            ]
            yield pa.record_batch([*metadata.columns, *content_lists], schema)

    # Salt the range key with the source partition id so that even identical rows spread across partitions.
    salted_df = normalize_turns(turns).withColumn("origin", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(*salted_df.columns)
        .sortWithinPartitions(*salted_df.columns)
        .drop("origin")
    )
    return sorted_df.mapInArrow(segment_batches, from_arrow_schema(schema))


def _with_join_key(segments: DataFrame) -> DataFrame:
    """Add ``stretch``, a null-safe struct join key that matches even when ``conv_id`` is null."""
    return segments.withColumn("stretch", F.struct("conv_id", "part"))


def _find_cross_segment_duplicates(split_segments: DataFrame) -> DataFrame:
    """Return, per segment, the first row index of each message already in an earlier segment of its conversation."""
    messages = split_segments.selectExpr(
        "stretch", "posexplode(arrays_zip(roles, texts)) AS (row, message)"
    )
    content_hash = F.concat(
        F.sha2("message.roles", 256), F.sha2("message.texts", 256)
    ).alias("content")
    first_occurrences = messages.groupBy("stretch", content_hash).agg(
        F.min("row").alias("row")
    )
    earliest_part = F.min("stretch.part").over(
        Window.partitionBy("stretch.conv_id", "content")
    )
    duplicates = first_occurrences.withColumn("earliest", earliest_part).where(
        "stretch.part > earliest"
    )
    return duplicates.groupBy("stretch").agg(F.collect_list("row").alias("seen_before"))


def _plan_split_conversations(split_segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan repairs for conversations that may span multiple segments."""

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            segments = []
            for segment in group:
                error_codes = list(segment["faults"])
                for row_idx in segment.pop("seen_before") or ():
                    error_codes[row_idx] = (
                        BLANK if error_codes[row_idx] == BLANK else DUPLICATE
                    )
                segments.append(segment | {"faults": "".join(error_codes)})
            for plan in _plan_repairs(segments, partial(cheapest_edits, costs=costs)):
                yield pa.RecordBatch.from_pylist([plan], _PLAN_SCHEMA)

    summaries = split_segments.select(
        "stretch", "conv_id", "part", *_SUMMARY_SCHEMA.names
    ).join(_find_cross_segment_duplicates(split_segments), "stretch", "left")
    sorted_df = (
        summaries.drop("stretch")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_df.mapInArrow(plan_batches, from_arrow_schema(_PLAN_SCHEMA))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Audit and repair every conversation in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row is flagged with the first error that applies: blank if its text is empty or whitespace; duplicate if an
    earlier row has the same role and text; truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate
    rows are deleted. Other rows may be kept, deleted or assigned a new role, and empty turns may be inserted, so that
    the role initials form a valid sequence as defined in ``turn_edits``. Ties in cost go to the repair whose audit
    string sorts first.

    Rows are ordered by turn (nulls first), then by role and text, so a repeated row counts as a duplicate. A null role
    or text is treated as empty, and all rows with a null ``conv_id`` form one conversation. Texts and conversations
    may be of any length. Other columns are ignored, and empty input produces empty output.
    """
    segments = _with_join_key(materialize(_build_segments(turns, costs), "stretches"))
    complete_segments = segments.where("is_whole")
    split_segments = segments.where("NOT is_whole")
    plans = _with_join_key(
        materialize_small(
            _plan_split_conversations(split_segments, costs), "split-plans"
        )
    )

    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
    ).alias("audit")
    split_report = plans.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in REPORT_COUNT_COLUMNS], audit
    )
    planned_segments = split_segments.select(
        "stretch", "is_whole", *_CONTENT_SCHEMA.names
    ).join(plans, "stretch")
    message_expr = "struct(coalesce(pick.role, roles[pick.row]) AS role, coalesce(texts[pick.row], '') AS text)"
    columns = (
        "conv_id",
        "part",
        "is_whole",
        f"transform(picks, pick -> {message_expr}) AS messages",
    )
    repaired_df = complete_segments.selectExpr(*columns).union(
        planned_segments.selectExpr(*columns)
    )
    return RepairResult(
        complete_segments.select(*split_report.columns).union(split_report), repaired_df
    )


def hash_transcripts(segments: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each repaired conversation, serialized as ``role:text`` lines."""
    lines = F.expr(
        "array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\\n')"
    )
    serialized_df = segments.select("conv_id", "part", "is_whole", lines.alias("piece"))
    complete_hashes = serialized_df.where("is_whole").select(
        "conv_id", F.sha2("piece", 256).alias("sha256")
    )
    split_segments = (
        serialized_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return complete_hashes.union(
        hash_concatenated_pieces(split_segments, ["conv_id"], "\n")
    )
