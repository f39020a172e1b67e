"""Builders for small synthetic conversations and reference implementations of the conversation operators."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import words_of

CONFLICTING_COLUMNS = "part origin stretch roles texts step base path words count depth position a.b".split()

Message = tuple[str, str]


def make_conversations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``conv_id``, ``turn``, ``role``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])
    )


def group_ordered_turns(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return sorted ``(turn, role, text)`` tuples for each conversation, with null turn numbers first."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for conv_id, turns in turns_by_conv.items()
    }


def get_fault_codes(messages: Sequence[Message]) -> str:
    def classify_message(index: int, text: str) -> str:
        if not words_of(text):
            return "b"
        return (
            "d"
            if messages[index] in messages[:index]
            else "-" if words_of(text)[-1][-1] in ".!?" else "t"
        )

    return "".join(
        classify_message(index, text) for index, (_, text) in enumerate(messages)
    )


def reference_repair(
    messages: Sequence[Message], faults: str
) -> tuple[int, str, tuple[Message, ...]]:
    """Return the cost, audit string and repaired messages of the minimum-cost edit sequence.

    Only the last two roles constrain later edits, so the memoized search tracks just those.
    """

    @cache
    def repair_suffix(index: int, last_roles: str, n_inserted: int) -> tuple:
        if not re.fullmatch("|s|u|su|ua|au", last_roles):
            return 10**9, "", ()
        edits = [
            ("I", 3, (role, "")) for role in ("user", "assistant") if n_inserted < 3
        ]
        if index < len(messages):
            edits.append(("D", 4, None))
            if faults[index] in "-t":
                penalty = 3 * (faults[index] == "t")
                text = messages[index][1]
                edits += [
                    ("K", penalty, messages[index]),
                    *[("R", 3 + penalty, (r, text)) for r in ("user", "assistant")],
                ]
        candidates = [
            (
                0 if index == len(messages) and last_roles in ("", "ua") else 10**9,
                "",
                (),
            )
        ]
        for edit, cost, message in edits:
            next_roles = (
                (last_roles + (message[0][:1] or "?"))[-2:] if message else last_roles
            )
            suffix = (
                repair_suffix(index, next_roles, n_inserted + 1)
                if edit == "I"
                else repair_suffix(index + 1, next_roles, 0)
            )
            candidates.append(
                (
                    cost + suffix[0],
                    edit + suffix[1],
                    (message,) * bool(message) + suffix[2],
                )
            )
        return min(candidates)

    for index in reversed(range(len(messages))):
        for last_roles in ("", "s", "u", "su", "ua", "au"):
            repair_suffix(index, last_roles, 0)
    return repair_suffix(0, "", 0)


def reference_report(rows: Sequence[tuple]) -> tuple[tuple, tuple[Message, ...]]:
    """Return the report (counts, cost and audit string) and repaired messages for one ordered conversation."""
    turns = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]
    faults = get_fault_codes(messages)
    n_illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    cost, audit, repaired = reference_repair(messages, faults)
    n_missing_turns = (
        min(max(turns) - min(turns) + 1 - len(turns), 2**63 - 1) if turns else 0
    )
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_illegal_transitions,
        cost,
        audit,
    ), repaired


def reference_trie(paths: dict[int, Sequence[Message]]) -> dict[tuple, list[int]]:
    """Build the trie by brute force, mapping each node's column values to the conversation IDs that end there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = {}
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        words_saved = sum(
            (len(ids_by_prefix[other]) - 1) * len(words_of(other[-1][1]))
            for other in subtree
            if other
        )
        subtree_stats = (
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            words_saved,
        )
        node = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            *subtree_stats,
        )
        nodes[node] = [
            conv_id for conv_id in conv_ids if len(paths[conv_id]) == len(prefix)
        ]
    return nodes
