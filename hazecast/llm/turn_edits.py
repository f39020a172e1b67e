"""Compute the minimum-cost edits that give a conversation a valid role sequence. Runs on the executors.

A valid conversation is either empty, or an optional system turn followed by one or more user-assistant exchanges.
This is modelled as a four-state automaton. A backward dynamic programming pass computes, for each row and state, the
minimum cost of repairing the remaining rows, and checkpoints only every sqrt(n)-th cost vector. The forward pass
recomputes the vectors one block at a time and picks the optimal edit, breaking ties alphabetically.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the next state for each role initial, and the role assigned to an inserted or relabelled turn.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_EXPECTED_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

_Vector = list[float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free, but a truncated row that is not deleted adds ``truncated``."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.delete, self.insert, self.rerole) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something: {self}")


def _candidate_edits(
    state: int, initial: str, fault: str, costs: EditCosts
) -> list[tuple[str, int, int]]:
    """Return ``(edit, cost, next_state)`` for each allowed edit that consumes a row."""
    candidates = [(DELETE, costs.delete, state)]
    if fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if fault == TRUNCATED else 0
        if initial in _TRANSITIONS[state]:
            candidates.append((KEEP, penalty, _TRANSITIONS[state][initial]))
        candidates.append((REROLE, costs.rerole + penalty, _EXPECTED_STATE[state]))
    return candidates


def _relax_with_inserts(base_costs: _Vector, costs: EditCosts) -> _Vector:
    """Return the minimum costs allowing up to two inserts first. A third would reach the same state as the first."""
    return [
        min(
            base_costs[state],
            costs.insert + base_costs[next_state],
            2 * costs.insert + base_costs[_EXPECTED_STATE[next_state]],
        )
        for state, next_state in enumerate(_EXPECTED_STATE)
    ]


def _backward(
    initials: str, faults: str, after: _Vector, costs: EditCosts
) -> list[_Vector]:
    """Run the backward pass over a block and return the cost vector before each row, followed by ``after``."""
    vectors = [after]
    for row in zip(reversed(initials), reversed(faults)):
        base_costs = [
            min(
                cost + vectors[-1][next_state]
                for _, cost, next_state in _candidate_edits(state, *row, costs)
            )
            for state in STATES
        ]
        vectors.append(_relax_with_inserts(base_costs, costs))
    return vectors[::-1]


def cheapest_edits(
    initials: str, faults: str, costs: EditCosts
) -> Iterator[tuple[str, str | None, int]]:
    """Yield the optimal edits in order as ``(edit, assigned role or None, cost)``. All but inserts consume a row.

    Args:
        initials, faults: One character per row: the first letter of its role and its fault code, respectively.
    """
    block_size = math.isqrt(len(initials)) + 1
    blocks = [
        slice(start, start + block_size)
        for start in range(0, len(initials), block_size)
    ]
    checkpoints = [
        _relax_with_inserts(
            [0 if state in (START, AFTER_ASSISTANT) else math.inf for state in STATES],
            costs,
        )
    ]
    for block in reversed(blocks[1:]):
        checkpoints.append(
            _backward(initials[block], faults[block], checkpoints[-1], costs)[0]
        )

    state = START
    for block in blocks:
        vectors = _backward(initials[block], faults[block], checkpoints.pop(), costs)
        for initial, fault, current_costs, next_costs in zip(
            initials[block], faults[block], vectors, vectors[1:]
        ):
            edit = INSERT
            while edit == INSERT:
                candidates = _candidate_edits(state, initial, fault, costs)
                options = [
                    (cost + next_costs[next_state], op, cost, next_state)
                    for op, cost, next_state in candidates
                ]
                options.append(
                    (
                        costs.insert + current_costs[_EXPECTED_STATE[state]],
                        INSERT,
                        costs.insert,
                        _EXPECTED_STATE[state],
                    )
                )
                role, (_, edit, cost, state) = _EXPECTED_ROLE[state], min(options)
                yield edit, role if edit in (INSERT, REROLE) else None, cost
    while state not in (START, AFTER_ASSISTANT):
        yield INSERT, _EXPECTED_ROLE[state], costs.insert
        state = _EXPECTED_STATE[state]
