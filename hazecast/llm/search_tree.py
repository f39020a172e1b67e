"""A ternary search tree over sequences of turn ids (Bentley and Sedgewick, 1997). Runs on executors.

Each node represents one distinct prefix. Its ``equal`` link points to the prefixes that are one turn longer, which
form a binary search tree through their ``lower`` and ``higher`` links.
"""

from collections import deque
from collections.abc import Iterator, Sequence

NO_NODE = -1


def iter_balanced_order(length: int) -> Iterator[int]:
    """Yield the indices of a sorted list in an insertion order that keeps a search tree balanced."""
    spans = deque([(0, length)])
    while spans:
        start, stop = spans.popleft()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            spans += [(start, middle), (middle + 1, stop)]


class SearchTree:
    """A ternary search tree built from sorted, non-empty sequences. ``ends`` holds each sequence's terminal node."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbol: list[int] = []
        self.lower: list[int] = []
        self.equal: list[int] = []
        self.higher: list[int] = []
        self._top = [NO_NODE]
        self.ends = [NO_NODE] * len(sequences)
        for index in iter_balanced_order(len(sequences)):
            self.ends[index] = self._insert(sequences[index])

    def _insert(self, sequence: Sequence[int]) -> int:
        links, node = self._top, 0
        for symbol in sequence:
            while (child := links[node]) != NO_NODE and self.symbol[child] != symbol:
                links = self.lower if symbol < self.symbol[child] else self.higher
                node = child
            if child == NO_NODE:
                child = links[node] = len(self.symbol)
                self.symbol.append(symbol)
                for link_array in (self.lower, self.equal, self.higher):
                    link_array.append(NO_NODE)
            links, node = self.equal, child
        return node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` pairs, parents first, where the parent is the prefix that is one turn shorter.

        The traversal is iterative, so deep trees cannot overflow the call stack.
        """
        stack = [(*self._top, NO_NODE)]
        while stack:
            node, parent = stack.pop()
            if node != NO_NODE:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                ]
