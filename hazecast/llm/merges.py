"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low bits.
Each internal node stores the minimum of its children, so the root is the leftmost lowest-ranked pair. A merge updates
three leaves, each in logarithmic time, and the word is finished when the root holds no mergeable pair.
"""

from collections.abc import Sequence

import numpy as np

from hazecast.llm.arrays import find_in_sorted, concat_aranges

REMOVED_SYMBOL = -1

# Words up to this length are vectorized with NumPy. Longer words are too rare to benefit and are merged individually.
MAX_VECTORIZED_LENGTH = 64

_NO_RANK = 2**30
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = 2**32 - 1


class MergeTable:
    """A vocabulary's BPE merge rules, given as ``(left, right, result)`` token ids in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self.pairs = np.array(sorted(self.rank_of), np.int64)
        self.ranks = np.array(
            [*map(self.rank_of.get, self.pairs.tolist()), _NO_RANK], np.int64
        )
        self.results = np.array([result for _, _, result in merges], np.int64)

    def merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the merges to each word delimited by ``offsets``. A merged pair's right symbol becomes ``REMOVED_SYMBOL``."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for size in 2 ** np.arange(1, MAX_VECTORIZED_LENGTH.bit_length()):
            word_indices = np.flatnonzero((lengths > size // 2) & (lengths <= size))
            rows = np.repeat(np.arange(len(word_indices)), lengths[word_indices])
            columns = concat_aranges(lengths[word_indices])
            symbol_indices = offsets[word_indices][rows] + columns
            padded_words = np.full(
                (len(word_indices), size + 1), REMOVED_SYMBOL, np.int64
            )
            padded_words[rows, columns] = symbols[symbol_indices]
            self._merge_in_step(padded_words)
            symbols[symbol_indices] = padded_words[rows, columns]
        for word_index in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = self._merge_one(symbols[span].tolist())
        return symbols

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self.ranks[
                find_in_sorted(self.pairs, (left << 32 | right).ravel())
            ].reshape(left.shape)
            << 32
            | positions
        )

    def _merge_in_step(self, padded_words: np.ndarray) -> None:
        """Merge a batch of words in place, applying one merge to every unfinished word per iteration.

        Each row of ``padded_words`` is a word padded to a power-of-two length, plus one sentinel for both of its ends.
        """
        n_words = len(padded_words)
        size = padded_words.shape[1] - 1
        trees = np.empty((n_words, 2 * size), np.int64)
        trees[:, size:] = self._leaves(
            padded_words[:, :-1], padded_words[:, 1:], np.arange(size)
        )
        for width in size >> np.arange(1, size.bit_length()):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        symbols = padded_words.ravel()
        nodes = trees.ravel()
        next_pos = np.tile(np.roll(np.arange(size + 1), -1), n_words)
        prev_pos = np.tile(np.roll(np.arange(size + 1), 1), n_words)
        active_words = np.arange(n_words)
        while len(active_words := active_words[trees[active_words, 1] < _NO_PAIR]):
            row_offset = active_words * (size + 1)
            tree_offset = active_words * 2 * size
            root = trees[active_words, 1]
            merge_pos = root & _POSITION_MASK
            before_pos = prev_pos[row_offset + merge_pos]
            removed_pos = next_pos[row_offset + merge_pos]
            after_pos = next_pos[row_offset + removed_pos]
            symbols[row_offset + merge_pos], symbols[row_offset + removed_pos] = (
                self.results[root >> 32],
                REMOVED_SYMBOL,
            )
            next_pos[row_offset + merge_pos], prev_pos[row_offset + after_pos] = (
                after_pos,
                merge_pos,
            )

            pair_starts = np.stack([np.minimum(before_pos, merge_pos), merge_pos])
            right_symbols = symbols[row_offset + next_pos[row_offset + pair_starts]]
            nodes[tree_offset + size + pair_starts] = self._leaves(
                symbols[row_offset + pair_starts], right_symbols, pair_starts
            )
            nodes[tree_offset + size + removed_pos] = _NO_PAIR
            changed_nodes = size + np.vstack([pair_starts, removed_pos])
            for _ in range(1, size.bit_length()):
                changed_nodes >>= 1
                left_child = tree_offset + 2 * changed_nodes
                nodes[tree_offset + changed_nodes] = np.minimum(
                    nodes[left_child], nodes[left_child + 1]
                )

    def _merge_one(self, word: list[int]) -> list[int]:
        size, symbols = len(word), [*word, REMOVED_SYMBOL]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def compute_leaf(pos: int) -> int:
            return (
                self.rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]], _NO_RANK)
                << 32
                | pos
            )

        tree = [_NO_PAIR] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_PAIR:
            merge_pos = tree[1] & _POSITION_MASK
            removed_pos = next_pos[merge_pos]
            symbols[merge_pos], symbols[removed_pos] = (
                int(self.results[tree[1] >> 32]),
                REMOVED_SYMBOL,
            )
            next_pos[merge_pos], prev_pos[next_pos[removed_pos]] = (
                next_pos[removed_pos],
                merge_pos,
            )
            for changed_pos in (removed_pos, max(prev_pos[merge_pos], 0), merge_pos):
                node = size + changed_pos
                min_value = compute_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node // 2, min(min_value, tree[node ^ 1])
        return symbols[:-1]
