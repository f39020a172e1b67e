"""A log-frequency Bloom filter of n-gram counts, with smoothed probability estimates (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its n-gram is inserted once per level up to that one.
A lookup probes successive levels until one is absent. The quantised count is never underestimated, and the
probability of overestimating it falls exponentially with the size of the error.

Probabilities are smoothed by interpolated absolute discounting, backing off to add-one unigrams. Each context's share,
the fraction of its probability mass assigned to stored continuations, is stored in the same filter as one entry per
set bit. Rounding never favours the stored n-grams, so no distribution sums to more than 1, barring false positives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hazecast.llm import bloom
from hazecast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_aranges

_SHARE_BITS = 6
_SHARE_LEVELS = 2**_SHARE_BITS
_SHARE_BIT_TAG_OFFSET = 256


@dataclass(frozen=True)
class NgramModelConfig:
    """Configuration for counting and storing n-grams.

    Attributes:
        order: The maximum n-gram length. Each additional order shuffles roughly the size of the input text.
        min_count: Higher-order n-grams below this count are pruned, and their probability mass goes to lower orders.
            By default nothing is pruned.
        growth: The ratio between consecutive quantisation levels.
        discount: The amount subtracted from each count to reserve mass for continuations that are not stored.
        bits_per_entry: Bloom filter bits per entry; 12 bits give a false positive rate of about 1% per probe.
    """

    order: int = 2
    min_count: int = 1
    growth: float = 1.5
    discount: float = 0.75
    bits_per_entry: int = 12

    def __post_init__(self):
        if (
            self.order < 1
            or self.min_count < 1
            or self.growth < 1.2
            or not 0 <= self.discount <= 1
        ):
            raise ValueError(
                "Order and min_count start at 1 and growth at 1.2, and the discount is from 0 to 1"
            )

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count of each level. Level 0 represents an absent n-gram."""
        lower_bounds = [0, 1]
        while lower_bounds[-1] < 2**56:
            lower_bounds.append(
                max(lower_bounds[-1] + 1, int(lower_bounds[-1] * self.growth))
            )
        return np.array(lower_bounds)

    def level(self, counts: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.floors, counts, "right") - 1

    def ceiling(self, levels: np.ndarray) -> np.ndarray:
        """Return the maximum count of each level, clamped to at least 1."""
        return np.maximum(self.floors[1:][levels] - 1, 1)

    def claim(self, levels: np.ndarray) -> np.ndarray:
        """Return the discounted count for each level, or 0 for levels below that of ``min_count``."""
        return np.where(
            levels >= self.level(self.min_count), self.floors[levels] - self.discount, 0
        )


def get_segment_ids(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the filter segment of each key. Segments are range-partitioned by key."""
    return ((keys >> 32) * np.uint64(n_segments) >> 32).view(np.int64)


def _hash_tagged_keys(keys: np.ndarray, tags: np.ndarray | int) -> np.ndarray:
    return mix64(keys + np.array(tags, np.uint64, ndmin=1) * GOLDEN_GAMMA)


def build_segment(
    keys: np.ndarray,
    counts: np.ndarray,
    continuation_mass: np.ndarray,
    config: NgramModelConfig,
) -> np.ndarray:
    """Build a filter segment from distinct n-grams, their counts and their continuations' total discounted counts."""
    levels = config.level(counts)
    shares = np.ceil(
        (_SHARE_LEVELS - 1) * np.minimum(continuation_mass / config.ceiling(levels), 1)
    ).astype(np.int64)
    entries = [_hash_tagged_keys(np.repeat(keys, levels), concat_aranges(levels) + 1)]
    entries += [
        _hash_tagged_keys(keys[shares >> bit & 1 == 1], _SHARE_BIT_TAG_OFFSET + bit)
        for bit in range(_SHARE_BITS)
    ]
    return bloom.build_bloom_filter(np.concatenate(entries), config.bits_per_entry)


class FilterPart(NamedTuple):
    """A contiguous range of filter segments, concatenated in ``words`` with their start positions in ``offsets``."""

    n_segments: int
    first_segment: int
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls,
        n_segments: int,
        segment_range: range,
        segments: Iterable[tuple[int, bytes]],
    ) -> "FilterPart":
        """Build a part from ``(segment_id, bits)`` pairs in ascending order. Missing segments are treated as empty."""
        sizes = np.zeros(len(segment_range), np.int64)
        data = bytearray()
        for segment_id, bits in segments:
            sizes[segment_id - segment_range.start] = len(bits) // 8
            data += bits
        return cls(
            n_segments,
            segment_range.start,
            lengths_to_offsets(sizes),
            np.frombuffer(data, np.uint64),
        )

    def read(self, keys: np.ndarray, config: NgramModelConfig) -> np.ndarray:
        """Look up keys that belong to these segments, returning two bytes per key: count level and quantised share."""
        segment_ids = get_segment_ids(keys, self.n_segments) - self.first_segment
        starts = self.offsets[segment_ids]
        sizes = np.diff(self.offsets)[segment_ids]

        def filter_present(rows: np.ndarray, tag: int) -> np.ndarray:
            return rows[
                bloom.might_contain(
                    self.words,
                    _hash_tagged_keys(keys[rows], tag),
                    starts[rows],
                    sizes[rows],
                )
            ]

        codes, rows = np.zeros((len(keys), 2), np.uint8), np.flatnonzero(sizes)
        for level in range(1, len(config.floors) - 1):
            if not len(rows := filter_present(rows, level)):
                break
            codes[rows, 0] = level
        found_rows = np.flatnonzero(codes[:, 0])
        for bit in range(_SHARE_BITS):
            codes[filter_present(found_rows, _SHARE_BIT_TAG_OFFSET + bit), 1] |= (
                1 << bit
            )
        return codes


def compute_token_probabilities(
    codes: np.ndarray,
    positions: np.ndarray,
    unigram_total: int,
    config: NgramModelConfig,
) -> np.ndarray:
    """Compute the probability of each token given the preceding tokens, for a batch of complete texts.

    Args:
        codes: The level and share of the n-gram ending at each token, indexed by token and order.
        positions: Each token's position in its text. The end of the previous text serves as the start-of-text context.
        unigram_total: The sum of the add-one quantised counts over the vocabulary and the unknown word.
    """
    levels = codes[:, 0, 0]
    probabilities = (config.floors[levels] + 1) / unigram_total
    for n in range(1, config.order):
        context_levels, context_shares = np.roll(codes[:, n - 1], 1, axis=0).T
        share = np.where(positions >= n - 1, context_shares / _SHARE_LEVELS, 0)
        # An n-gram cannot be more frequent than its prefix or suffix, so clamping removes most false positives.
        levels = np.minimum(codes[:, n, 0], np.minimum(levels, context_levels))
        discounted_prob = (
            config.claim(levels)
            / config.ceiling(context_levels)
            * (1 - 1 / _SHARE_LEVELS)
        )
        probabilities = np.minimum(discounted_prob, share) + (1 - share) * probabilities
    return probabilities
