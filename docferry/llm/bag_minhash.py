"""Bags of word shingles, with BagMinHash signatures (Ertl, 2018) and exact similarities.

The similarity of two bags is the weighted Jaccard index: the sum of the per-shingle minimum counts
divided by the sum of the maximum counts. This equals the probability that two signatures match in a slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docferry.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)

# Width of a shingle hash. The remaining high bits hold the text's index within a batch slice, or a level.
_SHINGLE_BITS = 52


@dataclass(frozen=True)
class ShingleBags:
    """The distinct ``shingles`` of ``count`` texts and their frequencies, sorted by text index (``owners``)."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build one bag per text. A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words."""
        text_indices = []
        shingles = []
        weights = []
        n_texts = 0
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            keys, counts = np.unique(
                _shingle_keys(WordSpans(batch["text"]), shingle_size),
                return_counts=True,
            )
            text_indices.append((keys >> _SHINGLE_BITS).view(np.int64) + n_texts)
            shingles.append(keys & ((1 << _SHINGLE_BITS) - 1))
            weights.append(counts)
            n_texts += len(batch)
        return cls(n_texts, *map(np.concatenate, (text_indices, shingles, weights)))

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute each bag's signature: the earliest arrival time in each of ``n_slots`` slots.

        Each unit of a shingle's weight is a Poisson process that assigns points to random slots. The units
        form a hierarchy: one process represents each of the ranges 1, 2, 3-4, 5-8 and so on that the weight
        reaches, and each of its points is assigned to one unit by random bisection. A point is accepted if that
        unit is within the weight. The cost is therefore logarithmic in the weight, and a process stops as soon
        as its time exceeds every slot value of its bag. All randomness is seeded by the shingle and range.
        """
        n_levels = np.frexp(self.weights - 1)[1] + 1
        shingle_indices = np.repeat(np.arange(len(n_levels)), n_levels)
        levels = concat_ranges(0, n_levels)
        units_below = (1 << levels) >> 1
        level_units = (1 << levels) - units_below
        remaining_weights = self.weights[shingle_indices] - units_below
        seeds = mix64(
            self.shingles[shingle_indices] | levels.view(np.uint64) << _SHINGLE_BITS
        )
        bag_indices = self.owners[shingle_indices]
        last_times = np.zeros(len(shingle_indices))

        min_times = np.full((self.count, n_slots), np.inf)
        n_emitted = 0
        while len(seeds):
            point_indices = np.arange(
                n_emitted, n_emitted + max(1, n_emitted // 2), dtype=np.uint64
            )
            random_bits = mix64(seeds + point_indices[:, None] * GOLDEN_GAMMA)
            arrival_times = (
                last_times
                - np.cumsum(np.log(((random_bits >> 32) + 0.5) * 2.0**-32), axis=0)
                / level_units
            )
            slots = ((random_bits & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
            is_accepted = (random_bits * GOLDEN_GAMMA >> 32).view(np.int64) & (
                level_units - 1
            ) < remaining_weights
            flat_indices = bag_indices * n_slots + slots
            np.minimum.at(
                min_times.ravel(),
                flat_indices.ravel(),
                np.where(is_accepted, arrival_times, np.inf).ravel(),
            )
            active = np.flatnonzero(
                arrival_times[-1] < min_times.max(axis=1)[bag_indices]
            )
            seeds = seeds[active]
            bag_indices = bag_indices[active]
            last_times = arrival_times[-1][active]
            level_units = level_units[active]
            remaining_weights = remaining_weights[active]
            n_emitted += len(point_indices)
        # Round to float32 to mask platform differences in the last digit of the logarithms.
        return min_times.astype(np.float32)

    def similarities(self, query_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query bag's exact weighted Jaccard similarity to every bag, using an inverted index."""
        order = np.argsort(self.shingles)
        posting_shingles = self.shingles[order]
        posting_bags = self.owners[order]
        posting_weights = self.weights[order]
        total_weights = np.bincount(self.owners, self.weights, self.count)
        offsets = sizes_to_offsets(np.bincount(self.owners, minlength=self.count))
        for query_index in query_indices:
            query_slice = slice(offsets[query_index], offsets[query_index + 1])
            starts = np.searchsorted(posting_shingles, self.shingles[query_slice])
            sizes = (
                np.searchsorted(posting_shingles, self.shingles[query_slice], "right")
                - starts
            )
            postings = concat_ranges(starts, sizes)
            min_weights = np.minimum(
                posting_weights[postings], np.repeat(self.weights[query_slice], sizes)
            )
            intersection = np.bincount(posting_bags[postings], min_weights, self.count)
            yield intersection / np.maximum(
                total_weights + total_weights[query_index] - intersection, 1
            )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature slots to a 64-bit key."""
    bands = signatures.view(np.uint32).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def _shingle_keys(words: WordSpans, shingle_size: int) -> np.ndarray:
    """Return one key per shingle occurrence, with the text index in the high bits and the hash in the low bits."""
    word_counts = words.counts
    offsets = sizes_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded_hashes.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-shift] += padded_hashes[shift:]
    n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(word_counts), dtype=np.uint64), n_shingles)
    return text_indices << _SHINGLE_BITS | mix64(
        rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]
    ) >> (64 - _SHINGLE_BITS)
