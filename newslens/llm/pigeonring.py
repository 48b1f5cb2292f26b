"""Hamming distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments on a ring. If two fingerprints differ in at most ``d`` bits, there is a segment from
which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. Short chains provide the join
keys; longer chains prune the candidate pairs that share a key before their full Hamming distance is computed.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

from newslens.operators.graphs import union_find

FINGERPRINT_BITS = 64
# Approximate costs of shuffling a fingerprint and of sorting it within a task, measured in pair comparisons.
_PAIRS_PER_SHUFFLE = 64
PAIRS_PER_SORT = 8
# Buckets totalling at most this many rows are searched in one batch to amortise NumPy call overhead.
_ROW_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Ring:
    """A ring with ``segments > max_distance``, whose chains of ``key_chain`` segments provide the join keys."""

    max_distance: int
    segments: int
    key_chain: int

    @classmethod
    def for_size(cls, num_fingerprints: int, max_distance: int) -> Self:
        """Return the lowest-cost ring for the input size. All find the same pairs; more keys allow wider keys."""
        if not 0 <= max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}"
            )
        sizes = range(max_distance + 1, min(2 * max_distance + 2, FINGERPRINT_BITS) + 1)
        rings = [
            cls(max_distance, segments, chain)
            for segments in sizes
            for chain in range(1, min(segments, 8) + 1)
        ]

        def estimate_cost(ring: Self) -> float:
            return sum(
                _PAIRS_PER_SHUFFLE + num_fingerprints / 2 ** mask.bit_count()
                for _, mask in ring.probes()
            )

        return min(rings, key=estimate_cost)

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask covering ``length`` consecutive segments from ``start``."""
        indices = [(start + offset) % self.segments for offset in range(length)]
        boundaries = [
            2 ** (FINGERPRINT_BITS * index // self.segments)
            for index in range(self.segments + 1)
        ]
        return sum(boundaries[index + 1] - boundaries[index] for index in indices)

    def probes(self) -> list[tuple[int, int]]:
        """Return (chain start, join key mask) pairs. Near-duplicates match under the mask of a chain within budget."""
        mismatch_sets = [
            mismatches
            for mismatches in combinations(
                range(self.key_chain), self.budget(self.key_chain)
            )
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(mismatches, 1)
            )
        ]
        return [
            (
                start,
                self.chain(start, self.key_chain)
                - sum(self.chain(start + offset, 1) for offset in mismatches),
            )
            for start in range(self.segments)
            for mismatches in mismatch_sets
        ]


class Buckets(NamedTuple):
    """Fingerprint row indices, stored contiguously by bucket, and the size of each bucket."""

    rows: np.ndarray
    sizes: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Filter the buckets by a boolean mask."""
        return Buckets(self.rows[np.repeat(mask, self.sizes)], self.sizes[mask])

    def varying_bits(self, values: np.ndarray) -> np.ndarray:
        """Return, for each bucket, a mask of the bits that differ among its rows' ``values``."""
        row_values = values[self.rows]
        offsets = np.cumsum(self.sizes) - self.sizes
        return np.bitwise_or.reduceat(row_values, offsets) ^ np.bitwise_and.reduceat(
            row_values, offsets
        )

    def split(
        self, fingerprints: np.ndarray, masks: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Partition each bucket by the bits under its mask. Return the sub-buckets and their parent bucket indices."""
        bucket_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        keys = fingerprints[self.rows] & masks[bucket_ids]
        order = np.lexsort((keys, bucket_ids))
        offsets = np.flatnonzero(
            np.append(True, (np.diff(keys[order]) != 0) | (np.diff(bucket_ids) != 0))
        )
        return (
            Buckets(self.rows[order], np.diff(offsets, append=len(order))),
            bucket_ids[offsets],
        )


class NearDuplicateSearch:
    """Connects near-duplicates within buckets. ``roots`` maps each row to the smallest index in its component.

    Near-duplicates cause bucket skew because they share most bits. The varying bits of an oversized bucket are
    distributed over ``d + 1`` new segments, so any two near-duplicates match on at least one, and the bucket is split
    by each in turn. This repeats while it reduces the pairs to compare. Buckets that are already connected are skipped.
    """

    def __init__(self, ring: Ring, fingerprints: np.ndarray, starts: np.ndarray):
        self._distance = ring.max_distance
        self._prints = fingerprints
        self._starts = starts
        self._chains = [
            (
                np.array(
                    [ring.chain(start, length) for start in range(ring.segments)],
                    np.uint64,
                ),
                ring.budget(length),
            )
            for length in range(2, ring.segments)
        ]
        self.roots = np.arange(len(fingerprints))
        self.pairs_tested = 0

    def connect(self, buckets: Buckets) -> None:
        """Union the near-duplicate pairs in each bucket whose chains, from its start segment, are within budget."""
        pending = [buckets]
        while pending:
            buckets = pending.pop()
            buckets = buckets.where(buckets.varying_bits(self.roots) != 0)
            is_oversized = buckets.sizes > 2 * PAIRS_PER_SORT * (self._distance + 1)
            self._test_pairs(buckets.where(~is_oversized))
            if is_oversized.any():
                unsplit, sub_buckets = self._thin_out(buckets.where(is_oversized))
                self._test_pairs(unsplit)
                pending += sub_buckets

    def _thin_out(self, buckets: Buckets) -> tuple[Buckets, list[Buckets]]:
        """Split buckets where that lowers the estimated cost. Return the unsplit buckets and the new sub-buckets."""
        segment_masks = _split_bits_round_robin(
            buckets.varying_bits(self._prints), self._distance + 1
        )
        splits = [buckets.split(self._prints, masks) for masks in segment_masks]
        cost = sum(
            np.bincount(parents, part.sizes * (part.sizes / 2 + PAIRS_PER_SORT))
            for part, parents in splits
        )
        should_split = cost < buckets.sizes**2 / 2
        sub_buckets = [
            part.where(should_split[parents] & (part.sizes > 1))
            for part, parents in splits
        ]
        if sum(len(part.rows) for part in sub_buckets) <= _ROW_BATCH_SIZE:
            sub_buckets = [Buckets(*map(np.concatenate, zip(*sub_buckets)))]
        return buckets.where(~should_split), sub_buckets

    def _test_pairs(self, buckets: Buckets) -> None:
        """Compare all pairs within each bucket by increasing row offset, vectorised across buckets."""
        rows = buckets.rows
        ends = np.repeat(np.cumsum(buckets.sizes), buckets.sizes)
        fingerprints = self._prints[rows]
        starts = self._starts[rows]
        active = np.arange(len(rows))
        offset = 1
        edges = np.zeros((2, 0), np.int64)
        while len(active := active[active + offset < ends[active]]):
            self.pairs_tested += len(active)
            left = active
            diff_bits = fingerprints[active] ^ fingerprints[active + offset]
            for masks, budget in self._chains:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= self._distance]
            root_pairs = self.roots[np.stack([rows[left], rows[left + offset]])]
            edges = np.hstack([edges, root_pairs[:, root_pairs[0] != root_pairs[1]]])
            offset = offset + 1
            if edges.size > len(self.roots):
                self.roots, edges = union_find(self.roots, edges), edges[:, :0]
        self.roots = union_find(self.roots, edges)


def _split_bits_round_robin(masks: np.ndarray, num_segments: int) -> np.ndarray:
    """Distribute the set bits of each mask round-robin over ``num_segments`` new masks."""
    segment_masks = np.zeros((num_segments, len(masks)), np.uint64)
    remaining = masks.copy()
    for i in range(np.bitwise_count(masks).max()):
        lowest_bit = remaining & -remaining
        segment_masks[i % num_segments] |= lowest_bit
        remaining ^= lowest_bit
    return segment_masks
