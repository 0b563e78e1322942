"""Pigeonhole signatures for set similarity joins: any two similar sets must share one.

The shingle universe is hash-partitioned into segments. Two sets that meet the threshold differ in
at most H shingles. A set allocates 0, 1 or 2 units to each segment: one unit probes for sets with
the same subset in that segment, and two also probe for subsets with one shingle added or removed.
A set that matches none of H + 1 units differs in at least H + 1 shingles (Deng, Li, Wen and Feng,
"An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).

Sets in the same size band use the same segments. A pair is compared in the band of its smaller set,
so each set is assigned to its own band and, if it could have a match there, to the band below.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from viewcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    mix64,
)
from viewcast.llm.shingles import ShingleSets


class Placements(NamedTuple):
    """Assignments of sets to size bands, with one row per set and band."""

    rows: np.ndarray
    below: np.ndarray
    bands: np.ndarray
    n_segments: np.ndarray
    n_units: np.ndarray


class Signatures(NamedTuple):
    """Segment signatures, each a hash of band, segment and subset."""

    placements: Placements
    # One entry per segment of each placement: its signature and its placement index.
    wholes: np.ndarray
    whole_placements: np.ndarray
    # One entry per shingle of each placement: the shingle and its segment's index in ``wholes``.
    shingles: np.ndarray
    shingle_wholes: np.ndarray

    @property
    def deletions(self) -> np.ndarray:
        """The 1-deletion signatures: each segment's signature with one shingle removed."""
        return self.wholes[self.shingle_wholes] - self.shingles


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be in 1 to 100, and shingle_words positive")

    @cached_property
    def _band_starts(self) -> np.ndarray:
        """Band lower bounds. They grow by about 1.5x, or more to keep matches in adjacent bands."""
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(-(-starts[-1] * 100 // min(self.percent, 66)))
        return np.array(starts)

    def place(self, sizes: np.ndarray) -> Placements:
        """Assign sets to size bands, skipping those that can only match an identical set."""
        starts, percent = self._band_starts, self.percent
        nonempty = np.flatnonzero(sizes)
        primary_bands = np.searchsorted(starts, sizes[nonempty], side="right") - 1
        needs_lower_band = (
            sizes[nonempty] * percent <= (starts[primary_bands] - 1) * 100
        )
        rows = np.concatenate([nonempty, nonempty[needs_lower_band]])
        bands = np.concatenate([primary_bands, primary_bands[needs_lower_band] - 1])
        is_lower_band = np.arange(len(rows)) >= len(nonempty)
        band_max_sizes = starts[bands + 1] - 1
        max_match_sizes = np.where(
            is_lower_band, band_max_sizes, sizes[rows] * 100 // percent
        )
        max_differences = (
            (sizes[rows] + max_match_sizes) * (100 - percent) // (100 + percent)
        )
        # Use a third more segments than the band's largest set needs so costly ones can be skipped.
        n_segments = band_max_sizes * (100 - percent) // percent * 4 // 3 + 4
        placements = (rows, is_lower_band, bands, n_segments, max_differences + 1)
        return Placements(*(column[max_differences > 0] for column in placements))

    def sign(self, sets: ShingleSets) -> Signatures:
        placements = self.place(sets.sizes)
        shingles, offsets = sets.take(placements.rows)
        sizes = np.diff(offsets)
        segment_offsets = lengths_to_offsets(placements.n_segments)
        n_segments = np.repeat(placements.n_segments.astype(np.uint64), sizes)
        segments = (((shingles >> 32) * n_segments) >> 32).view(np.int64)
        shingle_segments = np.repeat(segment_offsets[:-1], sizes) + segments
        segment_placements = offsets_to_row_indices(segment_offsets)
        segment_ids = (placements.bands[segment_placements] << 48) + ranges(
            0, placements.n_segments
        )
        segment_hashes = mix64(segment_ids)
        np.add.at(segment_hashes, shingle_segments, shingles)
        return Signatures(
            placements, segment_hashes, segment_placements, shingles, shingle_segments
        )


def allocate(
    signatures: Signatures, first_cost: np.ndarray, second_cost: np.ndarray
) -> np.ndarray:
    """Select each placement's lowest-cost units and return the number allocated to each segment.

    A unit's cost is the number of candidate sets it would generate. A segment's second unit
    requires its first, so its cost is clamped to at least that of the first.
    """
    placements = signatures.placements
    costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
    order = np.lexsort((costs, np.tile(signatures.whole_placements, 2)))
    allocated = np.zeros(len(costs), np.int8)
    allocated[
        order[
            ranges(
                2 * lengths_to_offsets(placements.n_segments)[:-1], placements.n_units
            )
        ]
    ] = 1
    return allocated.reshape(2, -1).sum(axis=0)
