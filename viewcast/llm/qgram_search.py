"""Approximate search for many short, possibly overlapping passages in one long string.

A passage of n characters that aligns with k edits preserves at least n + 1 - q(k + 1) q-grams,
and these lie on k + 1 adjacent diagonals. The items containing the passages are therefore indexed
in full, q-gram hits are counted in a sliding window along overlapping bands of diagonals, and
only passages that reach the bound are aligned (Rasmussen, Stoye and Myers, "Efficient q-Gram
Filters for Finding All ε-Matches over a Given Length", 2006). The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from viewcast.llm.arrays import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    slices_by_weight,
)

_HIT_BATCH_SIZE = 1 << 17
_BAND_BATCH_SIZE = 1 << 11
_ROW_BATCH_SIZE = 12
_MAX_SLOT_BITS = 24


@dataclass(frozen=True)
class PassageIndex:
    """A q-gram hash index over concatenated item code points, with passages sorted by start."""

    q: int
    codes: np.ndarray
    item_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    # The hit threshold per passage, and the lowest threshold among passages covering each position.
    needed: np.ndarray
    least_needed: np.ndarray
    slot_bits: int
    slot_bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls,
        items: Sequence[str],
        q: int,
        error_percent: int,
        passages: Sequence[np.ndarray] | None = None,
    ) -> PassageIndex:
        """Build an index from one or more items, which must not contain U+0000.

        ``passages`` holds (start, length) rows for each item, with lengths of at least ``q``. By
        default each item is one passage. A passage's edit budget is ``error_percent`` of its
        length, capped so that at least one of its q-grams is preserved.
        """
        codes = np.frombuffer("".join(items).encode("utf-32-le"), "<u4")
        sizes = np.fromiter(map(len, items), np.int64)
        item_offsets = lengths_to_offsets(sizes)
        if passages is None:
            passages = [np.array([[0, size]]) for size in sizes]
        spans = np.concatenate(passages, dtype=np.int32)
        spans[:, 0] += np.repeat(item_offsets[:-1], list(map(len, passages)))
        starts, lengths = spans[np.argsort(spans[:, 0], kind="stable")].T.copy()
        budgets = np.minimum(lengths * error_percent // 100, lengths // q - 1)
        thresholds = lengths + 1 - q * (budgets + 1)
        min_thresholds = _min_over_ranges(
            starts, starts + lengths - q + 1, thresholds, len(codes)
        )
        positions = ranges(item_offsets[:-1], sizes - q + 1)
        bits = min(len(positions).bit_length() + 3, _MAX_SLOT_BITS)
        slots = _hash_qgrams(codes, q, bits)[positions]
        slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << bits)
        ).astype(np.int32)
        postings = positions[np.argsort(slots)].astype(np.int32)
        return cls(
            q,
            codes,
            item_offsets,
            starts,
            lengths,
            budgets,
            thresholds,
            min_thresholds,
            bits,
            slot_offsets,
            postings,
        )

    def items_of(self, passages: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.item_bounds, self.starts[passages], side="right") - 1
        )

    @cached_property
    def stripe(self) -> int:
        """Stripe width in diagonals, above any match's drift. A band is two adjacent stripes."""
        return int(self.budgets.max()) + 1

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return (passage, start, end, edits) rows for the best alignment in each matching band."""
        matches = [np.zeros((0, 4), np.int64)]
        for passages, diagonals in self._promising_bands(text):
            for start in range(0, len(passages), _BAND_BATCH_SIZE):
                batch = slice(start, start + _BAND_BATCH_SIZE)
                matches.append(self._align(text, passages[batch], diagonals[batch]))
        return np.concatenate(matches)

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band that meets the hit threshold."""
        width = int(self.lengths.max())
        stripe = self.stripe
        n_codes = len(self.codes)
        position_bits = (n_codes + width).bit_length()
        slots = _hash_qgrams(text, self.q, self.slot_bits)
        slot_starts = self.slot_bounds.take(slots)
        counts = self.slot_bounds[1:].take(slots) - slot_starts
        for chunk in slices_by_weight(counts, _HIT_BATCH_SIZE):
            # Overlap chunks by the longest match so that all hits of a match fall in one chunk.
            chunk = slice(chunk.start, chunk.stop + width + stripe)
            text_positions = np.flatnonzero(counts[chunk]) + chunk.start
            item_positions = self.places.take(
                ranges(slot_starts[text_positions], counts[text_positions])
            )
            stripes = (
                np.repeat(text_positions + n_codes, counts[text_positions])
                - item_positions
            ) // stripe
            # Each hit counts in two bands. Its low bit is set in the band that starts at its stripe.
            hits = ((stripes << position_bits) + item_positions) << 1
            hits = np.concatenate([hits + 1, hits - (2 << position_bits)])
            hits.sort()
            for passages, bands in self._reaching_bound(hits, position_bits, width):
                diagonals = bands * stripe - n_codes + self.starts[passages]
                is_candidate = np.zeros(len(passages), bool)
                for start in range(0, len(passages), _BAND_BATCH_SIZE):
                    batch = slice(start, start + _BAND_BATCH_SIZE)
                    is_candidate[batch] = self._enough_trigrams(
                        text, passages[batch], diagonals[batch]
                    )
                yield passages[is_candidate], diagonals[is_candidate]

    def _reaching_bound(
        self, hits: np.ndarray, position_bits: int, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages and bands that meet the q-gram hit threshold.

        Scans hits sorted by band and position, trying each as the first hit of a passage.
        """
        cells, max_span = hits >> 1, width - self.q
        positions = cells & ((1 << position_bits) - 1)
        window_ends = np.arange(-1, len(cells) - 1) + self.least_needed.take(positions)
        spans = cells.take(window_ends, mode="clip") - cells
        dense_hits = np.flatnonzero(spans <= max_span)
        # The passage must start after the previous hit and still cover the last required hit.
        gaps = np.where(
            dense_hits > 0, cells[dense_hits] - cells[dense_hits - 1] - 1, max_span
        )
        min_starts = positions[dense_hits] - np.minimum(
            gaps, max_span - spans[dense_hits]
        )
        first_passages = np.searchsorted(self.starts, min_starts.astype(np.int32))
        counts = (
            np.searchsorted(
                self.starts, positions[dense_hits].astype(np.int32), side="right"
            )
            - first_passages
        )
        first_stripe_cumsum = lengths_to_offsets(hits & 1)
        for batch in slices_by_weight(counts, _HIT_BATCH_SIZE):
            passages = ranges(first_passages[batch], counts[batch])
            first_hits = np.repeat(dense_hits[batch], counts[batch])
            last_positions = self.starts[passages] + self.lengths[passages] - self.q
            limits = cells[first_hits] - positions[first_hits] + last_positions
            last_hits = first_hits + self.needed[passages] - 1
            meets_threshold = (last_hits < len(cells)) & (
                cells.take(last_hits, mode="clip") <= limits
            )
            passages = passages[meets_threshold]
            first_hits = first_hits[meets_threshold]
            stops = np.searchsorted(cells, limits[meets_threshold], side="right")
            # Candidates with hits only in the second stripe are handled by the next band.
            has_first_stripe_hit = (
                first_stripe_cumsum[stops] > first_stripe_cumsum[first_hits]
            )
            yield passages[has_first_stripe_hit], cells[
                first_hits[has_first_stripe_hit]
            ] >> position_bits

    def _enough_trigrams(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Check each band against the threshold for q = 3, which one shared word does not meet.

        A match with a hit in the band's first stripe stays within one stripe on either side of it.
        Nearby passages in the same band are compared as one contiguous span of their item.
        """
        starts = self.starts[passages]
        lengths = self.lengths[passages]
        band_width = 3 * self.stripe
        shifts = diagonals - self.stripe - starts
        is_run_start = run_start_mask(shifts, starts // lengths.max())
        run_starts = np.flatnonzero(is_run_start)
        min_starts = np.minimum.reduceat(starts, run_starts)
        sizes = (
            np.maximum.reduceat(starts + lengths, run_starts) - min_starts + band_width
        )
        pattern_codes = self.codes.take(ranges(min_starts, sizes), mode="clip")[
            :-band_width
        ]
        text_codes = text.take(
            ranges(min_starts + shifts[run_starts], sizes), mode="clip"
        )
        trigram_hits = np.zeros(len(pattern_codes) - 2, bool)
        for diagonal in range(band_width):
            is_equal = (
                pattern_codes == text_codes[diagonal : diagonal + len(pattern_codes)]
            )
            trigram_hits |= is_equal[:-2] & is_equal[1:-1] & is_equal[2:]
        hit_cumsum = lengths_to_offsets(trigram_hits)
        offsets = (
            starts
            + (lengths_to_offsets(sizes)[:-1] - min_starts)[np.cumsum(is_run_start) - 1]
        )
        thresholds = lengths + 1 - 3 * (self.budgets[passages] + 1)
        return hit_cumsum[offsets + lengths - 2] - hit_cumsum[offsets] >= thresholds

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Align full passages by banded edit distance, padding each band by a stripe on both sides.

        Each cell encodes ``edits * band_width + start``, so the minimum also tracks its starting
        diagonal. The edit count never decreases between rows, so a passage is pruned as soon as it
        exceeds its budget.
        """
        band_width = 4 * self.stripe
        origins = diagonals - self.stripe
        starts = np.arange(band_width, dtype=np.int32)[:, None]
        cells = np.tile(starts, len(passages))
        steps = [1 << bit for bit in range(self.stripe.bit_length())]
        for row_offset in range(0, int(self.lengths[passages].max()), _ROW_BATCH_SIZE):
            text_positions = (
                origins
                + np.arange(row_offset, row_offset + _ROW_BATCH_SIZE + band_width)[
                    :, None
                ]
            )
            in_bounds = (text_positions >= 0) & (text_positions < len(text))
            text_codes = np.where(in_bounds, text.take(text_positions, mode="clip"), 0)
            item_positions = self.starts[passages] + row_offset
            remaining = self.lengths[passages] - row_offset
            for row in range(_ROW_BATCH_SIZE):
                pattern_codes = self.codes.take(item_positions + row, mode="clip")
                next_cells = cells + (
                    text_codes[row : row + band_width] != pattern_codes
                ) * np.int32(band_width)
                np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
                # Power-of-two steps combine to cover any run of insertions within the edit budget.
                for step in steps:
                    np.minimum(
                        next_cells[step:],
                        next_cells[:-step] + step * band_width,
                        out=next_cells[step:],
                    )
                cells = np.where(row < remaining, next_cells, cells)
            within_budget = cells.min(axis=0) // band_width <= self.budgets[passages]
            passages = passages[within_budget]
            origins = origins[within_budget]
            cells = cells.compress(within_budget, axis=1)
            if not len(passages):
                break
        edits, start = np.divmod(cells.min(axis=0), band_width)
        ends = origins + cells.argmin(axis=0) + self.lengths[passages]
        return np.column_stack([passages, origins + start, ends, edits])


def _min_over_ranges(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum value among the ranges covering each position, or 1 if there are none."""
    minimums = np.ones(size, np.int32)
    for value in np.unique(values)[::-1]:
        start_counts, stop_counts = (
            np.bincount(endpoints[values == value], minlength=size + 1)
            for endpoints in (starts, stops)
        )
        minimums[np.cumsum(start_counts - stop_counts)[:-1] > 0] = value
    return minimums


def _hash_qgrams(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only add false positives."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - bits)
