"""Verify candidate pairs between two blocks of documents by exact Jaccard similarity."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewcast.llm.arrays import offsets_to_row_indices
from viewcast.llm.pigeonhole import Similarity
from viewcast.llm.shingles import ShingleSets, Shingles

PAIRS_SCHEMA = "low bigint, high bigint, n_common bigint, n_union bigint"
SUMMARY_SCHEMA = "id bigint, lowest bigint, n_links bigint"

_WORDS_PER_BATCH = 1 << 20


class _VerifiedPairs(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    n_common: np.ndarray
    n_union: np.ndarray


def list_links(similarity: Similarity, rows: pa.Table) -> pa.Table:
    """Return one ``PAIRS_SCHEMA`` row per verified pair."""
    pairs = _verify_pairs(similarity, rows)
    ids = rows["id"].to_numpy()
    low, high = np.sort([ids[pairs.left], ids[pairs.right]], axis=0)
    return pa.table(
        [low, high, *pairs[2:]], names=["low", "high", "n_common", "n_union"]
    )


def summarise_links(similarity: Similarity, rows: pa.Table) -> pa.Table:
    """Return one ``SUMMARY_SCHEMA`` row per document with at least one verified match.

    Each row holds the minimum id of the document's connected component within ``rows``, and its
    number of matches, including their exact duplicates.
    """
    rows = rows.sort_by("id")
    pairs = _verify_pairs(similarity, rows)
    src = np.append(pairs.left, pairs.right)
    dst = np.append(pairs.right, pairs.left)
    n_links = np.zeros(len(rows), np.int64)
    np.add.at(n_links, src, rows["n_copies"].to_numpy()[dst])
    components = np.arange(len(rows))
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
        components = components[components]
    ids = rows["id"].to_numpy()
    return pa.table({"id": ids, "lowest": ids[components], "n_links": n_links}).filter(
        n_links > 0
    )


def _verify_pairs(similarity: Similarity, rows: pa.Table) -> _VerifiedPairs:
    """Keep candidate pairs that meet the Jaccard threshold, comparing shingles, not hashes."""
    left, right = _find_candidate_pairs(similarity, rows)
    shingle_sets = Shingles(
        rows["text"].combine_chunks(), similarity.shingle_words
    ).numbered()
    bitmaps = _build_bitmaps(shingle_sets)
    n_common = np.zeros(len(left), np.int64)
    batch_size = 1 + _WORDS_PER_BATCH // bitmaps.shape[1]
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        n_common[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    n_union = shingle_sets.sizes[left] + shingle_sets.sizes[right] - n_common
    is_match = 100 * n_common >= similarity.percent * n_union
    return _VerifiedPairs(
        left[is_match], right[is_match], n_common[is_match], n_union[is_match]
    )


def _find_candidate_pairs(
    similarity: Similarity, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Find size-compatible pairs where one document is in a posting list that the other probes.

    Pairs within a block are included only when the block is compared with itself.
    """
    postings = defaultdict(int)
    for row, list_keys in enumerate(rows["lists"].to_numpy()):
        for key in list_keys.tolist():
            postings[key] |= 1 << row
    candidates = np.zeros((len(rows), -(-len(rows) // 8)), np.uint8)
    for row, list_keys in enumerate(rows["probes"].to_numpy()):
        bitmap = 0
        for key in list_keys.tolist():
            bitmap |= postings[key]
        candidates[row] = np.frombuffer(
            bitmap.to_bytes(candidates.shape[1], "little"), np.uint8
        )
    candidates = np.unpackbits(candidates, axis=1, count=len(rows), bitorder="little")
    left, right = np.nonzero(np.triu(candidates | candidates.T, 1))
    sizes = rows["size"].to_numpy()
    blocks = rows["block"].to_numpy()
    smaller = np.minimum(sizes[left], sizes[right])
    larger = np.maximum(sizes[left], sizes[right])
    in_scope = (blocks[left] != blocks[right]) | (blocks.min() == blocks.max())
    is_candidate = in_scope & (100 * smaller >= similarity.percent * larger)
    return left[is_candidate], right[is_candidate]


def _build_bitmaps(shingle_sets: ShingleSets) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in more than one set."""
    is_shared = np.bincount(shingle_sets.members) > 1
    member_mask = is_shared[shingle_sets.members]
    words, bits = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_sets.members[member_mask]], 64
    )
    bitmaps = np.zeros((len(shingle_sets.sizes), 1 + is_shared.sum() // 64), np.uint64)
    flat_indices = (
        offsets_to_row_indices(shingle_sets.bounds)[member_mask] * bitmaps.shape[1]
        + words
    )
    np.add.at(bitmaps.reshape(-1), flat_indices, np.uint64(1) << bits.astype(np.uint64))
    return bitmaps
