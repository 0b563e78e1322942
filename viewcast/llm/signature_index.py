"""Build and query an inverted index of segment signatures using shuffles.

There are about as many signatures as words, so one row per signature is too expensive. They are
shuffled as packed records, with one binary value per source and destination. Duplicates are
combined map-side, so even a signature present in every document reaches its bucket only once per
batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from viewcast.llm.arrays import (
    to_byte_array,
    to_list_array,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
    mix64,
)
from viewcast.llm.arrays import to_string_array
from viewcast.llm.frames import compute_num_partitions
from viewcast.llm.kernels import split_batch, ship_package
from viewcast.llm.pigeonhole import Signatures, Similarity, allocate
from viewcast.llm.shingles import Shingles

_PACKED_SCHEMA = "receiver int, records binary"
_PROBES_SCHEMA = (
    "id bigint, text string, size bigint, n_copies bigint,"
    " leader bigint, probes array<bigint>, lists array<bigint>"
)

# Bucket sizes that bound per-task memory usage.
_SHINGLES_PER_SCREENING_BUCKET = 2_000_000
_SHINGLES_PER_INDEX_BUCKET = 250_000

# The signature's low bit flags it as known to be shared; the owner's flags a placement in the lower
# band. Truncating a signature can only cause false positives, so no similar pair is missed.
_POSTING_DTYPE = np.dtype([("signature", "<u4"), ("owner", "<i8")])
_PLACEHOLDER_OWNER = 0
# The key's low bit flags a posting list of sets that have the signature after one deletion.
_POSTING_LIST_DTYPE = np.dtype(
    [("key", "<u8"), ("first", "<i8"), ("length", "<u4"), ("group", "<u4")]
)
_DELETION_FLAG = np.uint64(1)


def count_shared_segments(
    texts: DataFrame, similarity: Similarity, n_shingles: int
) -> DataFrame:
    """Count, per shingle set and band, the segments in which another set has the same subset.

    ``owner`` is the set's digest, with the low bit set for the lower band.
    """
    ship_package(texts.sparkSession)
    n_buckets = compute_num_partitions(
        texts.sparkSession, n_shingles, _SHINGLES_PER_SCREENING_BUCKET
    )
    # A posting's bucket depends on its batch, so sort to get the same batches on task retries.
    return (
        texts.sortWithinPartitions("id")
        .select("text")
        .mapInArrow(
            partial(_emit_segment_postings, similarity, n_buckets), _PACKED_SCHEMA
        )
        .groupBy("receiver")
        .applyInArrow(_find_shared_signature_owners, "owner bigint")
        .groupBy("owner")
        .agg(count("*").alias("n_shared"))
    )


def choose_probes(
    shingle_sets: DataFrame, similarity: Similarity, n_shingles: int
) -> DataFrame:
    """Index subsets and their one-deletion neighbours, then pick each set's cheapest posting lists.

    ``shingle_sets`` has ``id``, ``text``, ``size`` and ``n_copies``. Only sets with a candidate
    are returned. ``probes`` identifies the posting lists a set probes, ``lists`` identifies those
    it is indexed in, and ``leader`` is the minimum id across its probed lists.

    Similar sets find each other symmetrically, so only the one with the shorter lists needs to
    find the pair. A set is therefore pruned from any list longer than the longest one it probes.
    This leaves the posting lists for boilerplate with only the few sets that are mostly boilerplate.
    """
    ship_package(shingle_sets.sparkSession)
    n_buckets = compute_num_partitions(
        shingle_sets.sparkSession, n_shingles, _SHINGLES_PER_INDEX_BUCKET
    )
    grouped = shingle_sets.withColumn(
        "group", pmod(xxhash64("id"), lit(n_buckets)).cast("int")
    )
    collisions = (
        grouped.select("group", "id", "text")
        .groupBy("group")
        .applyInArrow(
            lambda rows: _emit_partial_posting_lists(similarity, n_buckets, rows),
            _PACKED_SCHEMA,
        )
        .groupBy("receiver")
        .applyInArrow(_find_colliding_lists, _PACKED_SCHEMA)
    )
    cogrouped = grouped.groupBy("group").cogroup(collisions.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda rows, lists: _choose_group_probes(similarity, rows, lists),
        _PROBES_SCHEMA,
    )


def _emit_segment_postings(
    similarity: Similarity, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in split_batch(batch["text"])
    ):
        (shingle_sets,) = Shingles(texts, similarity.shingle_words).hashed()
        digests, unique_indices = np.unique(shingle_sets.digests, return_index=True)
        signatures = similarity.sign(shingle_sets.take(unique_indices))
        owners = (
            digests[signatures.placements.rows] & ~1
        ) | signatures.placements.below
        order = np.argsort(signatures.wholes)
        hashes = signatures.wholes[order]
        owners = owners[signatures.whole_placements[order]]
        is_run_start = run_start_mask(hashes)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        # Signatures repeated in this batch are already known to be shared, so salt them by owner.
        # One marker posting with a placeholder owner notifies the signature's unsalted bucket.
        markers = hashes[is_shared & is_run_start]
        shuffle_keys = np.concatenate(
            [np.where(is_shared, hashes ^ mix64(owners), hashes), markers]
        )
        postings = np.zeros(len(shuffle_keys), _POSTING_DTYPE)
        postings["signature"] = np.concatenate(
            [(hashes << 1) | is_shared, markers << 1]
        )
        postings["owner"] = np.concatenate(
            [owners, np.full(len(markers), _PLACEHOLDER_OWNER)]
        )
        yield _pack_records(postings, (shuffle_keys >> 32) % n_buckets)


def _find_shared_signature_owners(bucket: pa.Table) -> pa.Table:
    postings = _unpack_records(bucket, _POSTING_DTYPE)
    order = np.argsort(postings["signature"])
    signatures = postings["signature"][order]
    owners = postings["owner"][order]
    offsets = run_offsets(run_start_mask(signatures))
    has_multiple_owners = np.minimum.reduceat(
        owners, offsets[:-1]
    ) != np.maximum.reduceat(owners, offsets[:-1])
    is_shared = (
        has_multiple_owners[offsets_to_row_indices(offsets)] | (signatures & 1 == 1)
    ) & (owners != _PLACEHOLDER_OWNER)
    signatures = signatures[is_shared]
    owners = owners[is_shared]
    # Deduplicate postings emitted by copies of the same text in different batches.
    order = np.lexsort((owners, signatures))
    return pa.table(
        {"owner": owners[order][run_start_mask(signatures[order], owners[order])]}
    )


def _compute_signatures(similarity: Similarity, rows: pa.Table) -> Signatures:
    (shingle_sets,) = Shingles(
        rows["text"].combine_chunks(), similarity.shingle_words
    ).hashed()
    return similarity.sign(shingle_sets)


def _emit_partial_posting_lists(
    similarity: Similarity, n_buckets: int, rows: pa.Table
) -> pa.Table:
    """Emit one group's partial aggregates (set count and minimum id) for each posting list."""
    signatures = _compute_signatures(similarity, rows)
    ids = rows["id"].to_numpy()[signatures.placements.rows][signatures.whole_placements]
    keys = np.concatenate(
        [signatures.wholes & ~_DELETION_FLAG, signatures.deletions | _DELETION_FLAG]
    )
    posting_ids = np.concatenate([ids, ids[signatures.shingle_wholes]])
    partials, _ = _merge_posting_lists(keys, posting_ids, np.ones(len(keys), np.uint32))
    partials["group"] = rows["group"][0].as_py()
    return pa.Table.from_batches(
        [_pack_records(partials, (partials["key"] >> 32) % n_buckets)]
    )


def _find_colliding_lists(bucket: pa.Table) -> pa.Table:
    """Return, for each group, the posting lists in which its sets collide with other sets.

    Sets collide within a whole-subset list, or between that list and its paired deletion list.
    """
    partials = _unpack_records(bucket, _POSTING_LIST_DTYPE)
    merged, list_indices = _merge_posting_lists(
        partials["key"], partials["first"], partials["length"]
    )
    paired_indices = np.full(len(merged), -1)
    whole_indices = np.flatnonzero(~run_start_mask(merged["key"] >> 1)) - 1
    paired_indices[whole_indices], paired_indices[whole_indices + 1] = (
        whole_indices + 1,
        whole_indices,
    )
    has_exact_match = (merged["key"] & _DELETION_FLAG == 0) & (merged["length"] > 1)
    is_paired = paired_indices[list_indices] >= 0
    has_collision = is_paired | has_exact_match[list_indices]
    collisions = merged.take(
        np.concatenate(
            [list_indices[has_collision], paired_indices[list_indices[is_paired]]]
        )
    )
    groups = np.concatenate(
        [partials["group"][has_collision], partials["group"][is_paired]]
    )
    return pa.Table.from_batches([_pack_records(collisions, groups)])


def _merge_posting_lists(
    keys: np.ndarray, min_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial posting lists. Return the lists sorted by key and each input's index in them."""
    order = np.argsort(keys)
    offsets = run_offsets(run_start_mask(keys[order]))
    merged = np.zeros(len(offsets) - 1, _POSTING_LIST_DTYPE)
    list_indices = np.empty(len(keys), np.int64)
    merged["key"] = keys[order[offsets[:-1]]]
    merged["first"] = np.minimum.reduceat(min_ids[order], offsets[:-1])
    total_lengths = np.add.reduceat(lengths[order], offsets[:-1], dtype=np.int64)
    merged["length"] = np.minimum(total_lengths, np.iinfo(np.uint32).max)
    list_indices[order] = offsets_to_row_indices(offsets)
    return merged, list_indices


class _MatchedLists(NamedTuple):
    """Posting lists found by a key lookup, each with the segment that produced its key."""

    segments: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    def where(self, mask: np.ndarray) -> _MatchedLists:
        return _MatchedLists(*(column[mask] for column in self))


def _choose_group_probes(
    similarity: Similarity, rows: pa.Table, collisions: pa.Table
) -> pa.Table:
    signatures, lists = _compute_signatures(similarity, rows), _unpack_records(
        collisions, _POSTING_LIST_DTYPE
    )
    list_keys, unique_indices = np.unique(lists["key"], return_index=True)
    lists, n_segments = lists.take(unique_indices), len(signatures.wholes)

    def find_lists(keys: np.ndarray, segments: np.ndarray) -> _MatchedLists:
        positions = np.searchsorted(list_keys, keys)
        hits = np.flatnonzero(positions < len(list_keys))
        hits = hits[list_keys[positions[hits]] == keys[hits]]
        return _MatchedLists(
            segments[hits],
            lists["first"][positions[hits]],
            lists["length"][positions[hits]],
        )

    def compute_cost(matches: _MatchedLists) -> np.ndarray:
        return np.bincount(matches.segments, matches.lengths, n_segments)

    exact_lists = find_lists(signatures.wholes & ~_DELETION_FLAG, np.arange(n_segments))
    superset_lists = find_lists(
        signatures.wholes | _DELETION_FLAG, np.arange(n_segments)
    )
    subset_lists = find_lists(
        signatures.deletions & ~_DELETION_FLAG, signatures.shingle_wholes
    )
    deletion_lists = find_lists(
        signatures.deletions | _DELETION_FLAG, signatures.shingle_wholes
    )
    allocation = allocate(
        signatures,
        np.maximum(compute_cost(exact_lists) - 1, 0),
        compute_cost(superset_lists) + compute_cost(subset_lists),
    )
    requirements = [(exact_lists, 1), (superset_lists, 2), (subset_lists, 2)]
    probed_lists = [
        matches.where(allocation[matches.segments] >= min_units)
        for matches, min_units in requirements
    ]

    segment_rows = signatures.placements.rows[signatures.whole_placements]
    leaders = rows["id"].to_numpy().copy()
    max_lengths = np.zeros(len(rows), np.uint32)
    for matches in probed_lists:
        np.minimum.at(leaders, segment_rows[matches.segments], matches.firsts)
        np.maximum.at(max_lengths, segment_rows[matches.segments], matches.lengths)
    retained_lists = [
        indexed.where(indexed.lengths <= max_lengths[segment_rows[indexed.segments]])
        for indexed in (exact_lists, deletion_lists)
    ]
    probes = _list_ids_by_row(probed_lists, segment_rows, len(rows))
    result = (
        rows.select(["id", "text", "size", "n_copies"])
        .append_column("leader", pa.array(leaders))
        .append_column("probes", probes)
        .append_column(
            "lists", _list_ids_by_row(retained_lists, segment_rows, len(rows))
        )
    )
    return result.filter(np.diff(probes.offsets.to_numpy()) > 0)


def _list_ids_by_row(
    matches: list[_MatchedLists], segment_rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return each row's distinct posting list ids, derived from a list's minimum id and length.

    This deduplicates the many lists that contain the same sets. An id collision between different
    lists only adds candidates.
    """
    segments, min_ids, lengths = map(np.concatenate, zip(*matches))
    row_indices = segment_rows[segments]
    list_ids = (mix64(min_ids) + lengths).view(np.int64)
    order = np.lexsort((list_ids, row_indices))
    order = order[run_start_mask(row_indices[order], list_ids[order])]
    return to_list_array(
        list_ids[order], np.searchsorted(row_indices[order], np.arange(n_rows + 1))
    )


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    # Downcast because NumPy uses radix sort for small integer types.
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(run_start_mask(bucket_ids[order]))
    packed = to_string_array(records.take(order), offsets, pa.binary())
    unique_bucket_ids = bucket_ids[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        [pa.array(unique_bucket_ids), packed], ["receiver", "records"]
    )


def _unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    buffers = [to_byte_array(chunk)[0] for chunk in rows["records"].chunks]
    return np.concatenate([np.zeros(0, np.uint8), *buffers]).view(dtype)
