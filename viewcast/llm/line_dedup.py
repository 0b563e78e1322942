"""Corpus-wide deduplication of paragraphs, lines or sentences."""

from __future__ import annotations

from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from viewcast.checkpoints import checkpointed
from viewcast.functions.names import column_named
from viewcast.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
    mix64,
    to_struct_array,
)
from viewcast.llm.frames import (
    beside,
    deduplicate_by_id,
    compute_num_partitions,
    scratch_folder,
    materialize,
    materialize_with_metrics,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.word_windows import (
    cut_segments,
    cut_windows,
    flag_repeated_digests,
    word_hashes,
)
from viewcast.llm.words import Words
from viewcast.operators.joins import salted_join

Unit = Literal["paragraph", "line", "sentence"]

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_UNITS_SCHEMA = (
    "array<struct<digest_a: bigint, digest_b: bigint, start: int, end: int,"
    " n_words: int, seen_above: boolean>>"
)
_WINDOW_FIELDS = (
    "digest_a: bigint, digest_b: bigint, start: int, end: int, seen_above: boolean"
)
_WINDOWS_SCHEMA = f"array<struct<{_WINDOW_FIELDS}>>"
_SEGMENTS_SCHEMA = f"array<struct<{_WINDOW_FIELDS}, anchor: bigint>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SENTENCE_END = "[.!?…。！？][\"')\\]”’»]*$"

# A group of fragments is skewed if it fills over a quarter of a shuffle partition, with the
# partition size capped at this many rows.
_ROWS_PER_PARTITION = 2_000_000
_SAMPLES_PER_PARTITION = 400


def remove_repeated_units(
    documents: DataFrame,
    unit: Unit = "line",
    min_words: int = 1,
    rank_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    passages: bool = False,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Paragraphs end at blank lines. ``sentence`` splits lines further at sentence boundaries, which
    also finds passages pasted into the middle of a line. Units are compared by a 128-bit digest of
    their NFKC-normalized, lowercased words. Occurrences are ordered by ``rank_column`` (ascending,
    nulls last), then by id, then by offset. Consecutive duplicates form one span, which is removed
    if it has at least ``min_words`` words; this preserves short phrases that recur by chance.

    With ``passages``, any ``min_words`` consecutive words that also occur earlier are removed too,
    regardless of unit boundaries. A duplicate is then measured by its full length and removed from
    its first word to its last. Periodic text keeps one repetition. Adjacent spans are merged.

    The spans and their trailing whitespace are removed from the text column. ``removed`` lists them
    as ``start`` and ``end`` code point offsets into the original text, and ``n_removed_chars`` is
    their total length. These replace columns of the same names; other columns pass through.

    Null and empty texts are unchanged, long texts are not truncated, and empty input gives empty
    output. Among rows that share an id, only the one whose text sorts last is returned. Rows with a
    null id are excluded from deduplication and returned unchanged.
    """
    if unit not in get_args(Unit):
        raise ValueError(f"unit must be one of {get_args(Unit)}, not {unit!r}")
    if passages and min_words < 1:
        raise ValueError(f"passages need a min_words of at least 1, not {min_words}")
    spark = documents.sparkSession
    key = column_named(id_column)
    documents = deduplicate_by_id(documents, id_column, text_column)
    texts = documents.where(key.isNotNull()).select(
        key.alias("key"),
        *_build_rank_columns(key, rank_column),
        clean_text_column(text_column).alias("text"),
    )
    with scratch_folder(spark) as scratch:
        duplicates = _find_duplicate_runs(texts, unit, min_words, scratch)
        if passages:
            duplicates = duplicates.union(
                _find_duplicate_passages(texts, min_words, scratch)
            )
        spans = materialize(_merge_spans(duplicates))

    spans_column = unique_column_name(documents)
    spans_or_empty = coalesce("spans", array().cast(_SPANS_SCHEMA)).alias(spans_column)
    joined = beside(documents, key, spans).select("row.*", spans_or_empty)
    kernel_input = struct(
        clean_text_column(text_column).alias("text"), col(spans_column).alias("spans")
    )
    deduplicated_text = apply_kernel(spark, _remove_spans, kernel_input, "string")
    n_chars = aggregate(
        spans_column, lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    result = struct(
        when(column_named(text_column).isNotNull(), deduplicated_text).alias(
            text_column
        ),
        col(spans_column).alias("removed"),
        n_chars.cast("bigint").alias("n_removed_chars"),
    )
    return with_struct_fields(joined, result).drop(spans_column)


def _build_rank_columns(key: Column, rank_column: str | None) -> list[Column]:
    """Return the ``rank`` sort column, or no columns if documents are ordered by key alone."""
    if rank_column is None:
        return []
    rank = column_named(rank_column)
    sort_key = struct(rank.isNull().alias("last"), rank.alias("rank"), key.alias("key"))
    return [sort_key.alias("rank")]


def _get_rank_column(fragments: DataFrame) -> Column:
    return col("rank" if "rank" in fragments.columns else "key")


def _find_duplicate_runs(
    texts: DataFrame, unit: Unit, min_words: int, folder: str
) -> DataFrame:
    """Return the key, start and end of runs of duplicate units with at least ``min_words`` words."""
    spark = texts.sparkSession
    unit_array = apply_kernel(
        spark, partial(cut_units, unit=unit), col("text"), _UNITS_SCHEMA
    )
    with scratch_folder(spark) as scratch:
        duplicates = _later_occurrences(_explode_fragments(texts, unit_array), scratch)
        return materialize(_find_long_runs(duplicates, min_words), folder)


def _find_duplicate_passages(texts: DataFrame, size: int, folder: str) -> DataFrame:
    """Return the key, start and end of spans covering exactly the duplicate ``size``-word windows.

    Identical windows lie in segments with the same anchor. A segment that matches an earlier one is
    a duplicate in full. The remaining segments are exploded to one row per window only where they
    share an anchor, such as at the edges of a duplicate passage.
    """
    spark = texts.sparkSession
    span_columns = ["key", "start", "end"]
    segments = _find_shared_segments(texts, size, folder)
    candidates = beside(
        texts, col("key"), _merge_spans(segments.where(~col("later"))), "inner"
    )
    window_array = apply_kernel(
        spark, partial(cut_windows, size=size), struct("text", "spans"), _WINDOWS_SCHEMA
    )
    with scratch_folder(spark) as scratch:
        windows = _explode_fragments(candidates.select("row.*", "spans"), window_array)
        duplicate_windows = materialize(
            _later_occurrences(windows, scratch).select(*span_columns), folder
        )
    return segments.where("later").select(*span_columns).union(duplicate_windows)


def _find_shared_segments(texts: DataFrame, size: int, folder: str) -> DataFrame:
    """Return duplicate (``later``) segments, plus first occurrences that may share an anchor."""
    spark = texts.sparkSession
    segment_array = apply_kernel(
        spark, partial(cut_segments, size=size), col("text"), _SEGMENTS_SCHEMA
    )
    with scratch_folder(spark) as scratch:
        segments = _mark_duplicates(
            _explode_fragments(texts, segment_array), "anchor", scratch
        )
        shared_segments = segments.where(col("later") | ~col("alike"))
        return materialize(
            shared_segments.select("key", "start", "end", "later"), folder
        )


def _explode_fragments(texts: DataFrame, fragments: Column) -> DataFrame:
    doc_columns = [name for name in ("key", "rank") if name in texts.columns]
    return texts.select(*doc_columns, fragments.alias("pieces")).select(
        *doc_columns, inline("pieces")
    )


def _later_occurrences(fragments: DataFrame, folder: str) -> DataFrame:
    return _mark_duplicates(fragments, "digest_a", folder).where("later")


def _mark_duplicates(fragments: DataFrame, group_column: str, folder: str) -> DataFrame:
    """Flag duplicate fragments as ``later``, and groups known to have one digest as ``alike``.

    Identical fragments must have the same ``group_column`` value. Duplicates within a document need
    no shuffle; other fragments need one. Only skewed groups, which would overload a task, go
    through a join instead.
    """
    fragments, metrics = materialize_with_metrics(
        fragments, folder, n=count_if(~col("seen_above"))
    )
    first_in_doc = fragments.where(~col("seen_above"))
    skewed_keys = broadcast(
        _find_skewed_groups(first_in_doc, group_column, metrics["n"])
    )
    non_skewed = _mark_duplicates_by_sort(
        first_in_doc.join(skewed_keys, group_column, "left_anti"), group_column
    )
    skewed = _mark_duplicates_by_join(
        materialize(first_in_doc.join(skewed_keys, group_column, "left_semi"), folder)
    )
    in_doc_duplicates = fragments.where("seen_above").withColumn("later", lit(True))
    return non_skewed.unionByName(
        skewed.unionByName(in_doc_duplicates).withColumn("alike", lit(False))
    )


def _find_skewed_groups(
    fragments: DataFrame, group_column: str, n_fragments: int
) -> DataFrame:
    """Find skewed group keys by sampling, at most about four per partition.

    The sample affects only load balancing, not the deduplication result.
    """
    n_partitions = compute_num_partitions(
        fragments.sparkSession, n_fragments, _ROWS_PER_PARTITION
    )
    fraction = min(1.0, _SAMPLES_PER_PARTITION * n_partitions / max(n_fragments, 1))
    counts = (
        fragments.select(group_column)
        .sample(fraction=fraction, seed=0)
        .groupBy(group_column)
        .count()
    )
    return checkpointed(
        counts.where(col("count") > _SAMPLES_PER_PARTITION / 4).select(group_column)
    )


def _mark_duplicates_by_sort(fragments: DataFrame, group_column: str) -> DataFrame:
    """Flag duplicates with window functions, shuffling each group to a single task."""
    earliest = F.min(_get_rank_column(fragments)).over(
        Window.partitionBy(group_column, *_DIGEST_COLUMNS)
    )
    return (
        fragments.repartition(group_column)
        .withColumn("later", _is_later_occurrence(fragments, earliest))
        .withColumn(
            "alike", count_if(~col("later")).over(Window.partitionBy(group_column)) == 1
        )
    )


def _mark_duplicates_by_join(fragments: DataFrame) -> DataFrame:
    """Flag duplicates in skewed groups with a salted join.

    Partial aggregation emits one row per task for each digest, however often it occurs.
    """
    earliest = (
        fragments.groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min(_get_rank_column(fragments)).alias("earliest"), count("*").alias("n")
        )
        .where(col("n") > 1)
        .drop("n")
    )
    is_duplicate = _is_later_occurrence(
        fragments, coalesce("earliest", _get_rank_column(fragments))
    )
    joined = salted_join(fragments, earliest, _DIGEST_COLUMNS, "left")
    return joined.withColumn("later", is_duplicate).drop("earliest")


def _is_later_occurrence(fragments: DataFrame, earliest: Column) -> Column:
    return _get_rank_column(fragments) != earliest


def _find_long_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent duplicates into runs and keep those with at least ``min_words`` words.

    This takes one sorted pass, and each window partition is bounded by the size of its document.
    """
    window = Window.partitionBy("key").orderBy("start")
    run_columns = {
        "opens": ~lag("end").over(window).eqNullSafe(col("start")),
        "closes": ~lead("start").over(window).eqNullSafe(col("end")),
        "words_so_far": F.sum("n_words").over(window),
    }

    def get_run_start_value(value: Column) -> Column:
        return last(when(col("opens"), value), ignorenulls=True).over(window)

    start = get_run_start_value(col("start"))
    n_words = col("words_so_far") - get_run_start_value(
        col("words_so_far") - col("n_words")
    )
    return (
        duplicates.withColumns(run_columns)
        .withColumns({"start": start, "n_words": n_words})
        .where(col("closes") & (col("n_words") >= min_words))
        .select("key", "start", "end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one sorted ``spans`` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        spans.withColumn("opens", col("start") > max_previous_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(span.alias("span"))
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def cut_units(texts: pa.Array, unit: Unit) -> pa.ListArray:
    """Split texts into units, each from its first word to the next unit or the end of the text."""
    words = Words.of(texts)
    word_offsets = run_offsets(_unit_start_mask(words, unit))
    n_words = np.diff(word_offsets)
    unit_offsets = np.searchsorted(word_offsets, words.bounds)
    rows = offsets_to_row_indices(unit_offsets)
    position_hashes = mix64(ranges(0, n_words))
    digest_a, digest_b = (
        row_sums(mix64(hashes + position_hashes), word_offsets).view(np.int64)
        for hashes in word_hashes(words)
    )
    text_offsets = words.in_characters(words.text_bounds)
    starts = words.in_characters(words.starts[word_offsets[:-1]])
    ends = np.minimum(np.append(starts, text_offsets[-1])[1:], text_offsets[rows + 1])
    units = to_struct_array(
        digest_a=digest_a,
        digest_b=digest_b,
        start=(starts - text_offsets[rows]).astype(np.int32),
        end=(ends - text_offsets[rows]).astype(np.int32),
        n_words=n_words.astype(np.int32),
        seen_above=flag_repeated_digests(digest_a, digest_b, rows),
    )
    return to_list_array(units, unit_offsets)


def _unit_start_mask(words: Words, unit: Unit) -> np.ndarray:
    """Return a boolean mask of the words that start a unit."""
    line_numbers = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    is_start = np.zeros(len(line_numbers) + 1, bool)
    is_start[1:-1] = np.diff(line_numbers) >= (2 if unit == "paragraph" else 1)
    is_start[words.bounds] = True
    if unit == "sentence":
        ends_sentence = pc.match_substring_regex(words.vocabulary, _SENTENCE_END)
        is_start[1:] |= ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
    return is_start[:-1]


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    def remove_from_text(text: str, spans: list[dict[str, int]]) -> str:
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    return pa.array([remove_from_text(**row) for row in rows.to_pylist()], pa.string())
