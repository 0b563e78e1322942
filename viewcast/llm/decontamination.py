"""Detect benchmark contamination in a corpus, including reformatted or lightly edited text."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from viewcast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    to_struct_array,
)
from viewcast.llm.frames import (
    beside,
    materialize,
    materialize_with_metrics,
    clean_text_column,
    unique_column_name,
)
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.qgram_search import PassageIndex

_OVERLAPS_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_SPACE = ord(" ")


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap search settings. Lengths refer to normalised text (lowercase, single-spaced)."""

    # Every substring of this length in an item is a passage. A shorter item is itself a passage.
    passage_chars: int = 100
    # Shorter items are skipped because they occur in uncontaminated text by chance.
    min_item_chars: int = 32
    error_percent: int = 10
    q: int = 8
    # Approximate size of each broadcast block of items, in multiples of passage_chars. Each
    # additional block requires another pass over the corpus.
    block_passages: int = 50_000
    # Word n-grams of this size are also passages if shorter, extended to at least min_item_chars.
    passage_words: int = 13

    def __post_init__(self) -> None:
        if not 1 < self.q <= self.min_item_chars <= self.passage_chars:
            raise ValueError(
                "settings must keep 1 < q <= min_item_chars <= passage_chars"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_column: str = "text",
    output_column: str = "overlaps",
) -> DataFrame:
    """Add a column listing the spans in each document that match a benchmark passage.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Matching ignores case,
    punctuation and whitespace. A passage can start anywhere in its item and matches within an edit
    distance limit, so the span of a partial quote may include a few surrounding characters. The
    output column overwrites any existing column of the same name. It is a sorted array of
    ``item_id``, ``start`` and ``end`` (code point offsets in the original text, end exclusive) and
    ``edits``. Overlapping matches for the same item are merged and report the minimum edit count.

    Each row is searched independently and in full, so duplicate rows get identical results and
    empty input gives empty output. A null or empty text, or an empty benchmark, yields no overlaps.
    Benchmark items are deduplicated, but identical texts with different ids are all reported. Items
    whose text is null or shorter than ``min_item_chars`` never match. A null item id is reported
    as null. Other columns pass through.
    """
    text = clean_text_column(text_column)
    blocks = _build_item_blocks(benchmark, settings)
    if len(blocks) == 1:
        return documents.withColumn(
            output_column, _find_block_overlaps(text, blocks[0], settings)
        )
    digest = unhex(sha2(text, 256))
    block_matches = [
        materialize(
            documents.select(
                digest.alias("key"),
                _find_block_overlaps(text, block, settings).alias("found"),
            )
            .select("key", inline("found"))
            .distinct()
        )
        for block in blocks
    ]
    merged_matches = _merge_block_matches(reduce(DataFrame.union, block_matches))
    overlaps = coalesce("found", array().cast(_OVERLAPS_SCHEMA)).alias(output_column)
    return beside(documents.drop(output_column), digest, merged_matches).select(
        "row.*", overlaps
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, unchanged. Null and empty texts are kept."""
    temp_column = unique_column_name(documents)
    with_overlaps = find_overlaps(
        documents, benchmark, settings, text_column, temp_column
    )
    return with_overlaps.where(F.size(temp_column) == 0).drop(temp_column)


def _build_item_blocks(
    benchmark: DataFrame, settings: OverlapSettings
) -> list[DataFrame]:
    """Normalise and deduplicate items, then hash-partition them into broadcast-sized blocks."""
    normalised = apply_kernel(
        benchmark.sparkSession, _normalise_items, clean_text_column("text"), "string"
    )
    items, metrics = materialize_with_metrics(
        benchmark.select(col("item_id").cast("bigint"), normalised.alias("folded"))
        .where(length("folded") >= settings.min_item_chars)
        .distinct(),
        n_chars=F.sum(length("folded")),
    )
    block_chars = settings.block_passages * settings.passage_chars
    n_blocks = max(1, -(-(metrics["n_chars"] or 0) // block_chars))
    block_id = pmod(xxhash64("item_id", "folded"), lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def _find_block_overlaps(
    text: Column, block: DataFrame, settings: OverlapSettings
) -> Column:
    spark = block.sparkSession
    item_table = block.toArrow().sort_by("item_id", null_placement="at_start")
    if not len(item_table):
        return array().cast(_OVERLAPS_SCHEMA)
    item_texts = item_table["folded"].to_pylist()
    passages = [_passage_ranges(item, settings) for item in item_texts]
    index = PassageIndex.of(item_texts, settings.q, settings.error_percent, passages)
    item_ids = (
        item_table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    broadcast = spark.sparkContext.broadcast((index, item_ids))
    return apply_kernel(
        spark,
        lambda texts: _search_batch(texts, *broadcast.value),
        text,
        _OVERLAPS_SCHEMA,
    )


def _merge_block_matches(matches: DataFrame) -> DataFrame:
    """Merge matches into one sorted array per distinct text, as an item id can span blocks."""
    window = Window.partitionBy("key", "item_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {"start": F.min, "end": F.max, "edits": F.min}
    return (
        matches.withColumn("opens", col("start") > previous_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("key", "item_id", "run")
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .groupBy("key")
        .agg(collect_list(struct("item_id", "start", "end", "edits")).alias("found"))
        .withColumn("found", sort_array("found"))
    )


def _normalise_items(texts: pa.Array) -> pa.Array:
    return pa.array(map(fold, texts.to_pylist()), pa.string())


def _passage_ranges(item: str, settings: OverlapSettings) -> np.ndarray:
    """Return a (start, length) row for each passage of a normalised item."""
    size = min(settings.passage_chars, len(item))
    n_words = settings.passage_words
    starts = np.arange(len(item) - size + 1)
    char_ranges = np.column_stack([starts, np.full_like(starts, size)])
    word_offsets = lengths_to_offsets(
        np.array([len(word) + 1 for word in item.split(" ")])
    )
    lengths = np.maximum(
        word_offsets[n_words:] - 1 - word_offsets[:-n_words], settings.min_item_chars
    )
    word_ranges = np.column_stack(
        [np.minimum(word_offsets[:-n_words], len(item) - lengths), lengths]
    )
    return np.concatenate([char_ranges, word_ranges[lengths < size]], dtype=np.int32)


def _search_batch(
    texts: pa.Array, index: PassageIndex, item_ids: pa.DictionaryArray
) -> pa.Array:
    """Search a batch as one string, with enough U+0000 padding that no match spans two texts."""
    strings, gap = texts.to_pylist(), index.stripe
    lengths = np.fromiter(map(len, strings), np.int64)
    text_starts = lengths_to_offsets(lengths + gap)
    codes = _normalise_code_points((" " * gap).join([*strings, ""]))
    codes[text_starts[1:, None] - 1 - np.arange(gap)] = 0
    source_offsets = _indices_without_repeated_spaces(codes)
    passages, starts, ends, edits = index.search(codes[source_offsets]).T
    midpoints = source_offsets.take((starts + ends) // 2, mode="clip")
    rows = np.searchsorted(text_starts, midpoints, side="right") - 1
    starts = np.maximum(source_offsets.take(starts, mode="clip") - text_starts[rows], 0)
    ends = np.minimum(
        source_offsets.take(ends - 1, mode="clip") + 1 - text_starts[rows],
        lengths[rows],
    )
    rows, item_indices, starts, ends, edits = _merge_overlapping_matches(
        rows, item_ids.indices.to_numpy()[index.items_of(passages)], starts, ends, edits
    )
    matches = to_struct_array(
        item_id=item_ids.dictionary.take(item_indices),
        start=starts,
        end=ends,
        edits=edits,
    )
    return to_list_array(matches, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _merge_overlapping_matches(*matches: np.ndarray) -> list[np.ndarray]:
    """Sort by (row, item, start, end, edits) and merge overlapping or adjacent spans per item."""
    order = np.lexsort(matches[::-1])
    rows, items, starts, ends, edits = (column[order] for column in matches)
    # Offset each (row, item) group past the previous one so a single running maximum suffices.
    group_offsets = np.cumsum(run_start_mask(rows, items)) * (ends.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    run_starts = np.flatnonzero(
        starts + group_offsets > np.append(-1, running_max_end[:-1])
    )
    merged = [
        np.maximum.reduceat(ends, run_starts),
        np.minimum.reduceat(edits, run_starts),
    ]
    return [rows[run_starts], items[run_starts], starts[run_starts], *merged]


def fold(text: str) -> str:
    """Normalise text for matching to case-folded letters, marks, digits and single spaces."""
    codes = _normalise_code_points(text)
    return (
        codes[_indices_without_repeated_spaces(codes)]
        .tobytes()
        .decode("utf-32-le")
        .strip(" ")
    )


def _normalise_code_points(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = _get_normalisation_table()
    normalised = table.take(codes)
    uncached = np.unique(codes[normalised == 0]).tolist()
    for character in map(chr, uncached):
        is_word_char = unicodedata.category(character)[0] in "LMN"
        table[ord(character)] = ord(character.casefold()[0]) if is_word_char else _SPACE
    return table.take(codes) if uncached else normalised


@cache
def _get_normalisation_table() -> np.ndarray:
    """Return the lazily populated lookup table from code point to normalised code point."""
    return np.zeros(sys.maxunicode + 1, "<u4")


def _indices_without_repeated_spaces(codes: np.ndarray) -> np.ndarray:
    is_space = codes == _SPACE
    return np.flatnonzero(~(is_space & np.append(False, is_space[:-1])))
