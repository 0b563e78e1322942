"""Write a corpus as binary shards of token ids and fetch documents from them by key."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor
from tokenizers import Tokenizer

from viewcast.functions.names import column_named
from viewcast.llm import token_files
from viewcast.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
    slices_by_weight,
    to_string_array,
)
from viewcast.llm.frames import (
    deduplicate_by_id,
    compute_num_partitions,
    clean_text_column,
)
from viewcast.llm.kernels import CHUNK_BYTES, split_batch, ship_package
from viewcast.llm.token_files import LOCATION_FIELDS, MANIFEST, TokenReader
from viewcast.llm.word_cache import WordCache, read_tokenizer
from viewcast.operators.joins import join_lookup
from viewcast.sources import filesystem

_LOCATION_SCHEMA = "key string, " + ", ".join(
    f"{name} bigint" for name in LOCATION_FIELDS
)
_CATALOG_COLUMNS = ["key", "shard", "offset", "n_tokens"]
_TOKENS_PER_READ = 1 << 16


@dataclass(frozen=True)
class StoreSettings:
    end_id: int = 1
    # A shard is closed once it reaches this many tokens. A document never spans two shards.
    shard_tokens: int = 1 << 28
    # Bounds the memory of the task that builds or searches one index partition.
    keys_per_part: int = 500_000


def write_tokens(
    documents: DataFrame,
    root: str,
    tokenizer_path: str | None = None,
    settings: StoreSettings = StoreSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append the end id, and write the ids in ascending key order.

    ``root`` is an absolute path or URI that Spark and PyArrow can access from every executor;
    see ``token_files`` for its layout. Keys are integers or strings. A completed store is never
    overwritten. An interrupted write can be retried, but leaves its shards and catalog orphaned.

    A null or empty text is stored as just the end id, and an empty input produces an empty store.
    Rows with a null key cannot be looked up and are dropped. Rows are deduplicated by key,
    keeping the text that sorts last. Other columns are ignored.
    """
    spark = documents.sparkSession
    key = column_named(id_column)
    if filesystem.exists(spark, f"{root}/{MANIFEST}"):
        raise FileExistsError(f"there is already a token store at {root}")
    ship_package(spark)
    definition = read_tokenizer(tokenizer_path)
    max_token_id = max(
        settings.end_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    sorted_df = (
        deduplicate_by_id(documents, id_column, text_column)
        .where(key.isNotNull())
        .select(key.alias("key"), clean_text_column(text_column).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    write_partition = partial(
        _write_shards, root, broadcast_definition, id_type, settings
    )
    schema = (
        f"key {sorted_df.dtypes[0][1]}, shard bigint, offset bigint, n_tokens bigint"
    )
    catalog_name = f"catalog-{uuid.uuid4().hex}"
    # Spark commits one attempt per task. Shards that no committed row references are ignored.
    sorted_df.mapInArrow(write_partition, schema).write.parquet(
        f"{root}/{catalog_name}"
    )
    n_parts = _write_index(root, spark.read.parquet(f"{root}/{catalog_name}"), settings)
    manifest = {
        "id_type": id_type,
        "end_id": settings.end_id,
        "n_parts": n_parts,
        "catalog": catalog_name,
    }
    filesystem.write_text(spark, f"{root}/{MANIFEST}", json.dumps(manifest))


def read_stored_keys(
    spark: SparkSession, root: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read a store's keys from its catalog, since the index cannot list them."""
    return spark.read.parquet(TokenReader(root).catalog).select(
        col("key").alias(id_column)
    )


def fetch_tokens(keys: DataFrame, root: str, id_column: str = "doc_id") -> DataFrame:
    """Look up keys in a store's index and read their token ids from the shards.

    Returns the key, ``start`` (the token count of all preceding documents), ``n_tokens``, and
    ``ids`` as packed little-endian unsigned 32-bit integers. Keys are deduplicated, and null or
    unknown keys are dropped. Other columns are ignored.
    """
    ship_package(keys.sparkSession)
    requested_df = keys.select(column_named(id_column).alias("key")).dropna()
    locations_df = (
        requested_df.select(col("key").cast("string"))
        .distinct()
        .withColumn("part", _key_partition_id(TokenReader(root).n_parts))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(partial(_lookup_locations, root), _LOCATION_SCHEMA)
    )
    # Locations are tiny compared with their data, so Spark must not coalesce these partitions.
    n_tasks = compute_num_partitions(keys.sparkSession, 0, 1)
    tokens_df = (
        locations_df.repartition(
            n_tasks, "shard", floor(col("offset") / _TOKENS_PER_READ)
        )
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_token_batches, root),
            "key string, start bigint, n_tokens bigint, ids binary",
        )
    )
    key = col("key").cast(requested_df.schema["key"].dataType)
    return tokens_df.select(key.alias(id_column), "start", "n_tokens", "ids")


def _key_partition_id(n_parts: int) -> Column:
    return crc32(col("key").cast("string").cast("binary")) % n_parts


def _write_index(root: str, catalog: DataFrame, settings: StoreSettings) -> int:
    spark = catalog.sparkSession
    n_parts = compute_num_partitions(spark, catalog.count(), settings.keys_per_part)
    # This unpartitioned window has only one row per shard, not one per document.
    running_total = F.sum("size").over(Window.orderBy("first_key"))
    shard_starts_df = (
        catalog.groupBy("shard")
        .agg(F.min("key").alias("first_key"), F.sum("n_tokens").alias("size"))
        .select("shard", (running_total - col("size")).alias("shard_start"))
    )
    entries_df = join_lookup(catalog, shard_starts_df, ["shard"], "inner").withColumns(
        {
            "part": _key_partition_id(n_parts),
            "key": col("key").cast("string"),
            "start": col("shard_start") + col("offset"),
        }
    )

    def write_part(group_key: pa.Table, entries: pa.Table) -> pa.Table:
        token_files.write_index_part(root, group_key["part"][0].as_py(), entries)
        return group_key

    # Write empty partitions too, so that a missing file always indicates corruption.
    part_groups = spark.range(n_parts).toDF("part").groupBy("part")
    written_df = part_groups.cogroup(entries_df.groupBy("part")).applyInArrow(
        write_part, "part bigint"
    )
    written_df.write.format("noop").mode("append").save()
    return n_parts


def _write_shards(
    root: str,
    definition: Broadcast[str],
    id_type: str,
    settings: StoreSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in split_batch(batch["text"])
    )
    for first_chunk in chunks:
        shard, file = token_files.create_shard(root)
        offset = 0
        with file:
            for chunk in chain([first_chunk], chunks):
                ids = _get_encoder(definition.value).encode(chunk["text"])
                bounds = ids.offsets.to_numpy().astype(np.int64)
                payload = ids.values.to_numpy().astype(id_type)
                payload = np.insert(payload, bounds[1:], settings.end_id)
                file.write(payload.tobytes())
                bounds += np.arange(len(bounds))
                location_columns = [
                    np.full(len(chunk), shard),
                    offset + bounds[:-1],
                    np.diff(bounds),
                ]
                yield pa.record_batch(
                    [chunk["key"], *location_columns], _CATALOG_COLUMNS
                )
                offset += len(payload)
                if offset >= settings.shard_tokens:
                    break


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache:
    # Default to single-threaded tokenization, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return WordCache(definition, encode)


def _lookup_locations(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = TokenReader(root)
    for batch in batches:
        part_ids = batch["part"].to_numpy()
        bounds = run_offsets(run_start_mask(part_ids)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            keys = batch["key"][start:end]
            matched_indices, entries = reader.locate(int(part_ids[start]), keys)
            location_columns = [
                pa.array(entries[name].copy()) for name in LOCATION_FIELDS
            ]
            yield pa.record_batch(
                [keys.take(matched_indices), *location_columns],
                ["key", *LOCATION_FIELDS],
            )


def _read_token_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = TokenReader(root)
    for batch in batches:
        for row_slice in slices_by_weight(
            4 * batch["n_tokens"].to_numpy(), CHUNK_BYTES
        ):
            chunk = batch[row_slice]
            shards, offsets, counts = (
                chunk[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            ids = np.concatenate(
                list(reader.read(shards, offsets, counts)), dtype="<u4"
            )
            payloads = to_string_array(ids, lengths_to_offsets(counts), pa.binary())
            yield chunk.select(["key", "start", "n_tokens"]).append_column(
                "ids", payloads
            )
