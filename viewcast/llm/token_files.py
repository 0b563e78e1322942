"""Token store file format, readable by a training data loader without Spark.

- ``shards/<16 hex digits>.bin``: raw little-endian token ids.
- ``index/<part>.mph``: the index for keys whose CRC-32 modulo the partition count is ``part``. It
  contains an 8-byte length prefix, a minimal perfect hash and one ``INDEX_ENTRY_DTYPE`` per slot.
- ``catalog-<32 hex digits>``: a Parquet table of the keys and their shard locations.
- ``manifest.json``: the token id dtype, partition count and catalog name. It is written last.

Keys are hashed as UTF-8 strings, using the decimal representation for integers.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs

from viewcast.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    run_offsets,
    run_start_mask,
)
from viewcast.llm.perfect_hash import PerfectHash
from viewcast.llm.words import string_hashes

MANIFEST = "manifest.json"
# "offset" is the token offset within the shard; "start" is the token count of all prior documents.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
LOCATION_FIELDS = INDEX_ENTRY_DTYPE.names[1:]

_HASH_CACHE_SIZE = 256


def create_shard(root: str) -> tuple[int, BinaryIO]:
    """Open a uniquely named shard, so a retried task never overwrites another attempt's file."""
    filesystem, shard_dir = pyarrow.fs.FileSystem.from_uri(f"{root}/shards")
    filesystem.create_dir(shard_dir)
    shard_id = uuid.uuid4().int % (1 << 62)
    return shard_id, filesystem.open_output_stream(f"{shard_dir}/{shard_id:016x}.bin")


def write_index_part(root: str, partition_id: int, rows: pa.Table) -> None:
    """Index rows of ``key`` and ``LOCATION_FIELDS``. The file write is atomic and idempotent."""
    key_hashes = string_hashes(rows["key"].combine_chunks())
    perfect_hash = PerfectHash.of(key_hashes)
    entries = np.zeros(len(rows), INDEX_ENTRY_DTYPE)
    slots = perfect_hash.slots(key_hashes)
    entries["fingerprint"][slots] = key_hashes[1]
    for name in LOCATION_FIELDS:
        entries[name][slots] = rows[name].to_numpy()
    filesystem, index_dir = pyarrow.fs.FileSystem.from_uri(f"{root}/index")
    filesystem.create_dir(index_dir)
    temp_path = f"{index_dir}/.{uuid.uuid4().hex}"
    header = perfect_hash.to_bytes()
    with filesystem.open_output_stream(temp_path) as file:
        file.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
    filesystem.move(temp_path, f"{index_dir}/{partition_id}.mph")


class TokenReader:
    """Reader for a committed store. A key lookup costs one hash, index entry and shard read."""

    def __init__(self, root: str) -> None:
        self._filesystem, self._root = pyarrow.fs.FileSystem.from_uri(root)
        with self._open(MANIFEST) as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.n_parts = manifest["n_parts"]
        self.catalog = f"{root}/{manifest['catalog']}"
        self._function = lru_cache(_HASH_CACHE_SIZE)(self._read_function)

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not in the store."""
        partition_id = zlib.crc32(str(key).encode()) % self.n_parts
        _, entries = self.locate(partition_id, pa.array([str(key)]))
        return next(
            self.read(entries["shard"], entries["offset"], entries["n_tokens"]), None
        )

    def locate(
        self, partition_id: int, keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and index entries of the keys found in one index partition.

        A perfect hash also maps unknown keys to slots, so matches are verified by fingerprint.
        """
        perfect_hash, entries_offset = self._function(partition_id)
        key_hashes = string_hashes(keys)
        slots = perfect_hash.slots(key_hashes)
        candidates = np.flatnonzero(slots >= 0)
        if not len(candidates):
            return candidates, np.zeros(0, INDEX_ENTRY_DTYPE)
        start_slot = int(slots[candidates].min())
        end_slot = int(slots.max()) + 1
        itemsize = INDEX_ENTRY_DTYPE.itemsize
        with self._open(f"index/{partition_id}.mph") as file:
            buffer = file.read_at(
                (end_slot - start_slot) * itemsize,
                entries_offset + start_slot * itemsize,
            )
        entries = np.frombuffer(buffer, INDEX_ENTRY_DTYPE)[
            slots[candidates] - start_slot
        ]
        is_match = entries["fingerprint"] == key_hashes[1, candidates]
        return candidates[is_match], entries[is_match]

    def read(
        self, shard_ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield token ids for the locations in order, coalescing contiguous ranges in a shard."""
        itemsize = self.id_type.itemsize
        run_bounds = run_offsets(
            run_start_mask(shard_ids, offsets - lengths_to_offsets(counts)[:-1])
        )
        run_starts = run_bounds[:-1]
        runs = np.column_stack(
            [shard_ids[run_starts], offsets[run_starts], row_sums(counts, run_bounds)]
        )
        for shard_id, shard_runs in groupby(runs.tolist(), key=lambda run: run[0]):
            with self._open(f"shards/{shard_id:016x}.bin") as file:
                for _, offset, count in shard_runs:
                    buffer = file.read_at(count * itemsize, offset * itemsize)
                    yield np.frombuffer(buffer, self.id_type, count)

    def _read_function(self, partition_id: int) -> tuple[PerfectHash, int]:
        with self._open(f"index/{partition_id}.mph") as file:
            header_size = int.from_bytes(file.read(8), "little")
            return PerfectHash.from_bytes(file.read(header_size)), 8 + header_size

    def _open(self, relative_path: str) -> pa.NativeFile:
        return self._filesystem.open_input_file(f"{self._root}/{relative_path}")
