"""Shared streaming utilities: file sources, RocksDB state and idempotent batch writes."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from viewcast.session import unless_configured
from viewcast.sources.tables import read_table, table_path
from viewcast.sources.workspace import CommitLog, Workspace

# Keyword arguments for ``DataStreamWriter.trigger``. The default processes the backlog and stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

REPLAY_BATCHES = 3
_IN_PLACE_MARKER = "_IN_PLACE"
_SPLIT_MARKER = "_IN_PIECES"

# Late data is never dropped, so state is never evicted and must be kept off the JVM heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory using a fixed schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_table_as_stream(
    workspace: Workspace,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table's rows unchanged as a stream of about ``num_batches`` micro-batches.

    A table with enough files on the first run is read in place. Otherwise it is split into smaller
    files in the workspace, and each run appends the rows from new source files. The choice is
    persisted because a streaming checkpoint is tied to one source directory.
    """
    spark = workspace.spark
    source_path = table_path(data_dir, table)
    replay_workspace = workspace.folder(f"replay/{table}")
    table_df = read_table(spark, data_dir, table)
    schema = table_df.select(*columns).schema
    files = table_df.inputFiles()
    if not replay_workspace.has(_IN_PLACE_MARKER) and not replay_workspace.has(
        _SPLIT_MARKER
    ):
        replay_workspace.mark(
            _IN_PLACE_MARKER if len(files) >= max(num_batches, 2) else _SPLIT_MARKER
        )
    if replay_workspace.has(_SPLIT_MARKER):
        # A streaming file source can only read a single file through a glob pattern.
        is_single_file = files[0].endswith(f"/{table}.parquet")
        source_df = read_parquet_stream(
            spark,
            f"{data_dir}/{{{table}}}.parquet" if is_single_file else source_path,
            schema,
        )
        source_path = replay_workspace.path("rows")
        rows_per_file = math.ceil(table_df.count() / num_batches)
        writer = source_df.writeStream.options(
            path=source_path, maxRecordsPerFile=rows_per_file
        )
        start(
            writer.format("parquet"), replay_workspace, "pieces", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        files = spark.read.schema(schema).parquet(source_path).inputFiles()
    return read_parquet_stream(
        spark, source_path, schema, max(1, math.ceil(len(files) / num_batches))
    )


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the workspace so it can resume on restart."""
    writer = writer.option(
        "checkpointLocation", workspace.path(f"stream_progress/{name}")
    )
    settings = dict(_ROCKSDB_STATE_STORE_CONFIG)
    sc = workspace.spark.sparkContext
    if sc.master.startswith("local"):
        # The default of 200 shuffle partitions would open 200 state stores on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with unless_configured(workspace.spark, settings):
        return writer.trigger(**trigger).start()


def make_idempotent_batch_writer(
    commit_log: CommitLog,
    commit_batch: Callable[[DataFrame, int], None],
    publish: Callable[[Workspace], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Wrap ``commit_batch(batch_df, version)`` as an exactly-once ``foreachBatch`` function.

    Versions start at 1, reserving commit 0 for the table's initial data. ``publish`` sends the
    completed commit downstream and must be idempotent, as it may be called again for that commit.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in commit_log.commits():
            # Spark replays a batch it did not log as complete. Run it anyway to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, batch_id + 1)
        if publish is not None:
            publish(commit_log.commits()[batch_id + 1])

    return process_batch
