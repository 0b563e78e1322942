"""Shared test helpers."""

from __future__ import annotations

import inspect
import io
import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewcast.operators.joins import BROADCAST_BYTES, ROWS_PER_SALT
from viewcast.settings import TrainingSettings
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import SCHEMAS, schema_to_ddl
from viewcast.sources.workspace import Workspace

# Forces the large-data code paths on small tables: no broadcasts, salted keys, many partitions.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_SALT: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A hyperparameter search budget small enough for tests.
SHORT_SEARCH = TrainingSettings(trials=4, trial_rounds=10)

_STDOUT_LOCK = threading.Lock()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def running(
    calls: dict[Hashable, Callable[[], object]],
) -> Iterator[dict[Hashable, Future]]:
    """Run slow, independent calls concurrently and yield futures so each test can await its own."""
    with ThreadPoolExecutor(6) as pool:
        try:
            yield {key: pool.submit(call) for key, call in calls.items()}
        finally:
            pool.shutdown(cancel_futures=True)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def with_short_search(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    has_training_param = "training" in inspect.signature(query).parameters
    return partial(query, training=SHORT_SEARCH) if has_training_param else query


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame checkpointed or written to Parquet in the block."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def with_plan_capture(action: Callable) -> Callable:
        return lambda df: plans.append(plan_of(df)) or action(df)

    with patch.multiple(
        df_class,
        checkpoint=with_plan_capture(checkpoint),
        write=property(with_plan_capture(write)),
    ):
        yield plans


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_writing(table: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a failure just before the nth write to the table and assert that the job fails."""
    original_write = Workspace.write
    attempted_writes = []

    def write_or_fail(workspace: Workspace, name: str, *args: object) -> DataFrame:
        attempted_writes.append(name)
        if name == table and attempted_writes.count(table) == occurrence:
            raise SimulatedJobFailure(f"stopped before {table}")
        return original_write(workspace, name, *args)

    with patch.object(Workspace, "write", write_or_fail):
        with pytest.raises(Exception, match=f"stopped before {table}"):
            yield


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Missing columns are set to null."""
    schema = SCHEMAS[table]
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in schema] for row in rows],
        schema_to_ddl(schema),
    )


def make_facts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a facts DataFrame from (channel, ISO timestamp, category, likes, comments, views)."""
    schema = (
        "channel_title string, trending_date timestamp_ntz, category string,"
        " likes bigint, comment_count bigint, view_count bigint"
    )
    parsed_rows = [
        (channel, ts and datetime.fromisoformat(ts), *rest)
        for channel, ts, *rest in rows
    ]
    return create_small_dataframe(spark, parsed_rows, schema)


def plan_of(rows: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet with the schema of an input table. Missing columns are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_to_ddl(SCHEMAS[table])))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema=schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_flatten_row, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _flatten_row(row: Sequence) -> tuple:
    return tuple(
        item
        for value in row
        for item in (
            (f"list of {len(value)}", *value) if isinstance(value, list) else (value,)
        )
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so that floating-point error rarely changes the order."""
    non_numeric = [str(value) for value in row if not isinstance(value, (int, float))]
    numeric = [
        -math.inf if math.isnan(x) else x for x in row if isinstance(x, (int, float))
    ]
    return non_numeric, [round(float(f"{value:.12g}"), 6) for value in numeric], numeric


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
        a != a and b != b
    )
