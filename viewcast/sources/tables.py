"""Schemas, readers and validation for the input tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from viewcast.sources import filesystem

CHANNEL_FEATURES = {
    "channel_trending_videos_last_7d": "double",
    "log_channel_avg_n_views_7d": "double",
    "log_channel_avg_n_comments_7d": "double",
    "log_channel_view_like_ratio_7d": "double",
}
CATEGORY_FEATURES = {
    "category_trending_videos_last_7d": "double",
    "category_avg_n_views_7d": "double",
    "category_avg_n_comments_7d": "double",
    "category_view_like_ratio_7d": "double",
}

SCHEMAS = {
    "trending_videos": {
        "video_id": "string",
        "title": "string",
        "published_at": "timestamp_ntz",
        "channel_id": "string",
        "channel_title": "string",
        "category_id": "bigint",
        "trending_date": "timestamp_ntz",
        "tags": "string",
        "view_count": "bigint",
        "likes": "bigint",
        "comment_count": "bigint",
        "description": "string",
        "arrived_at": "timestamp_ntz",
    },
    "video_categories": {"category_id": "bigint", "category": "string"},
    "raw_deliveries": {
        "delivery_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "facts_csv": "string",
        "categories_json": "string",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "channel": "string",
        "category": "string",
        "as_of": "date",
    },
    "request_bodies": {
        "body_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "channel_store": {"channel_title": "string", **CHANNEL_FEATURES},
    "category_store": {
        "category": "string",
        **CATEGORY_FEATURES,
        "encoded": "array<struct<feature: string, weight: double>>",
    },
    "channel_updates": {
        "update_id": "bigint",
        "channel_title": "string",
        "written_at": "timestamp_ntz",
        **CHANNEL_FEATURES,
    },
    "model_versions": {
        "version_id": "bigint",
        "created_at": "timestamp_ntz",
        "stage": "string",
        "base_score": "double",
        "nodes": "array<struct<tree: int, node: int, feature: string, threshold: double,"
        " yes_node: int, no_node: int, leaf: double>>",
    },
}


def schema_to_ddl(schema: dict[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, failing fast if it neither exists nor matches anything as a glob."""
    if not filesystem.exists(spark, path) and not filesystem.glob_paths(spark, path):
        raise FileNotFoundError(f"input does not exist: {path}")
    return path


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df``, or fail fast with an error that lists all missing required columns."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read and cast the columns in ``schema`` from Parquet. ``optional`` columns may be missing."""
    df = spark.read.parquet(require_path(spark, path))
    columns = [name for name in schema if name not in optional or name in df.columns]
    require_columns(df, columns, path)
    return df.selectExpr(
        *[f"CAST({name} AS {schema[name]}) AS {name}" for name in columns]
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
