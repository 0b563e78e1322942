"""Loaders for the input tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewcast.models.registry import ModelVersion, load_production
from viewcast.operators.cleaning import join_category_titles
from viewcast.operators.serving import FeatureStores
from viewcast.sources.files import read_sightings_parquet
from viewcast.sources.tables import read_table, table_path


def load_facts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the raw trending records joined with their category titles."""
    trending_videos = read_sightings_parquet(
        spark, table_path(data_dir, "trending_videos"), *extra_columns
    )
    return join_category_titles(
        trending_videos, read_table(spark, data_dir, "video_categories"), *extra_columns
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all prediction requests, including retries."""
    return read_table(spark, data_dir, "prediction_requests")


def load_feature_stores(spark: SparkSession, data_dir: str) -> FeatureStores:
    """Load the deployed channel and category feature stores."""
    return FeatureStores(
        channel=read_table(spark, data_dir, "channel_store"),
        category=read_table(spark, data_dir, "category_store"),
    )


def load_production_model(spark: SparkSession, data_dir: str) -> ModelVersion:
    """Load the current production model version."""
    return load_production(read_table(spark, data_dir, "model_versions"))
