"""File readers for sightings, categories and deliveries."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    every,
    format_string,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    raise_error,
    regexp_extract,
    regexp_replace,
    unix_seconds,
    when,
)

from viewcast.checkpoints import materialize_as_parquet, get_checkpoint_dir
from viewcast.columns import DAY
from viewcast.functions import csv_text
from viewcast.operators.cleaning import SIGHTING_COLUMNS, join_category_titles
from viewcast.operators.deliveries import (
    REQUIRED_HEADERS,
    VALUE_READERS,
    category_items,
)
from viewcast.sources import filesystem
from viewcast.sources.csv_files import read_csv
from viewcast.sources.tables import SCHEMAS, read_parquet, require_path


def read_facts(
    spark: SparkSession, sightings_path: str, categories_path: str
) -> DataFrame:
    """Read sightings from CSV or Parquet and join their category titles.

    Fails fast on a missing file, missing column or malformed record, before any job starts.
    """
    categories_df = read_categories(spark, categories_path)
    return join_category_titles(read_sightings(spark, sightings_path), categories_df)


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Read sightings from a file, directory or glob, inferring the format from file extensions."""
    if _contains_file_with_extension(spark, path, "csv"):
        return read_sightings_csv(spark, path)
    return read_sightings_parquet(spark, path)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read category IDs and titles from JSON or Parquet."""
    if _contains_file_with_extension(spark, path, "json"):
        return read_categories_json(spark, path)
    return read_parquet(spark, path, SCHEMAS["video_categories"])


def read_sightings_parquet(
    spark: SparkSession, path: str, *extra_columns: str
) -> DataFrame:
    """Read the columns needed to build facts, ``extra_columns``, and the day column if present."""
    schema = {
        name: SCHEMAS["trending_videos"][name]
        for name in (*SIGHTING_COLUMNS, *extra_columns)
    }
    return read_parquet(spark, path, {**schema, DAY: "date"}, optional=[DAY])


def read_sightings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed sightings from CSV, resolving columns from each file's own header.

    Malformed quoting, an extra field or an unparseable value fails the job and reports the file.
    """
    require_path(spark, path)
    normalized_columns = {
        name: csv_text.unless_missing(col(name)) for name in REQUIRED_HEADERS.values()
    }
    typed_columns = {name: _parse_column_or_fail(name) for name in VALUE_READERS}
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        raw_df = read_csv(spark, path, REQUIRED_HEADERS, temp_dir)
        # Jobs scan the facts several times, so materialize them to parse the CSV only once.
        return materialize_as_parquet(
            raw_df.withColumns(normalized_columns)
            .withColumns(typed_columns)
            .drop("file")
        )


def read_categories_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``category_id`` and ``category`` from each item in a category JSON document."""
    raw_df = spark.read.text(require_path(spark, path), wholetext=True)
    documents_df = raw_df.select(category_items(col("value")).alias("items"))
    if not documents_df.agg(every(isnotnull("items"))).collect()[0][0]:
        raise ValueError(
            f"{path} is no category document: its items need an id and a title"
        )
    return documents_df.select(inline("items"))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from a Parquet table or from one numbered subdirectory per delivery.

    Each subdirectory contains ``facts.csv`` and ``categories.json``. The later of their
    modification times is used as ``fetched_at``.
    """
    if _has_extension(path, "parquet"):
        return read_parquet(spark, path, SCHEMAS["raw_deliveries"])
    pattern = require_path(spark, path.rstrip("/") + "/*/{facts.csv,categories.json}")
    files_df = spark.read.format("binaryFile").load(pattern)
    dir_name = regexp_extract("path", r"([^/]+)/[^/]+$", 1)
    invalid_id_error = raise_error(
        concat(lit("delivery folder is not a number: "), dir_name)
    )
    delivery_id = coalesce(csv_text.whole_number(dir_name), invalid_id_error)
    mtime_since_epoch = make_dt_interval(secs=unix_seconds(F.max("modificationTime")))

    def get_file_content(filename: str) -> Column:
        return F.max(
            when(col("path").endswith(filename), col("content").cast("string"))
        )

    return files_df.groupBy(delivery_id.alias("delivery_id")).agg(
        (lit("1970-01-01").cast("timestamp_ntz") + mtime_since_epoch).alias(
            "fetched_at"
        ),
        get_file_content("facts.csv").alias("facts_csv"),
        get_file_content("categories.json").alias("categories_json"),
    )


def read_requests(spark: SparkSession, path: str, default_date: date) -> DataFrame:
    """Read prediction requests from Parquet, using ``default_date`` if ``as_of`` is absent."""
    df = read_parquet(spark, path, SCHEMAS["prediction_requests"], optional=["as_of"])
    return df if "as_of" in df.columns else df.withColumn("as_of", lit(default_date))


def _parse_column_or_fail(name: str) -> Column:
    """Parse a string column, failing on invalid non-null values.

    ISO timestamps keep their wall-clock time. Integers may also be written as ``12.0``.
    """
    raw_value = col(name)
    if name == "trending_date":
        parsed_value = raw_value.try_cast("timestamp_ntz")
    else:
        parsed_value = regexp_replace(raw_value, r"\.0*\z", "").try_cast("bigint")
    parse_error = raise_error(
        format_string(f"unreadable {name}: %s in %s", raw_value, "file")
    )
    return when(raw_value.isNotNull(), coalesce(parsed_value, parse_error))


def _contains_file_with_extension(
    spark: SparkSession, path: str, extension: str
) -> bool:
    """Return whether the path, or any file it resolves to, has the given extension."""
    if _has_extension(path, extension):
        return True
    files = spark.read.format("binaryFile").load(require_path(spark, path)).inputFiles()
    return any(_has_extension(file, extension) for file in files)


def _has_extension(path: str, extension: str) -> bool:
    return (
        re.search(rf"\.{extension}(\.gz|\.bz2|\.zst)?/?$", path, re.IGNORECASE)
        is not None
    )
