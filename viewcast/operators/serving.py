"""Look up request features in the channel and category feature stores."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    struct,
    try_element_at,
    when,
)

from viewcast.columns import CALENDAR_FEATURES, ENTITIES, ENTITY_KEYS, OK, UNKNOWN
from viewcast.functions.dates import calendar_features
from viewcast.functions.names import column_named
from viewcast.operators.encoding import Ranges, ranges_literal, rescale
from viewcast.operators.joins import MaterializedLookup, join_lookup
from viewcast.parallel import run_concurrently

logger = logging.getLogger(__name__)

_CATEGORIES_PER_BLOCK = 1_000


@dataclass(frozen=True)
class FeatureStores:
    """Feature tables with one record per channel and one per category.

    One-hot features are stored either as columns or as entries in an ``encoded`` array. A record
    may also include the ``ranges`` used to scale it.
    """

    channel: DataFrame
    category: DataFrame

    def of(self, entity: str) -> DataFrame:
        return getattr(self, entity)

    def feature_columns(self, entity: str) -> list[str]:
        return [name for name, dtype in self.of(entity).dtypes if dtype == "double"]

    def locate(self, feature: str) -> tuple[str, Column]:
        """Return the entity whose store contains a feature and the expression that reads it."""
        for entity in ENTITIES:
            if feature in self.feature_columns(entity):
                return entity, column_named(feature)
        is_channel_feature = (
            feature.startswith("channel_title_") and "encoded" in self.channel.columns
        )
        entity = "channel" if is_channel_feature else "category"
        if "encoded" not in self.of(entity).columns:
            return entity, lit(None).cast("double")
        entries = F.filter("encoded", lambda entry: entry["feature"] == feature)
        return entity, get(entries, 0)["weight"]

    def require(self, features: Sequence[str]) -> None:
        """Raise ``ValueError`` if any feature is neither a calendar feature nor in a store."""
        available = set().union(*map(self.feature_columns, ENTITIES))
        encoded = explode(array_intersect("encoded.feature", lit(list(features))))
        for store in map(self.of, ENTITIES):
            if "encoded" in store.columns:
                available.update(
                    name for (name,) in store.select(encoded).distinct().collect()
                )
        missing = [
            name
            for name in features
            if name not in available and _calendar_feature(name) is None
        ]
        if missing:
            raise ValueError(
                f"the feature tables lack model features: {', '.join(missing)}"
            )

    def scaled_to(self, ranges: Ranges) -> FeatureStores:
        """Rescale the stores to a model's fitted ranges, logging a warning if any records differ.

        Ranges can differ after a refresh whose training has not finished, and for keys that the
        refresh did not include.
        """
        stores = self
        for entity in ENTITIES:
            store = self.of(entity)
            scaled_features = [lit(name) for name in ranges if name in store.columns]
            if not scaled_features or "ranges" not in store.columns:
                continue
            target_ranges = ranges_literal(ranges)
            mismatches = [
                try_element_at("ranges", name) != target_ranges[name]
                for name in scaled_features
            ]
            if n_records := store.where(reduce(or_, mismatches)).count():
                logger.warning(
                    "converting %d %s records to the model's scale", n_records, entity
                )
                stores = replace(
                    stores, **{entity: rescale(store, col("ranges"), ranges)}
                )
        return stores


def _calendar_feature(feature: str) -> Column | None:
    """Derive a feature such as ``month`` or one-hot ``month_3`` from ``as_of``, or return None."""
    match = re.fullmatch(rf"({'|'.join(CALENDAR_FEATURES)})(?:_([0-9]+))?", feature)
    if match is None:
        return None
    value = calendar_features("as_of")[match[1]]
    return value if match[2] is None else (value == int(match[2])).cast("double")


def pack_one_hot(records: DataFrame, one_hot_columns: Sequence[str]) -> DataFrame:
    """Pack one-hot columns into ``encoded``, so the schema does not depend on the vocabulary."""
    entries = [
        struct(lit(name).alias("feature"), column_named(name).alias("weight"))
        for name in one_hot_columns
    ]
    return records.withColumn("encoded", array(*entries)).drop(*one_hot_columns)


def unpivot_features(records: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Unpivot to one row per record and feature, including ``encoded`` features and null values."""
    entries = array(
        *[
            struct(lit(name).alias("feature"), column_named(name).alias("weight"))
            for name, dtype in records.dtypes
            if dtype == "double"
        ]
    )
    if "encoded" in records.columns:
        entries = coalesce(concat(entries, "encoded"), entries)
    return records.select(
        *id_columns, inline(entries).alias("feature", "feature_value")
    )


@dataclass(frozen=True)
class FeatureRecords:
    """The stores projected to what a job reads: each entity's key and an ``<entity>_record``."""

    tables: dict[str, DataFrame]

    @classmethod
    def of(
        cls, stores: FeatureStores, **fields: Sequence[Column | str]
    ) -> FeatureRecords:
        """Select the given ``channel`` and ``category`` fields from the stores."""
        tables = {}
        for entity, key in ENTITY_KEYS.items():
            record = struct(lit(True).alias("found"), *fields.get(entity, ()))
            tables[entity] = (
                stores.of(entity).select(key, record).toDF(entity, f"{entity}_record")
            )
        return cls(tables)

    @classmethod
    def for_features(
        cls, stores: FeatureStores, features: Sequence[str]
    ) -> tuple[FeatureRecords, dict[str, Column]]:
        """Return the records a model needs and an expression to read each feature after the join.

        A feature that is neither a calendar feature nor in a record evaluates to null.
        """
        feature_exprs = {name: _calendar_feature(name) for name in features}
        fields = {entity: [] for entity in ENTITIES}
        for index, name in enumerate(features):
            if feature_exprs[name] is None:
                entity, value = stores.locate(name)
                # Alias by index: feature names may differ only by case, which Spark ignores.
                fields[entity].append(value.alias(f"slot_{index}"))
                feature_exprs[name] = col(f"{entity}_record.slot_{index}")
        return cls.of(stores, **fields), feature_exprs

    def attach(self, requests: DataFrame, fallback: bool = False) -> DataFrame:
        """Join channel and category records to requests. Unmatched keys get a null record.

        With ``fallback`` they get the entire ``unk`` record, flagged by ``<entity>_fallback``.
        """
        df = requests
        for entity, lookup in self._lookups.items():
            df = lookup.join(df, [entity])
        return reduce(self._fall_back, ENTITIES, df) if fallback else df

    def attach_to_batch(self, requests: DataFrame) -> DataFrame:
        """Like :meth:`attach`, for one of many batches that are far smaller than the stores."""
        df = requests
        for entity, lookup in self._lookups.items():
            df = lookup.for_batch(requests, [entity]).join(df, [entity])
        return df

    def every_combination(self) -> DataFrame:
        """Cross join channel and category records, with the categories hashed into blocks.

        The channels are not shuffled unless the category table is too large to broadcast.
        """
        n_blocks = max(
            1, math.ceil(self.tables["category"].count() / _CATEGORIES_PER_BLOCK)
        )
        block_id = pmod(F.hash("category"), lit(n_blocks))
        all_block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
        categories = self.tables["category"].withColumn("block", block_id)
        channels = self.tables["channel"].withColumn("block", all_block_ids)
        return join_lookup(channels, categories, ["block"], "inner").drop("block")

    @cached_property
    def _lookups(self) -> dict[str, MaterializedLookup]:
        """Materialize each store and measure its size once, for reuse across joins."""
        tables = {entity: self.tables[entity] for entity in reversed(ENTITIES)}
        spark = tables["channel"].sparkSession
        return dict(
            zip(tables, run_concurrently(spark, MaterializedLookup.of, tables.values()))
        )

    def _fall_back(self, df: DataFrame, entity: str) -> DataFrame:
        record_column = f"{entity}_record"
        is_missing = isnull(record_column)
        # Keys are unique, so this has at most one row.
        fallback_df = (
            self.tables[entity].where(col(entity) == UNKNOWN).toDF("_wanted", "_spare")
        )
        return (
            df.withColumn("_wanted", when(is_missing, UNKNOWN))
            .join(broadcast(fallback_df), "_wanted", "left")
            .withColumns(
                {
                    record_column: coalesce(record_column, "_spare"),
                    f"{entity}_fallback": is_missing,
                }
            )
            .drop("_wanted", "_spare")
        )


def request_status(
    required: Sequence[str] = ("channel", "category", "as_of")
) -> Column:
    """Return ``OK`` or the first failure reason for a request joined to its feature records."""
    return (
        when(reduce(or_, map(isnull, required)), "invalid")
        .when(isnull("channel_record"), "unknown_channel")
        .when(isnull("category_record"), "unknown_category")
        .otherwise(OK)
    )


def lookup_with_fallback(requests: DataFrame, stores: FeatureStores) -> DataFrame:
    """Return each request's features as columns. Unknown keys use the entire ``unk`` record."""
    fields = {entity: stores.feature_columns(entity) for entity in ENTITIES}
    weights = col("encoded.weight").alias("encoded_weights")
    records = FeatureRecords.of(
        stores, channel=fields["channel"], category=[*fields["category"], weights]
    )
    return (
        records.attach(requests, fallback=True)
        .withColumns(calendar_features("as_of"))
        .select(
            "request_id",
            "channel_fallback",
            "category_fallback",
            *CALENDAR_FEATURES,
            *[
                f"{entity}_record.{name}"
                for entity in ENTITIES
                for name in fields[entity]
            ],
            "category_record.encoded_weights",
        )
    )


def daily_coverage(requests: DataFrame, stores: FeatureStores) -> DataFrame:
    """Count, per day, the requests the stores can serve and those with unknown keys."""
    has_channel = isnotnull("channel_record")
    has_category = isnotnull("category_record")
    has_unk_key = (col("channel") == UNKNOWN) | (col("category") == UNKNOWN)
    return (
        FeatureRecords.of(stores)
        .attach(requests.dropna(subset=["as_of"]))
        .groupBy("as_of")
        .agg(
            count("*").alias("n_requests"),
            count_if(has_channel & has_category).alias("n_answerable"),
            count_if(~has_channel).alias("n_unknown_channel"),
            count_if(~has_category).alias("n_unknown_category"),
            count_if(has_unk_key).alias("n_asked_unk"),
            count_distinct(when(~has_channel, col("channel"))).alias(
                "n_missing_channels"
            ),
        )
    )


def find_near_misses(requests: DataFrame, channel_store: DataFrame) -> DataFrame:
    """Find unknown channels that differ from stored titles only in case and whitespace.

    ``stored_title`` is the first match in sort order, and ``n_titles`` is the number of matches.
    """

    def normalize_title(column: str) -> Column:
        return lower(regexp_replace(column, r"(?U)\s+", "")).alias("spelling")

    unmatched_df = (
        requests.groupBy("channel")
        .agg(count("*").alias("n_requests"))
        .join(channel_store, col("channel") == col("channel_title"), "left_anti")
    )
    titles = channel_store.groupBy(normalize_title("channel_title")).agg(
        F.min("channel_title").alias("stored_title"), count("*").alias("n_titles")
    )
    matched_df = join_lookup(
        unmatched_df.select("*", normalize_title("channel")),
        titles,
        ["spelling"],
        "inner",
    )
    return matched_df.drop("spelling")
