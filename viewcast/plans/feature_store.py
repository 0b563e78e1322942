"""Queries that build, update and audit the feature store."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewcast.checkpoints import checkpointed
from viewcast.columns import ENTITY_KEYS, LABEL
from viewcast.jobs.feature_store import (
    apply_channel_updates,
    feature_tables,
    refresh_features,
)
from viewcast.jobs.training_set import has_state, load_state, save_state
from viewcast.operators.quality import reconcile_channels
from viewcast.operators.serving import (
    daily_coverage,
    unpivot_features,
    lookup_with_fallback,
    find_near_misses,
)
from viewcast.operators.snapshot import (
    feature_table,
    name_list,
    names_seen,
    snapshot_rows,
)
from viewcast.operators.training_rows import fit_state
from viewcast.operators.upsert import build_validity_periods
from viewcast.plans.inputs import load_facts, load_requests, load_feature_stores
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings
from viewcast.sources.tables import CHANNEL_FEATURES, read_table
from viewcast.sources.workspace import Workspace


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Upsert current features into copies of the stores and return all features in long format.

    A new record fully replaces the stored record. Keys without a new record are unchanged and have
    ``refreshed`` set to false.
    """
    facts_df, workspace = _load_facts_and_state(spark, data_dir, output, settings)
    stores = refresh_features(
        facts_df, workspace, load_feature_stores(spark, data_dir), settings
    )
    unpivoted_dfs = [
        unpivot_features(stores.of(entity), key_col, "change_kind").select(
            lit(entity).alias("entity"),
            col(key_col).alias("name"),
            "feature",
            "feature_value",
            (col("change_kind") != "keep").alias("refreshed"),
        )
        for entity, key_col in ENTITY_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Return model-ready features for the observations and padding rows at the latest timestamp.

    Each entity key gets one padding row with zero counters, so inactive keys also have a current
    window. Both serving tables are derived from this snapshot.
    """
    facts_df, workspace = _load_facts_and_state(spark, data_dir, output, settings)
    snapshot_df = load_state(workspace).transform(snapshot_rows(facts_df, settings))
    return snapshot_df.select(
        "channel_title",
        "category",
        "is_padding",
        *settings.scaled_features(),
        LABEL,
        "hot_column",
    )


def channel_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write one current record for every channel ever observed, plus the fallback record.

    The fallback record, ``unk``, holds the mean of each feature across channels.
    """
    feature_cols = settings.scaled_features(["channel"])
    if set(feature_cols) & set(settings.range_features):
        return _write_scaled_table(spark, data_dir, output, settings, "channel")
    snapshot_df = snapshot_rows(load_facts(spark, data_dir), settings, ["channel"])
    features_df = feature_table(snapshot_df, "channel", feature_cols)
    return Workspace.at(spark, output).write("channel_features", features_df)


def unpadded_channel_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write channel features without counting padding rows, so the averages match training.

    Inactive channels have a count of 0; their other features are imputed with the mean over the
    latest rows.
    """
    return channel_feature_table(
        spark, data_dir, output, replace(settings, count_padding=False)
    )


def category_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write one current, encoded record per category and return the features in long format.

    Includes the fallback record, ``unk``, which holds means, so its one-hot values are fractional.
    """
    features_df = _write_scaled_table(spark, data_dir, output, settings, "category")
    return unpivot_features(features_df, "category")


def item_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists of channels and categories that are valid in prediction requests.

    Each list contains every name with a usable observation, plus ``unk``.
    """
    names_df = checkpointed(names_seen(load_facts(spark, data_dir)))
    written_tables = Workspace.at(spark, output).write_all(
        **{f"{entity}_list": name_list(names_df, entity) for entity in ENTITY_KEYS}
    )
    entity_dfs = [
        written_tables[f"{entity}_list"].select(
            lit(entity).alias("entity"), col(key_col).alias("name")
        )
        for entity, key_col in ENTITY_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, entity_dfs)


def feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest pending update for each channel title into a copy of the store.

    Updates replace the entire record, even with null values. ``change_kind`` is ``insert``,
    ``replace`` or ``keep``.
    """
    return apply_channel_updates(
        read_table(spark, data_dir, "channel_updates"),
        Workspace.at(spark, output),
        initial=read_table(spark, data_dir, "channel_store"),
    )


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each version of a channel's features (SCD Type 2).

    ``valid_to`` is exclusive, and is null for the current version.
    """
    updates_df = read_table(spark, data_dir, "channel_updates")
    return build_validity_periods(updates_df, "channel_title", list(CHANNEL_FEATURES))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's model features, using the fallback records for unknown keys.

    Returns one row per request. The two fallback flags indicate whether ``unk`` was used in place
    of the requested channel or category.
    """
    return lookup_with_fallback(
        load_requests(spark, data_dir).distinct(), load_feature_stores(spark, data_dir)
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the channel store, which never deletes records, with the observation history.

    ``status`` is ``unpublished`` (not in the store), ``orphan`` (never observed), ``idle`` (not
    observed for at least a week) or ``active``.
    """
    store_df = read_table(spark, data_dir, "channel_store")
    return reconcile_channels(load_facts(spark, data_dir), store_df)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requests the stores can serve and requests with unknown keys.

    Retries are deduplicated. ``n_missing_channels`` is the number of distinct unknown channels.
    """
    return daily_coverage(
        load_requests(spark, data_dir).distinct(), load_feature_stores(spark, data_dir)
    )


def near_miss_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected channel names that differ from a stored title only in case or whitespace."""
    store_df = read_table(spark, data_dir, "channel_store")
    return find_near_misses(load_requests(spark, data_dir).distinct(), store_df)


def _load_facts_and_state(
    spark: SparkSession, data_dir: str, output: str | None, settings: FeatureSettings
) -> tuple[DataFrame, Workspace]:
    """The facts, and a workspace that holds the training-set job's scaler and vocabulary.

    State that the workspace already has is never refitted.
    """
    facts_df = load_facts(spark, data_dir)
    workspace = Workspace.at(spark, output)
    if not has_state(workspace):
        save_state(fit_state(facts_df, settings), workspace)
    return facts_df, workspace


def _write_scaled_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: FeatureSettings,
    entity: str,
) -> DataFrame:
    facts_df, workspace = _load_facts_and_state(spark, data_dir, output, settings)
    tables = feature_tables(facts_df, load_state(workspace), settings, [entity])
    return workspace.write(f"{entity}_features", tables[entity])
