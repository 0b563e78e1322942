"""Streams that incrementally update rolling features and the channel store.

Each micro-batch recomputes only the affected windows and writes only the changed records,
so its cost does not grow with history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    every,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from viewcast.checkpoints import checkpointed
from viewcast.columns import (
    DAY,
    ENTITY_KEYS,
    FACT_COLUMNS,
    UNKNOWN,
    window_feature_names,
)
from viewcast.functions.dates import day_of
from viewcast.functions.numbers import finite_or_null
from viewcast.jobs.feature_store import PublishedStore
from viewcast.operators.cleaning import fill_unknown, filter_usable
from viewcast.operators.encoding import log_scale
from viewcast.operators.imputation import impute_from
from viewcast.operators.joins import join_lookup
from viewcast.operators.rolling import (
    frame_features,
    explode_frame_ends,
    sighting_totals,
    with_day_column,
    cast_counters_to_double,
)
from viewcast.operators.snapshot import with_fallback
from viewcast.operators.upsert import UPDATE_ORDER, get_latest_per_key, split_null_keys
from viewcast.sources.keyed_table import KeyedTable
from viewcast.sources.workspace import Workspace
from viewcast.streaming.repeats import clean_stream
from viewcast.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    make_idempotent_batch_writer,
    start,
)

_CHANNEL_KEY = ["channel_title"]


def compute_rolling_feature_updates(
    facts_df: DataFrame, entity: str, days: int
) -> DataFrame:
    """Compute rolling features for each entity key and day that has sightings.

    In update mode, only rows whose window has changed are emitted.
    """
    key = ENTITY_KEYS[entity]
    return (
        with_day_column(cast_counters_to_double(clean_stream(facts_df)))
        .withColumn("frame_end", explode_frame_ends(DAY, days))
        .groupBy(key, "frame_end")
        .agg(*sighting_totals(), F.max(DAY).alias(DAY))
        .where(col(DAY) == col("frame_end"))
        .select(key, DAY, *frame_features(entity, days))
    )


class CategoryFeaturesStream:
    """Maintains daily category features. A late row updates every window that contains it."""

    def __init__(self, workspace: Workspace, days: int = 7) -> None:
        self._workspace, self._days = workspace, days
        self._name = f"category_features_by_day_{days}d"
        # A window's row count only increases, so it can be used to order record versions.
        count_column = window_feature_names("category", days)[0]
        self._table = KeyedTable(
            workspace.log(self._name), ["category", DAY], [count_column]
        )

    def start(
        self, facts_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        writer = compute_rolling_feature_updates(
            facts_df, "category", self._days
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(
            make_idempotent_batch_writer(self._table.log, self._table.upsert)
        )
        return start(writer, self._workspace, self._name, trigger)

    def read(self) -> DataFrame:
        return self._table.read()


class ChannelSnapshotStream:
    """Maintains one record per channel, with features as of its latest trending date.

    That date never decreases, so a sighting that leaves the window never re-enters it. The state
    therefore only needs each channel's latest window. It is stored as rows alongside the records,
    so a hot key can be spread across tasks, and expired rows are pruned at each compaction.
    """

    def __init__(
        self,
        workspace: Workspace,
        days: int = 7,
        compact_every: int = KeyedTable.compact_every,
    ) -> None:
        self._workspace, self._days = workspace, days
        self._name = f"channel_snapshot_{days}d"
        order_columns = ["last_day", window_feature_names("channel", days)[0]]
        self._table = KeyedTable(
            workspace.log(self._name), _CHANNEL_KEY, order_columns, compact_every
        )

    def start(
        self,
        facts_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        publish: Callable[[Workspace], None] | None = None,
    ) -> StreamingQuery:
        process_batch = make_idempotent_batch_writer(
            self._table.log, self._commit, publish
        )
        writer = (
            filter_usable(facts_df)
            .select(*FACT_COLUMNS)
            .writeStream.foreachBatch(process_batch)
        )
        return start(writer, self._workspace, self._name, trigger)

    def read(self) -> DataFrame:
        return self._table.read()

    def state(self) -> DataFrame:
        """Return the sightings retained as state for the next micro-batch."""
        return self._table.versions("sightings")

    def _commit(self, batch_df: DataFrame, version: int) -> None:
        sightings_df = batch_df.withColumn("is_new", lit(True))
        if not self._table.log.is_empty():
            batch_keys_df = _with_channel_key(batch_df).select("owner").distinct()
            existing_df = join_lookup(
                _with_channel_key(self.state()), batch_keys_df, ["owner"], "left_semi"
            )
            sightings_df = sightings_df.unionByName(
                existing_df.drop("owner").withColumn("is_new", lit(False))
            )
        deduped_df = checkpointed(
            sightings_df.groupBy(*FACT_COLUMNS).agg(every("is_new").alias("is_new"))
        )
        windowed_df = self._in_last_frames(deduped_df)
        updates_df = (
            with_day_column(cast_counters_to_double(fill_unknown(windowed_df)))
            .groupBy(*_CHANNEL_KEY)
            .agg(
                *sighting_totals(),
                F.max(DAY).alias("last_day"),
                some("is_new").alias("is_new"),
            )
            .where("is_new")
            .select(*_CHANNEL_KEY, "last_day", *frame_features("channel", self._days))
        )
        state_df = windowed_df.where("is_new").select(*FACT_COLUMNS)
        if self._table.is_due():
            state_df = self._in_last_frames(self.state().unionByName(state_df))
        self._table.upsert(updates_df, version, sightings=state_df)

    def _in_last_frames(self, sightings_df: DataFrame) -> DataFrame:
        keyed_df = _with_channel_key(sightings_df)
        day = day_of("trending_date")
        last_days_df = keyed_df.groupBy("owner").agg(F.max(day).alias("last_day"))
        joined_df = join_lookup(keyed_df, last_days_df, ["owner"])
        return joined_df.where(datediff("last_day", day) < self._days).select(
            *sightings_df.columns
        )


class StoreRefreshStream:
    """Refreshes the channel store used for predictions between weekly runs.

    Each channel's live record is imputed, log-scaled and published. The imputation mean changes
    with every micro-batch, so imputed records and the fallback record are also republished.
    """

    def __init__(self, workspace: Workspace, days: int = 7) -> None:
        self._live = ChannelSnapshotStream(workspace.folder("store_refresh"), days)
        self._store = PublishedStore(workspace, "channel")
        self._features = window_feature_names("channel", days)

    def start(
        self,
        facts_df: DataFrame,
        initial_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the stream, seeding the channel store from ``initial_df`` if it does not exist."""
        self._store.adopt(initial_df)
        return self._live.start(facts_df, trigger, self._publish)

    def read(self) -> DataFrame:
        """Read the store with each live channel's ``last_day``, flagging rows this stream wrote."""
        is_fallback = col("channel_title") == UNKNOWN
        live_df = (
            self._live.read().where(~is_fallback).select(*_CHANNEL_KEY, "last_day")
        )
        is_refreshed = isnotnull("last_day") | (
            is_fallback & lit(not live_df.isEmpty())
        )
        return (
            self._store.read()
            .join(live_df, _CHANNEL_KEY, "left")
            .withColumn("refreshed", is_refreshed)
        )

    def _publish(self, commit: Workspace) -> None:
        _, *avg_columns, ratio_column = self._features
        live_df = checkpointed(self._live.read().drop("last_day"))
        known_channels_df = live_df.where(col("channel_title") != UNKNOWN)
        if known_channels_df.isEmpty():
            return
        scaled_df = log_scale(
            impute_from(known_channels_df, self._features, live_df),
            [*avg_columns, ratio_column],
        )
        imputed_keys_df = known_channels_df.where(
            finite_or_null(col(ratio_column)).isNull()
        ).select(*_CHANNEL_KEY)
        fallback_key_df = live_df.sparkSession.range(1, numPartitions=1).select(
            lit(UNKNOWN)
        )
        refresh_keys_df = (
            commit.read("rows")
            .select(*_CHANNEL_KEY)
            .union(imputed_keys_df)
            .union(fallback_key_df)
        )
        snapshot_df = with_fallback(scaled_df, "channel_title")
        self._store.patch(
            join_lookup(snapshot_df, refresh_keys_df, _CHANNEL_KEY, "left_semi")
        )


class ChannelStoreStream:
    """Upserts channel records into the store used for predictions.

    Tracks the latest update per channel title so stale or duplicate updates never overwrite it.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._log = workspace.log("applied_updates")
        self._table = KeyedTable(self._log, _CHANNEL_KEY, UPDATE_ORDER)
        self._store = PublishedStore(workspace, "channel")

    def start(
        self,
        updates_df: DataFrame,
        initial_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the stream, seeding the channel store from ``initial_df`` if it does not exist."""
        self._store.adopt(initial_df)
        process_batch = make_idempotent_batch_writer(
            self._log, self._commit, self._publish
        )
        writer = updates_df.writeStream.foreachBatch(process_batch)
        return start(writer, self._workspace, "applied_updates", trigger)

    def read(self) -> DataFrame:
        """Read the store with the ID and timestamp of each channel's latest update."""
        update_metadata_df = self._table.read().select(*_CHANNEL_KEY, *UPDATE_ORDER)
        return self._store.read().join(update_metadata_df, _CHANNEL_KEY, "left")

    def refused(self) -> DataFrame:
        """Return the updates rejected for having a null channel title."""
        return self._log.read_all("refused")

    def _commit(self, updates_df: DataFrame, version: int) -> None:
        valid_df, rejected_df = split_null_keys(updates_df, _CHANNEL_KEY)
        latest_df = get_latest_per_key(valid_df, _CHANNEL_KEY, UPDATE_ORDER)
        if not self._log.is_empty():
            batch_keys_df = valid_df.select(*_CHANNEL_KEY).distinct()
            existing_df = join_lookup(
                self._table.versions(), batch_keys_df, _CHANNEL_KEY, "left_semi"
            )
            order_key = struct(*UPDATE_ORDER)
            last_applied_df = existing_df.groupBy(*_CHANNEL_KEY).agg(
                F.max(order_key).alias("to_beat")
            )
            is_newer = isnull("to_beat") | (order_key > col("to_beat"))
            latest_df = (
                latest_df.join(last_applied_df, _CHANNEL_KEY, "left")
                .where(is_newer)
                .drop("to_beat")
            )
        self._table.upsert(latest_df, version, refused=rejected_df)

    def _publish(self, commit: Workspace) -> None:
        self._store.patch(commit.read("rows").drop(*UPDATE_ORDER))


def _with_channel_key(sightings_df: DataFrame) -> DataFrame:
    """Add the ``owner`` join key: the channel title, or ``UNKNOWN`` if it is null.

    ``channel_title`` is left unchanged so deduplication treats null and ``UNKNOWN`` as distinct.
    """
    return sightings_df.withColumn("owner", coalesce("channel_title", lit(UNKNOWN)))
