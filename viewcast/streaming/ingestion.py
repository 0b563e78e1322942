"""Streams that ingest deliveries and clean sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewcast.jobs.landing import LandingZone
from viewcast.sources.workspace import Workspace
from viewcast.streaming.repeats import clean_stream
from viewcast.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, start


class LandingStream:
    """Ingests deliveries as they arrive into the same landing zone as the batch job."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self.zone = LandingZone(workspace)

    def start(
        self, deliveries_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        # The landing zone skips deliveries it already ingested, so batch replays are idempotent.
        writer = deliveries_df.writeStream.foreachBatch(
            lambda batch_df, _: self.zone.land(batch_df)
        )
        return start(writer, self._workspace, "landing", trigger)

    def read(self) -> DataFrame:
        return self.zone.records()


class CleanFactsStream:
    """Appends cleaned sightings, dropping duplicates no matter how late they arrive."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace

    def start(
        self, facts_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        writer = clean_stream(facts_df).writeStream.format("parquet")
        writer = writer.option("path", self._workspace.path("clean_facts"))
        return start(writer, self._workspace, "clean_facts", trigger)

    def read(self) -> DataFrame:
        return self._workspace.read("clean_facts")
