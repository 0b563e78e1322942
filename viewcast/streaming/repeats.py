"""Streaming deduplication without a watermark, so arbitrarily late duplicates are removed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from viewcast.columns import FACT_COLUMNS
from viewcast.operators.cleaning import fill_unknown, filter_usable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, keeping the first occurrence.

    Spark shuffles every row to its key's state partition, so a heavily duplicated row would
    overload one task. To reduce this skew, each task first deduplicates within each Arrow batch.
    """
    columns = stream_df.columns

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(columns, use_threads=False).aggregate(
                []
            ).to_batches()

    locally_deduped_df = stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema.toNullable()
    )
    return locally_deduped_df.dropDuplicates()


def clean_stream(facts_df: DataFrame) -> DataFrame:
    """Clean a stream of facts using the same rules as the batch job."""
    return fill_unknown(
        deduplicate_stream(filter_usable(facts_df).select(*FACT_COLUMNS))
    )
