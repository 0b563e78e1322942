"""Document quality scoring with a classifier trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from viewcast.functions.names import column_named
from viewcast.llm.arrays import (
    to_byte_array,
    to_list_array,
    to_string_array,
    to_struct_array,
)
from viewcast.llm.attention import AttentionNetwork, train
from viewcast.llm.frames import (
    scratch_folder,
    materialize,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.passages import N_FEATURES, Bags, extract_passage_bags
from viewcast.small_tables import create_small_dataframe

THRESHOLD = 0.3


@dataclass(frozen=True)
class FitSettings:
    # These limits cap the training sample, and therefore the data collected to the driver:
    # each passage takes ``N_FEATURES`` bytes. They do not apply to scoring.
    max_documents: int = 8_000
    max_passages: int = 100_000
    n_steps: int = 800
    seed: int = 0


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: FitSettings = FitSettings(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AttentionNetwork:
    """Train a binary classifier on document text only. ``labels`` holds the id and label columns.

    Documents are sampled by a hash of the id, so the sample does not depend on partitioning. They
    are never truncated; one that would push the total over ``max_passages`` is skipped. Duplicate
    texts count once, and conflicting labels are averaged. Null ids, labels other than 0 and 1, and
    labels without a document are ignored. With no training data, the model scores everything 0.5.
    """
    spark = documents.sparkSession
    key = column_named(id_column).alias("key")
    label = column_named(label_column).cast("double")
    texts = documents.select(key, clean_text_column(text_column).alias("text"))
    sample = (
        labels.where(label.isin(0, 1))
        .groupBy(key)
        .agg(avg(label).alias("label"))
        .join(texts.select("key").distinct(), "key")
        .withColumn("draw", xxhash64("key", lit(settings.seed)))
        .orderBy("draw", "key")
        .limit(settings.max_documents)
    )
    features = apply_kernel(spark, _extract_packed_features, col("text"), "binary")
    with scratch_folder(spark) as scratch:
        bags = materialize(
            texts.join(broadcast(sample), "key")
            .groupBy("text")
            .agg(avg("label").alias("label"))
            .select(xxhash64("text").alias("draw"), "label", features.alias("features"))
            .withColumn("n_passages", length("features") / N_FEATURES),
            scratch,
        )
        selected_hashes = create_small_dataframe(
            spark, _select_bags_within_budget(bags, settings), "draw bigint"
        )
        rows = bags.join(broadcast(selected_hashes), "draw").toArrow().sort_by("draw")
    data, offsets = to_byte_array(rows["features"].combine_chunks())
    training_bags = Bags(data.reshape(-1, N_FEATURES), offsets // N_FEATURES)
    return train(
        training_bags, rows["label"].to_numpy(), settings.n_steps, settings.seed
    )


def score_documents(
    documents: DataFrame,
    model: AttentionNetwork,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Score each document using all of its passages, without a shuffle.

    Adds ``score`` (the probability of label 1), ``predicted`` (1 if the score is at least
    ``threshold``, else 0) and ``attention`` (the weight of each passage, in order). These replace
    columns of the same names; other columns pass through and never affect a score. A null or empty
    text is scored as one empty passage, duplicate rows get the same score, and empty input gives
    empty output.
    """
    return with_struct_fields(
        documents, _build_score_column(documents, model, threshold, text_column)
    )


def drop_rejected(
    documents: DataFrame,
    model: AttentionNetwork,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``score_documents`` predicts 1, with their columns unchanged."""
    temp_column = unique_column_name(documents)
    scored = documents.withColumn(
        temp_column, _build_score_column(documents, model, threshold, text_column)
    )
    return scored.where(col(temp_column)["predicted"] == 1).drop(temp_column)


def save_classifier(spark: SparkSession, model: AttentionNetwork, path: str) -> None:
    """Write the weights as a new Parquet table."""
    rows = [
        (name, list(w.shape), w.ravel().tolist()) for name, w in model._asdict().items()
    ]
    table = create_small_dataframe(
        spark, rows, "name string, shape array<int>, weights array<double>"
    )
    table.write.parquet(path)


def load_classifier(spark: SparkSession, path: str) -> AttentionNetwork:
    rows = spark.read.parquet(path).collect()
    return AttentionNetwork(
        **{row.name: np.reshape(row.weights, row.shape) for row in rows}
    )


def _select_bags_within_budget(
    bags: DataFrame, settings: FitSettings
) -> list[tuple[int]]:
    """Greedily select bags in hash order, skipping any that exceed the remaining passage budget."""
    sizes = (
        bags.select("draw", "n_passages").orderBy("draw").limit(settings.max_documents)
    )
    selected = []
    remaining_budget = settings.max_passages
    for text_hash, n_passages in sizes.collect():
        if n_passages <= remaining_budget:
            selected.append((text_hash,))
            remaining_budget -= n_passages
    return selected


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    bags = extract_passage_bags(texts)
    return to_string_array(bags.features.ravel(), bags.bounds * N_FEATURES, pa.binary())


def _build_score_column(
    documents: DataFrame, model: AttentionNetwork, threshold: float, text_column: str
) -> Column:
    kernel = partial(_score_batch, model, threshold)
    schema = "score double, predicted int, attention array<float>"
    return apply_kernel(
        documents.sparkSession, kernel, clean_text_column(text_column), schema
    )


def _score_batch(
    model: AttentionNetwork, threshold: float, texts: pa.Array
) -> pa.StructArray:
    bags = extract_passage_bags(texts)
    output = model.forward(bags)
    # Round because the floating-point error of a matrix product depends on the batch shape.
    scores = output.scores.round(10)
    return to_struct_array(
        score=scores,
        predicted=(scores >= threshold).astype(np.int32),
        attention=to_list_array(output.attention.astype(np.float32), bags.bounds),
    )
