"""Queries that run each operator on the full tables of a corpus with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from viewcast.llm import bpe, token_store
from viewcast.llm.attention import AttentionNetwork
from viewcast.llm.chats import format_chats
from viewcast.llm.decontamination import find_overlaps
from viewcast.llm.jaccard_join import similarity_classes
from viewcast.llm.licence_scan import scan_licences
from viewcast.llm.line_dedup import remove_repeated_units
from viewcast.llm.markov import RandomnessModel
from viewcast.llm.quality_classifier import fit_classifier, score_documents
from viewcast.llm.repetition import evaluate_repetition
from viewcast.llm.secret_scan import find_secrets, build_labelled_samples
from viewcast.llm.tables import read_table, read_texts
from viewcast.sources.workspace import Workspace

# Shorter repeats are kept because unrelated documents share short lines and sentences.
MIN_REPEATED_WORDS = 25


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlap spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = col("overlaps")
    return find_overlaps(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        (size(overlaps) > 0).alias("contaminated"),
        size(array_distinct(overlaps["item_id"])).cast("bigint").alias("n_items"),
        to_json(overlaps).alias("overlaps"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier and return each document's text and removed spans."""
    texts = read_texts(spark, data_dir)
    deduplicated = remove_repeated_units(
        texts, "sentence", MIN_REPEATED_WORDS, passages=True
    )
    return deduplicated.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        "n_removed_chars",
        _format_spans(col("removed"), "start", "end").alias("removed"),
        "text",
    )


def token_store_digests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then fetch each through the index and checksum it."""
    root = Workspace.at(spark, root).path("tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), root)
    fetched = token_store.fetch_tokens(token_store.read_stored_keys(spark, root), root)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> AttentionNetwork:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_documents(
        read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("attention").alias("n_passages"),
        (array_position("attention", array_max("attention")) - 1).alias("top_passage"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their strictest category and the matching sentences."""
    return scan_licences(read_texts(spark, data_dir)).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        "licence_category",
        array_join("licence_sentences", ",").alias("licence_sentences"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluate_repetition(read_texts(spark, data_dir)).select(
        "doc_id", *base_columns, "kept", "n_repeats", "covered_chars", "longest_repeat"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return similarity_classes(read_texts(spark, data_dir))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, dropping any that are a prefix of another."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "assistant_spans", _format_spans(col("assistant_spans"), "start", "end")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-based ones."""
    model = RandomnessModel.fit(
        build_labelled_samples(read_table(spark, data_dir, "documents"))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    regex_kinds = ("assign", "access", "hex")
    fields = ("kind", "start", "end")
    return find_secrets(read_texts(spark, data_dir), model).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ],
        sha2(_format_spans(filter_by_kind(*regex_kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), *fields).alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(formatted, ",")
