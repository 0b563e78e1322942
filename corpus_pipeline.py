"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All but the last return the ``documents`` schema. Every stage ignores extra columns, propagates
nulls in ``lang``, ``source`` and ``n_chars``, processes long texts without truncation, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size, when

from viewcast.llm import bpe
from viewcast.llm.decontamination import drop_contaminated
from viewcast.llm.jaccard_join import drop_near_duplicates
from viewcast.llm.markov import RandomnessModel
from viewcast.llm.quality_classifier import drop_rejected
from viewcast.llm.queries import quality_model
from viewcast.llm.secret_scan import build_labelled_samples, mask_secrets
from viewcast.llm.tables import SCHEMAS, repartition_to_cores, read_table
from viewcast.session import build_session
from viewcast.sources.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, duplicate rows get the same score, and ids do not
    affect scoring. If there are no labels, all rows are kept.
    """
    return drop_rejected(_select_documents(docs), quality_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are kept. Among rows that share an id, only the one whose text
    sorts last is eligible to be kept.
    """
    return drop_near_duplicates(_select_documents(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(
        _select_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    model = RandomnessModel.fit(build_labelled_samples(docs))
    masked_df = mask_secrets(
        _select_documents(docs).withColumn("original", col("text")), model
    )
    text_changed = col("text") != col("original")
    n_chars = when(text_changed, length("text").cast("bigint")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop("original")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and the text decoded from those ids.

    No rows are dropped. Null or empty text yields no token ids and decodes to an empty string.
    """
    encoded_df = bpe.round_trip(_select_documents(docs))
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_masking", mask_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table, named after the stage, that the next stage reads. Tables go
    in ``output_dir``, which defaults to a new directory under the shared checkpoint directory.
    """
    workspace = Workspace.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_to_cores(docs.select(*SCHEMAS["documents"]))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output).agg(
        count("*"), F.sum("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
