"""Five-stage pipeline that cleans raw documents and tokenizes them for training.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes ``(spark, docs, sf_dir)`` and
processes the full output of the previous stage. Every stage except the last preserves its input columns.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from foliotrace.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    secret_scan,
)
from foliotrace.llm.queries import BYTE_VOCABULARY, read_corpus_table
from foliotrace.llm.secret_examples import generate_synthetic_findings
from foliotrace.llm.vocabularies import vocabulary_path
from foliotrace.session import build_session
from foliotrace.sources.workspace import materialize, scratch_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no letters or no clear language."""
    return language_id.drop_rejected(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.75 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, using ``source`` as the path, and update ``n_chars`` for masked texts. No rows are dropped."""
    forest = secret_scan.train_forest(generate_synthetic_findings(spark))
    redacted = secret_scan.redact(docs, forest, "source")
    is_masked = col("text").contains(secret_scan.MASK)
    return redacted.withColumn(
        "n_chars", when(is_masked, length("text")).otherwise(col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and the SHA-256 of their decoded text. Null text yields no tokens."""
    encoded = byte_bpe.encode(docs, vocabulary_path(BYTE_VOCABULARY), round_trip=True)
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark, "pipeline") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
