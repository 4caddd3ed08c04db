"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table.

Large outputs such as ids, spans and texts are reported as digests, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from foliotrace.llm import (
    byte_bpe,
    context_tree,
    decontamination,
    jaccard_join,
    language_id,
    repeated_spans,
    secret_scan,
    token_store,
    unigram,
    web_archive,
)
from foliotrace.llm.secret_examples import generate_synthetic_findings
from foliotrace.llm.vocabularies import vocabulary_path
from foliotrace.operators.skew import lookup_join
from foliotrace.sources.tables import table_path
from foliotrace.sources.workspace import materialize, create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return whether the document is in the holdout fold, one of ``n_folds``. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 1, lit(False))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linked by a five-word shingle Jaccard similarity of at least 0.75."""
    groups = jaccard_join.near_duplicates(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, then decode the token ids."""
    ranks_path = vocabulary_path(BYTE_VOCABULARY)
    decoded = byte_bpe.encode(
        read_corpus_table(spark, data_dir), ranks_path, packed=True, round_trip=True
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials and report their spans without exposing the values."""
    forest = secret_scan.train_forest(generate_synthetic_findings(spark))
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    spans = transform(
        secrets, lambda x: concat_ws("-", x["start"], x["start"] + length(x["value"]))
    )
    return secret_scan.scan(
        read_corpus_table(spark, data_dir), forest, "source"
    ).select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        "n_secrets",
        array_join(spans, ",").alias("secret_spans"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-tree and unigram models, both trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    unigram_scores = unigram.score(docs, ~held_out(5)).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = (
        context_tree.score(docs, ~held_out(5), fold_case=True)
        .drop("doc_id")
        .dropDuplicates(["row_key"])
    )
    return unigram_scores.join(tree_scores, "row_key").select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in ZIP packages, read the records back, and resolve each revisit to its response."""
    packages = web_archive.write_packages(
        read_corpus_table(spark, data_dir, "pages"),
        create_scratch_dir(spark, "archive"),
    )
    summary = web_archive.read_records(web_archive.read_index(packages)).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize(summary, "records")
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").select(
        "page_id", "record_type", "response_id"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on a sample of a two-thirds training split."""
    docs = read_corpus_table(spark, data_dir)
    model = language_id.fit(docs.filter(~held_out(3)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once in the corpus, and summarise the result per document."""
    return repeated_spans.remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to compressed shards, then read them back and summarise each document."""
    store_dir = create_scratch_dir(spark, "tokens")
    tokenizer_path = vocabulary_path(WORD_VOCABULARY)
    token_store.write_tokens(
        read_corpus_table(spark, data_dir),
        store_dir,
        tokenizer_path,
        END_ID,
        by_word=True,
    )
    stored_tokens = token_store.read_tokens(spark, store_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
