"""The corpus operators applied to the tables of one data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    decontamination,
    filter_audit,
    jaccard,
    language,
    near_vectors,
    packing,
    private_data,
    quality_model,
    quality_rules,
    repeats,
    spelling,
    token_files,
    warc,
)
from coursepulse.session import work_dir
from coursepulse.sources.tables import table_path


QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_files_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, then locate and check every document in them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.token_index(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of benchmark items."""
    return decontamination.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    base = quality_rules.passes(quality_rules.BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality_rules.passes(quality_rules.CURRENT)).alias("kept"), "failed")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and assemble one row per capture."""
    path = work_dir(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(_table(spark, data_dir, "pages"), path, now)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    fields = F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), fields["refers-to-page-id"].cast("long").alias("refers_to"),
        "response.uri")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by trees learnt from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.train(docs, _table(spark, data_dir, "labels"))
    scored = quality_model.score_documents(docs, model)
    return scored.select(
        "doc_id", quality_model.held_out().alias("held_out"), "score",
        F.when(F.col("score") >= QUALITY_THRESHOLD, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles learnt from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn_profiles(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the hundred-byte strings that stand earlier."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, by fixed patterns and by the sequence model."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents"), private_data.train())
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *counts, F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents, by language and order of the filters."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of the documents with the more frequent word that they are misspelt from."""
    return spelling.spelling_variants(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    found = near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
