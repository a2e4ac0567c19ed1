"""From a raw document corpus to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept. ``run`` writes every stage's result as Parquet and reads it back as the next
one's input, so a lost executor repeats tasks of one stage only.

Stages drop rows, not ids: rows that share a doc_id or lack one are judged by their own
text. Null and empty texts resemble nothing and hold nothing; whether they stay is up to
the quality model alone. All but the last stage keep every column of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import decontamination, jaccard, packing, private_data, quality_model
from coursepulse.llm.queries import QUALITY_THRESHOLD
from coursepulse.session import work_dir
from coursepulse.sources.tables import table_path

ROW = "_row_number"
#: Runs of letters, digits and non-ASCII characters, which are the words of a benchmark item.
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labelled ones, rejects."""
    model = quality_model.train(spark.read.parquet(table_path(data_dir, "documents")),
                                spark.read.parquet(table_path(data_dir, "labels")))
    scored = quality_model.score_documents(docs, model)
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as stored, with a number of its own for each row."""
    path = work_dir(docs.sparkSession, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id of every group of near duplicates, and all rows without any."""
    rows = _numbered(docs)
    groups = jaccard.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("_group"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(ROW))
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("_group").agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item.

    An item of fewer words counts only where such items make up half of a document.
    """
    rows = _numbered(docs)
    texts = rows.select(F.col(ROW).alias("doc_id"), "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark")).withColumn(
        "_words", F.regexp_count(F.col("text").cast("string"), F.lit(BENCHMARK_WORD)))
    hit = decontamination.contamination(texts, items.where("_words >= 10")).where("contaminated").select("doc_id")
    short = items.where("_words BETWEEN 1 AND 9")
    if not short.isEmpty():
        found = decontamination.contamination(texts, short)
        hit = hit.union(found.where("contaminated AND 2 * n_hit >= n_words").select("doc_id"))
    return rows.join(hit.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in every text by their kind."""
    return private_data.mask_private_data(docs, private_data.train())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens, with the ids themselves."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("private_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
