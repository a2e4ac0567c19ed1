"""Token-id files: documents as ORC rows of run-length encoded ids, in ascending document order.

Every stripe keeps row indexes, and a Bloom filter on the document id, so a
lookup of a few documents skips the other stripes by metadata alone, and one
file is read by several tasks, a stripe at a time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from coursepulse.llm.text import small_batches
from coursepulse.llm.tokens import WordEncoder

TOKENIZER = "byte_bpe_50k.json"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def _encoder(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder(path), 0
        for batch in small_batches(batches):
            ids, offsets = encoder.encode(batch.column("text"), end_id)
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "start_in_file": pa.array(before + offsets[:-1]),
                "n_tokens": pa.array(np.diff(offsets)), "tokens": tokens})
            before += int(offsets[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write ``docs`` (doc_id, text) to ORC files under ``path``, each holding one range of ids.

    A null text is empty, and so only the end id; a null doc_id sorts first.
    Rows sharing an id stay together, ordered by text. Other columns are ignored.
    ``tokenizer`` is a file of the ``tokenizers`` library that every executor has.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(_encoder(tokenizer, end_id),
                     "doc_id long, start_in_file long, n_tokens long, tokens array<int>")
         .write.options(**ORC_OPTIONS).orc(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        offsets = tokens.offsets.to_numpy()
        ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), dtype="<i4")).cast("B")
        sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch({
            "file": batch.column("file"), "doc_id": batch.column("doc_id"),
            "start_in_file": batch.column("start_in_file"),
            "n_tokens": pa.array(np.diff(offsets).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents as written: file, doc_id, start_in_file, n_tokens and tokens."""
    return spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole corpus, with a checksum of those ids.

    The ids before a file are summed over a table with one row per file, the only
    thing that is broadcast; within a file the position was written beside the ids.
    """
    stored = read_token_files(spark, path)
    files = stored.groupBy(F.col("file").alias("of_file")).agg(
        F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("of_file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    checked = stored.select("file", "doc_id", "start_in_file", "tokens").mapInArrow(
        _checksums, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long")
    return checked.join(F.broadcast(files), F.col("file") == F.col("of_file")).select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
