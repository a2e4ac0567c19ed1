"""Score the quality of documents by boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from coursepulse.llm import boosting
from coursepulse.llm.text import NON_BLANK, blocks, giving_back, mix, window_hashes, word_hashes

SAMPLE_ROWS = 10_000
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "punctuation", "non_ascii", "line_breaks",
            "distinct_words", "distinct_triples")

_CLASSES = {name: np.zeros(256, dtype=bool) for name in FEATURES[2:8]}
_CLASSES["upper"][0x41:0x5B] = True
_CLASSES["digits"][0x30:0x3A] = True
_CLASSES["symbols"][[ord(c) for c in "#$%&*+<=>@^_`{|}~\\/"]] = True
_CLASSES["punctuation"][[ord(c) for c in "!\"'(),-.:;?[]"]] = True
_CLASSES["non_ascii"][0x80:] = True
_CLASSES["line_breaks"][0x0A] = True


def _distinct_share(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Distinct hashes per text as a share of its hashes; 1 without any."""
    order = np.sort(mix(hashes + text.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(24)
                    | text.astype(np.uint64) << np.uint64(40))
    new = np.ones(len(order), dtype=bool)
    new[1:] = order[1:] != order[:-1]
    distinct = np.bincount((order[new] >> np.uint64(40)).astype(np.int64), minlength=texts)
    total = np.bincount(text, minlength=texts)
    return np.where(total > 0, distinct / np.maximum(total, 1), 1.0)


def statistics(column: pa.Array) -> np.ndarray:
    """The features of each text, one row per text; a null text is empty."""
    out = [np.zeros((0, len(FEATURES)))]
    for _, _, data, offsets in blocks(column):
        hashes, starts, ends, first = word_hashes(data, offsets, NON_BLANK)
        words, texts = np.diff(first), len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        text = np.repeat(np.arange(texts), words)
        columns = [np.log1p(words), np.bincount(text, ends - starts, texts) / np.maximum(words, 1)]
        for table in _CLASSES.values():
            at = np.flatnonzero(table[data])
            columns.append(np.diff(np.searchsorted(at, offsets)) / size)
        triples, begin = window_hashes(hashes, first, 3)
        columns.append(_distinct_share(hashes, text, texts))
        columns.append(_distinct_share(triples, text[begin], texts))
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out)


def _sampled(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        values = statistics(batch.column("text"))
        yield pa.record_batch({"quality": batch.column("quality"), "row": pa.array(values.tolist(), pa.list_(pa.float64()))})


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document's label is kept from training: the crc32 of its id leaves no remainder."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosting.Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null label or id, and those held out, are never used. Without any
    label every document scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .join(F.broadcast(known), "doc_id").select("quality", "text")
                .mapInArrow(giving_back(_sampled), "quality int, row array<double>").collect())
    rows.sort()  # the order of tasks must not change the trees
    values = np.array([r.row for r in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return boosting.fit(values, np.array([r.quality for r in rows], dtype=int))


def score_documents(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """Add ``score``, the probability that a document is good, from its text alone.

    A null text scores as an empty one. All columns and rows of ``docs`` are kept;
    a column named score is replaced.
    """
    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = model.score(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, "score"])

    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(giving_back(score), schema)
