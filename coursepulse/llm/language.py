"""Identify languages by rank-order profiles of character n-grams.

The most frequent n-grams of a document, in order of frequency, are compared to
the same list of every language; the distance is how far the n-grams are out of
place. The language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.text import blocks

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 1_000
SAMPLE_PARTS = 16
UNKNOWN = "und"

_is_letter = np.full(0x110000, 2, dtype=np.uint8)  # 2: not looked up yet


def _letters(points: np.ndarray) -> np.ndarray:
    """The code points with every non-letter replaced by 0."""
    found = _is_letter[points]
    if (found == 2).any():
        for point in np.unique(points[found == 2]).tolist():
            _is_letter[point] = chr(point).isalpha()
        found = _is_letter[points]
    return np.where(found == 1, points, 0).astype(np.int64)


def _ngrams(letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three letters as integers; 0 marks the edge of a word."""
    padded = np.concatenate([[0], letters, [0]])
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    single = b[b > 0]
    pairs = ((a << 21) | b)[(b > 0) | (a > 0)] | (1 << 42)
    triples = ((a << 42) | (b << 21) | c)[b > 0] + (1 << 62)
    return np.concatenate([single, pairs, triples])


def rank(ngrams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go by the n-gram."""
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Letters of each text in lower case."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for row, end, data, _ in blocks(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
        letters = _letters(points)
        edges = np.cumsum(pc.utf8_length(column.slice(row, end - row)).to_numpy())
        yield from np.split(letters, edges[:-1])


def _count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        texts = list(_texts(batch.column("text")))
        for lang in sorted(set(langs)):
            grams = np.concatenate([_ngrams(t) for t, own in zip(texts, langs) if own == lang])
            grams, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                   "ngram": pa.array(grams, pa.int64()), "n": pa.array(counts, pa.int64())})


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from the profiles: the crc32 of its id leaves 2 when divided by 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE,
                   sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of every language in ``lang``, in order.

    At most ``sample`` documents of a language are read, chosen by a hash of their
    id. Rows with a null language or text, and those held out, are never used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang")
    # Each part of a language is cut to ``sample`` first, so that no task ranks all of a frequent one.
    chosen = known.withColumn("place", F.xxhash64("doc_id"))
    for group in (["lang", F.pmod("place", F.lit(SAMPLE_PARTS))], ["lang"]):
        chosen = chosen.withColumn("at", F.row_number().over(
            Window.partitionBy(*group).orderBy("place", "doc_id"))).where(F.col("at") <= sample)
    grams = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
                 .where(F.col("lang").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"))
                 .mapInArrow(_count, "lang string, ngram long, n long")
                 .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    top = grams.withColumn("at", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))).where(F.col("at") <= size)
    profiles: dict[str, list] = {}
    for row in top.orderBy("lang", "at").collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every document, from its text alone.

    The score is how much of the largest possible distance the best language stays
    below. A null text, one without letters, and any text when no language is
    known give ``und`` and 0. Equal distances go to the first language by name.
    """
    langs = sorted(profiles)
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    places = np.full((len(langs), len(grams) + 1), -1, dtype=np.int64)  # the last column: in no profile
    for i, lang in enumerate(langs):
        places[i, np.searchsorted(grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            best, score = [], []
            for letters in _texts(batch.column("text")):
                own = rank(*np.unique(_ngrams(letters), return_counts=True), size)
                if not len(own) or not langs:
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                slot = np.searchsorted(grams, own)
                slot[grams[np.minimum(slot, len(grams) - 1)] != own] = len(grams)
                place = places[:, slot]
                distance = np.where(place < 0, size, np.abs(place - np.arange(len(own)))).sum(axis=1)
                best.append(langs[int(np.argmin(distance))])
                score.append(1 - float(distance.min()) / (size * len(own)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()),
                                   "score": pa.array(score, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
