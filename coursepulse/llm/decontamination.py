"""Find passages of a benchmark in training documents by a broadcast set of word windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text import ALPHANUMERIC, LOWER, blocks, giving_back, window_hashes, word_hashes

BLOCK_WINDOWS = 2_000_000
_FILTER_BITS = 22


def _item_windows(length: int):
    """Windows of ``length`` words; a shorter item that has words is one window."""
    def windows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            items = batch.column("item_id")
            for row, end, data, offsets in blocks(batch.column("text")):
                hashes, starts, ends, first = word_hashes(data, offsets, ALPHANUMERIC)
                words = np.diff(first)
                out: list[tuple[int, int, int, str]] = []
                for n in {min(length, w) for w in words.tolist() if w}:
                    keys, at = window_hashes(hashes, first, n)
                    text = np.searchsorted(first, at, "right") - 1
                    fits = (words[text] == n) | (n == length)
                    for key, i, t in zip(keys[fits].tolist(), at[fits].tolist(), text[fits].tolist()):
                        said = b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(starts[i:i + n], ends[i:i + n]))
                        out.append((key - (key >> 63 << 64), n, row + t, said.decode("utf-8", "replace")))
                key, n, at, said = zip(*out) if out else ((), (), (), ())
                yield pa.record_batch({
                    "hash": pa.array(key, pa.int64()), "n": pa.array(n, pa.int32()),
                    "item_id": items.take(pa.array(at, pa.int64())), "said": pa.array(said, pa.string())})
    return windows


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Distinct normalised windows of all items (hash, n, said) with the items that hold them."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_windows(length), "hash long, n int, item_id long, said string")
    return rows.groupBy("hash", "n", "said").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


class _Windows:
    """A block of benchmark windows as sorted hashes behind a small bit filter."""

    def __init__(self, rows):
        self.by_length = {}
        for n in sorted({r.n for r in rows}):
            own = sorted((r for r in rows if r.n == n), key=lambda r: r.hash % 2**64)
            hashes = np.array([r.hash % 2**64 for r in own], dtype=np.uint64)
            filled = np.zeros(1 << _FILTER_BITS, dtype=bool)
            filled[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[n] = hashes, np.packbits(filled), [r.said.encode() for r in own], [r.items for r in own]


def _scan(shared, length: int):
    """Add the words and items that one block of windows hits to those found before."""
    def scan(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: (hashes, np.unpackbits(bits).view(bool), said, items)
                  for n, (hashes, bits, said, items) in shared.value.by_length.items()}
        for batch in source:
            hit_words, hit_items = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            n_words = np.zeros(len(hit_words), np.int64)
            for row, end, data, offsets in blocks(batch.column("text")):
                hashes, starts, ends, first = word_hashes(data, offsets, ALPHANUMERIC)
                n_words[row:end] = np.diff(first)
                for n, (known, filled, said, items) in tables.items():
                    keys, at = window_hashes(hashes, first, n)
                    maybe = np.flatnonzero(filled[keys >> np.uint64(64 - _FILTER_BITS)])
                    slot = np.searchsorted(known, keys[maybe])
                    found = slot < len(known)
                    maybe, slot = maybe[found], slot[found]
                    found = known[slot] == keys[maybe]
                    for key, i in zip(keys[maybe[found]], at[maybe[found]].tolist()):
                        text = b" ".join(LOWER[data[a:b]].tobytes()
                                         for a, b in zip(starts[i:i + n], ends[i:i + n]))
                        at_row = row + int(np.searchsorted(first, i, "right")) - 1
                        begin = i - int(first[at_row - row])
                        for k in range(int(np.searchsorted(known, key)), int(np.searchsorted(known, key, "right"))):
                            if said[k] == text:
                                hit_words[at_row] = hit_words[at_row] or []
                                if not hit_words[at_row] or hit_words[at_row][-1] != [begin, begin + n]:
                                    hit_words[at_row].append([begin, begin + n])
                                hit_items[at_row] = sorted({*(hit_items[at_row] or ()), *items[k]})
            names = batch.schema.names
            columns = dict(zip(names, batch.columns)) | {
                "n_words": pa.array(n_words), "hit": pa.array(hit_words, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array(hit_items, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names=names)
    return scan


def _summary(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        n_hit = []
        for spans in batch.column("hit").to_pylist():
            end = total = 0
            for a, b in sorted(spans or ()):
                total += max(0, b - max(a, end))
                end = max(end, b)
            n_hit.append(total)
        items = [sorted(map(str, i or ())) for i in batch.column("items").to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
            "n_hit": pa.array(n_hit, pa.int64()), "n_items": pa.array(map(len, items), pa.int64()),
            "items_sha256": pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in items], pa.string()),
            "contaminated": pa.array([n > 0 for n in n_hit], pa.bool_())})


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per document, its words, those inside benchmark windows, and the items found.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in
    lower case. A window is ``length`` consecutive words of an item, or a shorter
    item as a whole. Hashes only propose a hit; the words are compared. Null or
    empty texts have no words; items without words match nothing; an item without
    an id marks words but is not counted among the items. Other columns are ignored.

    At most ``block_windows`` windows are broadcast at a time. A larger benchmark
    is scanned for block after block, which finds the same hits.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, length)
    parts = -(-max(1, windows.count()) // block_windows)
    kind = ("doc_id long, text string, n_words long, hit array<array<bigint>>, items array<bigint>")
    found = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<array<bigint>>").alias("hit"), F.lit(None).cast("array<bigint>").alias("items"))
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("hash"), F.lit(parts)) == part).collect()
        scan = _scan(spark.sparkContext.broadcast(_Windows(own)), length)
        if part < parts - 1:
            found = found.mapInArrow(giving_back(scan), kind)
    # The last scan also sums up, which spares every task a second Python process.
    return found.mapInArrow(
        giving_back(lambda source: _summary(scan(source))),
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
