"""Pack documents into training sequences of near-equal length by multiway differencing."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.differencing import batches as batch_edges
from coursepulse.llm.differencing import pack
from coursepulse.llm.text import giving_back, small_batches
from coursepulse.llm.tokens import WordEncoder
from coursepulse.session import default_parallelism

TOKENIZER = "word_bpe_49k.json"
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cuts(length: int, capacity: int) -> list[int]:
    """Edges of a document's pieces: full sequences, then even pieces of a quarter at most.

    Small pieces let the sums of windows come out nearly equal.
    """
    edges = list(range(0, length - length % capacity + 1, capacity))
    if rest := length % capacity:
        parts = -(-rest // max(1, capacity // 4))
        edges += [edges[-1] + rest * (i + 1) // parts for i in range(parts)]
    return edges


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in small_batches(source):
            ids, offsets = encoder.encode(batch.column("text"), end_id)
            raw = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
            row, start, length, crc = [], [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                edges = cuts(b - a, capacity)
                for x, y in zip(edges[:-1], edges[1:]):
                    row.append(i)
                    start.append(x)
                    length.append(y - x)
                    crc.append(zlib.crc32(raw[4 * (a + x):4 * (a + y)]))
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(np.diff(offsets)[np.array(row, np.int64)])}
            if with_ids:  # the pieces follow each other without a gap
                edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.view(np.int32)))
            yield pa.record_batch(columns)
    return cut


def _sequences(capacity: int):
    def assign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        used = (context.partitionId() if context else 0) << 40
        for batch in source:
            length = batch.column("length").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            full = np.flatnonzero(length == capacity)
            sequence[full] = used + np.arange(len(full))
            used += len(full)
            rest = np.flatnonzero(length < capacity)
            edges = batch_edges(length[rest], capacity, windows=128, slack=24)
            for a, b in zip(edges[:-1], edges[1:]):
                some = rest[a:b]
                window, windows = pack(length[some], capacity)
                order = np.argsort(window, kind="stable")
                ends = np.cumsum(length[some][order])
                begins = ends - length[some][order]
                first = np.searchsorted(window[order], window[order])
                sequence[some] = used + window
                offset[some[order]] = begins - begins[first]
                used += windows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names, "sequence_id", "offset"])
    return assign


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with the sequence that holds it and the offset there.

    A document is its token ids and ``end_id``; a null text is empty, so only that
    id. Full sequences are cut off first; what remains is spread in even pieces by
    differencing, batch by batch, in an order that a repeated task reproduces.
    Each piece lies in one sequence, at most ``capacity`` long and gapless from 0.
    Repeated rows are packed each for itself. ``with_ids`` adds the ids themselves.
    Only the short rows of pieces are shuffled otherwise.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    piece = _PIECE + (", ids array<int>" if with_ids else "")
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        giving_back(_pieces(tokenizer, capacity, end_id, with_ids)), piece)
    return (pieces.repartition(default_parallelism(docs.sparkSession), "doc_id", "start")
                  .sortWithinPartitions(F.xxhash64("doc_id", "start"), "doc_id", "start", "ids_crc32")
                  .mapInArrow(giving_back(_sequences(capacity)), piece + ", sequence_id long, offset long"))
