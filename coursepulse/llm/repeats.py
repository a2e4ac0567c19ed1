"""Remove long byte strings that repeat an earlier place of the corpus.

A string counts as repeated when as many bytes as ``length`` also start earlier.
To find such strings without comparing every position, each one is filed under
an anchor: the k-gram with the smallest hash inside it, which equal strings
share wherever they stand. Neighbouring strings with one anchor form a run.

Runs that are equal throughout need no further look: the first stays, the others
are repeated. Only runs that share an anchor but differ around it, as at the
edges of a copied passage, are compared byte by byte. Their suffixes are put in
order, and the previous and next smaller position in that order tell whether a
string has an earlier match (the longest-previous-factor array, cut at ``length``).
That order is made in memory. Where a passage is so frequent that its surroundings
do not fit, every string around it is grouped by all its bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.copies import split_repeated_ids
from coursepulse.llm.text import blocks, byte_sums, mix, powers, span_hashes
from coursepulse.session import work_dir

LENGTH = 100
GRAM = 32
CHUNK_BYTES = 2 << 20
CROWD_BYTES = 4 << 20  # putting surroundings in order takes about a hundred times their size
_COPY = 32  # a position is the place in its text, and above these bits the row's number among those with its id
_PLACE = np.uint64(31)  # bits for a position beside the hash that picks the anchor


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Runs of strings that share an anchor: (anchor hash, run hash, first start, count, anchor's place)."""
    width = length - gram + 1
    starts = np.zeros(len(data) + 1, dtype=np.int32)  # +1 where strings may start, -1 where they no longer fit
    long = np.diff(offsets) >= length
    if not long.any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    np.add.at(starts, offsets[:-1][long], 1)
    np.add.at(starts, offsets[1:][long] - length + 1, -1)
    fits = np.cumsum(starts[:-1]) > 0
    sums = byte_sums(data)
    grams = mix((sums[gram:] - sums[:-gram]) * powers(len(data))[1][:len(data) - gram + 1])
    least = grams >> _PLACE << _PLACE | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    at = np.flatnonzero(fits)
    place = (least[at] & np.uint64((1 << 31) - 1)).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    begin, place = at[first], place[first]
    return grams[place], span_hashes(sums, begin, begin + count + length - 1), begin, count, place


def _runs(length: int, gram: int):
    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, base = batch.column("doc_id"), batch.column("copy").to_numpy() << _COPY
            for row, _, data, offsets in blocks(batch.column("text")):
                anchor, run, begin, count, place = anchors(data, offsets, length, gram)
                text = np.searchsorted(offsets, begin, "right") - 1
                yield pa.record_batch({
                    "anchor": pa.array(anchor.view(np.int64)), "run": pa.array(run.view(np.int64)),
                    "doc_id": ids.take(pa.array(row + text)),
                    "at": pa.array(base[row + text] + begin - offsets[text]), "n": pa.array(count.astype(np.int16)),
                    "lead": pa.array((place - begin).astype(np.int16))})
    return find


def _judge(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor, run and position. Pass on repeated runs, and first runs that share their anchor."""
    held = None  # the latest first run and whether it was passed on
    last = None
    for batch in source:
        if not batch.num_rows:
            continue
        anchor, run = batch.column("anchor").to_numpy(), batch.column("run").to_numpy()
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
        new[0] = last != (anchor[0], run[0])
        last = anchor[-1], run[-1]
        first = np.flatnonzero(new)
        same = np.zeros(len(first) + 1, dtype=bool)  # a first run has the anchor of the one before it
        same[1:-1] = anchor[first[1:]] == anchor[first[:-1]]
        if len(first) and held is not None and held[0].column("anchor")[0].as_py() == anchor[first[0]]:
            same[0] = True
            if not held[1]:
                yield held[0].append_column("whole", pa.array([False]))
        shared = same[:-1] | same[1:]
        chosen = ~new
        chosen[first[shared]] = True
        yield batch.filter(pa.array(chosen)).append_column("whole", pa.array(~new[chosen]))
        if len(first):
            held = batch.slice(first[-1], 1), bool(shared[-1])


def _surroundings(length: int, gram: int):
    """Bytes of the runs to compare, split by which side of the anchor a string has more of.

    A string with at least half of its other bytes before the anchor can only equal
    one with the same bytes there, and likewise behind it. Filing both halves under
    these longer keys keeps frequent short lines apart.
    """
    side = (length - gram) // 2

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out: dict[str, list] = {"key": [], "doc_id": [], "at": [], "said": []}
            ids = batch.column("doc_id").to_pylist()
            texts = batch.column("text")
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                text = texts[i].as_buffer().to_pybytes()
                for run in runs:
                    at = run["at"] % (1 << _COPY)
                    end, place = at + run["n"], at + run["lead"]
                    turn = min(max(place - side + 1, at), end)  # strings from here on have more behind the anchor
                    for a, b, key in ((at, turn, text[place - side:place + gram]),
                                      (turn, end, text[place:place + length - side])):
                        if a < b:
                            out["key"].append(key)
                            out["doc_id"].append(ids[i])
                            out["at"].append(run["at"] - at + a)
                            out["said"].append(text[a:b + length - 1])
            yield pa.record_batch({
                "key": pa.array(out["key"], pa.binary()), "doc_id": pa.array(out["doc_id"], pa.int64()),
                "at": pa.array(out["at"], pa.int64()), "said": pa.array(out["said"], pa.binary())})
    return cut


def smaller_before(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier element that is smaller, -1 without one."""
    at = np.arange(len(values)) - 1
    open_ = np.flatnonzero((at >= 0) & (values[at] >= values))
    while len(open_):
        at[open_] = at[at[open_]]
        open_ = open_[(at[open_] >= 0) & (values[at[open_]] >= values[open_])]
    return at


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the first ``length`` bytes at every position, by doubling the compared prefix."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(len(data), dtype=np.uint64)
    for k in range(min(8, length)):
        rank = rank << np.uint64(8) | padded[k:k + len(data)]
    rank = np.unique(rank, return_inverse=True)[1]
    known = min(8, length)
    while known < length:
        step = min(known, length - known)
        behind = np.concatenate([rank[step:], np.full(step, -1)]) + 1
        rank = np.unique(rank * (len(data) + 1) + behind, return_inverse=True)[1]
        known += step
    return rank


def matched_earlier(data: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each start also stands at a start that comes before it in ``order``."""
    rank = suffix_ranks(data, length)[starts]
    suffixes = np.argsort(rank, kind="stable")
    rank, place = rank[suffixes], order[suffixes]
    before = smaller_before(place)
    after = len(place) - 1 - smaller_before(place[::-1])[::-1]
    found = (before >= 0) & (rank[before] == rank)
    found |= (after < len(place)) & (rank[np.minimum(after, len(place) - 1)] == rank)
    out = np.zeros(len(starts), dtype=bool)
    out[suffixes] = found
    return out


def _match(length: int, crowd_bytes: int):
    """Repeated strings of all keys, settled in memory. Rows of a key with more than ``crowd_bytes`` pass as they are."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        key = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        rows = rows.filter(pa.array(np.bincount(key)[key] > 1)).combine_chunks()  # the others match nothing
        if not len(rows):
            return pa.record_batch({"doc_id": pa.array([], pa.int64()), "at": pa.array([], pa.int64()),
                                    "n": pa.array([], pa.int32()), "said": pa.array([], pa.binary())})
        doc, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        said = [s.as_py() for s in rows["said"]]
        size = np.fromiter(map(len, said), np.int64, len(said))
        data, begin = np.frombuffer(b"".join(said), np.uint8), np.cumsum(size) - size
        count = size - length + 1
        row = np.repeat(np.arange(len(said)), count)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        order = np.empty(len(row), np.int64)
        order[np.lexsort((at[row] + shift, doc[row]))] = np.arange(len(row))
        found = np.flatnonzero(matched_earlier(data, begin[row] + shift, order, length))
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (row[found[1:]] != row[found[:-1]])
        first = np.flatnonzero(new)
        head = found[first]
        return pa.record_batch({
            "doc_id": pa.array(doc[row[head]]), "at": pa.array(at[row[head]] + shift[head]),
            "n": pa.array(np.diff(np.append(first, len(found))).astype(np.int32)),
            "said": pa.nulls(len(first), pa.binary())})

    def unsettled(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": part.column("doc_id"), "at": part.column("at"),
                                "n": pa.array(np.ones(part.num_rows, np.int32)), "said": part.column("said")})

    def match(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0  # rows of keys that have ended
        own, own_size, latest, crowded = [], 0, None, False  # rows of the latest key
        for batch in source:
            if not batch.num_rows:
                continue
            key = batch.column("key").dictionary_encode().indices.to_numpy()
            new = np.flatnonzero(key[1:] != key[:-1]) + 1
            # The first and the last key may go on in other batches, those between them are complete.
            cuts = sorted({0, *new[:1].tolist(), *new[-1:].tolist(), batch.num_rows})
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                if part.column("key")[0] != latest:
                    held, size = held + own, size + own_size
                    own, own_size, crowded = [], 0, False
                    if size > CHUNK_BYTES:
                        yield settle(pa.Table.from_batches(held))
                        held, size = [], 0
                latest = part.column("key")[-1]
                if crowded:
                    yield unsettled(part)
                    continue
                own.append(part)
                own_size += pc.sum(pc.binary_length(part.column("said"))).as_py()
                if own_size > crowd_bytes and key[begin] == key[end - 1]:
                    yield from map(unsettled, own)
                    own, own_size, crowded = [], 0, True
        if held or own:
            yield settle(pa.Table.from_batches(held + own))
    return match


def _later_strings(matched: DataFrame, length: int) -> DataFrame:
    """Settled rows as they are, and of all others the single strings that also stand earlier.

    Equal strings meet by all their bytes and are numbered as they stream by, however many there are.
    """
    strings = F.expr(f"""CASE WHEN said IS NULL THEN array(CAST(concat_ws(' ', doc_id, at) AS BINARY))
        ELSE transform(sequence(0, length(said) - {length}), i -> substring(said, i + 1, {length})) END""")
    single = matched.select("doc_id", "at", "n", F.col("said").isNull().alias("settled"),
                            F.posexplode(strings).alias("shift", "string"))
    single = single.withColumn("at", F.col("at") + F.col("shift"))
    number = F.row_number().over(Window.partitionBy("settled", "string").orderBy("doc_id", "at"))
    return single.withColumn("number", number).where("settled OR number > 1").select("doc_id", "at", "n")


def _remove(length: int):
    def remove(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            kept, removed = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                text = text.as_buffer()
                spans: list[list[int]] = []
                for run in sorted(runs or (), key=lambda r: r["at"]):
                    begin = run["at"] % (1 << _COPY)
                    end = begin + run["n"] + length - 1
                    if spans and begin <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([begin, end])
                edges = [0, *(x for span in spans for x in span), len(text)]
                view = memoryview(text)
                kept.append(b"".join(view[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else view)
                removed.append(spans)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))), "kept": pa.array(kept, pa.binary())})
    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                   crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """doc_id, n_bytes, ``removed`` spans [start, end) and the ``kept`` bytes of every document.

    A byte goes when a string of ``length`` bytes around it also starts earlier: in
    a document with a smaller id, or further ahead in the same one. Strings are
    judged on the input and never cross documents. A null text is empty. Rows that
    share an id count in the order of their texts, so of equal rows one keeps what
    the others lose. Ids must not be null.
    Other columns are ignored. ``kept`` may split a multi-byte character.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs, again = split_repeated_ids(docs)
    docs = docs.withColumn("copy", F.lit(0).cast("long"))
    if again is not None:
        number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
        docs = docs.union(again.withColumn("copy", number.cast("long")))
    path = work_dir(spark, "repeats")
    runs = "anchor long, run long, doc_id long, at long, n smallint, lead smallint"
    (docs.mapInArrow(_runs(length, gram), runs)
         .repartition("anchor").sortWithinPartitions("anchor", "run", "doc_id", "at")
         .mapInArrow(_judge, runs + ", whole boolean").write.parquet(path))
    found = spark.read.parquet(path)

    texts = docs.select("doc_id", "copy", F.col("text").cast("binary").alias("text"))
    copy = F.shiftright("at", _COPY).alias("copy")
    unsure = found.where("NOT whole").groupBy("doc_id", copy).agg(F.collect_list(F.struct("at", "n", "lead")).alias("runs"))
    around = texts.join(unsure, ["doc_id", "copy"]).mapInArrow(
        _surroundings(length, gram), "key binary, doc_id long, at long, said binary")
    matched = around.repartition("key").sortWithinPartitions("key").mapInArrow(
        _match(length, crowd_bytes), "doc_id long, at long, n int, said binary")
    matched = _later_strings(matched, length)
    repeated = found.where("whole").select("doc_id", "at", F.col("n").cast("int")).union(matched)
    repeated = repeated.groupBy("doc_id", copy).agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    return texts.join(repeated, ["doc_id", "copy"], "left").select("doc_id", "text", "runs").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, removed array<array<bigint>>, kept binary")
