"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

The join is aware of set sizes. A small set is light: every subset that an equal
or nearly equal set must share with it is enumerated, and equal subsets meet. A
large set is heavy: its rarest n-grams go into inverted lists, and sets that link
must meet in one. The boundary is the size from which enumerating costs more
than scanning. Both kinds of key feed the same lists, and each candidate is then
compared exactly.

Groups of copies would fill the lists with pairs. So equal sets are one class
from the start, a list first compares its members with its most central one
only, and members are compared with each other only across the components that
are left, which loses no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.text import NON_BLANK, blocks, giving_back, mix, window_hashes, word_hashes
from coursepulse.session import work_dir

SKETCH_BITS = 20
SLICE_BITS = 14
BROADCAST_IDS = 500_000
#: Cost of scanning one inverted list, in enumerated subsets.
LIST_COST = 16
PARITY_BITS = 512


def drops(size: int, percent: int) -> int:
    """How many members a set can lack in common with any set it links to."""
    return size - -(-size * percent // 100)


def boundary(percent: int) -> int:
    """The smallest set size whose subsets cost more to enumerate than its lists to scan."""
    size = 1
    while sum(comb(size, k) for k in range(drops(size, percent) + 1)) <= LIST_COST * (drops(size, percent) + 1):
        size += 1
    return size


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text; those of text i lie at edges[i]:edges[i+1].

    A text of fewer words has its whole sequence as the only member; one without words has none.
    """
    hashes, _, _, first = word_hashes(data, offsets, NON_BLANK)
    count = np.diff(first)
    grams, at = window_hashes(hashes, first, words)
    text = np.searchsorted(first, at, "right") - 1
    for n in range(1, words):
        if (count == n).any():
            short, at = window_hashes(hashes, first, n)
            owner = np.searchsorted(first, at, "right") - 1
            grams = np.concatenate([grams, short[count[owner] == n]])
            text = np.concatenate([text, owner[count[owner] == n]])
    order = np.argsort(text, kind="stable")
    grams, edges = grams[order], np.searchsorted(text[order], np.arange(len(count) + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[edges]


def _sketch(words: int):
    """Count n-grams in a fixed number of counters, sent in slices."""
    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in source:
            for _, _, data, offsets in blocks(batch.column("text")):
                grams, _ = shingle_sets(data, offsets, words)
                counters += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                        minlength=len(counters))
        slices = counters.reshape(-1, 1 << SLICE_BITS)
        used = np.flatnonzero(slices.any(axis=1))
        yield pa.record_batch({"slice": pa.array(used, pa.int32()), "counts": pa.array(
            [np.minimum(slices[i], 2**31 - 1).astype("<i4").tobytes() for i in used], pa.binary())})
    return count


def _add_slices(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in source:
        for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            total[at] = total.get(at, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
    yield pa.record_batch({"slice": pa.array(total.keys(), pa.int32()), "counts": pa.array(
        [np.minimum(c, 2**31 - 1).astype("<i4").tobytes() for c in total.values()], pa.binary())})


def rarity(docs: DataFrame, words: int) -> np.ndarray:
    """Approximate document frequency of all n-grams, by the top bits of their hash.

    The table has a fixed size whatever the corpus. It only orders n-grams, so a
    shared counter can cost time but no link.
    """
    rows = (docs.select("text").mapInArrow(giving_back(_sketch(words)), "slice int, counts binary")
                .repartition("slice").mapInArrow(_add_slices, "slice int, counts binary").collect())
    counters = np.zeros((1 << (SKETCH_BITS - SLICE_BITS), 1 << SLICE_BITS), dtype=np.int32)
    for row in rows:
        counters[row.slice] = np.frombuffer(row.counts, "<i4")
    return counters.reshape(-1)


def _light_keys(own: np.ndarray, percent: int) -> list[int]:
    values = mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5)).tolist()
    total = sum(values)
    return [(total - sum(left)) % 2**64 for k in range(min(drops(len(own), percent), len(own) - 1) + 1)
            for left in combinations(values, k)]


def most_different(n: Column | int, other: Column | int, percent: int) -> Column | float:
    """The most members in which two linked sets of these sizes can differ."""
    return (n + other) * (100 - percent) / (100 + percent)


def parity(own: np.ndarray, percent: int) -> bytes:
    """A bit for every value of the lowest hash bits, set if an odd number of members has it.

    Two sets differ in at least as many members as their parities differ in bits.
    Unrelated sets differ in about half of the bits, so there are four times as many
    bits as linked sets can have differences, or a power of two above that.
    """
    bits = max(PARITY_BITS, 1 << int(4 * most_different(len(own), len(own), percent)).bit_length())
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two parities differ, the longer one folded to the length of the shorter."""
    length = min(len(x), len(y))
    folded = [np.bitwise_xor.reduce(side.reshape(-1, length), axis=0) for side in (x, y)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def _signatures(shared, words: int, percent: int):
    """Size, fingerprint, parities and keys of each set; ``lists`` of the keys are inverted-list keys."""
    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, light = shared.value, boundary(percent)
        least_heavy = -(-light * percent // 100)  # may link to a heavy set
        for batch in source:
            size, prints, odd, lists, keys = [], [], [], [], []
            for _, _, data, offsets in blocks(batch.column("text")):
                grams, edges = shingle_sets(data, offsets, words)
                counts = frequency[grams >> np.uint64(64 - SKETCH_BITS)]
                mixed = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
                sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum([grams, mixed], axis=1, dtype=np.uint64)], 1)
                both = (sums[:, edges[1:]] - sums[:, edges[:-1]]).T
                prints += [p.tobytes() for p in both]
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    own, found = grams[a:b], []
                    if b - a >= least_heavy:
                        rare = np.argsort(counts[a:b], kind="stable")[:drops(b - a, percent) + 1]
                        found = own[rare].view(np.int64).tolist()
                    lists.append(len(found))
                    if 0 < b - a < light:
                        found = found + [k - (k >> 63 << 64) for k in _light_keys(own, percent)]
                    size.append(b - a)
                    odd.append(parity(own, percent))
                    keys.append(found)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(size, pa.int64()), "print": pa.array(prints, pa.binary()),
                "parity": pa.array(odd, pa.binary()), "lists": pa.array(lists, pa.int32()), "keys": pa.array(keys, pa.list_(pa.int64()))})
    return sign


def _centres(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beside every further row of a key, the key's first row. Rows come sorted by key."""
    names = ("doc_id", "n", "at")
    last_key, last = None, None
    for batch in source:
        key = batch.column("key").to_numpy()
        if not len(key):
            continue
        columns = {c: batch.column(c).to_numpy() for c in names}
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        new[0] = last_key is None or key[0] != last_key
        centre = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        firsts = {c: np.where(centre >= 0, columns[c][centre], 0 if last is None else last[c]) for c in names}
        last_key, last = key[-1], {c: firsts[c][-1] for c in names}
        more = ~new
        yield pa.record_batch({"key": pa.array(key[more])} | {c: pa.array(columns[c][more]) for c in names}
                              | {f"c_{c}": pa.array(firsts[c][more]) for c in names})


def _possible(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether two members of a list can link, by their sizes and by what follows the shared n-gram.

    ``at`` is the n-gram's place in its set, rarest first; subsets have -1. The
    bound holds for the first n-gram that two sets share, which is enough.
    """
    needed = F.lit(percent) * (n + other_n) / F.lit(100 + percent)
    return (F.lit(100) * F.least(n, other_n) >= F.lit(percent) * F.greatest(n, other_n)) & (
        (at < 0) | (F.least(n - at, other_n - other_at) >= needed - F.lit(1e-6)))


def _sets(words: int):
    def collect(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            out = []
            for _, _, data, offsets in blocks(batch.column("text")):
                grams, edges = shingle_sets(data, offsets, words)
                out += [grams[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.record_batch({"id": batch.column("doc_id"), "members": pa.array(out, pa.binary())})
    return collect


def _compare(percent: int):
    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                joined = np.concatenate([x, y])
                joined.sort()
                common = int((joined[1:] == joined[:-1]).sum())
                keep.append(100 * common >= percent * (len(joined) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return compare


def _alike(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        sides = zip(batch.column("p_a"), batch.column("p_b"), batch.column("most").to_pylist())
        keep = [differing_bits(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) <= most
                for x, y, most in sides]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _plausible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose parities alone show that the sets differ too much."""
    sides = {side: signed.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"p_{side}"))
             for side in ("a", "b")}
    most = most_different(F.col("n_a"), F.col("n_b"), percent) + F.lit(1e-6)
    return pairs.join(sides["a"], "a").join(sides["b"], "b").select("a", "b", "p_a", "p_b", most.alias("most")).mapInArrow(
        giving_back(_alike), "a long, b long").distinct()


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold; only sets in a pair are built."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    few = pairs.count() <= BROADCAST_IDS // 2
    sets = docs.join(F.broadcast(ids) if few else ids, "doc_id").mapInArrow(giving_back(_sets(words)), "id long, members binary")
    left = pairs.join(sets, F.col("a") == F.col("id")).select("a", "b", F.col("members").alias("left"))
    both = left.join(sets, F.col("b") == F.col("id")).select("a", "b", "left", F.col("members").alias("right"))
    return both.mapInArrow(giving_back(_compare(percent)), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of ``words``-word n-grams, A-Z in lower
    case, have a Jaccard similarity of ``percent`` or more. component_id is the
    smallest doc_id reachable over links. A null text or one without words has an
    empty set and links with nothing. Rows that share a doc_id share a component.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = work_dir(spark, "jaccard")
    shared = spark.sparkContext.broadcast(rarity(docs, words))
    docs.mapInArrow(
        giving_back(_signatures(shared, words, percent)),
        "doc_id long, n long, print binary, parity binary, lists int, keys array<long>").write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    classes = signed.where("n > 0").groupBy("n", "print").agg(F.min("doc_id").alias("class"))

    # One member of each class goes on. Its keys, with the place of an n-gram among its rarest.
    keys = signed.where("n > 0").groupBy("n", "print").agg(F.min(F.struct("doc_id", "lists", "keys")).alias("d"))
    keys = keys.select("n", "d.*").select("doc_id", "n", "lists", F.posexplode("keys").alias("at", "key")).select(
        "key", "doc_id", "n", F.when(F.col("at") < F.col("lists"), F.col("at")).otherwise(-1).cast("long").alias("at"))
    (keys.repartition("key").sortWithinPartitions("key", "at", "doc_id")
         .mapInArrow(_centres, "key long, doc_id long, n long, at long, c_doc_id long, c_n long, c_at long")
         .write.parquet(f"{path}/lists"))
    lists = spark.read.parquet(f"{path}/lists")

    central = _plausible(lists.where(_possible(percent, F.col("n"), F.col("at"), F.col("c_n"), F.col("c_at"))).select(
        F.col("doc_id").alias("a"), F.col("c_doc_id").alias("b")).distinct(), signed, percent).checkpoint()
    links = _verified(docs, central, words, percent).checkpoint()
    known = connected_components(links)

    # Members of lists that still span several components are compared across these.
    members = lists.select("key", "doc_id", "n", "at").union(lists.select("key", "c_doc_id", "c_n", "c_at").distinct())
    members = members.join(known, F.col("doc_id") == F.col("id"), "left").select(
        "key", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("part"))
    open_keys = members.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y"), F.count(F.lit(1)).alias("c"))
    members = members.join(open_keys.where("x < y AND c > 2").select("key"), "key")
    x, y = members.alias("x"), members.alias("y")
    across = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.doc_id") > F.col("y.doc_id"))
                    & (F.col("x.part") != F.col("y.part"))
                    & _possible(percent, F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at")))
    across = across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    compared = central.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    across = _plausible(across.join(compared, ["a", "b"], "left_anti"), signed, percent).checkpoint()
    known = connected_components(links.union(_verified(docs, across, words, percent)))

    rows = signed.select("doc_id", "n", "print").join(classes, ["n", "print"], "left").withColumn(
        "class", F.coalesce("class", "doc_id"))
    return rows.join(known, F.col("class") == F.col("id"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))
