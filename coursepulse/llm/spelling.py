"""Group words of a corpus with the frequent words that they are misspelt from.

One edit changes the letter counts of a word by two at most: a replaced letter takes
one away and adds one, a missing or added letter changes a single count. So the words
near a given one lie close to it in the space of letter counts. A k-d tree divides
that space into cells, one group of tasks searches them, and each task keeps a k-d
tree of its own cell's words, whose boxes rule out most of them at once. The order of
the letters decides what remains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text import LOWER, blocks, runs
from coursepulse.session import checkpoint_root, default_parallelism, work_dir

BLOCK_BYTES = 8 << 20
#: Letters are counted in so many classes, by their last five bits; classes only bring words closer.
LETTERS = 32
#: The cells are fitted to at most so many words. This settles how even they are, not what is found.
SAMPLE_WORDS = 20_000
CELL_WORDS = 20_000
LEAF_WORDS = 32

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


# ------------------------------------------------------------------ k-d trees

@dataclass
class Node:
    """A box of letter counts, with either the rows of its points or two boxes that share it out."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    letter: int = 0
    parts: tuple[Node, ...] = ()

    def gap(self, letter: int, counts: np.ndarray) -> np.ndarray:
        """How far counts of one letter lie outside the box."""
        return np.maximum(np.maximum(self.low[letter] - counts, counts - self.high[letter]), 0)


def grow(points: np.ndarray, leaf_size: int) -> Node:
    """A k-d tree over ``points`` that covers all letter counts, halved by the letter that varies most."""
    def divide(low: np.ndarray, high: np.ndarray, rows: np.ndarray) -> Node:
        some = points[rows]
        if len(rows) <= leaf_size or (some == some[0]).all():
            return Node(low, high, rows)
        letter = int(some.var(axis=0).argmax())
        cut = min(int(np.median(some[:, letter])), int(some[:, letter].max()) - 1)
        below = some[:, letter] <= cut
        left_high, right_low = high.copy(), low.copy()
        left_high[letter], right_low[letter] = cut, cut + 1
        return Node(low, high, letter=letter, parts=(
            divide(low, left_high, rows[below]), divide(right_low, high, rows[~below])))
    return divide(np.zeros(LETTERS, np.int32), np.full(LETTERS, np.iinfo(np.int32).max // 2, np.int32), np.arange(len(points)))


def within(node: Node, asked: np.ndarray, radius: int) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves of a tree, each with the rows of ``asked`` at most ``radius`` away from its box (L1)."""
    by_letter = np.ascontiguousarray(asked.T)

    def descend(node: Node, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
        if not node.parts:
            yield node, rows
            return
        counts = by_letter[node.letter][rows]
        outside = gaps - node.gap(node.letter, counts)
        for part in node.parts:
            there = outside + part.gap(node.letter, counts)
            near = there <= radius
            if near.any():
                yield from descend(part, rows[near], there[near])
    yield from descend(node, np.arange(len(asked)), np.zeros(len(asked), np.int32))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts per letter class of words of equal length, given as rows of their character codes."""
    counts = np.zeros((len(letters), LETTERS), dtype=np.int32)
    for column in letters.T:
        counts[np.arange(len(letters)), column & (LETTERS - 1)] += 1
    return counts


def as_letters(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of character codes, all of which are below 256."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced letter, or by one added if ``long`` has a column more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    begin = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= short.shape[1]


def letter_sets(counts: np.ndarray) -> np.ndarray:
    """Bits for the letter classes that a word has once and twice. A changed count changes one bit at most."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


# ---------------------------------------------------------------- word counts

def _count(min_letters: int, typo_rate: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                # In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one more.
                accent = data == 0xC3
                inside = _ASCII_LETTER[data] | accent
                inside[1:] |= accent[:-1]
                starts, ends = runs(inside, offsets)
                accents = np.concatenate([[0], np.cumsum(accent)])
                long = ends - starts - accents[ends] + accents[starts] >= min_letters
                starts, ends = starts[long], ends[long]
                edges = np.zeros(len(data) + 1, np.int8)
                edges[starts] += 1
                edges[ends] -= 1
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)),
                    pa.py_buffer(LOWER[data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]])).dictionary_encode()
                names = words.dictionary.to_pylist()
                text = np.searchsorted(offsets, starts, "right") - 1
                pairs, n = np.unique(text * max(1, len(names)) + words.indices.to_numpy(), return_counts=True)
                text, word = np.divmod(pairs, max(1, len(names)))
                ids = ["" if i is None else str(i) for i in batch.column("doc_id").slice(row, end - row).to_pylist()]
                begun, raw = [zlib.crc32(f"{i}:".encode()) for i in ids], [name.encode() for name in names]
                sums = np.fromiter((zlib.crc32(raw[w], begun[t]) for t, w in zip(text.tolist(), word.tolist())),
                                   np.int64, len(pairs))
                typo = sums % typo_rate == 0
                totals = np.bincount(word[~typo], n[~typo], len(names)).astype(np.int64)
                found = [(names[w], totals[w]) for w in np.flatnonzero(totals).tolist()]
                for w, h, times in zip(word[typo].tolist(), sums[typo].tolist(), n[typo].tolist()):
                    at = h % len(names[w])
                    if len(names[w]) > min_letters:
                        found.append((names[w][:at] + names[w][at + 1:], times))
                yield pa.record_batch({"word": pa.array([w for w, _ in found], pa.string()),
                                       "n": pa.array([k for _, k in found], pa.int64())})
    return count


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5, typo_rate: int = 199) -> DataFrame:
    """(word, n) of the words that occur at least ``min_count`` times in ``docs``.

    Words are runs of Latin letters with A-Z in lower case. One in ``typo_rate`` pairs
    of a document and a word, chosen by their checksum, loses a letter, which stands
    for the misspellings of texts typed by hand. A null text has no words; a null
    doc_id counts as an empty one.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _count(min_letters, typo_rate), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# --------------------------------------------------------------------- search

def _route(cells: Node):
    """Send each word to its own cell, and as a question to every cell that may hold a near word."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {id(leaf): i for i, leaf in enumerate(_leaves(cells))}
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                counts = letter_counts(as_letters(words[mine].tolist()))
                for asks, longer, radius in ((False, 0, 0), (True, 0, 2), (True, 1, 1)):
                    for leaf, rows in within(cells, counts, radius):
                        some = batch.take(pa.array(mine[rows]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), size + longer)), pa.array(np.full(len(rows), numbers[id(leaf)])),
                             pa.array(np.full(len(rows), asks)), *some.columns],
                            names=["size", "cell", "asks", *some.schema.names])
    return route


def _leaves(node: Node) -> Iterator[Node]:
    if not node.parts:
        yield node
    for part in node.parts:
        yield from _leaves(part)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the questions to each cell. Its words come first and are all that stays in memory."""
    cell, words, numbers, tree = None, [], [], None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("size", "cell", "share")], axis=1)
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        names, n = np.array(batch.column("word").to_pylist(), dtype=object), batch.column("n").to_numpy()
        length = np.fromiter(map(len, names), np.int64, len(names))
        changes = (keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1]) | (length[1:] != length[:-1])
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(names)] if len(names) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            if cell != tuple(keys[a]):
                cell, words, numbers, tree = tuple(keys[a]), [], [], None
            if not asks[a]:
                words += names[a:b].tolist()
                numbers.append(n[a:b])
            elif words:
                if tree is None:
                    letters, found_n = as_letters(words), np.concatenate(numbers)
                    counts = letter_counts(letters)
                    tree, sets = grow(counts, LEAF_WORDS), letter_sets(counts)
                mine = as_letters(names[a:b].tolist())
                counts = letter_counts(mine)
                asked = letter_sets(counts)
                changed = 2 - (cell[0] - length[a])  # counts that one edit changes
                for leaf, rows in within(tree, counts, changed):
                    left, right = np.nonzero(np.bitwise_count(asked[rows, None] ^ sets[leaf.rows]) <= changed)
                    left, right = rows[left], leaf.rows[right]
                    hit = one_edit_apart(mine[left], letters[right])
                    if hit.any():
                        left, right = left[hit], right[hit]
                        yield pa.record_batch({
                            "word": pa.array(names[a:b][left], pa.string()), "n": pa.array(n[a:b][left]),
                            "near": pa.array([words[i] for i in right], pa.string()), "near_n": pa.array(found_n[right])})


def near_words(counts: DataFrame) -> DataFrame:
    """All ordered pairs (word, n, near, near_n) of words in ``counts`` that one edit separates.

    ``counts`` is read several times, so pass a stored table. A cell with very many
    words, such as those made of the same letters, is shared out over several tasks.
    """
    spark, path = counts.sparkSession, work_dir(counts.sparkSession, "spelling-cells")
    total = counts.count()
    sample = [r.word for r in counts.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).select("word").collect()]
    points = np.concatenate([np.zeros((1, LETTERS), np.int32), *[letter_counts(as_letters([w])) for w in sample]])
    cells = grow(points, max(1, len(points) * CELL_WORDS // max(1, total)))
    counts.mapInArrow(_route(cells), "size long, cell long, asks boolean, word string, n long").write.parquet(path)
    routed = spark.read.parquet(path)
    crowded = routed.where("NOT asks").groupBy("size", "cell").agg(
        F.ceil(F.count(F.lit(1)) / (4 * CELL_WORDS)).alias("shares")).where("shares > 1")
    shares = F.coalesce("shares", F.lit(1))
    share = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), shares - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), shares)))
    routed = routed.join(crowded, ["size", "cell"], "left").select(
        "size", "cell", F.explode(share).alias("share"), "asks", "word", "n")
    pairs = (routed.repartition(4 * default_parallelism(spark), "size", "cell", "share")
                   .sortWithinPartitions("size", "cell", "share", "asks", F.length("word"))
                   .mapInArrow(_search, "word string, n long, near string, near_n long"))
    # Words of equal length find each other; a longer one is only ever found.
    back = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    once = F.length("near") == F.length("word")
    return pairs.select(F.inline(F.when(once, F.slice(back, 1, 1)).otherwise(back)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of (word, form) links that starts at a word ends.

    Every pass follows the links twice as far, and stops when all chains have ended.
    """
    checkpoint_root(forms.sparkSession)
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return reached
        reached = moved.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5,
                      typo_rate: int = 199) -> DataFrame:
    """Every frequent word of ``docs`` (doc_id, text), with the word that it is a variant of.

    ``form`` is the most frequent word one edit away (of equal ones the first in code
    point order) if it occurs at least ``ratio`` times as often, else null. ``root``
    follows the forms to the end. ``n_near`` counts all words one edit away. Repeated
    rows count as often as they occur; other columns are ignored; without words there
    are no rows.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "spelling")
    word_counts(docs, min_letters, min_count, typo_rate).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    near_words(counts).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"),
    ).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")

    def if_frequent(value: Column) -> Column:
        return F.when(-F.col("best.rarity") >= ratio * F.col("n"), value)

    near = near.select("word", "n_near", if_frequent(F.col("best.near")).alias("form"),
                       if_frequent(-F.col("best.rarity")).alias("form_n"))
    roots = _roots(near.where("form IS NOT NULL"))
    return counts.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
