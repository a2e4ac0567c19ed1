"""What each quality filter removes, alone and after the others, in every order of the filters.

Word counts come from a sparse document-term matrix. Each task counts the words of
a block of texts against a dictionary of its own; the words of all blocks then meet
to get one number each, which every block keeps for its columns. A document's words
are the sum of its row, its different words the row's nonzero entries. A document's
failed filters become the bits of one number, and all orders of the filters are
judged on the counts of these numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text import NON_BLANK, blocks, runs
from coursepulse.session import default_parallelism, work_dir

BLOCK_BYTES = 8 << 20
#: Conditions under which a document fails, in the order of their bits.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
_BLOCK = "block long, words array<string>, row_ends array<long>, counts array<int>, columns array<int>"

#: Bytes counted in every text. A character has one byte that does not continue another.
BYTE_CLASSES = {
    "n_chars": (np.arange(256) & 0xC0) != 0x80,
    "n_capitals": np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    "n_symbols": np.isin(np.arange(256), list(b"#$%&*|")),
}


def _count_words(kept: Sequence[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        block = (context.partitionId() if context else 0) << 32
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                inside = NON_BLANK[data]
                starts, ends = runs(inside, offsets)
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)),
                    pa.py_buffer(np.ascontiguousarray(data[inside]))).dictionary_encode()
                first = np.searchsorted(starts, offsets)
                text = np.repeat(np.arange(end - row), np.diff(first))
                size = max(1, len(words.dictionary))
                cells, counts = np.unique(text * size + words.indices.to_numpy(), return_counts=True)
                row_ends = np.searchsorted(cells, np.arange(1, end - row + 1) * size)
                lists = [words.dictionary.cast(pa.string()), pa.array(row_ends, pa.int64()),
                         pa.array(counts.astype(np.int32)), pa.array((cells % size).astype(np.int32))]
                for members in BYTE_CLASSES.values():
                    lists.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(members[data])])[offsets])))
                lists += [batch.column(name).slice(row, end - row) for name in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]],
                    names=["block", "words", "row_ends", "counts", "columns", *BYTE_CLASSES, *kept])
                block += 1
    return count


def _number(partitions: int):
    """Number the words of a partition, which are in order, so that no other partition uses the same numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        mine, last, rank = context.partitionId() if context else 0, None, -1
        for batch in batches:
            words = batch.column("word")
            if len(words):
                first = np.array([words[0].as_py() != last])
                rest = pc.not_equal(words.slice(1), words.slice(0, len(words) - 1)).to_numpy(zero_copy_only=False)
                ranks = rank + np.cumsum(np.concatenate([first, rest]))
                last, rank = words[-1].as_py(), int(ranks[-1])
                yield pa.record_batch({"block": batch.column("block"), "at": batch.column("at"),
                                       "number": pa.array(ranks * partitions + mine, pa.int64())})
    return number


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sparse document-term matrix of ``docs``, stored in the shared folder: (blocks, numbers).

    A block holds whole texts of 8 MB together, or a single longer one: ``row_ends``
    (where each document's entries end), ``columns`` (the place of each entry's word
    among the block's ``words``) and ``counts``, with lists of the texts' characters by
    class and of every other column of ``docs``. ``numbers`` (block, at, number) gives
    the words of every block their global number, which leaves the large blocks where
    they are. Words are runs without ASCII blanks, in their own case; a null text has none.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "term-matrix")
    kept = [name for name in docs.columns if name != "text"]
    lists = "".join(f", {name} array<long>" for name in BYTE_CLASSES)
    lists += "".join(f", {name} array<{docs.schema[name].dataType.simpleString()}>" for name in kept)
    docs.select(*kept, "text").mapInArrow(_count_words(kept), _BLOCK + lists).write.option(
        "compression", "zstd").parquet(f"{path}/blocks")
    blocks, partitions = spark.read.parquet(f"{path}/blocks"), 4 * default_parallelism(spark)
    (blocks.select("block", F.posexplode("words").alias("at", "word"))
           .repartition(partitions, "word").sortWithinPartitions("word")
           .mapInArrow(_number(partitions), "block long, at int, number long")
           .write.option("compression", "zstd").parquet(f"{path}/numbers"))
    return blocks, spark.read.parquet(f"{path}/numbers")


def _row_totals(kept: Sequence[str]):
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                block = batch.slice(at, 1)
                ends, counts = (block.column(name).flatten().to_numpy() for name in ("row_ends", "counts"))
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(name).flatten() for name in kept],
                     pa.array(sums[ends] - sums[starts]), pa.array(ends - starts)],
                    names=[*kept, "n_words", "n_distinct"])
    return total


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row per document of the blocks of a ``term_matrix``: its lists' values, ``n_words`` and ``n_distinct``."""
    kept = [name for name in matrix.columns if name not in ("block", "words", "row_ends", "columns", "counts")]
    types = "".join(f"{name} {matrix.schema[name].dataType.elementType.simpleString()}, " for name in kept)
    return matrix.select("row_ends", "counts", *kept).mapInArrow(
        _row_totals(kept), types + "n_words long, n_distinct long")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters and label: part, failed (bits), n, good and toxic.

    Equal texts are found by their SHA-256. They agree in all other filters, so a
    group of copies shrinks to a few rows before it is shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       text.alias("text")).select(
        "*", F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))

    def bits(letters: str):
        return sum(F.when(F.expr(FILTERS[f]), 1 << list(FILTERS).index(f)).otherwise(0) for f in letters)

    matrix, _ = term_matrix(docs)
    judged = row_totals(matrix).select("doc_id", "part", "digest", bits("ABCD").alias("failed"))
    groups = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy(
        "digest", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"))
    # The document with the smallest id is the original of its text; a null id comes last.
    kind = F.struct(F.col("least").isNull().alias("unknown"), "least", "part", "good", "toxic", "n")
    texts = groups.groupBy("digest", "failed").agg(F.sort_array(F.collect_list(kind)).alias("kinds"))
    rows = texts.select("failed", F.posexplode("kinds").alias("at", "kind")).select(
        "failed", "kind.*", (F.col("at") == 0).cast("long").alias("originals"))
    both = F.array(F.struct(F.lit(False).alias("is_copy"), F.col("originals").alias("docs")),
                   F.struct(F.lit(True).alias("is_copy"), (F.col("n") - F.col("originals")).alias("docs")))
    rows = rows.select("part", "failed", "good", "toxic", F.inline(both)).where("docs > 0")
    return rows.groupBy("part", (F.col("failed") + bits("E")).alias("failed")).agg(
        F.sum("docs").alias("n"), F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))


def _steps() -> str:
    """Every step of every order as JSON: the bits of its filter and of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = 1 << list(FILTERS).index(letter)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "earlier": earlier})
            earlier |= own
    return json.dumps(steps)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language (``part``), order of the filters and step, what the step's filter does to the documents.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; further
    columns are ignored. A null text is empty, a null language the part ''. Of equal
    texts only the one with the smallest id passes E; rows that repeat an id are
    copies too. An id labelled twice counts as good or toxic if any label says so.
    ``shapley`` is the number removed by the filter, summed over all orders. Without
    documents there are no rows.
    """
    sets = failed_filters(docs, labels)
    case = F.from_json(F.lit(_steps()), "array<struct<filter_order string, step int, own int, earlier int>>")
    rows = sets.select("*", F.inline(case))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    # Of the filters that a document fails, each comes first in an equal number of the orders.
    orders = len(list(permutations(FILTERS)))

    def docs_if(condition, number="n"):
        return F.sum(F.when(condition, F.col(number)).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        docs_if(~fails & ~gone).alias("kept"), docs_if(fails & ~gone).alias("removed"),
        docs_if(fails & gone).alias("redundant"), docs_if(F.col("failed") == F.col("own")).alias("unique_fails"),
        docs_if(fails & ~gone, "good").alias("good_lost"), docs_if(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.expr(f"{orders} div bit_count(failed)")).otherwise(0)).cast("long").alias("shapley"))
