"""Near duplicates among embeddings by Euclidean locality-sensitive hashing.

Random projections of the normalised vectors, cut into steps, give each vector one
bucket in each of several tables; near vectors share a bucket of some table with high
probability. Groups of copies are first gathered around a leader: any two vectors
within half the allowed angle of it are near each other, so a group's links are
counted without listing its pairs. Only leaders then meet in the buckets, and exact
cosines decide between members where the leaders' angle alone does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.text import mix
from coursepulse.session import work_dir

SAMPLE_VECTORS = 1000
BUCKET_MATES = 16
STEP = 2.0
SKETCH_BITS = 128
#: Keeps rounding in the last place from linking vectors just below the threshold.
MARGIN = 1e-7


@dataclass(frozen=True)
class Hashing:
    """How many tables there are and how many projections make up a bucket of each."""

    tables: int
    projections: int


def _meeting(distance: np.ndarray) -> np.ndarray:
    """Probability that one cut projection agrees for two vectors at a Euclidean distance."""
    c = STEP / np.maximum(distance, 1e-9)
    normal = np.array([0.5 * math.erfc(x / math.sqrt(2)) for x in np.atleast_1d(c)])
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * c) * (1 - np.exp(-c * c / 2))


def choose_hashing(sample: np.ndarray, total: int, cosine: float, recall: float) -> Hashing:
    """Enough projections that about ``BUCKET_MATES`` unrelated vectors share a bucket, and
    enough tables that a pair at the threshold meets with probability ``recall``.

    How close unrelated vectors lie is taken from a bounded sample of unit vectors.
    It settles the cost, and neither which pairs count nor the recall.
    """
    at_threshold = math.sqrt(2 - 2 * cosine)
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    apart = np.sqrt(np.maximum(2 - 2 * cosines[cosines < cosine], 0))
    meets = _meeting(np.quantile(apart, np.linspace(0.005, 0.995, 100))) if len(apart) else np.array([0.5])
    projections = 1
    while total * (meets ** projections).mean() > BUCKET_MATES and projections < 64:
        projections += 1
    near = float(_meeting(np.array([at_threshold]))[0]) ** projections
    return Hashing(max(1, math.ceil(math.log(1 - recall) / math.log(1 - near))), projections)


def _unit_vectors(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors) for each length of vector; those without a direction are left out."""
    column = column.cast(pa.large_list(pa.float64()))
    offsets, values = column.offsets.to_numpy(), column.values
    good = np.isfinite(values.to_numpy(zero_copy_only=False)) if len(values) else np.zeros(0, bool)
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    values, found = values.to_numpy(zero_copy_only=False), []
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        at = offsets[rows][:, None] + np.arange(length)
        rows, at = rows[good[at].all(axis=1)], at[good[at].all(axis=1)]
        vectors = values[at] / np.maximum(np.abs(values[at]).max(axis=1, keepdims=True), 5e-324)
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        found.append((rows[norms > 0], vectors[norms > 0] / norms[norms > 0, None]))
    return found


def _hash(hashing: Hashing):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _unit_vectors(batch.column("embedding")):
                size = vectors.shape[1]
                rng = np.random.default_rng(size)
                lines = rng.standard_normal((size, hashing.tables * hashing.projections))
                steps = np.floor((vectors @ lines) / STEP + rng.random(lines.shape[1])).astype(np.int64)
                steps = steps.reshape(len(rows), hashing.tables, hashing.projections).view(np.uint64)
                buckets = np.full(steps.shape[:2], size, np.uint64)
                for i in range(hashing.projections):
                    buckets = mix(buckets * np.uint64(31) + steps[:, :, i])
                sides = np.packbits(vectors @ rng.standard_normal((size, SKETCH_BITS)) > 0, axis=1).view(np.int64)

                def lists(values: np.ndarray, width: int) -> pa.Array:
                    ends = np.arange(0, len(rows) * width + 1, width, dtype=np.int32)
                    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))

                yield pa.record_batch({
                    "row": batch.column("row").take(pa.array(rows)), "vector": lists(vectors, size),
                    "buckets": lists(buckets.view(np.int64), hashing.tables), "sides": lists(sides, 2)})
    return hash_vectors


def _cosine(left: str, right: str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _gather(buckets: DataFrame, vectors: DataFrame, half: float) -> DataFrame:
    """(row, leader, angle): each vector with the first one it meets twice or more and that lies within ``half``.

    A vector without such a leader leads itself. What a leader gathers is all near each other.
    """
    first = buckets.groupBy("table", "bucket").agg(F.min("row").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = (buckets.join(first, ["table", "bucket"]).where("leader < row")
                  .groupBy("row", "leader").count().where("count > 1").groupBy("row").agg(F.min("leader").alias("leader")))
    leaders = vectors.select(F.col("row").alias("leader"), F.col("vector").alias("direction"))
    tried = met.join(vectors.select("row", "vector"), "row").join(leaders, "leader").select(
        "row", "leader", F.acos(F.least(F.lit(1.0), _cosine("vector", "direction"))).alias("angle")).where(F.col("angle") <= half)
    return vectors.select("row").join(tried, "row", "left").select(
        "row", F.coalesce("leader", "row").alias("leader"), F.coalesce("angle", F.lit(0.0)).alias("angle"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """Each row of ``vectors`` (vec_id, embedding) with its links and its group.

    ``n_links`` counts the other vectors found with a cosine of at least ``cosine``,
    ``component_id`` is the smallest vec_id that links lead to. Nothing below the
    threshold is linked, in double precision; of the pairs at the threshold about a
    share of ``recall`` is found, of nearer ones more. Vectors that are null, zero or
    hold a null or an infinite component link with nothing, as do those of different
    lengths. Rows that repeat an id are vectors of their own. Other columns are ignored.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "near-vectors")
    vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).select(
        F.monotonically_increasing_id().alias("row"), "*").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    some = pa.array([r.embedding for r in rows.orderBy(F.xxhash64("row")).limit(SAMPLE_VECTORS).collect()],
                    pa.list_(pa.float64()))
    sample = max((v for _, v in _unit_vectors(some)), key=len, default=np.zeros((0, 1)))
    rows.select("row", "embedding").mapInArrow(
        _hash(choose_hashing(sample, rows.count(), cosine, recall)),
        "row long, vector array<double>, buckets array<long>, sides array<long>").write.parquet(f"{path}/hashed")
    hashed = spark.read.parquet(f"{path}/hashed")
    buckets = hashed.select("row", F.posexplode("buckets").alias("table", "bucket"))

    limit = math.acos(cosine) - MARGIN
    _gather(buckets, hashed, limit / 2).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    # A sketch of k random half-spaces differs in about k * angle / pi bits; six deviations are allowed for.
    reach = SKETCH_BITS * (limit / 2 + F.col("radius")) / math.pi + 3 * math.sqrt(SKETCH_BITS) / 2
    leaders = hashed.select(F.col("row").alias("leader"), "vector", "sides")
    groups = members.groupBy("leader").agg(F.count(F.lit(1)).alias("size"), F.max("angle").alias("radius")).join(leaders, "leader")
    groups.select("leader", "size", "radius", "vector", "sides", reach.alias("reach")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    # Groups that meet in a bucket, however many members they have there.
    there = buckets.join(members, "row").select("table", "bucket", "leader").distinct().join(
        groups.select("leader", "sides", "reach"), "leader")
    a, b = there.alias("a"), there.alias("b")
    bits = sum(F.bit_count(F.col("a.sides")[i].bitwiseXOR(F.col("b.sides")[i])) for i in range(2))
    meets = ((F.col("a.table") == F.col("b.table")) & (F.col("a.bucket") == F.col("b.bucket"))
             & (F.col("a.leader") < F.col("b.leader")) & (bits <= F.col("a.reach") + F.col("b.reach")))
    pairs = a.join(b, meets).select(F.col("a.leader").alias("a"), F.col("b.leader").alias("b")).distinct()

    def of(side: str) -> DataFrame:
        return groups.select(F.col("leader").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("size", "radius", "vector")])

    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _cosine("a_vector", "b_vector"))))
    spread = F.col("a_radius") + F.col("b_radius")
    pairs.join(of("a"), "a").join(of("b"), "b").withColumn("angle", angle).where(F.col("angle") - spread <= limit).select(
        "a", "b", "a_size", "b_size", (F.col("angle") + spread <= limit).alias("all")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    # Where the leaders do not settle it, the members are compared.
    def members_of(side: str) -> DataFrame:
        return members.join(hashed.select("row", "vector"), "row").select(
            F.col("leader").alias(side), F.col("row").alias(f"{side}_row"), F.col("vector").alias(f"{side}_vector"))

    single = pairs.where("NOT all").select("a", "b").join(members_of("a"), "a").join(members_of("b"), "b").where(
        _cosine("a_vector", "b_vector") >= cosine).select("a", "b", "a_row", "b_row")
    single.write.parquet(f"{path}/single")
    single = spark.read.parquet(f"{path}/single")

    whole = pairs.where("all")
    by_group = whole.select(F.col("a").alias("leader"), F.col("b_size").alias("n")).unionByName(
        whole.select(F.col("b").alias("leader"), F.col("a_size").alias("n"))).groupBy("leader").agg(F.sum("n").alias("others"))
    by_row = single.select(F.explode(F.array("a_row", "b_row")).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("more"))
    joined = connected_components(whole.select("a", "b").union(single.select("a", "b")))
    linked = (members.join(groups.select("leader", "size"), "leader").join(by_group, "leader", "left").join(by_row, "row", "left")
                     .join(joined.withColumnRenamed("id", "leader"), "leader", "left")
                     .select("row", F.coalesce("component", "leader").alias("component"),
                             (F.col("size") - 1 + F.coalesce("others", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_links")))
    found = rows.select("row", "vec_id").join(linked, "row", "left").select(
        "vec_id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    least = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return found.join(least, "component").select("vec_id", "n_links", "component_id")
