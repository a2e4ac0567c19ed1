"""Courses to offer next, from what customers with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root


def course_baskets(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """(customer_id, basket): the different catalogue courses that each customer bought, in order."""
    known = purchases.where("customer_id IS NOT NULL").join(courses.select("course_id"), "course_id", "left_semi")
    return known.groupBy("customer_id").agg(F.array_sort(F.collect_set("course_id")).alias("basket"))


def course_similarity(baskets: DataFrame) -> DataFrame:
    """(course_id, other_id, similarity) of courses with common buyers.

    The similarity is the number of common buyers over the geometric mean of both
    courses' buyers. Pairs are counted before they are shuffled, so however many
    customers there are, each task sends one row per pair of courses at most.
    """
    pairs = baskets.select(F.explode("basket").alias("course_id"), "basket").select(
        "course_id", F.explode("basket").alias("other_id")).groupBy("course_id", "other_id").agg(F.count(F.lit(1)).alias("both"))
    buyers = pairs.where("course_id = other_id")
    return (pairs.where("course_id <> other_id")
                 .join(buyers.select("course_id", F.col("both").alias("_own")), "course_id")
                 .join(buyers.select("other_id", F.col("both").alias("_others")), "other_id")
                 .select("course_id", "other_id",
                         (F.col("both") / F.sqrt(F.col("_own").cast("double") * F.col("_others"))).alias("similarity")))


def _best_courses(names: Sequence[str], similarity: np.ndarray, k: int):
    """Score a batch of baskets by one matrix product; ``names`` are in order, which settles ties."""
    place = {name: i for i, name in enumerate(names)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basket = batch.column("basket")
            courses = np.array([place[c] for c in basket.flatten().to_pylist()], dtype=np.int64)
            customers = np.repeat(np.arange(len(batch)), basket.value_lengths().to_numpy())
            bought = np.zeros((len(batch), len(names)))
            bought[customers, courses] = 1
            # Half up to six places; a sum that rounding leaves just short of a half goes up too.
            scores = np.floor(bought @ similarity * 1e6 + 0.5 + 1e-3) / 1e6
            scores[bought > 0] = 0
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, axis=1)
            customer, position = np.nonzero(found > 0)
            yield pa.record_batch({
                "customer_id": batch.column("customer_id").take(pa.array(customer)),
                "position": pa.array((position + 1).astype(np.int32)),
                "course_id": pa.array([names[i] for i in best[customer, position]], pa.string()),
                "score": pa.array(found[customer, position])})
    return score


def course_recommendations(purchases: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` courses per customer that they have not bought and that go best with what they bought.

    A course's score is the sum of its similarities to the courses bought. Only the
    similarities, one number per pair of catalogue courses, are held by every task;
    the baskets stay where they were built, so purchases are shuffled once.
    """
    checkpoint_root(purchases.sparkSession)
    baskets = course_baskets(purchases, courses).checkpoint()
    pairs = course_similarity(baskets).collect()
    names = sorted({r.course_id for r in baskets.select(F.explode("basket").alias("course_id")).distinct().collect()})
    place = {name: i for i, name in enumerate(names)}
    similarity = np.zeros((len(names), len(names)))
    for pair in pairs:
        similarity[place[pair.course_id], place[pair.other_id]] = pair.similarity
    return baskets.mapInArrow(_best_courses(names, similarity, k),
                              "customer_id string, position int, course_id string, score double")


COURSE_RECOMMENDATIONS_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, course_id FROM purchases
    WHERE customer_id IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
), buyers AS (
    SELECT course_id, count(*) AS n FROM bought GROUP BY 1
), similarity AS (
    SELECT a.course_id, b.course_id AS other_id, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS s
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.course_id <> b.course_id
    JOIN buyers x ON a.course_id = x.course_id JOIN buyers y ON b.course_id = y.course_id
    GROUP BY 1, 2
), scores AS (
    SELECT b.customer_id, s.other_id AS course_id, floor(sum(s.s) * 1e6 + 0.5 + 1e-3) / 1e6 AS score
    FROM bought b JOIN similarity s ON b.course_id = s.course_id
    WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.course_id = s.other_id)
    GROUP BY 1, 2
)
SELECT customer_id, CAST(position AS INTEGER) AS position, course_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, course_id) AS position
      FROM scores WHERE score > 0)
WHERE position <= 5
"""
