"""Recency, frequency and monetary scoring of purchasing customers.

Recency is scored from fixed day thresholds; frequency and monetary value are
scored by splitting the customers, ordered by the measure and then by id, into
equal-sized tiles. All three measures come from one aggregation of
``purchases``, and the tiles are computed with the distributed exact tiling of
:mod:`coursepulse.operators.ranking`, so no step sorts all customers in one task.

``by`` names extra grouping columns (such as a snapshot date) present in the
input: every customer measure and every tiling is then computed within each
value of ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.dates import to_date_col
from coursepulse.operators.ranking import GROUP_SIZE, POSITION, ntile, positions_within, tile_of

DEFAULT_AS_OF = "2024-12-31"
# Recency score thresholds in days: <= 30 scores 5, <= 90 4, <= 180 3, <= 365 2, else 1.
RECENCY_CUTOFFS = (30, 90, 180, 365)
TILES = 5

RFM_COLUMNS = ["customer_id", "last_purchase_date", "days_since_last_purchase", "r_score",
               "total_purchases", "f_score", "total_spent", "m_score", "rfm_score"]


def recency_score(days: Column, cutoffs: Sequence[int] = RECENCY_CUTOFFS) -> Column:
    """5 for the most recent buyers down to 1; NULL days score 1."""
    expr = None
    for score, limit in zip(range(len(cutoffs) + 1, 1, -1), cutoffs):
        cond = days <= F.lit(limit)
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(1).cast("int")


def customer_purchase_stats(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per buyer (within ``by``): last purchase date, purchase rows, spend."""
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy(*by, "customer_id")
            .agg(F.max("purchase_date").alias("last_purchase_date"),
                 F.count(F.lit(1)).alias("total_purchases"),
                 F.sum("amount_paid").cast("decimal(22,2)").alias("total_spent")))


def _with_recency(stats: DataFrame, as_of, cutoffs) -> DataFrame:
    days = F.datediff(to_date_col(as_of), F.col("last_purchase_date"))
    return (stats.withColumn("days_since_last_purchase", days.cast("int"))
                 .withColumn("r_score", recency_score(F.col("days_since_last_purchase"), cutoffs)))


def _tile_by(df: DataFrame, measure: str, out_col: str, tiles: int, by: Sequence[str]) -> DataFrame:
    order = [F.col(measure).asc_nulls_first(), F.col("customer_id").asc()]
    return ntile(df, tiles, order, out_col, group_cols=list(by))


def recency_scores(purchases: DataFrame, as_of=DEFAULT_AS_OF,
                   cutoffs: Sequence[int] = RECENCY_CUTOFFS, by: Sequence[str] = ()) -> DataFrame:
    stats = customer_purchase_stats(purchases, by)
    scored = _with_recency(stats, as_of, cutoffs)
    return scored.select(*by, "customer_id", "last_purchase_date", "days_since_last_purchase",
                         F.col("r_score").alias("recency_score"))


def frequency_scores(purchases: DataFrame, tiles: int = TILES, by: Sequence[str] = ()) -> DataFrame:
    counts = (purchases.where(F.col("customer_id").isNotNull())
              .groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("total_purchases")))
    return _tile_by(counts, "total_purchases", "frequency_score", tiles, by)


def monetary_scores(purchases: DataFrame, tiles: int = TILES, by: Sequence[str] = ()) -> DataFrame:
    spend = (purchases.where(F.col("customer_id").isNotNull())
             .groupBy(*by, "customer_id")
             .agg(F.sum("amount_paid").cast("decimal(22,2)").alias("total_spent")))
    return _tile_by(spend, "total_spent", "monetary_score", tiles, by)


def frequency_and_monetary_tiles(stats: DataFrame, tiles: int, by: Sequence[str]) -> DataFrame:
    """f_score and m_score of every customer in ``stats`` from one ordering pass.

    Both orderings go through a single range-partitioned pass: each customer
    appears once per measure, tagged with the measure, and the tag is a group of
    the ordering. Purchase counts are written as whole decimals so that both
    measures share one sort key column.
    """
    key = "_key"
    both = (stats.select(*by, "customer_id", F.lit("f").alias("_measure"),
                         F.col("total_purchases").cast("decimal(22,2)").alias(key))
            .unionByName(stats.select(*by, "customer_id", F.lit("m").alias("_measure"),
                                      F.col("total_spent").alias(key))))
    ranked = positions_within(both, [*by, "_measure"],
                              [F.col(key).asc_nulls_first(), F.col("customer_id").asc()])
    tile = tile_of(F.col(POSITION), F.col(GROUP_SIZE), tiles)
    scored = ranked.select(*by, "customer_id", "_measure", tile.alias("_tile"))
    return (scored.groupBy(*by, "customer_id")
            .agg(F.max(F.when(F.col("_measure") == "f", F.col("_tile"))).alias("f_score"),
                 F.max(F.when(F.col("_measure") == "m", F.col("_tile"))).alias("m_score")))


def rfm_scores(purchases: DataFrame | None, as_of=DEFAULT_AS_OF, tiles: int = TILES,
               cutoffs: Sequence[int] = RECENCY_CUTOFFS, by: Sequence[str] = (),
               stats: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary scores of every buyer and their sum (3-15).

    ``stats`` may replace ``purchases`` with ready per-buyer figures, as
    :func:`customer_purchase_stats` returns them.
    """
    if stats is None:
        stats = customer_purchase_stats(purchases, by)
    stats = _with_recency(stats, as_of, cutoffs)
    scored = stats.join(frequency_and_monetary_tiles(stats, tiles, by), [*by, "customer_id"], "inner")
    return scored.select(
        *by, *RFM_COLUMNS[:-1],
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"))


def rfm_grid(rfm: DataFrame) -> DataFrame:
    """Customers per (recency score, frequency score) cell with mean spend and mean m_score."""
    return (rfm.groupBy("r_score", "f_score")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
                    F.avg(F.col("m_score").cast("double")).alias("avg_m_score")))


# DuckDB statement of the scores over a ``purchases`` view, as of 2024-12-31.
RFM_SCORES_SQL = """
WITH base AS (
    SELECT customer_id,
           max(purchase_date) AS last_purchase_date,
           count(*) AS total_purchases,
           CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
    FROM purchases WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), scored AS (
    SELECT *,
           CAST(DATE '2024-12-31' - last_purchase_date AS INTEGER) AS days_since_last_purchase,
           CAST(ntile(5) OVER (ORDER BY total_purchases ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY total_spent ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS m_score
    FROM base
), rscored AS (
    SELECT *, CAST(CASE WHEN days_since_last_purchase <= 30 THEN 5
                        WHEN days_since_last_purchase <= 90 THEN 4
                        WHEN days_since_last_purchase <= 180 THEN 3
                        WHEN days_since_last_purchase <= 365 THEN 2
                        ELSE 1 END AS INTEGER) AS r_score
    FROM scored
)
SELECT customer_id, last_purchase_date, days_since_last_purchase, r_score,
       total_purchases, f_score, total_spent, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score
FROM rscored
"""

RECENCY_SCORES_SQL = """
WITH base AS (
    SELECT customer_id, max(purchase_date) AS last_purchase_date
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
), d AS (
    SELECT *, CAST(DATE '2024-12-31' - last_purchase_date AS INTEGER) AS days_since_last_purchase FROM base
)
SELECT customer_id, last_purchase_date, days_since_last_purchase,
       CAST(CASE WHEN days_since_last_purchase <= 30 THEN 5
                 WHEN days_since_last_purchase <= 90 THEN 4
                 WHEN days_since_last_purchase <= 180 THEN 3
                 WHEN days_since_last_purchase <= 365 THEN 2
                 ELSE 1 END AS INTEGER) AS recency_score
FROM d
"""

FREQUENCY_SCORES_SQL = """
WITH base AS (
    SELECT customer_id, count(*) AS total_purchases
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, total_purchases,
       CAST(ntile(5) OVER (ORDER BY total_purchases ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS frequency_score
FROM base
"""

MONETARY_SCORES_SQL = """
WITH base AS (
    SELECT customer_id, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, total_spent,
       CAST(ntile(5) OVER (ORDER BY total_spent ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS monetary_score
FROM base
"""

RFM_GRID_SQL = """
WITH rfm AS (""" + RFM_SCORES_SQL + """)
SELECT r_score, f_score, count(*) AS customers,
       avg(CAST(total_spent AS DOUBLE)) AS avg_spent,
       avg(CAST(m_score AS DOUBLE)) AS avg_m_score
FROM rfm GROUP BY r_score, f_score
"""
