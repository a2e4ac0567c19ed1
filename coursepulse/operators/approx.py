"""Approximate versions of costly measures, with bounded memory per task.

* distinct buyers per month from HyperLogLog++ sketches (``approx_count_distinct``);
* spend percentiles and monetary score cut points from the mergeable quantile
  summaries of ``percentile_approx`` instead of a total sort;
* heavy accounts (for example shared team logins) from Misra-Gries frequent-item
  summaries: each task keeps at most ``k`` counters over its rows, the summaries
  are merged by a tiny aggregation, and every count is under-estimated by at most
  N / (k + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.dates import month_start

SPEND_PERCENTILES = (("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90),
                     ("p99", 0.99))
QUANTILE_ACCURACY = 10_000
BELOW_ALL_SPEND = "-99999999999999999999.99"


def approx_distinct_buyers_by_month(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Purchases and sketched distinct buyers per month; rows without a date or buyer are left out."""
    dated = purchases.where(F.col("purchase_date").isNotNull() & F.col("customer_id").isNotNull())
    return (dated.groupBy(month_start(F.col("purchase_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_buyers")))


def customer_spend(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("amount_paid").cast("decimal(22,2)").alias("total_spent")))


def approx_spend_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    spend = customer_spend(purchases).where(F.col("total_spent").isNotNull())
    probs = [p for _, p in SPEND_PERCENTILES]
    q = F.percentile_approx("total_spent", probs, accuracy)
    out = spend.agg(F.count(F.lit(1)).alias("n_customers"), q.alias("_q"))
    return out.select("n_customers", *[F.col("_q")[i].cast("decimal(22,2)").alias(name)
                                       for i, (name, _) in enumerate(SPEND_PERCENTILES)])


def approx_monetary_scores(purchases: DataFrame, tiles: int = 5,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Monetary scores from approximate cut points; equal spends score the same.

    The cut point of tile boundary j is the approximate (j/tiles) quantile c_j.
    Customers whose spend equals c_j are all placed on the side of c_j where
    most of them belong in the exact tiling, judged from exact counts of spends
    below and at c_j (one extra aggregation), so a large group of equal spends
    at a boundary is not misplaced wholesale.
    """
    spend = customer_spend(purchases)
    probs = [j / tiles for j in range(1, tiles)]
    # Customers without an amount come first in the exact order, so they count below every real spend.
    ranked = F.coalesce("total_spent", F.lit(BELOW_ALL_SPEND).cast("decimal(22,2)"))
    cuts = spend.agg(F.percentile_approx(ranked, probs, accuracy).alias("_c")).withColumn("_k", F.lit(1))
    cut = [F.col("_c")[i] for i in range(tiles - 1)]
    # One row of cut points: broadcast to every task.
    with_cuts = spend.withColumn("_k", F.lit(1)).join(F.broadcast(cuts), "_k")
    stats = with_cuts.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("total_spent").isNull()).alias("_nulls"),
        *[F.count_if(F.col("total_spent") < c).alias(f"_lt{i}") for i, c in enumerate(cut)],
        *[F.count_if(F.col("total_spent") <= c).alias(f"_le{i}") for i, c in enumerate(cut)])
    # Exact tile boundary j starts at position B_j (0-based) of the NULL-first order.
    n = F.col("_n")
    q, r = F.floor(n / tiles), n % tiles
    decide = []
    for i in range(tiles - 1):
        j = F.lit(i + 1)
        boundary = F.when(j <= r, j * (q + 1)).otherwise(r * (q + 1) + (j - r) * q)
        lt = F.col(f"_lt{i}") + F.col("_nulls")
        le = F.col(f"_le{i}") + F.col("_nulls")
        # Equal spends go up (score > j) when more of them sit at or after the boundary.
        decide.append(((le - boundary) >= (boundary - lt)).alias(f"_up{i}"))
    rules = stats.select("_k", *decide)
    final = with_cuts.join(F.broadcast(rules), "_k")
    score = F.lit(1)
    for i, c in enumerate(cut):
        above = F.when(F.col(f"_up{i}"), F.col("total_spent") >= c).otherwise(F.col("total_spent") > c)
        score = score + F.when(F.coalesce(above, F.lit(False)), 1).otherwise(0)
    return final.select("customer_id", "total_spent", score.cast("int").alias("monetary_score"))


def _misra_gries(counts: dict, k: int) -> dict:
    """Reduce a counter dictionary to at most k entries (Misra-Gries merge step)."""
    if len(counts) <= k:
        return counts
    values = sorted(counts.values(), reverse=True)
    cut = values[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def heavy_hitter_summaries(values: DataFrame, column: str, k: int) -> DataFrame:
    """Per task, a Misra-Gries summary of ``column`` with at most k counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            col = batch[column].dropna()
            for key, c in col.value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _misra_gries(counts, k)
        yield pd.DataFrame({"key": pd.Series(list(counts.keys()), dtype=object),
                            "count": pd.Series(list(counts.values()), dtype="int64")})

    return values.select(column).mapInPandas(summarize, "key string, count long")


def approx_heavy_login_customers(logins: DataFrame, share: float = 0.005,
                                 error: float = 0.0005) -> DataFrame:
    """Customers holding at least ``share`` of all login rows, in one bounded pass.

    Counters per task: k = ceil(1 / error). Estimates are low by at most
    error x N, so every customer at or above share x N is reported, and none
    below (share - error) x N. The row total N is a count that reads no column.
    """
    k = math.ceil(1 / error)
    merged = (heavy_hitter_summaries(logins, "customer_id", k)
              .groupBy("key").agg(F.sum("count").alias("sessions")))
    total = logins.agg(F.count(F.lit(1))).scalar()
    return (merged.where(F.col("sessions") >= (F.lit(share) - F.lit(error)) * total)
            .select(F.col("key").alias("customer_id"), F.col("sessions").cast("long")))


# DuckDB statements (exact values; the approximate queries are checked against
# them within their stated error in the tests).
EXACT_DISTINCT_BUYERS_BY_MONTH_SQL = """
SELECT date_trunc('month', purchase_date)::DATE AS month, count(*) AS purchases,
       count(DISTINCT customer_id) AS exact_buyers
FROM purchases WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

EXACT_LOGIN_COUNTS_SQL = """
SELECT customer_id, count(*) AS sessions, (SELECT count(*) FROM logins) AS n
FROM logins WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
