"""Forecast which customers buy again, learned across a split in time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.numeric import ratio
from coursepulse.session import default_parallelism, work_dir

WINDOWS = (30, 90, 180)


def buyer_features(purchases: DataFrame, logins: DataFrame, assessments: DataFrame, snapshot: date) -> DataFrame:
    """One row per customer with a purchase by ``snapshot``, described by dated records up to then only.

    Each table is summed per customer before the tables meet.
    """
    day = F.lit(snapshot.isoformat()).cast("date")

    def recent(column: str, what: str) -> list:
        return [F.count_if(F.datediff(day, column) < w).alias(f"{what}_{w}") for w in WINDOWS]

    bought = purchases.where(F.col("customer_id").isNotNull() & (F.col("purchase_date") <= day)).groupBy("customer_id").agg(
        F.datediff(day, F.max("purchase_date")).alias("since_last"), F.datediff(day, F.min("purchase_date")).alias("since_first"),
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("amount_paid").cast("double")).alias("spent"), *recent("purchase_date", "bought"))
    bought = bought.withColumn("pace", ratio(F.col("since_first") - F.col("since_last"), F.nullif(F.col("purchases") - 1, F.lit(0))))
    visits = logins.where(F.col("customer_id").isNotNull() & (F.col("login_date") <= day)).groupBy("customer_id").agg(
        F.datediff(day, F.max("login_date")).alias("since_login"), F.avg("login_duration").alias("minutes"),
        F.avg(F.when(F.datediff(day, "login_date") < 90, F.col("login_duration"))).alias("minutes_90"), *recent("login_date", "visits"))
    done = assessments.where(F.col("customer_id").isNotNull() & (F.col("completion_date") <= day)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed"), F.avg(F.col("completion_rate").cast("double")).alias("completion"),
        F.avg(F.col("rating").cast("double")).alias("rating"))
    # What a customer has not done yet is told apart by a value that cannot occur.
    return bought.join(visits, "customer_id", "left").join(done, "customer_id", "left").fillna(-1)


def bought_within(purchases: DataFrame, snapshot: date, days: int) -> DataFrame:
    """Customers with a purchase 1 to ``days`` days after ``snapshot``."""
    after = F.datediff("purchase_date", F.lit(snapshot.isoformat()).cast("date"))
    return purchases.where(after.between(1, days)).select("customer_id").distinct().withColumn("bought", F.lit(True))


def repurchase_forecast(purchases: DataFrame, logins: DataFrame, assessments: DataFrame, snapshot="2024-06-30",
                        horizon: int = 180, seed: int = 7) -> DataFrame:
    """Per customer known at ``snapshot``, the chance of a purchase in the next ``horizon`` days, and whether one came.

    Boosted trees learn from customers as they stood ``horizon`` days earlier and what
    they bought from then to ``snapshot``. No later record reaches a probability.
    """
    spark, day = purchases.sparkSession, date.fromisoformat(str(snapshot))
    before, path = day - timedelta(days=horizon), work_dir(purchases.sparkSession, "repurchase")

    def described(at: date, name: str) -> DataFrame:
        rows = buyer_features(purchases, logins, assessments, at).join(bought_within(purchases, at, horizon), "customer_id", "left")
        assembler = VectorAssembler(inputCols=[c for c in rows.columns if c not in ("customer_id", "bought")], outputCol="features")
        # Stored in an order that only the customers decide, so that equal rows give an equal model.
        (assembler.transform(rows.fillna(False, "bought")).select("customer_id", "features", "bought")
                  .repartition(default_parallelism(spark), "customer_id").sortWithinPartitions("customer_id")
                  .write.parquet(f"{path}/{name}"))
        return spark.read.parquet(f"{path}/{name}")

    past = described(before, "past").select("features", F.col("bought").cast("double").alias("label"))
    now = described(day, "now")
    kinds = past.agg(F.count_distinct("label").alias("n"), F.avg("label").alias("share")).first()
    if kinds.n < 2:  # nothing to tell apart: everyone did the same, or nobody was there
        return now.select("customer_id", F.lit(kinds.share or 0.0).alias("probability"), "bought")
    model = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"), "bought")
