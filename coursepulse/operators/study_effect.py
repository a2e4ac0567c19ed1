"""Whether studying soon after a purchase goes with buying again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.dates import quarter_label, to_date_col

#: Customers with this many earlier purchase days or more are compared with each other.
MANY_EARLIER = 4


def study_effect_on_repurchase(purchases: DataFrame, logins: DataFrame, as_of: str = "2024-12-31", study: int = 30,
                               horizon: int = 180) -> DataFrame:
    """Per purchase quarter, how often customers buy again with and without studying in the first days.

    ``adjusted_effect`` compares only purchases with equally many purchase days before
    them, since frequent buyers both study and buy more. Purchases and sessions become
    one row per customer, course and day first; sliding windows over those days then
    take the place of joining every purchase with every session.
    """
    day = F.unix_date("purchase_date")
    sales = purchases.where("customer_id IS NOT NULL AND purchase_date IS NOT NULL").dropDuplicates(["purchase_id"])
    sold = sales.where("course_id IS NOT NULL").groupBy("customer_id", "course_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("sold"), F.lit(False).alias("session"))
    sessions = logins.where("customer_id IS NOT NULL AND course_id IS NOT NULL AND login_date IS NOT NULL").select(
        "customer_id", "course_id", F.unix_date("login_date").alias("day"), F.lit(0).cast("long").alias("sold"),
        F.lit(True).alias("session")).distinct()
    soon = Window.partitionBy("customer_id", "course_id").orderBy("day").rangeBetween(0, study - 1)
    studied = sold.union(sessions).withColumn("studied", F.max("session").over(soon)).where(
        (F.col("sold") > 0) & (F.col("day") <= F.unix_date(F.date_sub(to_date_col(as_of), horizon))))

    own = Window.partitionBy("customer_id").orderBy("day")
    days = sales.select("customer_id", day.alias("day")).distinct().select(
        "customer_id", "day", F.least(F.row_number().over(own) - 1, F.lit(MANY_EARLIER)).alias("earlier"),
        (F.count(F.lit(1)).over(own.rangeBetween(study, horizon)) > 0).alias("again"))

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("sold"))), F.lit(0))

    parts = studied.join(days, ["customer_id", "day"]).groupBy(
        quarter_label(F.date_from_unix_date("day")).alias("purchase_quarter"), "earlier").agg(
        F.sum("sold").alias("n"), total("studied").alias("s"), total("studied AND again").alias("sa"),
        total("NOT studied AND again").alias("oa"))
    gap = F.expr("try_divide(sa, s) - try_divide(oa, n - s)")
    return parts.withColumn("gap", gap).groupBy("purchase_quarter").agg(
        F.sum("n").alias("purchases"), F.sum("s").alias("studied_purchases"),
        F.expr("try_divide(sum(sa), sum(s))").alias("studied_again_share"),
        F.expr("try_divide(sum(oa), sum(n - s))").alias("other_again_share"),
        F.expr("try_divide(sum(n * gap), sum(n) FILTER (WHERE gap IS NOT NULL))").alias("adjusted_effect"))


# DuckDB statement of the same result.
STUDY_EFFECT_SQL = """
WITH sales AS (SELECT DISTINCT purchase_id, customer_id, course_id, purchase_date AS day FROM purchases
               WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL),
p AS (
  SELECT year(day) || '-Q' || quarter(day) AS purchase_quarter,
    EXISTS (FROM logins l WHERE l.customer_id = s.customer_id AND l.course_id = s.course_id
            AND l.login_date >= s.day AND l.login_date <= s.day + 29) AS studied,
    EXISTS (FROM sales o WHERE o.customer_id = s.customer_id AND o.day >= s.day + 30 AND o.day <= s.day + 180) AS again,
    least(4, (SELECT count(DISTINCT o.day) FROM sales o WHERE o.customer_id = s.customer_id AND o.day < s.day)) AS earlier
  FROM sales s WHERE course_id IS NOT NULL AND day <= DATE '2024-12-31' - 180),
parts AS (
  SELECT purchase_quarter, count(*) AS n,
         avg(again::INT) FILTER (studied) - avg(again::INT) FILTER (NOT studied) AS gap
  FROM p GROUP BY purchase_quarter, earlier),
effects AS (SELECT purchase_quarter, sum(n * gap) / sum(n) AS effect FROM parts WHERE gap IS NOT NULL GROUP BY 1)
SELECT purchase_quarter, count(*) AS purchases, count(*) FILTER (studied) AS studied_purchases,
       avg(again::INT) FILTER (studied) AS studied_again_share, avg(again::INT) FILTER (NOT studied) AS other_again_share,
       any_value(effect) AS adjusted_effect
FROM p LEFT JOIN effects USING (purchase_quarter) GROUP BY 1
"""
