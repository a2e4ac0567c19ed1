"""How long learners keep studying a course after they bought it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.dates import quarter_label, to_date_col
from coursepulse.functions.numeric import ratio

WEEKS = 26


def engagement_after_purchase(purchases: DataFrame, logins: DataFrame, as_of="2024-12-31", weeks: int = WEEKS) -> DataFrame:
    """Per purchase quarter and week after the sale, purchases observed and those still studied.

    A purchase is observed in a week that ended by ``as_of``. Repeated loads of a
    purchase or a login count once. Purchases and logins of one customer and course
    meet as counts per day, so a shared account with very many logins adds no more
    than a row per day and course.
    """
    keys, end = ["customer_id", "course_id"], to_date_col(as_of)
    sold = (purchases.dropna(subset=[*keys, "purchase_date"]).dropDuplicates(["purchase_id"])
                     .groupBy(*keys, "purchase_date").agg(F.count(F.lit(1)).alias("_sold")))
    visits = (logins.dropna(subset=[*keys, "login_date"]).dropDuplicates(["login_id"])
                    .groupBy(*keys, "login_date").agg(F.sum("login_duration").alias("_minutes"), F.count("login_duration").alias("_timed")))
    days = F.datediff("login_date", "purchase_date")
    ended = F.date_add("purchase_date", 7 * F.col("week") + 6) <= end
    studied = (sold.join(visits, keys).where(days.between(0, 7 * weeks - 1))
                   .withColumn("week", F.floor(days / 7).cast("int")).where(ended)
                   .groupBy(*keys, "purchase_date", "week").agg(
                       F.first("_sold").alias("_sold"), F.sum("_minutes").alias("_minutes"), F.sum("_timed").alias("_timed")))
    active = studied.groupBy("purchase_date", "week").agg(
        F.sum("_sold").alias("_active"), F.sum(F.col("_sold") * F.col("_minutes")).alias("_minutes"),
        F.sum(F.col("_sold") * F.col("_timed")).alias("_timed"))
    # One row per day of sale from here on.
    observed = sold.groupBy("purchase_date").agg(F.sum("_sold").alias("_sold")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")).where(ended)
    found = observed.join(active, ["purchase_date", "week"], "left").groupBy(
        quarter_label(F.col("purchase_date")).alias("purchase_quarter"), "week").agg(
        F.sum("_sold").alias("purchases"), F.coalesce(F.sum("_active"), F.lit(0)).alias("active_purchases"),
        F.sum("_minutes").alias("_minutes"), F.sum("_timed").alias("_timed"))
    return found.select("purchase_quarter", "week", "purchases", "active_purchases",
                        ratio(F.col("active_purchases"), F.col("purchases")).alias("active_share"),
                        ratio(F.col("_minutes"), F.nullif(F.col("_timed"), F.lit(0))).alias("avg_duration"))


ENGAGEMENT_AFTER_PURCHASE_SQL = """
WITH sold AS (
    SELECT DISTINCT purchase_id, customer_id, course_id, purchase_date, w.week
    FROM purchases, (SELECT CAST(unnest(range(26)) AS INTEGER) AS week) w
    WHERE customer_id IS NOT NULL AND course_id IS NOT NULL AND purchase_date + 7 * w.week + 6 <= DATE '2024-12-31'
), visits AS (
    SELECT DISTINCT login_id, customer_id, course_id, login_date, login_duration FROM logins
), per_purchase AS (
    SELECT s.purchase_id, s.purchase_date, s.week, count(v.login_id) > 0 AS active,
           sum(v.login_duration) AS minutes, count(v.login_duration) AS timed
    FROM sold s LEFT JOIN visits v ON s.customer_id = v.customer_id AND s.course_id = v.course_id
        AND v.login_date BETWEEN s.purchase_date + 7 * s.week AND s.purchase_date + 7 * s.week + 6
    GROUP BY 1, 2, 3
)
SELECT year(purchase_date) || '-Q' || quarter(purchase_date) AS purchase_quarter, week, count(*) AS purchases,
       count(*) FILTER (WHERE active) AS active_purchases, count(*) FILTER (WHERE active) / count(*) AS active_share,
       sum(minutes) / NULLIF(sum(timed), 0) AS avg_duration
FROM per_purchase GROUP BY 1, 2
"""
