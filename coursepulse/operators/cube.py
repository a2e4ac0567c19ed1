"""All dashboard measures for every mix of period, product and customer segment at once."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.dates import month_start, quarter_label
from coursepulse.functions.numeric import ratio
from coursepulse.operators.measures import MONEY, costed_purchases, profit_cols
from coursepulse.operators.segments import CUSTOMER_SEGMENTATION_SQL

#: The levels of each dimension by their columns; the empty one takes all rows together.
PERIODS = ((), ("quarter",), ("quarter", "month"))
PRODUCTS = ((), ("course_category",), ("course_category", "course_id"))
SEGMENTS = ((), ("segment",))
GROUPING = ["quarter", "month", "course_category", "course_id", "segment"]


def _at_levels(rows: DataFrame, levels: tuple[tuple[str, ...], ...]) -> DataFrame:
    """Repeat each row for every level whose columns it has; the columns of finer levels become null."""
    columns = levels[-1]

    def at(level: tuple[str, ...]) -> Column:
        complete = reduce(and_, [F.col(c).isNotNull() for c in level], F.lit(True))
        return F.when(complete, F.struct(*[F.when(F.lit(c in level), F.col(c)).alias(c) for c in columns]))

    return rows.select(*[c for c in rows.columns if c not in columns], F.inline(F.array_compact(F.array(*map(at, levels)))))


def dashboard_measures_cube(purchases: DataFrame, courses: DataFrame, assessments: DataFrame,
                            segmentation: DataFrame) -> DataFrame:
    """Money, buyers, rating and miscompletion per group of every mix of levels with a purchase.

    A null quarter, month, category, course or segment means all of them. Purchases are
    read once and summed per customer, month and course; only these sums are repeated
    for the levels, and buyers are counted from one row per customer and group.
    Assessments count in the month of their completion. The miscompletion rate is what
    the mean of the buyers' completion means in ``segmentation`` lacks to 1.
    """
    def dated(rows: DataFrame, day: str) -> DataFrame:
        return rows.select("*", quarter_label(F.col(day)).alias("quarter"), month_start(F.col(day)).alias("month"))

    finest = ["customer_id", "quarter", "month", "course_category", "course_id"]
    people = segmentation.select("customer_id", "segment", "avg_completion_rate")
    sold = dated(costed_purchases(purchases, courses), "purchase_date").groupBy(finest).agg(
        F.sum("amount_paid").alias("_revenue"), F.sum("_cost").alias("_cost"), F.count(F.lit(1)).alias("_n"))
    sold = _at_levels(_at_levels(sold.join(people, "customer_id", "left"), PERIODS), PRODUCTS)
    buyers = sold.groupBy("customer_id", "avg_completion_rate", *GROUPING).agg(
        *[F.sum(c).alias(c) for c in ("_revenue", "_cost", "_n")])
    known = F.col("customer_id").isNotNull()
    money = _at_levels(buyers, SEGMENTS).groupBy(GROUPING).agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast(MONEY).alias("cost"), F.sum("_n").alias("purchases"),
        F.count("customer_id").alias("buyers"), F.count_if(known & (F.col("_n") > 1)).alias("returning_customers"),
        F.count_if(known & (F.col("_n") == 1)).alias("new_customers"),
        (1 - F.avg(F.when(known, F.col("avg_completion_rate").cast("double")))).alias("avg_miscompletion_rate"))

    rated = dated(assessments.where("rating IS NOT NULL").join(courses.select("course_id", "course_category"), "course_id", "left"),
                  "completion_date").groupBy(finest).agg(F.sum("rating").alias("_stars"), F.count(F.lit(1)).alias("_ratings"))
    rated = rated.join(people.drop("avg_completion_rate"), "customer_id", "left").drop("customer_id")
    for levels in (PERIODS, PRODUCTS, SEGMENTS):
        rated = _at_levels(rated, levels)
    rated = rated.groupBy(GROUPING).agg(ratio(F.sum("_stars"), F.sum("_ratings")).alias("average_rating"))

    # Each part has one row per group, so the largest value of a column is its only one.
    parts = money.unionByName(rated, allowMissingColumns=True)
    values = [c for c in parts.columns if c not in GROUPING]
    return parts.groupBy(GROUPING).agg(*[F.max(c).alias(c) for c in values]).where("purchases IS NOT NULL").select(
        *GROUPING, "revenue", "cost", *profit_cols(), "purchases", "buyers", "returning_customers", "new_customers",
        ratio(F.nullif("returning_customers", F.lit(0)), F.col("buyers")).alias("repeat_purchase_rate"),
        "average_rating", "avg_miscompletion_rate")


def _levels_sql(day: str) -> str:
    return f"""
    SELECT *, CASE WHEN p > 0 THEN year({day}) || '-Q' || quarter({day}) END AS quarter,
           CASE WHEN p = 2 THEN CAST(date_trunc('month', {day}) AS DATE) END AS month,
           CASE WHEN q > 0 THEN category END AS course_category, CASE WHEN q = 2 THEN course END AS course_id,
           CASE WHEN g > 0 THEN seg END AS segment
    FROM %s, range(3) a(p), range(3) b(q), range(2) c(g)
    WHERE (p = 0 OR {day} IS NOT NULL) AND (q = 0 OR category IS NOT NULL) AND (g = 0 OR seg IS NOT NULL)"""


DASHBOARD_MEASURES_CUBE_SQL = f"""
WITH people AS ({CUSTOMER_SEGMENTATION_SQL}), sold AS (
    SELECT p.customer_id, p.purchase_date, p.amount_paid, c.cogs_per_sale, c.course_category AS category,
           c.course_id AS course, s.segment AS seg, CAST(s.avg_completion_rate AS DOUBLE) AS done
    FROM purchases p LEFT JOIN courses c ON p.course_id = c.course_id LEFT JOIN people s ON p.customer_id = s.customer_id
), rated AS (
    SELECT a.completion_date, a.rating, c.course_category AS category, c.course_id AS course, s.segment AS seg
    FROM assessments a LEFT JOIN courses c ON a.course_id = c.course_id LEFT JOIN people s ON a.customer_id = s.customer_id
), sales AS ({_levels_sql('purchase_date') % 'sold'}
), stars AS (
    SELECT quarter, month, course_category, course_id, segment, avg(CAST(rating AS DOUBLE)) AS average_rating
    FROM ({_levels_sql('completion_date') % 'rated'}) GROUP BY ALL
), buyers AS (
    SELECT quarter, month, course_category, course_id, segment, customer_id, any_value(done) AS done, count(*) AS n,
           sum(amount_paid) AS revenue, sum(cogs_per_sale) AS cost
    FROM sales GROUP BY 1, 2, 3, 4, 5, 6
), money AS (
    SELECT quarter, month, course_category, course_id, segment, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS cost, sum(n) AS purchases, count(customer_id) AS buyers,
           count(customer_id) FILTER (WHERE n > 1) AS returning_customers, count(customer_id) FILTER (WHERE n = 1) AS new_customers,
           1 - avg(done) FILTER (WHERE customer_id IS NOT NULL) AS avg_miscompletion_rate
    FROM buyers GROUP BY 1, 2, 3, 4, 5
)
SELECT m.quarter, m.month, m.course_category, m.course_id, m.segment, revenue, cost, revenue - cost AS profit,
       CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS profit_margin, purchases, buyers,
       returning_customers, new_customers, NULLIF(returning_customers, 0) / NULLIF(buyers, 0) AS repeat_purchase_rate,
       average_rating, avg_miscompletion_rate
FROM money m LEFT JOIN stars s ON m.quarter IS NOT DISTINCT FROM s.quarter AND m.month IS NOT DISTINCT FROM s.month
    AND m.course_category IS NOT DISTINCT FROM s.course_category AND m.course_id IS NOT DISTINCT FROM s.course_id
    AND m.segment IS NOT DISTINCT FROM s.segment
"""
