"""Whom to win back, with what, and which courses to offer together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.measures import MONEY, costed_purchases, money_aggs
from coursepulse.operators.ranking import POSITION, positions_within
from coursepulse.operators.recommend import COURSE_RECOMMENDATIONS_SQL, course_baskets
from coursepulse.operators.segments import CUSTOMER_SEGMENTATION_SQL
from coursepulse.session import checkpoint_root

#: Segments of customers who stopped studying or buying.
WIN_BACK = ["Collector", "At Risk", "Hibernating"]


def course_bundles(purchases: DataFrame, courses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every set of courses that ``min_share`` of all buyers own in full, one row per course in it.

    ``confidence`` is the share of the owners of the other courses who also own this
    one, ``lift`` how many times the share among all buyers that is. Sets of any size are
    found by FP-growth, which splits the search by course and never lists the subsets of a basket.
    """
    checkpoint_root(purchases.sparkSession)
    baskets = course_baskets(purchases, courses).select("basket").checkpoint()
    buyers = baskets.count()
    # Half a buyer below the least number, so that rounding cannot lose sets that just reach it.
    least = math.ceil(Fraction(str(min_share)) * buyers) - 0.5
    growth = FPGrowth(itemsCol="basket", minSupport=least / buyers if buyers else 1.0, minConfidence=0.0)
    return growth.fit(baskets).associationRules.select(
        F.array_sort("antecedent").alias("if_course_ids"), F.col("consequent")[0].alias("then_course_id"),
        F.round(F.col("support") * buyers).cast("long").alias("customers"), "confidence", "lift")


def unfinished_courses(purchases: DataFrame, courses: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per customer, how many bought catalogue courses have no completion date, and the one nearest to its end."""
    pair = ["customer_id", "course_id"]
    owned = purchases.where("customer_id IS NOT NULL").join(courses.select("course_id"), "course_id", "left_semi").select(*pair).distinct()
    progress = assessments.groupBy(*pair).agg(F.max("completion_rate").alias("_rate"), F.max("completion_date").alias("_done"))
    nearest = F.struct(F.col("_rate").isNull(), -F.col("_rate"), F.col("course_id"))
    return owned.join(progress, pair, "left").where("_done IS NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unfinished_courses"), F.min_by("course_id", nearest).alias("resume_course_id"))


def retention_campaign(segmentation: DataFrame, purchases: DataFrame, courses: DataFrame, assessments: DataFrame,
                       recommendations: DataFrame) -> DataFrame:
    """Customers to win back, the most profitable first in each segment, with a course to resume and one to offer.

    A segment may hold most customers, so they are ranked by ranges of profit over all tasks.
    """
    profit = costed_purchases(purchases.where("customer_id IS NOT NULL"), courses).groupBy("customer_id").agg(*money_aggs()).select(
        "customer_id", (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"))
    offers = recommendations.where("position = 1").select("customer_id", F.col("course_id").alias("offer_course_id"))
    listed = (segmentation.where(F.col("segment").isin(WIN_BACK)).select("segment", "customer_id")
              .join(profit, "customer_id", "left")
              .join(unfinished_courses(purchases, courses, assessments), "customer_id", "left")
              .join(offers, "customer_id", "left"))
    ranked = positions_within(listed, ["segment"], [F.col("profit").desc(), F.col("customer_id")])
    return ranked.select("segment", (F.col(POSITION) + 1).alias("priority"), "customer_id", "profit",
                         F.coalesce("unfinished_courses", F.lit(0)).alias("unfinished_courses"), "resume_course_id", "offer_course_id")


# DuckDB statements of the same results.
COURSE_BUNDLES_SQL = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, course_id FROM purchases
    WHERE customer_id IS NOT NULL AND course_id IN (SELECT course_id FROM courses)
), buyers AS (
    SELECT count(DISTINCT customer_id) AS n FROM bought
), common AS (
    SELECT * FROM bought WHERE course_id IN (
        SELECT course_id FROM bought GROUP BY 1 HAVING 100 * count(*) >= (SELECT n FROM buyers))
), subsets AS (
    SELECT customer_id, [course_id] AS ids, course_id AS last FROM common
    UNION ALL
    SELECT s.customer_id, list_append(s.ids, c.course_id), c.course_id
    FROM subsets s JOIN common c ON s.customer_id = c.customer_id AND c.course_id > s.last
), sets AS (
    SELECT ids, count(*) AS customers FROM subsets GROUP BY 1 HAVING 100 * count(*) >= (SELECT n FROM buyers)
), rules AS (
    SELECT ids, customers, unnest(ids) AS then_course_id FROM sets WHERE len(ids) > 1
)
SELECT o.ids AS if_course_ids, then_course_id, r.customers, r.customers / o.customers AS confidence,
       r.customers / o.customers / (t.customers / (SELECT n FROM buyers)) AS lift
FROM rules r JOIN sets o ON o.ids = list_filter(r.ids, lambda c: c <> then_course_id) JOIN sets t ON t.ids = [then_course_id]
"""

RETENTION_CAMPAIGN_SQL = f"""
WITH segmentation AS ({CUSTOMER_SEGMENTATION_SQL}),
offers AS ({COURSE_RECOMMENDATIONS_SQL}),
money AS (
    SELECT customer_id, coalesce(sum(amount_paid), 0) - coalesce(sum(cogs_per_sale), 0) AS profit
    FROM purchases LEFT JOIN courses USING (course_id) GROUP BY 1
), unfinished AS (
    SELECT customer_id, course_id,
           (SELECT max(completion_rate) FROM assessments a WHERE a.customer_id = p.customer_id AND a.course_id = p.course_id) AS rate
    FROM (SELECT DISTINCT customer_id, course_id FROM purchases WHERE course_id IN (SELECT course_id FROM courses)) p
    WHERE NOT EXISTS (FROM assessments a WHERE a.customer_id = p.customer_id AND a.course_id = p.course_id
                      AND a.completion_date IS NOT NULL)
), resume AS (
    SELECT customer_id, count(*) AS n, first(course_id ORDER BY rate DESC NULLS LAST, course_id) AS course_id
    FROM unfinished GROUP BY 1
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY profit DESC, s.customer_id) AS priority, s.customer_id,
       CAST(profit AS DECIMAL(22,2)) AS profit, coalesce(r.n, 0) AS unfinished_courses,
       r.course_id AS resume_course_id, o.course_id AS offer_course_id
FROM segmentation s JOIN money m ON s.customer_id = m.customer_id LEFT JOIN resume r ON s.customer_id = r.customer_id
LEFT JOIN offers o ON s.customer_id = o.customer_id AND o.position = 1
WHERE segment IN ('Collector', 'At Risk', 'Hibernating')
"""
