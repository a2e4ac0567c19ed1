"""Integrity checks on the extracts: repeated ids, value domains, event time
windows, prices and course economics.

These are the properties a clean extract guarantees by construction; here they
are measured on the data as delivered. Counts of (fact, fact) pairs are taken
from per-(key, date) counts so that an account with many rows never makes a
join fan out row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.schemas import ID_COLUMNS

EVENT_WINDOW_DAYS = 180


#: Tasks that count the ids of one input split.
TASKS_PER_SPLIT = 8


def duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, n) for every id value held by two or more rows of its table.

    Nearly all ids are different, so counting them holds nearly all in memory. Their number
    per task stays the same however large a table is: splits have a largest size,
    and the tasks grow with them.
    """
    parts = []
    for name, df in tables.items():
        ids = df.select(F.col(ID_COLUMNS[name]).alias("id")).where("id IS NOT NULL")
        parts.append(ids.repartition(TASKS_PER_SPLIT * max(1, ids.rdd.getNumPartitions()), "id")
                     .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1)
                     .select(F.lit(name).alias("table_name"), "id", "n"))
    return reduce(DataFrame.unionByName, parts)


def repeated_course_purchases(purchases: DataFrame) -> DataFrame:
    """(customer, course) pairs with two or more purchase rows; distinct_purchases
    below n means the same purchase was loaded more than once."""
    keys = ["customer_id", "course_id"]
    per_id = (purchases.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull())
              .groupBy(*keys, "purchase_id").agg(F.count(F.lit(1)).alias("_c")))
    return (per_id.groupBy(*keys)
            .agg(F.sum("_c").alias("n"), F.count("purchase_id").alias("distinct_purchases"))
            .where(F.col("n") >= 2)
            .select(*keys, F.col("n").cast("long"), F.col("distinct_purchases").cast("long")))


def domain_rules() -> dict[str, Column]:
    """The tests that a completion rate and a rating fail when they are outside their domain."""
    cr, r = F.col("completion_rate"), F.col("rating")
    return {"completion_out_of_range": (cr < 0) | (cr > 1),
            "rating_out_of_range": (r < F.lit(0.5)) | (r > 5),
            "rating_off_grid": (r * 2) != F.floor(r * 2)}


def value_domain_violations(assessments: DataFrame) -> DataFrame:
    """Rows with completion outside 0-1, rating outside 0.5-5, rating off the half-star grid."""
    counts = assessments.agg(*[F.count_if(broken).alias(rule) for rule, broken in domain_rules().items()])
    return counts.selectExpr(
        "stack(3, 'completion_out_of_range', completion_out_of_range, "
        "'rating_out_of_range', rating_out_of_range, 'rating_off_grid', rating_off_grid) AS (rule, n)")


def _pair_count(left: DataFrame, right: DataFrame, keys: list[str], left_date: str,
                right_date: str, violates) -> DataFrame:
    lc = (left.where(F.col(left_date).isNotNull())
          .groupBy(*keys, left_date).agg(F.count(F.lit(1)).alias("_l")))
    rc = (right.where(F.col(right_date).isNotNull())
          .groupBy(*keys, right_date).agg(F.count(F.lit(1)).alias("_r")))
    joined = lc.join(rc, keys, "inner").where(violates(F.col(left_date), F.col(right_date)))
    return joined.agg(F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("long").alias("n"))


def event_window_violations(customers: DataFrame, purchases: DataFrame, logins: DataFrame,
                            assessments: DataFrame, days: int = EVENT_WINDOW_DAYS) -> DataFrame:
    """Counts of pairs outside the allowed time windows, one row per rule."""
    def outside_login(p: Column, lg: Column) -> Column:
        return (lg < p) | (F.datediff(lg, p) > days)

    def outside_completion(p: Column, c: Column) -> Column:
        gap = F.datediff(c, p)
        return (gap < 1) | (gap > days)

    rules = [
        ("purchase_before_joining",
         _pair_count(customers, purchases, ["customer_id"], "joining_date", "purchase_date",
                     lambda j, p: p < j)),
        ("login_outside_window",
         _pair_count(purchases, logins, ["customer_id", "course_id"], "purchase_date", "login_date",
                     outside_login)),
        ("completion_outside_window",
         _pair_count(purchases, assessments, ["customer_id", "course_id"], "purchase_date",
                     "completion_date", outside_completion)),
    ]
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("rule"), "n") for name, df in rules])


def price_mismatches(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course, sales recorded at an amount different from the list price."""
    # The catalogue is small: Spark's size check (file size, then runtime size
    # under adaptive execution) broadcasts it, and falls back to a shuffle join if not.
    cat = courses.select("course_id", "course_price")
    return (purchases.select("course_id", "amount_paid").join(cat, "course_id", "inner")
            .where(F.col("amount_paid").isNotNull() & F.col("course_price").isNotNull()
                   & (F.col("amount_paid") != F.col("course_price")))
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("n")))


def course_economics_check(courses: DataFrame) -> DataFrame:
    """Courses whose profit or cost per sale disagrees with price and margin."""
    expected = F.round(F.col("course_price") * F.col("margin_pct"), 2).cast("decimal(12,2)")
    checked = courses.select(
        "course_id", expected.alias("expected_profit"),
        F.coalesce(F.col("profit_per_sale") == expected, F.lit(False)).alias("profit_ok"),
        F.coalesce(F.col("cogs_per_sale") == (F.col("course_price") - F.col("profit_per_sale")),
                   F.lit(False)).alias("cogs_ok"))
    return checked.where(~F.col("profit_ok") | ~F.col("cogs_ok"))


def purchases_without_activity(purchases: DataFrame, logins: DataFrame,
                               assessments: DataFrame) -> DataFrame:
    """(purchase_id, missing) for purchases lacking a login or an assessment of the course."""
    keys = ["customer_id", "course_id"]
    bought = purchases.select("purchase_id", *keys).dropDuplicates(["purchase_id"])

    def seen(df: DataFrame) -> DataFrame:
        return df.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull()) \
                 .select(*keys).distinct()

    no_login = bought.join(seen(logins), keys, "left_anti").select("purchase_id", F.lit("login").alias("missing"))
    no_assessment = bought.join(seen(assessments), keys, "left_anti").select(
        "purchase_id", F.lit("assessment").alias("missing"))
    return no_login.unionByName(no_assessment)


# DuckDB statements over the platform views.
DUPLICATE_IDS_SQL = """
SELECT 'courses' AS table_name, course_id AS id, count(*) AS n FROM courses WHERE course_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'purchases', purchase_id, count(*) FROM purchases WHERE purchase_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'assessments', assessment_id, count(*) FROM assessments WHERE assessment_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'logins', login_id, count(*) FROM logins WHERE login_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

REPEATED_COURSE_PURCHASES_SQL = """
SELECT customer_id, course_id, count(*) AS n, count(DISTINCT purchase_id) AS distinct_purchases
FROM purchases WHERE customer_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY customer_id, course_id HAVING count(*) >= 2
"""

VALUE_DOMAIN_VIOLATIONS_SQL = """
SELECT 'completion_out_of_range' AS rule, count(*) FILTER (WHERE completion_rate < 0 OR completion_rate > 1) AS n FROM assessments
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating < 0.5 OR rating > 5) FROM assessments
UNION ALL SELECT 'rating_off_grid', count(*) FILTER (WHERE rating * 2 <> floor(rating * 2)) FROM assessments
"""

EVENT_WINDOW_VIOLATIONS_SQL = """
SELECT 'purchase_before_joining' AS rule, (SELECT count(*) FROM customers c JOIN purchases p
    ON c.customer_id = p.customer_id WHERE p.purchase_date < c.joining_date) AS n
UNION ALL SELECT 'login_outside_window', (SELECT count(*) FROM purchases p JOIN logins l
    ON p.customer_id = l.customer_id AND p.course_id = l.course_id
    WHERE l.login_date < p.purchase_date OR l.login_date - p.purchase_date > 180)
UNION ALL SELECT 'completion_outside_window', (SELECT count(*) FROM purchases p JOIN assessments a
    ON p.customer_id = a.customer_id AND p.course_id = a.course_id
    WHERE a.completion_date - p.purchase_date < 1 OR a.completion_date - p.purchase_date > 180)
"""

PRICE_MISMATCHES_SQL = """
SELECT p.course_id, count(*) AS n
FROM purchases p JOIN courses c ON p.course_id = c.course_id
WHERE p.amount_paid IS NOT NULL AND c.course_price IS NOT NULL AND p.amount_paid <> c.course_price
GROUP BY p.course_id
"""

COURSE_ECONOMICS_CHECK_SQL = """
WITH e AS (
    SELECT course_id, CAST(round(course_price * margin_pct, 2) AS DECIMAL(12,2)) AS expected_profit,
           profit_per_sale, cogs_per_sale, course_price
    FROM courses
), f AS (
    SELECT course_id, expected_profit,
           coalesce(profit_per_sale = expected_profit, false) AS profit_ok,
           coalesce(cogs_per_sale = course_price - profit_per_sale, false) AS cogs_ok
    FROM e
)
SELECT * FROM f WHERE NOT profit_ok OR NOT cogs_ok
"""

PURCHASES_WITHOUT_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, customer_id, course_id FROM purchases)
SELECT purchase_id, 'login' AS missing FROM b WHERE NOT EXISTS (
    SELECT 1 FROM logins l WHERE l.customer_id = b.customer_id AND l.course_id = b.course_id)
UNION ALL
SELECT purchase_id, 'assessment' FROM b WHERE NOT EXISTS (
    SELECT 1 FROM assessments a WHERE a.customer_id = b.customer_id AND a.course_id = b.course_id)
"""
