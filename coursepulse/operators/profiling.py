"""Profiles of the extracts: sizes, previews, summary statistics, popularity and
quality per course, sign-ups per quarter and customers who never bought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.dates import quarter_label, to_date_col
from coursepulse.functions.numeric import exact_mean
from coursepulse.schemas import ID_COLUMNS

QUARTILES = (("p25", 1), ("p50", 2), ("p75", 3))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` ids of every table in ascending (byte-wise) id order."""
    parts = []
    for name, df in tables.items():
        id_col = ID_COLUMNS[name]
        top = df.select(F.col(id_col).alias("id")).orderBy(F.col("id").asc_nulls_last()).limit(n)
        # At most n rows: numbering them in one partition is trivial.
        pos = F.row_number().over(Window.orderBy(F.col("id").asc_nulls_last()))
        parts.append(top.select(F.lit(name).alias("table_name"), pos.cast("int").alias("position"), "id"))
    return reduce(DataFrame.unionByName, parts)


def completion_status_counts(assessments: DataFrame) -> DataFrame:
    status = F.when(F.col("completion_date").isNull(), F.lit("Incomplete")).otherwise(F.lit("Completed"))
    return assessments.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def signups_by_quarter(customers: DataFrame) -> DataFrame:
    return (customers.groupBy(quarter_label(F.col("joining_date")).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def purchase_summary(purchases: DataFrame) -> DataFrame:
    return purchases.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_purchases"),
        exact_mean(F.sum("amount_paid"), F.count("amount_paid"), 2, "decimal(12,2)").alias("avg_order_value"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"))


def course_quality(assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """Mean rating and completion per course over rated assessments, 2 places half up."""
    cat = courses.select("course_id", "course_name")
    rated = assessments.where(F.col("rating").isNotNull()).select("course_id", "rating", "completion_rate")
    return (rated.join(cat, "course_id", "inner")
            .groupBy("course_id", "course_name")
            .agg(exact_mean(F.sum("rating"), F.count("rating"), 2, "decimal(3,2)").alias("avg_rating"),
                 exact_mean(F.sum("completion_rate"), F.count("completion_rate"), 2, "decimal(3,2)")
                 .alias("avg_completion_rate")))


def course_popularity(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """Purchases per (course name, category), ranked with gaps after ties."""
    cat = courses.select("course_id", "course_name", "course_category")
    counts = (purchases.select("course_id").join(cat, "course_id", "inner")
              .groupBy("course_name", "course_category")
              .agg(F.count(F.lit(1)).alias("course_total_purchases")))
    # One row per catalogue group: a small, bounded table to rank.
    rank = F.rank().over(Window.orderBy(F.col("course_total_purchases").desc()))
    return counts.select("*", rank.cast("int").alias("rank"))


def inactive_signups(customers: DataFrame, purchases: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Customers with no purchase at all, with their earliest joining date."""
    people = customers.groupBy("customer_id").agg(F.min("joining_date").alias("joining_date"))
    buyers = purchases.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (people.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "joining_date",
                    F.datediff(to_date_col(as_of), F.col("joining_date")).cast("int").alias("days_since_joining")))


def _round2(x: Column) -> Column:
    return F.round(x, 2).cast("decimal(10,2)")


def describe_decimal(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of a decimal column, exact and
    rounded half up to 2 places.

    Quartiles interpolate linearly between the sorted values at p x (n - 1).
    They are read from a histogram of distinct values: a decimal column with
    few digits has a bounded number of distinct values, so the cumulative
    counts run over a small table whatever the row count.
    """
    field = df.schema[column].dataType
    if not isinstance(field, T.DecimalType) or field.precision > 6:
        raise ValueError(f"{column} must be a decimal of at most 6 digits (a bounded set of values)")
    x = F.col(column)
    vals = df.where(x.isNotNull()).select(x.alias("v"))
    moments = vals.agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("ss"),
        F.min("v").alias("mn"), F.max("v").alias("mx"))
    hist = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # The histogram is small (bounded by the distinct values of the column).
    everything = Window.partitionBy()
    cum = hist.select("v", F.sum("c").over(
        Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("c").over(everything).alias("n"))
    # Quartile j/4 sits at position j*(n-1)/4: the values at floor and ceil of it.
    picks = []
    for name, j in QUARTILES:
        num = F.lit(j) * (F.col("n") - 1)
        picks.append((name, F.floor(num / 4), F.ceil(num / 4)))
    aggs = []
    for name, lo, hi in picks:
        aggs.append(F.min(F.when(F.col("upto") > lo, F.col("v"))).alias(f"{name}_lo"))
        aggs.append(F.min(F.when(F.col("upto") > hi, F.col("v"))).alias(f"{name}_hi"))
    quart = cum.agg(*aggs).withColumn("_k", F.lit(1))
    both = moments.withColumn("_k", F.lit(1)).join(quart, "_k", "left")
    mean = exact_mean(F.col("s"), F.col("n"), 2, "decimal(10,2)")
    nd = F.col("n").cast("decimal(20,0)")
    var_num = nd * F.col("ss") - F.col("s") * F.col("s")
    var = F.when(F.col("n") >= 2, var_num.cast("double") / (F.col("n").cast("double") * (F.col("n") - 1)))
    std = F.round(F.sqrt(var).cast("decimal(20,10)"), 2).cast("decimal(10,2)")
    cols = [F.col("n"), mean.alias("mean"), std.alias("std"), _round2(F.col("mn")).alias("min")]
    for name, j in QUARTILES:
        num = F.lit(j) * (F.col("n") - 1)
        frac = (num - F.floor(num / 4) * 4).cast("decimal(3,0)") / F.lit(4).cast("decimal(3,0)")
        lo_v, hi_v = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        value = lo_v + (hi_v - lo_v) * frac
        cols.append(_round2(value).alias(name))
    cols.append(_round2(F.col("mx")).alias("max"))
    return both.select(*cols)


# DuckDB statements over the platform views.
TABLE_ROW_COUNTS_SQL = """
SELECT 'courses' AS table_name, count(*) AS n_rows FROM courses
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'logins', count(*) FROM logins
"""

TABLE_PREVIEW_SQL = """
WITH t AS (
    SELECT 'courses' AS table_name, course_id AS id FROM courses
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'purchases', purchase_id FROM purchases
    UNION ALL SELECT 'assessments', assessment_id FROM assessments
    UNION ALL SELECT 'logins', login_id FROM logins
), r AS (
    SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY id) AS INTEGER) AS position, id
    FROM t
)
SELECT * FROM r WHERE position <= 5
"""

COMPLETION_STATUS_COUNTS_SQL = """
SELECT CASE WHEN completion_date IS NULL THEN 'Incomplete' ELSE 'Completed' END AS status, count(*) AS n
FROM assessments GROUP BY 1
"""

SIGNUPS_BY_QUARTER_SQL = """
SELECT CAST(year(joining_date) AS VARCHAR) || '-Q' || CAST(quarter(joining_date) AS VARCHAR) AS quarter,
       count(*) AS new_customers
FROM customers GROUP BY 1
"""

PURCHASE_SUMMARY_SQL = """
SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_purchases,
       CAST(CAST(sign(sum(amount_paid)) * ((2 * abs(CAST(sum(amount_paid) * 100 AS HUGEINT)) + count(amount_paid))
            // (2 * count(amount_paid))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_order_value,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM purchases
"""

COURSE_POPULARITY_SQL = """
WITH c AS (
    SELECT co.course_name, co.course_category, count(*) AS course_total_purchases
    FROM purchases p JOIN courses co ON p.course_id = co.course_id
    GROUP BY co.course_name, co.course_category
)
SELECT *, CAST(rank() OVER (ORDER BY course_total_purchases DESC) AS INTEGER) AS rank FROM c
"""

INACTIVE_SIGNUPS_SQL = """
WITH people AS (SELECT customer_id, min(joining_date) AS joining_date FROM customers GROUP BY customer_id)
SELECT customer_id, joining_date, CAST(DATE '2024-12-31' - joining_date AS INTEGER) AS days_since_joining
FROM people
WHERE customer_id NOT IN (SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL)
"""


def _course_quality_sql() -> str:
    def rmean(e: str) -> str:
        s = f"CAST(sum({e}) * 100 AS HUGEINT)"
        n = f"count({e})"
        return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * NULLIF({n}, 0))) AS DECIMAL(18,0))"
                f" * 0.01 AS DECIMAL(3,2))")
    return f"""
SELECT a.course_id, c.course_name, {rmean('a.rating')} AS avg_rating,
       {rmean('a.completion_rate')} AS avg_completion_rate
FROM assessments a JOIN courses c ON a.course_id = c.course_id
WHERE a.rating IS NOT NULL
GROUP BY a.course_id, c.course_name
"""


COURSE_QUALITY_SQL = _course_quality_sql()


def _describe_sql(column: str) -> str:
    def r2(e: str) -> str:
        return f"CAST(round(CAST({e} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"
    q = []
    for name, j in QUARTILES:
        pos_lo = f"floor({j} * (n - 1) / 4.0)"
        pos_hi = f"ceil({j} * (n - 1) / 4.0)"
        frac = f"(CAST({j} * (n - 1) - 4 * {pos_lo} AS DECIMAL(3,0)) / 4)"
        lo = f"(SELECT v FROM s WHERE rn = {pos_lo})"
        hi = f"(SELECT v FROM s WHERE rn = {pos_hi})"
        q.append(f"{r2(f'{lo} + ({hi} - {lo}) * CAST({frac} AS DECIMAL(10,2))')} AS {name}")
    return f"""
WITH s AS (
    SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS rn
    FROM assessments WHERE {column} IS NOT NULL
), m AS (
    SELECT count(*) AS n, sum({column}) AS sm, sum({column} * {column}) AS ss,
           min({column}) AS mn, max({column}) AS mx
    FROM assessments WHERE {column} IS NOT NULL
)
SELECT n,
       CAST(CAST(sign(sm) * ((2 * abs(CAST(sm * 100 AS HUGEINT)) + n) // (2 * NULLIF(n, 0))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS mean,
       CASE WHEN n >= 2 THEN {r2('sqrt(CAST(n * ss - sm * sm AS DOUBLE) / (n * (n - 1)))')} END AS std,
       {r2('mn')} AS min,
       {', '.join(q)},
       {r2('mx')} AS max
FROM m
"""


DESCRIBE_COMPLETION_RATE_SQL = _describe_sql("completion_rate")
DESCRIBE_RATING_SQL = _describe_sql("rating")
