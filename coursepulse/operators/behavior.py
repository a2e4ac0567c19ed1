"""Learning-behaviour features of each customer.

* completion and rating means from ``assessments``;
* engagement: how long a customer's sessions last relative to the mean session
  of the same course;
* session trend: mean session length of the earlier versus the later half of a
  customer's sessions;
* rating trend: mean rating of the courses from the earlier versus the later
  half of a customer's purchases.

Every feature is an aggregation keyed by customer (plus optional ``by``
columns). Fact tables are pre-aggregated to (customer, course) or
(customer, day) before any join, so a customer that holds a large share of the
rows never lands in a single task, and no join fans out row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.numeric import exact_mean, ratio, round2_half_up
from coursepulse.operators.halves import EARLY_ROWS, KIND, SPLIT, busy_groups, flag_split_rows, half_points, half_sums
from coursepulse.session import checkpoint_root


def customer_behavior(assessments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean completion (rated or not) and mean rating per customer, exact and
    rounded half up to 2 places."""
    g = [*by, "customer_id"]
    agg = (assessments.where(F.col("customer_id").isNotNull())
           .groupBy(*g)
           .agg(F.sum("completion_rate").alias("_cs"), F.count("completion_rate").alias("_cn"),
                F.sum("rating").alias("_rs"), F.count("rating").alias("_rn")))
    return behavior_from_sums(agg, by)


def assessment_sums(assessments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: completion and rating sums (``_cs``, ``_rs``) and non-NULL counts."""
    return (assessments.groupBy(*keys)
            .agg(F.sum("completion_rate").alias("_cs"), F.count("completion_rate").alias("_cn"),
                 F.sum("rating").alias("_rs"), F.count("rating").alias("_rn")))


def behavior_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Customer means from per-customer (or finer) sums and counts of completion and rating."""
    g = [*by, "customer_id"]
    agg = (sums.where(F.col("customer_id").isNotNull()).groupBy(*g)
           .agg(F.sum("_cs").alias("_cs"), F.sum("_cn").alias("_cn"),
                F.sum("_rs").alias("_rs"), F.sum("_rn").alias("_rn")))
    return agg.select(
        *g,
        exact_mean(F.col("_cs"), F.col("_cn"), 2, "decimal(3,2)").alias("avg_completion_rate"),
        exact_mean(F.col("_rs"), F.col("_rn"), 2, "decimal(3,2)").alias("avg_rating"))


def course_avg_duration(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean non-NULL session length per course over all sessions."""
    return (logins.where(F.col("course_id").isNotNull())
            .groupBy(*by, "course_id")
            .agg(F.avg("login_duration").alias("course_avg_duration")))


def engagement_stats(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer: sessions and the mean of session length / course mean length.

    The ratio of a session is (its minutes) x (course session count) / (course
    minutes). The course figures are summed first, which shuffles a few rows per
    task; each session then meets them where it is read and is added up per customer.
    """
    of_course = logins.where(F.col("course_id").isNotNull())
    uc = of_course.where(F.col("customer_id").isNotNull()).select(
        *by, "customer_id", "course_id", F.col("login_duration").alias("_s"),
        F.col("login_duration").isNotNull().cast("long").alias("_k"), F.lit(1).cast("long").alias("_t"))
    course = of_course.groupBy(*by, "course_id").agg(
        F.sum("login_duration").alias("_cs"), F.count("login_duration").alias("_ck"))
    return engagement_from_sums(uc, course, by)


def engagement_from_sums(uc: DataFrame, course: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Engagement from sums per customer and course, or parts of them: ``_s`` (minutes), ``_k``
    (timed sessions) and ``_t`` (sessions); ``course`` has minutes ``_cs`` and timed sessions ``_ck``."""
    valid_course = F.col("_cs").isNotNull() & (F.col("_cs") != 0)
    # The catalogue is small; a busy course never has to gather its customers in one task.
    per_course = uc.join(F.broadcast(course), [*by, "course_id"], "inner")
    term = F.when(valid_course, F.col("_s").cast("double") * F.col("_ck") / F.col("_cs"))
    counted = F.when(valid_course, F.col("_k")).otherwise(F.lit(0))
    agg = per_course.groupBy(*by, "customer_id").agg(
        F.sum("_t").alias("total_sessions"), F.sum(term).alias("_ratio_sum"),
        F.sum(counted).alias("_ratio_n"))
    return agg.select(
        *by, "customer_id", "total_sessions",
        round2_half_up(ratio(F.col("_ratio_sum"), F.nullif(F.col("_ratio_n"), F.lit(0))))
        .alias("engagement_ratio"))


def engagement_ratio(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return engagement_stats(logins, by)


def _login_daily(rows: DataFrame, g: Sequence[str]) -> DataFrame:
    return rows.groupBy(*g, "login_date").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("login_duration").alias("_dsum"),
        F.count("login_duration").alias("_dcnt"))


def _login_rows(logins: DataFrame, g: Sequence[str]) -> DataFrame:
    return (logins.where(F.col("customer_id").isNotNull())
            .select(*g, "login_date", "login_id", "login_duration"))


def _purchase_rows(purchases: DataFrame, g: Sequence[str]) -> DataFrame:
    return (purchases.where(F.col("customer_id").isNotNull())
            .select(*g, "course_id", "purchase_date", "purchase_id"))


def _straddling(points: DataFrame) -> DataFrame:
    return points.where(F.col(EARLY_ROWS) > 0).withColumn(KIND, F.lit(SPLIT))


def session_trend_stats(logins: DataFrame, by: Sequence[str] = (), dates: Sequence[Column] = ()) -> DataFrame:
    """Exact sums and counts of session minutes in each half of a customer's sessions.

    Columns: ``early_sum, early_cnt, late_sum, late_cnt`` (counts of non-NULL
    durations) plus the unrounded means ``early_avg_duration`` and
    ``late_avg_duration``. With ``dates``, ``by`` names the column that holds each of
    them, and only sessions up to the date count.

    Most customers have few sessions, which are sorted together. Only busy accounts are
    halved by their days.
    """
    g, base = [*by, "customer_id"], ["customer_id"] if dates else [*by, "customer_id"]
    rows = _login_rows(logins, base)
    checkpoint_root(logins.sparkSession)
    busy = F.broadcast(busy_groups(rows, "customer_id").checkpoint())
    usual = half_sums(rows.join(busy, "customer_id", "left_anti"), base, "login_date", "login_id", "login_duration", dates, *by[:1] if dates else ())
    usual = usual.checkpoint()  # else the task that sorts sessions also holds the sorts of later joins
    # Busy accounts are read several times, so their sessions are picked out of the table once.
    out = usual.unionByName(_busy_session_halves(rows.join(busy, "customer_id", "left_semi").checkpoint(), g, base, dates))
    return out.select(
        "*",
        ratio(F.col("early_sum"), F.nullif(F.col("early_cnt"), F.lit(0))).alias("early_avg_duration"),
        ratio(F.col("late_sum"), F.nullif(F.col("late_cnt"), F.lit(0))).alias("late_avg_duration"))


def _busy_session_halves(rows: DataFrame, g: Sequence[str], base: Sequence[str], dates: Sequence[Column]) -> DataFrame:
    """The sums and counts of :func:`session_trend_stats` for accounts with any number of sessions."""
    points = half_points(_login_daily(rows, base), base, "login_date", "_cnt", ["_dsum", "_dcnt"],
                         *(F.array(*dates), g[0]) if dates else ()).checkpoint()
    flagged = flag_split_rows(rows, _straddling(points), g, "login_date", "login_id", join_keys=[*base, "login_date"])
    dur = F.col("login_duration")
    split = flagged.groupBy(*g).agg(
        F.sum(F.when(F.col("_early"), dur)).alias("_es2"),
        F.count(F.when(F.col("_early"), dur)).alias("_ec2"),
        F.sum(F.when(~F.col("_early"), dur)).alias("_ls2"),
        F.count(F.when(~F.col("_early"), dur)).alias("_lc2"))
    both = points.join(split, g, "left")

    def total(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(F.col(b), F.lit(0))

    return both.select(*g, total("early__dsum", "_es2").alias("early_sum"), total("early__dcnt", "_ec2").alias("early_cnt"),
                       total("late__dsum", "_ls2").alias("late_sum"), total("late__dcnt", "_lc2").alias("late_cnt"))


def session_trend(logins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return session_trend_stats(logins, by).select(
        *by, "customer_id", "early_avg_duration", "late_avg_duration")


def rating_trend_stats(purchases: DataFrame, assessments: DataFrame, by: Sequence[str] = (),
                       dates: Column | None = None, rating_sums: DataFrame | None = None) -> DataFrame:
    """Exact rating sums and counts over (assessment, purchase) pairs of each half.

    Purchases are halved per customer by (purchase_date, purchase_id). Every
    rated assessment pairs with every purchase row of the same customer and
    course, so a course bought twice counts its rating twice. Both sides are
    reduced to counts per (customer, day, course) and sums per (customer, course)
    first; the pairs are never materialised.

    With ``dates``, ``by`` names the column that holds each of them. Only purchases up to
    the date count, and of ``rating_sums`` (per customer, course and ``_first``, the
    first of the dates that sees them) those seen by then.
    """
    g, base = [*by, "customer_id"], ["customer_id"] if dates is not None else [*by, "customer_id"]
    rows = _purchase_rows(purchases, base)
    sold = rows.groupBy(*base, "purchase_date", "course_id").agg(F.count(F.lit(1)).alias("_cnt"))
    daily = rows.groupBy(*base, "purchase_date").agg(F.count(F.lit(1)).alias("_cnt"))
    checkpoint_root(purchases.sparkSession)
    points = half_points(daily, base, "purchase_date", "_cnt", (), dates, *by[:1] if dates is not None else ()).checkpoint()

    if dates is None:
        rating_sums = assessment_sums(assessments, [*base, "course_id"])
    rated = rating_sums.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull() & (F.col("_rn") > 0)).drop("_cs", "_cn")
    seen = F.col("_first") <= F.col(by[0]) if dates is not None else F.lit(True)

    ends = points.withColumnRenamed("purchase_date", "_straddling")
    whole = sold.join(rated, [*base, "course_id"]).join(ends, base).where(seen)
    if dates is not None:
        whole = whole.where(F.col("purchase_date") <= F.col(by[0]))
    whole = whole.where((F.col(EARLY_ROWS) == 0) | ~F.col("purchase_date").eqNullSafe(F.col("_straddling"))).select(
        *g, F.coalesce(F.col("purchase_date") <= F.col("_until"), F.lit(False)).alias("_early"), "_cnt", "_rs", "_rn")
    flagged = flag_split_rows(rows, _straddling(points), g, "purchase_date", "purchase_id", join_keys=[*base, "purchase_date"])
    split = (flagged.groupBy(*g, "course_id", "_early").agg(F.count(F.lit(1)).alias("_cnt"))
             .join(rated, [*base, "course_id"]).where(seen).select(*g, "_early", "_cnt", "_rs", "_rn"))

    def total(value: Column, early: bool) -> Column:
        return F.when(F.col("_early") == early, value)

    stars, ratings = F.col("_cnt").cast("decimal(20,0)") * F.col("_rs"), F.col("_cnt") * F.col("_rn")
    zero = F.lit(0)
    out = whole.unionByName(split).groupBy(*g).agg(
        F.coalesce(F.sum(total(stars, True)), zero).alias("early_sum"), F.coalesce(F.sum(total(ratings, True)), zero).alias("early_cnt"),
        F.coalesce(F.sum(total(stars, False)), zero).alias("late_sum"), F.coalesce(F.sum(total(ratings, False)), zero).alias("late_cnt"))
    return out.select(
        "*",
        ratio(F.col("early_sum"), F.nullif(F.col("early_cnt"), F.lit(0))).alias("early_avg_rating"),
        ratio(F.col("late_sum"), F.nullif(F.col("late_cnt"), F.lit(0))).alias("late_avg_rating"))


def rating_trend(purchases: DataFrame, assessments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return rating_trend_stats(purchases, assessments, by).select(
        *by, "customer_id", "early_avg_rating", "late_avg_rating")


# DuckDB statements over the platform views. Means rounded half up to cents are
# computed from exact sums in hundredths: q = (2*|s| + n) // (2*n), signed.
def _round_mean_sql(expr: str) -> str:
    s = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * NULLIF({n}, 0))) AS DECIMAL(18,0))"
            f" * 0.01 AS DECIMAL(3,2))")


CUSTOMER_BEHAVIOR_SQL = f"""
SELECT customer_id,
       {_round_mean_sql('completion_rate')} AS avg_completion_rate,
       {_round_mean_sql('rating')} AS avg_rating
FROM assessments WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

COURSE_AVG_DURATION_SQL = """
SELECT course_id, avg(login_duration) AS course_avg_duration
FROM logins WHERE course_id IS NOT NULL GROUP BY course_id
"""

ENGAGEMENT_RATIO_SQL = """
WITH course_avg AS (
    SELECT course_id, avg(login_duration) AS m FROM logins
    WHERE course_id IS NOT NULL GROUP BY course_id
), per AS (
    SELECT l.customer_id,
           CAST(l.login_duration AS DOUBLE) / NULLIF(c.m, 0) AS r
    FROM logins l JOIN course_avg c ON l.course_id = c.course_id
    WHERE l.customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS total_sessions,
       floor(avg(r) * 100 + 0.5 + 1e-9) / 100 AS engagement_ratio
FROM per GROUP BY customer_id
"""

SESSION_TREND_SQL = """
WITH ranked AS (
    SELECT customer_id, login_duration,
           row_number() OVER (PARTITION BY customer_id ORDER BY login_date ASC NULLS LAST, login_id ASC) AS rk,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM logins WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       avg(CASE WHEN rk <= n // 2 THEN CAST(login_duration AS DOUBLE) END) AS early_avg_duration,
       avg(CASE WHEN rk > n // 2 THEN CAST(login_duration AS DOUBLE) END) AS late_avg_duration
FROM ranked GROUP BY customer_id
"""

RATING_TREND_SQL = """
WITH p AS (
    SELECT customer_id, course_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date ASC NULLS LAST, purchase_id ASC) AS rk,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM purchases WHERE customer_id IS NOT NULL
)
SELECT a.customer_id,
       avg(CASE WHEN p.rk <= p.n // 2 THEN CAST(a.rating AS DOUBLE) END) AS early_avg_rating,
       avg(CASE WHEN p.rk > p.n // 2 THEN CAST(a.rating AS DOUBLE) END) AS late_avg_rating
FROM assessments a JOIN p ON a.customer_id = p.customer_id AND a.course_id = p.course_id
WHERE a.rating IS NOT NULL
GROUP BY a.customer_id
"""
