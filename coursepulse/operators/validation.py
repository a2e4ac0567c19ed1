"""Data-validation checks run before any scoring.

Date-order checks list offending (fact, dimension) pairs; NULL audits count
incomplete rows; orphan checks list activity with no matching purchase. Ids
match exactly as stored and a NULL key matches nothing. The report counts
every check in one place; its counts come from pre-aggregated joins, so the
pairs themselves are never materialised just to be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns whose NULLs the audit reports, per table (primary keys and courses are
# not audited). rating and completion_date are informational: NULL is allowed.
NULL_AUDITS = {
    "joining_nulls": ("customers", ["joining_date"]),
    "purchases_nulls": ("purchases", ["customer_id", "course_id", "purchase_date", "amount_paid"]),
    "logins_nulls": ("logins", ["customer_id", "course_id", "login_date", "login_duration"]),
    "assessments_nulls": ("assessments", ["customer_id", "course_id", "completion_rate"]),
    "rating_nulls": ("assessments", ["rating"]),
    "completion_date_nulls": ("assessments", ["completion_date"]),
}

REPORT_ORDER = ["login_before_joining", "completion_before_purchase", "joining_nulls",
                "purchases_nulls", "logins_nulls", "assessments_nulls", "rating_nulls",
                "completion_date_nulls", "orphan_logins", "orphan_assessments"]


def login_before_joining(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """Every (customer row, login) pair of one id with login_date < joining_date."""
    c = customers.select("customer_id", "joining_date")
    lg = logins.select("customer_id", "login_date")
    return (lg.join(c, "customer_id", "inner")
              .where(F.col("login_date") < F.col("joining_date"))
              .select("login_date", "joining_date", "customer_id"))


def completion_before_purchase(purchases: DataFrame, assessments: DataFrame) -> DataFrame:
    """Every (purchase, assessment) pair of one customer and course completed
    strictly before the purchase."""
    p = purchases.select("customer_id", "course_id", "purchase_date")
    a = assessments.select("customer_id", "course_id", "completion_date")
    return (p.join(a, ["customer_id", "course_id"], "inner")
             .where(F.col("completion_date") < F.col("purchase_date"))
             .select("purchase_date", "completion_date", "course_id", "customer_id"))


def _purchase_pairs(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull())
            .select("customer_id", "course_id").distinct())


def orphan_logins(logins: DataFrame, purchases: DataFrame) -> DataFrame:
    """Logins with no purchase of the same course by the same customer."""
    return (logins.join(_purchase_pairs(purchases), ["customer_id", "course_id"], "left_anti")
            .select("customer_id", "course_id", "login_id", F.lit(None).cast("string").alias("purchase_id")))


def orphan_assessments(assessments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Assessments with no purchase of the same course by the same customer."""
    return (assessments.join(_purchase_pairs(purchases), ["customer_id", "course_id"], "left_anti")
            .select("customer_id", "course_id", "assessment_id",
                    F.lit(None).cast("string").alias("purchase_id")))


def null_audit(table: DataFrame, checks: dict[str, list[str]]) -> DataFrame:
    """Rows of ``table`` with a NULL in any of the listed columns, per check; one scan."""
    aggs = [F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])).alias(name)
            for name, cols in checks.items()]
    return table.agg(*aggs)


def _count_pairs_before(left: DataFrame, right: DataFrame, keys: list[str],
                        left_date: str, right_date: str) -> DataFrame:
    """Number of (left, right) pairs on ``keys`` with left_date < right_date.

    Both sides are first reduced to counts per (keys, date), so a key with many
    rows contributes at most (its distinct dates)^2 joined rows. The right side, the
    smaller one, is looked up by hash, which spares sorting the left one.
    """
    lc = left.groupBy(*keys, left_date).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*keys, right_date).agg(F.count(F.lit(1)).alias("_r"))
    return (lc.join(rc.hint("shuffle_hash"), keys, "inner").where(F.col(left_date) < F.col(right_date))
              .agg(F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).alias("n")))


def _count_anti(left: DataFrame, right_pairs: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right_pairs.hint("shuffle_hash"), keys, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def validation_report(customers: DataFrame, purchases: DataFrame, assessments: DataFrame,
                      logins: DataFrame) -> DataFrame:
    """One violation count per check, ten rows (check_name, violations)."""
    pairs = _purchase_pairs(purchases)
    counts = {
        "login_before_joining": _count_pairs_before(
            logins.select("customer_id", "login_date"), customers.select("customer_id", "joining_date"),
            ["customer_id"], "login_date", "joining_date"),
        "completion_before_purchase": _count_pairs_before(
            assessments.select("customer_id", "course_id", "completion_date"),
            purchases.select("customer_id", "course_id", "purchase_date"),
            ["customer_id", "course_id"], "completion_date", "purchase_date"),
        "orphan_logins": _count_anti(logins.select("customer_id", "course_id"), pairs,
                                     ["customer_id", "course_id"]),
        "orphan_assessments": _count_anti(assessments.select("customer_id", "course_id"), pairs,
                                          ["customer_id", "course_id"]),
    }
    tables = {"customers": customers, "purchases": purchases, "logins": logins,
              "assessments": assessments}
    by_table: dict[str, dict[str, list[str]]] = {}
    for name, (table, cols) in NULL_AUDITS.items():
        by_table.setdefault(table, {})[name] = cols
    audits = [null_audit(tables[t], checks) for t, checks in by_table.items()]
    parts = []
    for name, df in counts.items():
        parts.append(df.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("violations")))
    for audit, checks in zip(audits, by_table.values()):
        stack = ", ".join(f"'{n}', {n}" for n in checks)
        parts.append(audit.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, violations)")
                     .select("check_name", F.col("violations").cast("long")))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements over the platform views.
LOGIN_BEFORE_JOINING_SQL = """
SELECT l.login_date, c.joining_date, c.customer_id
FROM customers c JOIN logins l ON l.customer_id = c.customer_id
WHERE l.login_date < c.joining_date
"""

COMPLETION_BEFORE_PURCHASE_SQL = """
SELECT p.purchase_date, a.completion_date, p.course_id, p.customer_id
FROM purchases p JOIN assessments a
  ON p.customer_id = a.customer_id AND p.course_id = a.course_id
WHERE a.completion_date < p.purchase_date
"""

ORPHAN_LOGINS_SQL = """
SELECT l.customer_id, l.course_id, l.login_id, CAST(NULL AS VARCHAR) AS purchase_id
FROM logins l
WHERE NOT EXISTS (SELECT 1 FROM purchases p
                  WHERE p.customer_id = l.customer_id AND p.course_id = l.course_id)
"""

ORPHAN_ASSESSMENTS_SQL = """
SELECT a.customer_id, a.course_id, a.assessment_id, CAST(NULL AS VARCHAR) AS purchase_id
FROM assessments a
WHERE NOT EXISTS (SELECT 1 FROM purchases p
                  WHERE p.customer_id = a.customer_id AND p.course_id = a.course_id)
"""

VALIDATION_REPORT_SQL = f"""
SELECT 'login_before_joining' AS check_name, (SELECT count(*) FROM ({LOGIN_BEFORE_JOINING_SQL})) AS violations
UNION ALL SELECT 'completion_before_purchase', (SELECT count(*) FROM ({COMPLETION_BEFORE_PURCHASE_SQL}))
UNION ALL SELECT 'joining_nulls', (SELECT count(*) FROM customers WHERE joining_date IS NULL)
UNION ALL SELECT 'purchases_nulls', (SELECT count(*) FROM purchases WHERE customer_id IS NULL
    OR course_id IS NULL OR purchase_date IS NULL OR amount_paid IS NULL)
UNION ALL SELECT 'logins_nulls', (SELECT count(*) FROM logins WHERE customer_id IS NULL
    OR course_id IS NULL OR login_date IS NULL OR login_duration IS NULL)
UNION ALL SELECT 'assessments_nulls', (SELECT count(*) FROM assessments WHERE customer_id IS NULL
    OR course_id IS NULL OR completion_rate IS NULL)
UNION ALL SELECT 'rating_nulls', (SELECT count(*) FROM assessments WHERE rating IS NULL)
UNION ALL SELECT 'completion_date_nulls', (SELECT count(*) FROM assessments WHERE completion_date IS NULL)
UNION ALL SELECT 'orphan_logins', (SELECT count(*) FROM ({ORPHAN_LOGINS_SQL}))
UNION ALL SELECT 'orphan_assessments', (SELECT count(*) FROM ({ORPHAN_ASSESSMENTS_SQL}))
"""
