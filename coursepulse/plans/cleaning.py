"""Clean tables fit for scoring: every row of an extract is kept or set aside with the reason.

A row gets the first outcome that applies:

* ``duplicate``: a repeated load. Of customers who registered twice, the earliest date stays.
* ``null_field``: a field that must be known is missing.
* ``out_of_range``: a completion rate or rating outside its domain.
* ``orphan``: a login or assessment without a kept purchase of that course by that customer.
* ``date_order``: a login before the customer joined, or a completion before every purchase of the course.
* ``kept``: all others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators.integrity import domain_rules
from coursepulse.operators.repair import FACTS, LOOKUPS, repair_ids, unmatched_ids
from coursepulse.schemas import TABLES

#: Fields that may be missing: unrated or unfinished courses, and costs not known yet.
OPTIONAL = ("rating", "completion_date", "cogs_per_sale")
PAIR = ["customer_id", "course_id"]


def mark_repeats(table: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``table`` with ``_repeat``, true for all rows of a ``key`` but the first in ``order``.

    Rows are brought together by ``key`` once. Equal ones are counted as they arrive, so a
    record delivered very often takes the memory of one row. Rows without a key repeat nothing.
    """
    counted = table.repartition(key).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return counted.withColumn("_place", place).select(
        *table.columns, "_place", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).select(
        *table.columns, (F.col(key).isNotNull() & ((F.col("_place") > 1) | (F.col("_copy") > 1))).alias("_repeat"))


def _judge(table: DataFrame, columns: Sequence[str], **reasons: Column) -> DataFrame:
    """``columns`` and the ``outcome``: the first reason that holds after repeats and missing fields."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in columns if c not in OPTIONAL])
    repeat = {"duplicate": F.col("_repeat")} if "_repeat" in table.columns else {}
    found = [F.when(holds, F.lit(reason)) for reason, holds in (repeat | {"null_field": missing} | reasons).items()]
    return table.select(*columns, F.coalesce(*found, F.lit("kept")).alias("outcome"))


def read_judged(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All rows of a cleaned extract with their ``outcome``; each outcome lies in a folder of its own."""
    schema = T.StructType([*TABLES[name].fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}")


def read_clean(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean table: reads the files of kept rows only."""
    return read_judged(spark, out_dir, name).where("outcome = 'kept'").drop("outcome")


def clean_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Repair ids, judge every row and write it once, under ``<out_dir>/<table>/outcome=<outcome>``.

    Returns the rows per table and outcome. A rerun replaces all outputs.
    """
    def write(df: DataFrame, path: str, *by: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(f"{out_dir}/{path}")

    write(unmatched_ids(tables), "unmatched_ids")
    report = spark.read.parquet(f"{out_dir}/unmatched_ids")
    facts = {name: repair_ids(tables[name], name, report).select(*TABLES[name].names) for name in FACTS}

    write(_judge(tables["courses"], TABLES["courses"].names), "courses", "outcome")
    customers = mark_repeats(tables["customers"], "customer_id", [F.col("joining_date").asc_nulls_last()])
    write(_judge(customers, TABLES["customers"].names), "customers", "outcome")
    purchases = mark_repeats(facts["purchases"], "purchase_id", [F.col("purchase_date").asc_nulls_last()])
    write(_judge(purchases, TABLES["purchases"].names), "purchases", "outcome")

    bought = read_clean(spark, out_dir, "purchases").groupBy(*PAIR).agg(F.min("purchase_date").alias("_bought"))
    # One row per customer, with at most one entry per course: logins are matched to both dates in one join.
    known = bought.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("course_id", "_bought"))).alias("_courses")).join(
        read_clean(spark, out_dir, "customers").withColumnRenamed("joining_date", "_joined"), "customer_id", "left")
    orphan = F.col("_bought").isNull()
    write(_judge(facts["assessments"].join(bought, PAIR, "left"), TABLES["assessments"].names,
                 out_of_range=reduce(Column.__or__, [F.coalesce(r, F.lit(False)) for r in domain_rules().values()]),
                 orphan=orphan, date_order=F.col("completion_date") < F.col("_bought")), "assessments", "outcome")
    logins = mark_repeats(facts["logins"], "login_id", [F.col("login_date").asc_nulls_last()])
    write(_judge(logins.join(known, "customer_id", "left").withColumn("_bought", F.try_element_at("_courses", F.col("course_id"))), TABLES["logins"].names,
                 orphan=orphan, date_order=F.col("login_date") < F.col("_joined")), "logins", "outcome")
    return reduce(DataFrame.unionByName, [
        read_judged(spark, out_dir, name).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("table_name"), "outcome", "n") for name in TABLES])


def _clean_tables_sql() -> str:
    form = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    forms = ", ".join(f"""{lookup}_forms AS (
  SELECT {form.format(column)} AS form, min({column}) AS id FROM {lookup} GROUP BY 1 HAVING count(DISTINCT {column}) = 1)"""
                      for column, lookup in LOOKUPS.items())
    repaired = ", ".join(f"""{fact}_repaired AS (
  SELECT f.* REPLACE (
    CASE WHEN f.customer_id IN (SELECT customer_id FROM customers) THEN f.customer_id ELSE coalesce(u.id, f.customer_id) END AS customer_id,
    CASE WHEN f.course_id IN (SELECT course_id FROM courses) THEN f.course_id ELSE coalesce(c.id, f.course_id) END AS course_id)
  FROM {fact} f LEFT JOIN customers_forms u ON u.form = {form.format('f.customer_id')}
  LEFT JOIN courses_forms c ON c.form = {form.format('f.course_id')})""" for fact in FACTS)
    return f"""
WITH {forms}, {repaired},
c AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY joining_date NULLS LAST) AS copy FROM customers),
cj AS (SELECT customer_id, joining_date, CASE WHEN copy > 1 THEN 'duplicate' WHEN joining_date IS NULL THEN 'null_field' ELSE 'kept' END AS outcome FROM c),
p AS (SELECT *, row_number() OVER (PARTITION BY purchase_id) AS copy FROM purchases_repaired),
pj AS (SELECT *, CASE WHEN copy > 1 THEN 'duplicate'
  WHEN customer_id IS NULL OR course_id IS NULL OR purchase_date IS NULL OR amount_paid IS NULL THEN 'null_field' ELSE 'kept' END AS outcome FROM p),
b AS (SELECT customer_id, course_id, min(purchase_date) AS bought FROM pj WHERE outcome = 'kept' GROUP BY 1, 2),
aj AS (SELECT CASE WHEN a.customer_id IS NULL OR a.course_id IS NULL OR completion_rate IS NULL THEN 'null_field'
  WHEN completion_rate NOT BETWEEN 0 AND 1 OR rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2) THEN 'out_of_range'
  WHEN bought IS NULL THEN 'orphan' WHEN completion_date < bought THEN 'date_order' ELSE 'kept' END AS outcome
  FROM assessments_repaired a LEFT JOIN b ON a.customer_id = b.customer_id AND a.course_id = b.course_id),
l AS (SELECT *, row_number() OVER (PARTITION BY login_id) AS copy FROM logins_repaired),
lj AS (SELECT CASE WHEN l.copy > 1 THEN 'duplicate'
  WHEN l.customer_id IS NULL OR l.course_id IS NULL OR login_date IS NULL OR login_duration IS NULL THEN 'null_field'
  WHEN bought IS NULL THEN 'orphan' WHEN login_date < joining_date THEN 'date_order' ELSE 'kept' END AS outcome
  FROM l LEFT JOIN b ON l.customer_id = b.customer_id AND l.course_id = b.course_id
  LEFT JOIN cj ON l.customer_id = cj.customer_id AND cj.outcome = 'kept')
SELECT 'courses' AS table_name, 'kept' AS outcome, count(*) AS n FROM courses
UNION ALL SELECT 'customers', outcome, count(*) FROM cj GROUP BY outcome
UNION ALL SELECT 'purchases', outcome, count(*) FROM pj GROUP BY outcome
UNION ALL SELECT 'assessments', outcome, count(*) FROM aj GROUP BY outcome
UNION ALL SELECT 'logins', outcome, count(*) FROM lj GROUP BY outcome
"""


CLEAN_TABLES_SQL = _clean_tables_sql()
