"""Mend ids in the fact tables that miss their table only by letter case or stray spaces."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTS = ("purchases", "assessments", "logins")
#: Id columns of the fact tables and the table that lists their ids.
LOOKUPS = {"customer_id": "customers", "course_id": "courses"}


def normal_id(value: Column) -> Column:
    """An id without spaces around it and with A-Z in lower case; accents and inner spaces stay."""
    return F.translate(F.trim(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unmatched_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every id of a fact table that its own table lacks: table_name, column_name, value, n, repaired_id.

    ``repaired_id`` is the only id with the same normal form, or null if there is none
    or more than one. Facts are counted per id first, so joins see each id once. An anti
    join would be moved below that count, where one busy account's rows all meet in one task.
    """
    found = []
    for column, lookup in LOOKUPS.items():
        ids = tables[lookup].select(F.col(column).alias("id")).where("id IS NOT NULL").distinct()
        forms = ids.groupBy(normal_id(F.col("id")).alias("form")).agg(F.min("id").alias("id"), F.max("id").alias("last"))
        used = reduce(DataFrame.unionByName, [
            tables[fact].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                        .select(F.lit(fact).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
            for fact in FACTS])
        missing = used.join(ids, F.col("value") == F.col("id"), "left").where("id IS NULL").select(
            *used.columns, normal_id(F.col("value")).alias("form"))
        found.append(missing.join(forms, "form", "left").select(
            "table_name", "column_name", "value", "n", F.when(F.col("id") == F.col("last"), F.col("id")).alias("repaired_id")))
    return reduce(DataFrame.unionByName, found)


def repair_ids(fact: DataFrame, name: str, report: DataFrame) -> DataFrame:
    """The fact table ``name`` with the repairs of a stored ``unmatched_ids`` report; all else stays as it is.

    The report holds misspelt ids only. Where it is small Spark broadcasts it, else it
    splits the join's hot ids.
    """
    for column in LOOKUPS:
        repairs = report.where((F.col("table_name") == name) & (F.col("column_name") == column) & F.col("repaired_id").isNotNull())
        repairs = repairs.select(F.col("value").alias("_value"), F.col("repaired_id").alias("_repaired"))
        fact = fact.join(repairs, F.col(column) == F.col("_value"), "left").withColumn(
            column, F.coalesce("_repaired", column)).drop("_value", "_repaired")
    return fact


def _unmatched_sql() -> str:
    form = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    parts = [f"""
SELECT '{fact}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS n,
       (SELECT CASE WHEN count(DISTINCT l.{column}) = 1 THEN min(l.{column}) END FROM {lookup} l
        WHERE {form.format(f'l.{column}')} = {form.format(f'f.{column}')}) AS repaired_id
FROM {fact} f WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {lookup} WHERE {column} IS NOT NULL)
GROUP BY {column}""" for fact in FACTS for column, lookup in LOOKUPS.items()]
    return "\nUNION ALL".join(parts)


UNMATCHED_IDS_SQL = _unmatched_sql()
