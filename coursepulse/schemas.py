"""Declared schemas of the five platform extracts.

Every read states these types instead of inferring them. Fields stay nullable so
that the validation checks can see incomplete rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

COURSES = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("course_category", T.StringType()),
    T.StructField("course_price", T.DecimalType(12, 2)),
    T.StructField("margin_pct", T.DecimalType(3, 2)),
    T.StructField("profit_per_sale", T.DecimalType(12, 2)),
    T.StructField("cogs_per_sale", T.DecimalType(12, 2)),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("joining_date", T.DateType()),
])

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("amount_paid", T.DecimalType(12, 2)),
])

ASSESSMENTS = T.StructType([
    T.StructField("assessment_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("completion_rate", T.DecimalType(3, 2)),
    T.StructField("rating", T.DecimalType(2, 1)),
    T.StructField("completion_date", T.DateType()),
])

LOGINS = T.StructType([
    T.StructField("login_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("login_date", T.DateType()),
    T.StructField("login_duration", T.IntegerType()),
])

# Table name -> schema, in the order the extracts are loaded and reported.
TABLES: dict[str, T.StructType] = {
    "courses": COURSES,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "assessments": ASSESSMENTS,
    "logins": LOGINS,
}

# Table name -> its record id column (the first column).
ID_COLUMNS = {name: schema.fields[0].name for name, schema in TABLES.items()}
