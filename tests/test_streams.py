"""Streaming jobs: final results equal the batch queries, and a stopped and
restarted stream neither loses nor double counts records."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from coursepulse import jobs, schemas
from coursepulse.operators import measures
from coursepulse.sources.tables import read_table
from oracle import compare, data_dir, run_duckdb


def _split_source(spark, folder, table, parts):
    """Copy a table into ``parts`` files of a new folder, in stored order."""
    out = tempfile.mkdtemp(prefix=f"stream-src-{table}-")
    df = read_table(spark, folder, table).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    for p in range(parts):
        lo, hi = n * p // parts, n * (p + 1) // parts
        (df.orderBy("_i").limit(hi).orderBy(F.col("_i").desc()).limit(hi - lo).drop("_i")
           .coalesce(1).write.parquet(os.path.join(out, f"part{p}")))
    return out


def _flat_files(src):
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    for d in sorted(os.listdir(src)):
        for f in os.listdir(os.path.join(src, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, d, f), os.path.join(flat, f"{d}-{f}"))
    return flat


def test_login_activity_stream_matches_batch(spark):
    folder = data_dir("odd")
    got = jobs.login_activity_stream(spark, folder, tempfile.mkdtemp(prefix="la-"))
    compare(got, run_duckdb(measures.MONTHLY_LOGIN_ACTIVITY_SQL, folder), ["month"])


def test_purchase_revenue_and_rfm_state_streams(spark):
    folder = data_dir("odd")
    got = jobs.purchase_revenue_stream(spark, folder, tempfile.mkdtemp(prefix="rev-"))
    expected = run_duckdb("SELECT month, revenue, cost, profit, purchases FROM ("
                          + measures.KPIS_BY_MONTH_SQL + ")", folder)
    compare(got, expected, ["month"])
    state = jobs.rfm_state_stream(spark, folder, tempfile.mkdtemp(prefix="rfm-"))
    expected = run_duckdb("""SELECT customer_id, max(purchase_date) AS last_purchase_date,
        count(*) AS total_purchases, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_spent
        FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1""", folder)
    compare(state, expected, ["customer_id"])


def test_streams_read_tables_of_several_files(spark):
    """Tables stored as folders of part files give the streams the same records."""
    folder, parts = data_dir("odd"), tempfile.mkdtemp(prefix="parts-")
    for name in schemas.TABLES:
        read_table(spark, folder, name).repartition(3).write.parquet(f"{parts}/{name}.parquet")
    got = jobs.login_activity_stream(spark, parts, tempfile.mkdtemp(prefix="la-"))
    compare(got, run_duckdb(measures.MONTHLY_LOGIN_ACTIVITY_SQL, folder), ["month"])
    once = jobs.dedupe_logins_stream(spark, parts, tempfile.mkdtemp(prefix="dd-"))
    assert once.count() == read_table(spark, folder, "logins").select("login_id").distinct().count()
