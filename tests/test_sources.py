"""Loading, CSV export round trips, keyed merges and the restartable nightly run."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from coursepulse import jobs, schemas
from coursepulse.plans import nightly
from coursepulse.session import work_dir
from coursepulse.sources import merge, raw_load
from coursepulse.sources.csv_export import export_csv, read_exported_csv
from coursepulse.sources.raw_load import load_raw_tables, split_typed
from coursepulse.sources.tables import read_table
from oracle import compare, data_dir, run_duckdb


def test_load_raw_tables_keeps_every_row(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r for r in load_raw_tables(spark, folder, out).collect()}
    for name in schemas.TABLES:
        raw = read_table(spark, folder, name)
        row = counts[name]
        assert row.rows_read == raw.count() == row.rows_written
        assert row.rows_quarantined == 0
        typed = spark.read.parquet(f"{out}/typed/{name}")
        assert typed.exceptAll(raw).count() == 0 and raw.exceptAll(typed).count() == 0


def test_load_raw_csv_quarantines_values_that_do_not_fit(spark):
    src = tempfile.mkdtemp(prefix="raw-csv-")
    # Made-up rows for the test: one amount is not a number, one date is not a date.
    lines = ["purchase_id,customer_id,course_id,purchase_date,amount_paid",
             "P1, U1 ,C0001,2023-01-05,49.00",
             "P2,U2,C0002,2023-13-45,10.00",
             "P3,U3,C0003,2023-02-01,ten",
             "P4,,C0004,,"]
    path = f"{src}/purchases.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="load-csv-")
    row = load_raw_tables(spark, src, out, fmt="csv", names=["purchases"]).collect()[0]
    assert (row.rows_read, row.rows_written, row.rows_quarantined) == (4, 2, 2)
    typed = {r.purchase_id: r for r in spark.read.parquet(f"{out}/typed/purchases").collect()}
    assert typed["P1"].customer_id == " U1 "
    assert typed["P4"].customer_id is None and typed["P4"].amount_paid is None
    held = spark.read.parquet(f"{out}/quarantine/purchases").collect()
    assert sorted("P2" in r.raw_text or "P3" in r.raw_text for r in held) == [True, True]


def test_csv_round_trip_keeps_nulls_decimals_and_spaces(spark):
    schema = "name string, amount decimal(12,2), day date, score double, n bigint"
    # Made-up rows: leading/trailing spaces, an embedded quote, empty text and NULLs.
    rows = [(" Design basics ", Decimal("49.90"), dt.date(2024, 1, 2), 0.125, 3),
            ('Say "hi"', Decimal("0.00"), None, None, None),
            ("", None, dt.date(2022, 12, 31), 1e-7, 0),
            (None, Decimal("-1.50"), dt.date(2023, 6, 1), 2.0, 9)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    export_csv(df, path)
    back = read_exported_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(f).read() for f in __import__("glob").glob(path + "/*.csv"))
    assert '"name","amount","day","score","n"' in text
    assert '"Say ""hi""","0.00",,,' in text


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up values: separators, quotes, line breaks, spaces, empty text and NULL in one column.
    values = ["a,b", 'say "x"', "two\nlines", "cr\r\nlf", " spaced ", "", None, '"', "plain", "é,", "n/a"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, n int")
    for quote_all in (True, False):
        path = tempfile.mkdtemp(prefix="csv-") + "/out"
        export_csv(df, path, quote_all)
        back = read_exported_csv(spark, path, df.schema)
        assert {r.n: r.name for r in back.collect()} == dict(enumerate(values))


def test_csv_load_holds_back_what_would_change(spark):
    src = tempfile.mkdtemp(prefix="raw-exact-")
    # Made-up rows: a rounded amount, a partial date, too many fields, too few, and an intact quoted one.
    lines = ["purchase_id,customer_id,course_id,purchase_date,amount_paid", "P1,U1,C1,2023-01-05,49.999",
             "P2,U1,C1,2023,10.00", "P3,U1,C1,2023-01-05,10.00,7,8", "P4,U1",
             'P5,"U ""5"", x",C1,2023-01-05,1.5']
    with open(f"{src}/purchases.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="load-exact-")
    row = load_raw_tables(spark, src, out, fmt="csv", names=["purchases"], content=True).collect()[0]
    assert (row.rows_read, row.rows_written, row.rows_quarantined, row.null_values) == (5, 1, 4, 0)
    kept = spark.read.parquet(f"{out}/typed/purchases").collect()
    assert [(r.customer_id, r.amount_paid) for r in kept] == [('U "5", x', Decimal("1.50"))]
    held = {r.raw_text for r in spark.read.parquet(f"{out}/quarantine/purchases").collect()}
    assert {lines[3], lines[4]} <= held


def test_exported_tables_read_back(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="tables-")
    counts = {r.table_name: r for r in jobs.export_tables_csv(spark, folder, out).collect()}
    for name, schema in schemas.TABLES.items():
        table = read_table(spark, folder, name)
        back = read_exported_csv(spark, f"{out}/{name}.csv", schema)
        assert counts[name].rows_written == table.count() == back.count()
        assert back.exceptAll(table).count() == 0


def test_merge_is_idempotent_and_order_free(spark):
    folder = data_dir("odd")
    extract = read_table(spark, folder, "purchases")
    expected = run_duckdb("SELECT DISTINCT * FROM purchases", folder)
    a = tempfile.mkdtemp(prefix="merge-a-") + "/t"
    merge.merge_by_key(spark, a, extract, "purchase_id")
    version = merge.current_version(spark, a)
    compare(merge.merge_by_key(spark, a, extract, "purchase_id"), expected, ["purchase_id"])
    assert merge.current_version(spark, a) == version
    b = tempfile.mkdtemp(prefix="merge-b-") + "/t"
    second, first = extract.randomSplit([0.5, 0.5], seed=7)
    merge.merge_by_key(spark, b, first, "purchase_id")
    merge.merge_by_key(spark, b, second, "purchase_id")
    compare(merge.read_current(spark, b), expected, ["purchase_id"])


def test_merge_updates_existing_keys(spark):
    path = tempfile.mkdtemp(prefix="merge-u-") + "/t"
    old = spark.createDataFrame([("P1", 1), ("P2", 2)], "purchase_id string, v int")
    new = spark.createDataFrame([("P2", 20), ("P3", 3)], "purchase_id string, v int")
    merge.merge_by_key(spark, path, old, "purchase_id")
    got = {r.purchase_id: r.v for r in merge.merge_by_key(spark, path, new, "purchase_id").collect()}
    assert got == {"P1": 1, "P2": 20, "P3": 3}


def test_small_merge_leaves_other_buckets_alone(spark):
    path = tempfile.mkdtemp(prefix="merge-s-") + "/t"
    merge.merge_by_key(spark, path, spark.range(1000).selectExpr("id", "id AS v"), "id", buckets=16)
    before = merge.current_folders(spark, path)
    assert len(before) == 16
    got = merge.merge_by_key(spark, path, spark.createDataFrame([(7, -7), (7000, 1), (None, 3)], "id long, v long"), "id")
    after = merge.current_folders(spark, path)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert {r.id: r.v for r in got.collect()} == {**{i: i for i in range(1000)}, 7: -7, 7000: 1}


def test_merge_of_an_empty_extract(spark):
    path = tempfile.mkdtemp(prefix="merge-e-") + "/t"
    rows = spark.createDataFrame([("P1", 1)], "purchase_id string, v int")
    assert merge.merge_by_key(spark, path, rows.limit(0), "purchase_id").count() == 0
    assert merge.merge_by_key(spark, path, rows, "purchase_id").count() == 1
    assert merge.merge_by_key(spark, path, rows.limit(0), "purchase_id").count() == 1


def test_nightly_refresh_restart_matches_uninterrupted(spark):
    folder = data_dir("sf0.001")
    whole = tempfile.mkdtemp(prefix="nightly-a-")
    full = [tuple(r) for r in nightly.nightly_refresh(spark, folder, whole).collect()]
    assert [s for s, _ in full] == nightly.STAGES
    resumed = tempfile.mkdtemp(prefix="nightly-b-")
    nightly.nightly_refresh(spark, folder, resumed, stop_after="customer_segmentation")
    again = [tuple(r) for r in nightly.nightly_refresh(spark, folder, resumed).collect()]
    assert again == full
    seg_a = spark.read.parquet(f"{whole}/customer_segmentation")
    seg_b = spark.read.parquet(f"{resumed}/customer_segmentation")
    assert seg_a.exceptAll(seg_b).count() == 0 and seg_b.exceptAll(seg_a).count() == 0
    counts = dict(full)
    assert counts["load_raw_tables"] == 5 and counts["validation_report"] == 10
    assert counts["customer_segmentation"] == seg_a.count()


def test_nightly_refresh_recomputes_for_another_date(spark):
    folder, run = data_dir("sf0.001"), tempfile.mkdtemp(prefix="nightly-date-")
    nightly.nightly_refresh(spark, folder, run, stop_after="customer_segmentation")
    loaded = spark.read.parquet(f"{run}/load_raw_tables").inputFiles()
    nightly.nightly_refresh(spark, folder, run, as_of="2023-06-30", stop_after="customer_segmentation")
    got = spark.read.parquet(f"{run}/customer_segmentation")
    expected = jobs.segmentation_frame(spark, folder, "2023-06-30")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{run}/load_raw_tables").inputFiles() == loaded  # same inputs: kept


def test_export_result_csv_counts(spark):
    folder = data_dir("sf0.001")
    got = {r.table_name: r.rows_written for r in jobs.export_result_csv(spark, folder).collect()}
    assert got["segmentation"] == jobs.segmentation_frame(spark, folder).count()
    assert got["segment_distribution"] == jobs.segmentation_frame(spark, folder) \
        .select("segment").distinct().count()


def test_load_shows_lost_rows(spark, sf001, monkeypatch):
    def lossy(raw, name):
        good, bad = split_typed(raw, name)
        return good.limit(3), bad

    monkeypatch.setattr(raw_load, "split_typed", lossy)
    row = load_raw_tables(spark, sf001, work_dir(spark, "test-lost"), names=["courses"]).collect()[0]
    assert row.rows_written == 3 and row.rows_read == spark.read.parquet(f"{sf001}/courses.parquet").count() > 3
