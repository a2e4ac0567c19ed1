"""Hand-built boundary cases for thresholds, ties, rounding and halves, and the
skew paths checked against the ordinary ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursepulse import jobs, schemas
from coursepulse.operators import approx, behavior, halves, integrity, measures, profiling, rfm, segments
from oracle import data_dir

D = dt.date


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "purchase_id string, customer_id string, course_id string, "
                                       "purchase_date date, amount_paid decimal(12,2)")


def _logins(spark, rows):
    return spark.createDataFrame(rows, "login_id string, customer_id string, course_id string, "
                                       "login_date date, login_duration int")


def _assessments(spark, rows):
    return spark.createDataFrame(rows, "assessment_id string, customer_id string, course_id string, "
                                       "completion_rate decimal(3,2), rating decimal(2,1), completion_date date")


def test_recency_edges(spark):
    days = [-1, 30, 31, 90, 91, 180, 181, 365, 366, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(rfm.recency_score(F.col("d"))).collect()]
    assert got == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


@pytest.mark.parametrize("n,expected", [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3])])
def test_tied_and_small_tiles(spark, n, expected):
    rows = [(f"P{i}", f"U{i}", "C1", D(2024, 1, 1), Decimal("10.00")) for i in range(n)]
    got = rfm.frequency_scores(_purchases(spark, rows)).orderBy("customer_id").collect()
    assert [r.frequency_score for r in got] == expected


def test_half_rounds_up_and_unrated_rows(spark):
    rows = [("A1", "U1", "C1", Decimal("0.57"), None, None), ("A2", "U1", "C2", Decimal("0.58"), None, None),
            ("A3", "U2", "C1", Decimal("1.00"), Decimal("4.0"), None),
            ("A4", "U2", "C2", Decimal("0.20"), None, None)]
    got = {r.customer_id: r for r in behavior.customer_behavior(_assessments(spark, rows)).collect()}
    assert got["U1"].avg_completion_rate == Decimal("0.58")
    assert got["U2"].avg_completion_rate == Decimal("0.60")
    courses = spark.createDataFrame([("C1", "Intro"), ("C2", "Next")], "course_id string, course_name string")
    quality = {r.course_id: r for r in profiling.course_quality(_assessments(spark, rows), courses).collect()}
    assert quality["C1"].avg_completion_rate == Decimal("1.00") and "C2" not in quality


def test_session_halves(spark):
    rows = [("L1", "U1", "C1", D(2024, 1, 1), 40),
            ("L2", "U2", "C1", D(2024, 1, 1), 60), ("L3", "U2", "C1", D(2024, 1, 2), 30),
            ("L4", "U2", "C1", D(2024, 1, 3), 10),
            # Four sessions on one day: the halves split inside the day by login_id.
            ("L9", "U3", "C1", D(2024, 2, 1), 1), ("L7", "U3", "C1", D(2024, 2, 1), 2),
            ("L8", "U3", "C1", D(2024, 2, 1), 4), ("L6", "U3", "C1", D(2024, 2, 1), 8),
            ("L5", "U3", "C1", None, 100)]
    got = {r.customer_id: r for r in behavior.session_trend(_logins(spark, rows)).collect()}
    assert got["U1"].early_avg_duration is None and got["U1"].late_avg_duration == 40
    assert got["U2"].early_avg_duration == 60 and got["U2"].late_avg_duration == 20
    # U3 order: L6(8), L7(2), L8(4), L9(1), then the NULL date L5(100); early = first 2.
    assert got["U3"].early_avg_duration == 5 and got["U3"].late_avg_duration == 35


def test_rating_halves_and_zero_course_mean(spark):
    p = _purchases(spark, [("P1", "U1", "C1", D(2024, 1, 1), Decimal("1.00")),
                           ("P2", "U1", "C2", D(2024, 2, 1), Decimal("1.00"))])
    a = _assessments(spark, [("A1", "U1", "C1", Decimal("1.00"), Decimal("4.0"), None),
                             ("A2", "U1", "C2", Decimal("1.00"), None, None)])
    r = behavior.rating_trend(p, a).collect()[0]
    assert r.early_avg_rating == 4.0 and r.late_avg_rating is None
    lg = _logins(spark, [("L1", "U1", "C9", D(2024, 1, 1), 0), ("L2", "U1", "C9", D(2024, 1, 2), 0)])
    e = behavior.engagement_ratio(lg).collect()[0]
    assert e.total_sessions == 2 and e.engagement_ratio is None


def _segment_of(spark, r, f, completion, engagement=None, early=None, late=None, rating=None):
    row = spark.createDataFrame(
        [(r, f, completion, engagement) + tuple(early or (0, 0)) + tuple(late or (0, 0))
         + tuple(rating or (Decimal("0.0"), 0, Decimal("0.0"), 0))],
        "r_score int, f_score int, avg_completion_rate decimal(3,2), engagement_ratio double, "
        "_st_early_sum long, _st_early_cnt long, _st_late_sum long, _st_late_cnt long, "
        "_rt_early_sum decimal(20,1), _rt_early_cnt long, _rt_late_sum decimal(20,1), _rt_late_cnt long")
    flagged = row.select("*", segments.duration_drop("_st_").alias("_duration_drop"),
                         segments.rating_drop("_rt_").alias("_rating_drop"))
    return flagged.select(segments.segment_label()).collect()[0][0]


def test_segment_rules(spark):
    d = Decimal
    assert _segment_of(spark, 4, 4, d("0.75"), 1.0, early=(80, 2), late=(20, 2)) == "Champion"
    assert _segment_of(spark, 1, 3, d("0.54")) == "Collector"
    assert _segment_of(spark, 2, 3, d("0.90")) == "At Risk"
    assert _segment_of(spark, 3, 3, d("0.55")) == "Loyal"
    assert _segment_of(spark, 5, 5, None) == "Hibernating"
    assert _segment_of(spark, 5, 2, None) == "New"
    assert _segment_of(spark, 4, 2, None) == "Hibernating"
    assert _segment_of(spark, 3, 3, d("0.90"), early=(40, 1), late=(30, 1)) == "Loyal"
    assert _segment_of(spark, 3, 3, d("0.90"), early=(40, 1), late=(29, 1)) == "At Risk"
    assert _segment_of(spark, 3, 3, d("0.90"), rating=(d("4.5"), 1, d("4.0"), 1)) == "Loyal"
    assert _segment_of(spark, 3, 3, d("0.90"), rating=(d("4.5"), 1, d("3.5"), 1)) == "At Risk"


def test_rank_gaps_and_month_gaps(spark):
    courses = spark.createDataFrame(
        [("C1", "A", "x", Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), Decimal("0.50")),
         ("C2", "B", "x", Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), Decimal("0.50")),
         ("C3", "C", "x", Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), Decimal("0.50")),
         ("C4", "D", "x", Decimal("1.00"), Decimal("0.50"), Decimal("0.50"), None)],
        "course_id string, course_name string, course_category string, course_price decimal(12,2), "
        "margin_pct decimal(3,2), profit_per_sale decimal(12,2), cogs_per_sale decimal(12,2)")
    rows = [(f"P{c}{i}", "U1", c, D(2024, 1, 5), Decimal("1.00"))
            for c, n in (("C1", 5), ("C2", 5), ("C3", 3)) for i in range(n)]
    ranks = {r.course_name: r.rank for r in profiling.course_popularity(_purchases(spark, rows), courses).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}
    gap = _purchases(spark, [("P1", "U1", "C1", D(2024, 1, 5), Decimal("10.00")),
                             ("P2", "U1", "C1", D(2024, 3, 5), Decimal("10.00"))])
    trend = {r.month: r for r in measures.monthly_trend_vs_target(gap, courses).collect()}
    assert trend[D(2024, 3, 1)].prev_revenue is None and trend[D(2024, 3, 1)].revenue_target is None
    months = {r.month: r for r in measures.kpis_by_month(gap, courses).collect()}
    assert months[D(2024, 1, 1)].new_customers == 1 and months[D(2024, 3, 1)].new_customers == 1
    quarters = {r.quarter: r for r in measures.new_vs_returning_by_quarter(
        _purchases(spark, [("P1", "U1", "C1", D(2024, 1, 5), Decimal("1.00")),
                           ("P2", "U1", "C2", D(2024, 2, 5), Decimal("1.00"))])).collect()}
    assert quarters["2024-Q1"].returning_customers == 1 and quarters["2024-Q1"].new_customers == 0


def test_one_busy_day_spreads_over_tasks(spark):
    """A day held by one account is ranked in several partitions and still halved exactly."""
    rows = [(f"L{i:05d}", "U1", "C1", D(2024, 1, 1), i % 7) for i in range(8000)]
    logins = _logins(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    days = halves.classify_days(behavior._login_daily(logins, ["customer_id"]), ["customer_id"], "login_date", "_cnt")
    flagged = halves.flag_split_rows(logins, days, ["customer_id"], "login_date", "login_id")
    assert flagged.where("_early").agg(F.max("login_id")).first()[0] == "L03999"
    assert flagged.where("_early").count() == 4000
    tasks = flagged.select(F.spark_partition_id()).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1


def test_month_without_known_buyers_counts_as_zero_new_customers(spark):
    rows = [("P1", None, "C1", D(2024, 1, 5), Decimal("9.00")), ("P2", "U1", "C1", D(2024, 2, 5), Decimal("9.00"))]
    purchases = spark.createDataFrame(rows, schemas.TABLES["purchases"])
    courses = spark.createDataFrame([], schemas.TABLES["courses"])
    months = {r.month: r for r in measures.kpis_by_month(purchases, courses).collect()}
    assert months[D(2024, 1, 1)].prev_new_customers is None
    assert (months[D(2024, 2, 1)].prev_new_customers, months[D(2024, 2, 1)].new_customers) == (0, 1)
    buyers = approx.approx_distinct_buyers_by_month(purchases).collect()
    assert [(r.month, r.purchases, r.approx_buyers) for r in buyers] == [(D(2024, 2, 1), 1, 1)]


def test_monetary_scores_count_customers_without_amount(spark):
    """With a tenth of the customers lacking any amount, few scores leave the exact tiles."""
    rows = [(f"P{i}", f"U{i:04d}", "C1", D(2024, 1, 5), None if i % 10 == 0 else Decimal(i)) for i in range(3000)]
    purchases = spark.createDataFrame(rows, schemas.TABLES["purchases"])
    got = {r.customer_id: r.monetary_score for r in approx.approx_monetary_scores(purchases).collect()}
    exact = {r.customer_id: r.monetary_score for r in rfm.monetary_scores(purchases).collect()}
    assert sum(got[c] != exact[c] for c in exact) <= 0.02 * len(exact)


def test_measures_by_other_groupings_agree(spark):
    folder = data_dir("sf0.001")
    total = jobs.measures_by_grouping(spark, folder, by=()).first()
    kpis = jobs.executive_kpis(spark, folder).first()
    assert (total.revenue, total.profit, total.purchases) == (kpis.total_revenue, kpis.total_profit, kpis.total_purchases)
    assert total.avg_completion_rate + total.avg_miscompletion_rate == pytest.approx(1)
    grouped = {r.month: r for r in jobs.measures_by_grouping(spark, folder, by=("month",)).collect()}
    for row in jobs.kpis_by_month(spark, folder).collect():
        for name in ("revenue", "profit", "buyers", "new_customers", "repeat_purchase_rate"):
            assert grouped[row.month][name] == row[name]
    with pytest.raises(ValueError, match="cannot group"):
        jobs.measures_by_grouping(spark, folder, by=("city",))


def test_one_row_tells_where_halves_meet(spark):
    """Days of 1, 2, 4 and 1 sessions and an undated one are halved anew for every date."""
    days = [(D(2024, 1, 1), 1), (D(2024, 1, 2), 2), (D(2024, 1, 5), 4), (D(2024, 1, 9), 1), (None, 1)]
    daily = spark.createDataFrame([("U1", day, n, 10 * n) for day, n in days], "customer_id string, day date, n long, minutes long")
    whole = halves.half_points(daily, ["customer_id"], "day", "n", ["minutes"]).collect()
    assert [tuple(r) for r in whole] == [("U1", D(2024, 1, 2), D(2024, 1, 5), 1, 30, 20)]
    dates = F.array(*[F.lit(d) for d in (D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 5), D(2024, 2, 1))])
    found = halves.half_points(daily, ["customer_id"], "day", "n", ["minutes"], dates, "seen").orderBy("seen").collect()
    assert [tuple(r)[1:] for r in found] == [
        (D(2024, 1, 1), None, None, 0, 0, 10), (D(2024, 1, 3), D(2024, 1, 1), None, 0, 10, 20),
        (D(2024, 1, 5), D(2024, 1, 2), None, 0, 30, 40), (D(2024, 2, 1), D(2024, 1, 2), D(2024, 1, 5), 1, 30, 10)]


def test_only_busy_accounts_are_halved_by_their_days(spark):
    # 1,500 customers with two to four sessions on two days, and a team account with 300.
    rows = [(f"L{i:04d}{j}", f"U{i:04d}", "C1", D(2024, 1, 1 + j // 3), i % 50 + 7 * j) for i in range(1500) for j in range(i % 3 + 2)]
    rows += [(f"T{i:03d}", "TEAM", "C1", D(2024, 1, 1 + i % 3), i) for i in range(300)]
    logins = _logins(spark, rows)
    assert [r.customer_id for r in halves.busy_groups(logins, "customer_id").collect()] == ["TEAM"]
    expected = {}
    for who in {r[1] for r in rows}:
        minutes = [r[4] for r in sorted((r for r in rows if r[1] == who), key=lambda r: (r[3], r[0]))]
        half = len(minutes) // 2
        expected[who] = (sum(minutes[:half]) / half, sum(minutes[half:]) / (len(minutes) - half))
    found = {r.customer_id: (r.early_avg_duration, r.late_avg_duration) for r in behavior.session_trend(logins).collect()}
    assert found == expected
    plain = halves.half_sums(logins, ["customer_id"], "login_date", "login_id", "login_duration")
    assert plain._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_ids_are_counted_by_more_tasks_in_a_larger_table(spark):
    ids = spark.range(0, 4000, 1, 20).select(F.format_string("C%04d", F.col("id") % 3999).alias("course_id"))
    found = integrity.duplicate_ids({"courses": ids})
    assert [tuple(r) for r in found.collect()] == [("courses", "C0000", 2)]
    assert found.rdd.getNumPartitions() == 20 * integrity.TASKS_PER_SPLIT
