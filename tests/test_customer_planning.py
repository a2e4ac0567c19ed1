"""Recommendations, bundles, the forecast, engagement, id repair and cleaning on small tables made up here."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.operators import campaigns, engagement, forecast, recommend, repair, study_effect
from coursepulse.plans import cleaning
from coursepulse.sources.tables import PlatformTables

PURCHASE = "purchase_id string, customer_id string, course_id string, purchase_date date, amount_paid decimal(12,2)"
LOGIN = "login_id string, customer_id string, course_id string, login_date date, login_duration int"


def test_recommendations_follow_common_buyers(spark):
    baskets = {"a": "xy", "b": "xy", "c": "xz", "d": "x", "e": "w", "f": "xyz", None: "wx"}
    rows = [(who, course) for who, courses in baskets.items() for course in courses * 2] + [("d", "unknown"), ("g", None)]
    purchases = spark.createDataFrame(rows, "customer_id string, course_id string")
    courses = spark.createDataFrame([(c,) for c in "wxyz"], "course_id string")
    found = {(r.customer_id, r.position): (r.course_id, r.score) for r in recommend.course_recommendations(purchases, courses).collect()}
    # x has five buyers, y three and z two; x and y share three, x and z two, y and z one.
    xy, xz, yz = 3 / 15 ** 0.5, 2 / 10 ** 0.5, 1 / 6 ** 0.5
    expected = {("a", 1): ("z", xz + yz), ("b", 1): ("z", xz + yz), ("c", 1): ("y", xy + yz), ("d", 1): ("y", xy), ("d", 2): ("z", xz)}
    assert {k: (c, round(s, 5)) for k, (c, s) in found.items()} == {k: (c, round(s, 5)) for k, (c, s) in expected.items()}
    assert recommend.course_recommendations(purchases.limit(0), courses).isEmpty()


def test_forecast_ignores_later_records(spark, sf001):
    t = PlatformTables(spark, sf001)
    first = forecast.repurchase_forecast(t.purchases, t.logins, t.assessments).collect()
    share = sum(r.bought for r in first) / len(first)
    error = sum((r.probability - r.bought) ** 2 for r in first) / len(first)
    assert error <= 0.7 * share * (1 - share)
    later = t.purchases.where("purchase_date > '2024-06-30'")
    other = t.purchases.where("purchase_date <= '2024-06-30'").union(later.withColumn("amount_paid", F.lit(Decimal("1.00"))).where("customer_id > 'U0000000500'"))
    again = forecast.repurchase_forecast(other, t.logins.where("login_date <= '2024-06-30'"), t.assessments).collect()
    assert {r.customer_id: r.probability for r in first} == {r.customer_id: r.probability for r in again}
    none = forecast.repurchase_forecast(t.purchases.limit(0), t.logins, t.assessments)
    assert none.isEmpty()


def test_engagement_counts_observed_weeks_only(spark):
    day = date(2024, 12, 1)
    purchases = spark.createDataFrame([("p1", "a", "x", day, None), ("p1", "a", "x", day, None), ("p2", "a", "x", day + timedelta(7), None),
                                       ("p3", "b", None, day, None)], PURCHASE)
    logins = spark.createDataFrame([("l1", "a", "x", day + timedelta(8), 10), ("l1", "a", "x", day + timedelta(8), 10),
                                    ("l2", "a", "x", day + timedelta(9), None), ("l3", "a", "x", day - timedelta(1), 99)], LOGIN)
    found = sorted(tuple(r) for r in engagement.engagement_after_purchase(purchases, logins, "2024-12-21").collect())
    assert found == [("2024-Q4", 0, 2, 1, 0.5, 10.0), ("2024-Q4", 1, 2, 1, 0.5, 10.0), ("2024-Q4", 2, 1, 0, 0.0, None)]


def test_repair_changes_nothing_twice(spark, odd, tmp_path):
    report = jobs.repair_record_keys(spark, odd, str(tmp_path / "once"))
    assert not report.where("repaired_id IS NOT NULL").isEmpty()
    tables = {name: PlatformTables(spark, odd).table(name) for name in ("courses", "customers")}
    tables |= {name: spark.read.parquet(str(tmp_path / "once" / f"{name}.parquet")) for name in repair.FACTS}
    assert repair.unmatched_ids(tables).where("repaired_id IS NOT NULL").isEmpty()
    for name in repair.FACTS:
        before, key = PlatformTables(spark, odd).table(name), f"{name[:-1]}_id"
        changed = before.exceptAll(tables[name])
        wrong = report.where((F.col("table_name") == name) & F.col("repaired_id").isNotNull()).select("value")
        assert before.count() == tables[name].count()
        known = [changed[c].isin([r.value for r in wrong.collect()]) for c in repair.LOOKUPS]
        assert changed.where(~(F.coalesce(known[0], F.lit(False)) | F.coalesce(known[1], F.lit(False)))).isEmpty(), key


def test_ambiguous_ids_are_left_alone(spark):
    ids = {"customers": spark.createDataFrame([("U1",), ("u1",), ("U2",), ("U2",), ("É",)], "customer_id string"),
           "courses": spark.createDataFrame([("C1",)], "course_id string")}
    fact = spark.createDataFrame([(" U1", "c1 "), ("u2", "C1"), ("é", "C 1"), (None, None)], "customer_id string, course_id string")
    found = {r.value: r.repaired_id for r in repair.unmatched_ids(ids | dict.fromkeys(repair.FACTS, fact)).collect()}
    assert found == {" U1": None, "u2": "U2", "é": None, "c1 ": "C1", "C 1": None}


def test_unmatched_ids_are_counted_before_they_are_joined(spark, tmp_path):
    def stored(name, columns):
        spark.createDataFrame([tuple(columns)], [*columns]).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    ids = {lookup: stored(lookup, [column]) for column, lookup in repair.LOOKUPS.items()}
    fact = stored("fact", [*repair.LOOKUPS, "name"])
    plan = repair.unmatched_ids(ids | dict.fromkeys(repair.FACTS, fact))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    facts = [i for i, line in enumerate(plan) if "Relation" in line and "name#" in line]
    assert len(facts) == 2 * len(repair.FACTS)
    for i in facts:
        # The nearest step above a fact table that is no filter or projection is the count per id.
        step = next(line for line in reversed(plan[:i]) if "Filter" not in line and "Project" not in line)
        assert "Aggregate" in step


def test_bundles_that_just_reach_the_share_count(spark):
    # Of 700 buyers 7 own x and y, exactly 1 %; 6 own x and z, which is too few.
    owners = [(f"u{i}", c) for i in range(700) for c in ("w" if i >= 13 else "xy" if i < 7 else "xz")]
    purchases = spark.createDataFrame(owners + [("u0", "x"), ("u0", "unknown"), (None, "z")], "customer_id string, course_id string")
    courses = spark.createDataFrame([(c,) for c in "wxyz"], "course_id string")
    found = sorted((*r.if_course_ids, r.then_course_id, r.customers, round(r.confidence, 6), round(r.lift, 4))
                   for r in campaigns.course_bundles(purchases, courses).collect())
    assert found == [("x", "y", 7, round(7 / 13, 6), round(700 / 13, 4)), ("y", "x", 7, 1.0, round(700 / 13, 4))]
    assert campaigns.course_bundles(purchases.limit(0), courses).isEmpty()


def test_study_effect_compares_like_with_like(spark):
    day = date(2024, 1, 1)
    # a studies on the last day that counts and buys again on the first; b studies a day late and buys again a day late.
    purchases = spark.createDataFrame([
        ("p1", "a", "x", day, None), ("p1", "a", "x", day, None), ("p2", "a", "y", day + timedelta(30), None),
        ("p3", "b", "x", day, None), ("p4", "b", None, day + timedelta(181), None), ("p5", None, "x", day, None)], PURCHASE)
    logins = spark.createDataFrame([("l1", "a", "x", day + timedelta(29), 5), ("l2", "b", "x", day + timedelta(30), 5),
                                    ("l3", "a", "z", day + timedelta(31), 5)], LOGIN)
    found = [tuple(r) for r in study_effect.study_effect_on_repurchase(purchases, logins).collect()]
    assert found == [("2024-Q1", 3, 1, 1.0, 0.0, 1.0)]
    assert study_effect.study_effect_on_repurchase(purchases.limit(0), logins).isEmpty()


def test_loading_twice_only_adds_duplicates(spark, odd, tmp_path):
    tables = {name: PlatformTables(spark, odd).table(name) for name in cleaning.TABLES}
    out = str(tmp_path / "clean")
    once = {(r.table_name, r.outcome): r.n for r in cleaning.clean_tables(spark, tables, out).collect()}
    kept = {name: cleaning.read_clean(spark, out, name).toPandas().sort_values(f"{name[:-1]}_id", ignore_index=True) for name in tables}
    for name in ("customers", "purchases", "logins"):
        once[name, "duplicate"] = once.get((name, "duplicate"), 0) + tables[name].count()
        tables[name] = tables[name].union(tables[name])
    # The second run replaces the first one's output.
    twice = {(r.table_name, r.outcome): r.n for r in cleaning.clean_tables(spark, tables, out).collect()}
    assert twice == once
    for name, before in kept.items():
        after = cleaning.read_clean(spark, out, name).toPandas().sort_values(f"{name[:-1]}_id", ignore_index=True)
        assert before.equals(after), name
    empty = {name: table.limit(0) for name, table in tables.items()}
    assert cleaning.clean_tables(spark, empty, out).isEmpty()


def test_repeats_are_found_in_one_exchange(spark):
    rows = [("L1", "a", 1), ("L1", "a", 1), ("L1", "b", 2), ("L2", "a", 1), (None, "a", 1), (None, "a", 1)]
    table = spark.createDataFrame(rows, "login_id string, customer_id string, day int")
    marked = cleaning.mark_repeats(table, "login_id", [F.col("day")])
    assert sorted((r.login_id or "", r.customer_id, r._repeat) for r in marked.collect()) == [
        ("", "a", False), ("", "a", False), ("L1", "a", False), ("L1", "a", True), ("L1", "b", True), ("L2", "a", False)]
    plan = cleaning.mark_repeats(table, "login_id", [F.col("day")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
