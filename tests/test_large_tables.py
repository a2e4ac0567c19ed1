"""Steps over the largest tables must not read, sort or shuffle more than they need. All rows are made up here."""

from datetime import date

from coursepulse import schemas
from coursepulse.operators import behavior, halves, segments, validation
from coursepulse.sources import raw_load

DAY = date(2024, 5, 1)
LOGINS = [("l1", "a", "x", DAY, 10), ("l2", "a", "y", DAY, 30), ("l3", "b", "x", DAY, 30), ("l4", "b", "y", None, None),
          ("l5", None, "y", DAY, 10), ("l6", "c", None, DAY, 5)]


def plan(df, stage="executedPlan"):
    return getattr(df._jdf.queryExecution(), stage)().toString()


def test_engagement_is_added_up_per_customer_at_once(spark):
    found = behavior.engagement_stats(spark.createDataFrame(LOGINS, schemas.LOGINS))
    # Both courses have a mean of 20 minutes.
    assert sorted(tuple(r) for r in found.collect()) == [("a", 2, 1.0), ("b", 2, 1.5)]
    exchanges = [line for line in plan(found).splitlines() if "hashpartitioning" in line and "customer_id" in line]
    assert exchanges and not any("course_id" in line for line in exchanges)


def test_halves_take_one_exchange_and_one_window(spark):
    logins = spark.createDataFrame(LOGINS, schemas.LOGINS)
    steps = plan(halves.half_sums(logins, ["customer_id"], "login_date", "login_id", "login_duration"))
    assert (steps.count("Exchange "), steps.count("Window [")) == (1, 1)


def test_snapshots_call_no_function_per_record(spark):
    purchases = spark.createDataFrame([("p1", "a", "x", DAY, None)], schemas.PURCHASES)
    assessments = spark.createDataFrame([("s1", "a", "x", None, None, DAY)], schemas.ASSESSMENTS)
    moves = segments.segment_moves(purchases, assessments, spark.createDataFrame(LOGINS, schemas.LOGINS), "2024-04-30", "2024-06-30")
    assert [r.from_segment for r in moves.collect()] == ["none"]
    assert "lambda" not in plan(moves, "analyzed")


def test_typed_extracts_are_not_searched_for_misfits(spark):
    good, bad = raw_load.split_typed(spark.createDataFrame(LOGINS, schemas.LOGINS), "logins")
    assert good.count() == len(LOGINS)
    assert "LocalRelation <empty>" in plan(bad, "optimizedPlan")


def test_validation_looks_records_up_without_sorting(spark):
    tables = [spark.createDataFrame([], s) for s in (schemas.CUSTOMERS, schemas.PURCHASES, schemas.ASSESSMENTS)]
    steps = plan(validation.validation_report(*tables, spark.createDataFrame(LOGINS, schemas.LOGINS)))
    assert "ShuffledHashJoin" in steps and "SortMergeJoin" not in steps
