"""Dashboard measures: revenue, cost, profit, margins, repeat buying, ratings and
targets, evaluated within a grouping (overall, per month, quarter, course,
category or segment).

Money comes from ``purchases`` with each sale costed at its course's
``cogs_per_sale`` (a left join to the small course catalogue, which Spark's
size check broadcasts). Every fact is aggregated to the grouping before facts are
combined, so no join multiplies rows. "New" and "returning" buyers are local to
the period: a returning buyer has more than one purchase row within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.dates import month_start, quarter_label, to_date_col
from coursepulse.functions.numeric import exact_mean, ratio

GROWTH = 1.1
MONEY = "decimal(22,2)"
#: Columns that ``measures_by`` can group by, alone or combined.
GROUPINGS = ("month", "quarter", "course_id", "course_category", "segment")


def costed_purchases(purchases: DataFrame, courses: DataFrame, how: str = "left") -> DataFrame:
    """Purchases with the course's unit cost (NULL for unknown courses) and its
    name and category. ``how='inner'`` keeps only sales of catalogue courses."""
    cat = courses.select("course_id", F.col("cogs_per_sale").alias("_cost"),
                         "course_name", "course_category")
    return purchases.join(cat, "course_id", how)


def money_aggs() -> list[Column]:
    """revenue and cost aggregates over costed purchases (0 when nothing adds)."""
    return [F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(MONEY).alias("revenue"),
            F.coalesce(F.sum("_cost"), F.lit(0)).cast(MONEY).alias("cost"),
            F.count(F.lit(1)).alias("purchases")]


def profit_cols() -> list[Column]:
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return [profit.alias("profit"),
            ratio(profit, F.nullif(F.col("revenue"), F.lit(0))).alias("profit_margin")]


def buyer_counts(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per grouping: buyers, returning (more than one row) and new (exactly one)."""
    per = (purchases.where(F.col("customer_id").isNotNull())
           .groupBy(*keys, "customer_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_n") > 1).alias("returning_customers"),
                 F.count_if(F.col("_n") == 1).alias("new_customers"))
            .withColumn("repeat_purchase_rate",
                        ratio(F.nullif(F.col("returning_customers"), F.lit(0)), F.col("buyers"))))


def with_previous_month(df: DataFrame, month_col: str, cols: dict[str, str]) -> DataFrame:
    """Add, for each ``new: source`` pair, the source value of the calendar month
    just before (NULL when that month has no row).

    The input has one row per month, so the one-month range window runs over a
    few dozen rows; it reads the aggregate once instead of joining it to itself.
    """
    index = F.year(F.col(month_col)) * 12 + F.month(F.col(month_col))
    before = Window.orderBy(index).rangeBetween(-1, -1)
    return df.select("*", *[F.max(F.col(src)).over(before).alias(new) for new, src in cols.items()])


def _dated(purchases: DataFrame, label: Column, name: str) -> DataFrame:
    return purchases.where(F.col("purchase_date").isNotNull()).withColumn(name, label)


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def executive_kpis(purchases: DataFrame, courses: DataFrame, assessments: DataFrame) -> DataFrame:
    money = costed_purchases(purchases, courses).agg(
        F.sum("amount_paid").cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast(MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("total_purchases"))
    rating = assessments.agg(F.avg(F.col("rating").cast("double")).alias("average_rating"))
    repeat = buyer_counts(purchases.withColumn("_all", F.lit(1)), ["_all"]).select("repeat_purchase_rate")
    joined = (_one_row(money).join(_one_row(rating), "_k", "left")
              .join(_one_row(repeat), "_k", "left"))
    profit = (F.col("total_revenue") - F.col("total_cost")).cast(MONEY)
    return joined.select(
        "total_revenue", "total_cost", profit.alias("total_profit"),
        ratio(profit, F.nullif(F.col("total_revenue"), F.lit(0))).alias("profit_margin"),
        "average_rating", "repeat_purchase_rate", "total_purchases")


def kpis_by_month(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    dated = _dated(purchases, month_start(F.col("purchase_date")), "month")
    money = costed_purchases(dated, courses).groupBy("month").agg(*money_aggs())
    buyers = buyer_counts(dated, ["month"])
    monthly = money.select("month", "revenue", "cost", *profit_cols(), "purchases").join(buyers, "month", "left")
    monthly = monthly.fillna(0, ["buyers", "returning_customers", "new_customers"])
    monthly = with_previous_month(monthly, "month", {"prev_new_customers": "new_customers"})
    return monthly.select("month", "revenue", "cost", "profit", "profit_margin", "purchases",
                          "buyers", "returning_customers", "new_customers", "repeat_purchase_rate", "prev_new_customers")


def monthly_trend_vs_target(purchases: DataFrame, courses: DataFrame, growth: float = GROWTH) -> DataFrame:
    dated = _dated(purchases, month_start(F.col("purchase_date")), "month")
    money = costed_purchases(dated, courses).groupBy("month").agg(*money_aggs())
    monthly = money.select("month", "revenue", (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"),
                           "purchases")
    monthly = with_previous_month(monthly, "month", {"prev_revenue": "revenue", "prev_profit": "profit",
                                                    "prev_purchases": "purchases"})
    g = F.lit(growth)
    out = monthly.select(
        "*",
        (F.col("prev_revenue").cast("double") * g).alias("revenue_target"),
        (F.col("prev_profit").cast("double") * g).alias("profit_target"),
        (F.col("prev_purchases").cast("double") * g).alias("purchases_target"))

    def gap(actual: str, target: str) -> Column:
        return ratio(F.col(actual), F.nullif(F.col(target), F.lit(0.0))) - 1

    return out.select("month", "revenue", "profit", "purchases", "prev_revenue", "prev_profit",
                      "prev_purchases", "revenue_target", "profit_target", "purchases_target",
                      gap("revenue", "revenue_target").alias("revenue_gap"),
                      gap("profit", "profit_target").alias("profit_gap"),
                      gap("purchases", "purchases_target").alias("purchases_gap"))


def average_rating_by_month(assessments: DataFrame) -> DataFrame:
    done = assessments.where(F.col("completion_date").isNotNull()).withColumn(
        "month", month_start(F.col("completion_date")))
    monthly = done.groupBy("month").agg(
        F.count("rating").alias("ratings"),
        ratio(F.sum("rating"), F.nullif(F.count("rating"), F.lit(0))).alias("average_rating"))
    return with_previous_month(monthly, "month", {"prev_avg_rating": "average_rating"})


def monthly_repeat_rates(purchases: DataFrame) -> DataFrame:
    dated = _dated(purchases, month_start(F.col("purchase_date")), "month")
    months = dated.select("month").distinct()
    rates = buyer_counts(dated, ["month"]).select("month", "repeat_purchase_rate")
    return months.join(rates, "month", "left")


def monthly_retention_change(purchases: DataFrame) -> DataFrame:
    rates = monthly_repeat_rates(purchases)
    rates = with_previous_month(rates, "month", {"prev_repeat_rate": "repeat_purchase_rate"})
    return rates.select("month", "repeat_purchase_rate", "prev_repeat_rate",
                        (F.lit(100.0) * (F.col("repeat_purchase_rate") - F.col("prev_repeat_rate")))
                        .alias("change_points"))


def avg_monthly_repeat_rate(purchases: DataFrame) -> DataFrame:
    return monthly_repeat_rates(purchases).agg(
        F.avg("repeat_purchase_rate").alias("avg_monthly_repeat_rate"),
        F.count("repeat_purchase_rate").alias("months"))


def new_vs_returning_by_quarter(purchases: DataFrame) -> DataFrame:
    dated = _dated(purchases, quarter_label(F.col("purchase_date")), "quarter")
    quarters = dated.select("quarter").distinct()
    counts = buyer_counts(dated, ["quarter"])
    joined = quarters.join(counts, "quarter", "left")
    b = F.coalesce(F.col("buyers"), F.lit(0))
    return joined.select(
        "quarter", b.alias("buyers"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("returning_customers", F.lit(0)).alias("returning_customers"),
        ratio(F.col("new_customers"), F.nullif(b, F.lit(0))).alias("new_share"),
        ratio(F.col("returning_customers"), F.nullif(b, F.lit(0))).alias("returning_share"))


def course_money(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    """revenue, cost, profit and purchases per catalogue course that has a sale."""
    sold = costed_purchases(purchases, courses, "inner").groupBy("course_id").agg(*money_aggs())
    return sold.select("course_id", "revenue", "cost", *profit_cols(), "purchases")


def course_ratings(assessments: DataFrame) -> DataFrame:
    return (assessments.where(F.col("course_id").isNotNull()).groupBy("course_id")
            .agg(F.count("rating").alias("ratings"),
                 ratio(F.sum("rating"), F.nullif(F.count("rating"), F.lit(0))).alias("average_rating")))


def kpis_by_course(purchases: DataFrame, courses: DataFrame, assessments: DataFrame) -> DataFrame:
    base = courses.select("course_id", "course_name", "course_category")
    joined = base.join(course_money(purchases, courses), "course_id", "left") \
                 .join(course_ratings(assessments), "course_id", "left")
    zero = F.lit(0).cast(MONEY)
    rev = F.coalesce("revenue", zero)
    profit = F.coalesce("profit", zero)
    return joined.select(
        "course_id", "course_name", "course_category", rev.alias("revenue"),
        F.coalesce("cost", zero).alias("cost"), profit.alias("profit"),
        ratio(profit, F.nullif(rev, zero)).alias("profit_margin"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), "average_rating")


def _top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # At most k rows remain: numbering them in one partition is trivial.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *cols)


def top_courses_by_profit(purchases: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    money = course_money(purchases, courses).join(
        courses.select("course_id", "course_name"), "course_id", "inner")
    return _top(money, [F.col("profit").desc(), F.col("course_id").asc()], k,
                ["course_id", "course_name", "profit"])


def top_courses_by_rating(assessments: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    rated = course_ratings(assessments).where(F.col("ratings") > 0).join(
        courses.select("course_id", "course_name"), "course_id", "inner")
    return _top(rated, [F.col("average_rating").desc(), F.col("course_id").asc()], k,
                ["course_id", "course_name", "average_rating", "ratings"])


def profit_by_category(purchases: DataFrame, courses: DataFrame) -> DataFrame:
    cats = costed_purchases(purchases, courses, "inner").groupBy("course_category").agg(*money_aggs())
    out = cats.select("course_category", "revenue", "cost",
                      (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"))
    # One row per category: the grand total is a window over a handful of rows.
    total = F.sum("profit").over(Window.partitionBy())
    return out.select("*", ratio(F.col("profit"), F.nullif(total, F.lit(0))).alias("profit_share"))


def monthly_login_activity(logins: DataFrame) -> DataFrame:
    dated = logins.where(F.col("login_date").isNotNull()).withColumn("month", month_start(F.col("login_date")))
    per = dated.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("login_duration").alias("_s"),
        F.count("login_duration").alias("_k"))
    return monthly_activity_from_partials(per)


def monthly_activity_from_partials(per: DataFrame) -> DataFrame:
    """Monthly activity from per-(month, customer) session counts and minute sums."""
    return per.groupBy("month").agg(
        F.sum("_c").cast("long").alias("sessions"),
        F.count("customer_id").alias("active_customers"),
        F.sum("_s").cast("long").alias("total_minutes"),
        ratio(F.sum("_s"), F.nullif(F.sum("_k"), F.lit(0))).alias("avg_duration"))


def course_engagement_summary(courses: DataFrame, purchases: DataFrame, logins: DataFrame,
                              assessments: DataFrame) -> DataFrame:
    sales = (purchases.where(F.col("course_id").isNotNull())
             .groupBy("course_id", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("course_id").agg(F.sum("_n").alias("sales"), F.count("customer_id").alias("buyers")))
    sessions = (logins.where(F.col("course_id").isNotNull()).groupBy("course_id")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.avg(F.col("login_duration").cast("double")).alias("avg_session_duration")))
    assess = (assessments.where(F.col("course_id").isNotNull()).groupBy("course_id")
              .agg(F.count(F.lit(1)).alias("assessments"),
                   F.count("completion_date").alias("completed"),
                   ratio(F.sum("completion_rate"), F.nullif(F.count("completion_rate"), F.lit(0)))
                   .alias("avg_completion_rate"),
                   ratio(F.sum("rating"), F.nullif(F.count("rating"), F.lit(0))).alias("avg_rating")))
    joined = (courses.select("course_id").join(sales, "course_id", "left")
              .join(sessions, "course_id", "left").join(assess, "course_id", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "course_id", F.coalesce(F.col("sales").cast("long"), zero).alias("sales"),
        F.coalesce("buyers", zero).alias("buyers"), F.coalesce("sessions", zero).alias("sessions"),
        "avg_session_duration", F.coalesce("assessments", zero).alias("assessments"),
        F.coalesce("completed", zero).alias("completed"), "avg_completion_rate", "avg_rating")


def purchase_activity(purchases: DataFrame, logins: DataFrame, assessments: DataFrame) -> DataFrame:
    keys = ["customer_id", "course_id"]
    bought = purchases.select("purchase_id", *keys, "purchase_date").dropDuplicates(["purchase_id"])
    act = (logins.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull())
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"),
                               F.sum("login_duration").alias("minutes"),
                               F.min("login_date").alias("first_login_date")))
    best = (assessments.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull())
            .groupBy(*keys).agg(F.max("completion_rate").alias("best_completion_rate")))
    joined = bought.join(act, keys, "left").join(best, keys, "left")
    return joined.select(
        "purchase_id", *keys, "purchase_date",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        "first_login_date", "best_completion_rate")


def cohort_repeat_by_join_quarter(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    cohorts = (customers.groupBy("customer_id").agg(F.min("joining_date").alias("_j"))
               .where(F.col("_j").isNotNull())
               .select("customer_id", quarter_label(F.col("_j")).alias("join_quarter")))
    sizes = cohorts.groupBy("join_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    buys = (purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
            .select("customer_id", quarter_label(F.col("purchase_date")).alias("purchase_quarter"))
            .distinct())
    counts = (buys.join(cohorts, "customer_id", "inner")
              .groupBy("join_quarter", "purchase_quarter").agg(F.count(F.lit(1)).alias("buyers")))
    out = counts.join(sizes, "join_quarter", "inner")
    return out.select("join_quarter", "purchase_quarter", "cohort_size", "buyers",
                      ratio(F.col("buyers"), F.col("cohort_size")).alias("buyer_share"))


# -------------------------------------------------------------- any grouping

def _grouped_rows(rows: DataFrame, date: str, by: Sequence[str], segmentation: DataFrame | None) -> DataFrame:
    """``rows`` with the grouping columns asked for, without rows that lack one of them."""
    if "month" in by:
        rows = rows.withColumn("month", month_start(F.col(date)))
    if "quarter" in by:
        rows = rows.withColumn("quarter", quarter_label(F.col(date)))
    if "segment" in by:
        rows = rows.join(segmentation.select("customer_id", "segment"), "customer_id")
    return rows.dropna(subset=list(by)) if by else rows


def measures_by(by: Sequence[str], purchases: DataFrame, courses: DataFrame, assessments: DataFrame,
                segmentation: DataFrame | None = None) -> DataFrame:
    """Money, buyer, rating and completion measures by any mix of ``GROUPINGS``, or overall.

    Purchases count in the period of their date, assessments in that of their
    completion. Rows without a value for a grouping are left out. The completion
    rate is the mean over customers of their means within the group, rounded to
    two places; the miscompletion rate is what it lacks to 1. ``segmentation`` is
    needed only to group by segment.
    """
    if unknown := set(by) - set(GROUPINGS):
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {GROUPINGS}")
    sold = _grouped_rows(costed_purchases(purchases, courses), "purchase_date", by, segmentation)
    money = sold.groupBy(*by).agg(*money_aggs()).select("*", *profit_cols())
    if "course_category" in by:
        assessments = assessments.join(courses.select("course_id", "course_category"), "course_id")
    learners = _grouped_rows(assessments, "completion_date", by, segmentation).groupBy(*by, "customer_id").agg(
        F.sum("rating").alias("_rating"), F.count("rating").alias("_ratings"),
        exact_mean(F.sum("completion_rate"), F.count("completion_rate"), 2, "decimal(3,2)").alias("_completion"))
    completion = F.avg(F.when(F.col("customer_id").isNotNull(), F.col("_completion").cast("double")))
    learning = learners.groupBy(*by).agg(
        ratio(F.sum("_rating"), F.sum("_ratings")).alias("average_rating"),
        completion.alias("avg_completion_rate"), (1 - completion).alias("avg_miscompletion_rate"))

    # Each part has one row per group, so the largest value of a column is its only one.
    parts = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [money, buyer_counts(sold, by), learning])
    amounts = ["revenue", "cost", "profit", "purchases", "buyers", "returning_customers", "new_customers"]
    rest = ["profit_margin", "repeat_purchase_rate", "average_rating", "avg_completion_rate", "avg_miscompletion_rate"]
    return parts.groupBy(*by).agg(*[F.max(c).alias(c) for c in amounts + rest]).fillna(0, amounts)


# --------------------------------------------------------------- per segment

def _customer_money(purchases: DataFrame, courses: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (costed_purchases(purchases.where(F.col("customer_id").isNotNull()), courses)
            .groupBy("customer_id", *keys)
            .agg(F.sum("amount_paid").alias("_rev"), F.sum("_cost").alias("_cost_sum")))


def segment_monthly_profit(segmentation: DataFrame, purchases: DataFrame, courses: DataFrame) -> DataFrame:
    dated = _dated(purchases, month_start(F.col("purchase_date")), "month")
    per = _customer_money(dated, courses, ["month"]).join(
        segmentation.select("customer_id", "segment"), "customer_id", "inner")
    out = per.groupBy("segment", "month").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_cost_sum"), F.lit(0)).cast(MONEY).alias("cost"),
        F.count(F.lit(1)).alias("buyers"))
    return out.select("segment", "month", "revenue", "cost",
                      (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"), "buyers")


def segment_transition_profit(moves: DataFrame, purchases: DataFrame, courses: DataFrame, to_date: str) -> DataFrame:
    """Customers and profit per pair of ``from_segment`` and ``to_segment`` in ``moves``.

    Profit is that of all the customers' purchases up to ``to_date``; amounts and
    costs that are not known add nothing.
    """
    bought = purchases.where(F.col("customer_id").isNotNull() & (F.col("purchase_date") <= to_date_col(to_date)))
    # Units sold per customer and course first, so that the catalogue meets fewer rows.
    per = bought.groupBy("customer_id", "course_id").agg(
        F.sum("amount_paid").alias("_rev"), F.count(F.lit(1)).alias("_sold"))
    cost = courses.select("course_id", F.col("cogs_per_sale").alias("_unit_cost"))
    per = per.join(cost, "course_id", "left").groupBy("customer_id").agg(
        F.sum("_rev").alias("_rev"), F.sum(F.col("_unit_cost") * F.col("_sold")).alias("_cost_sum"))
    profit = F.coalesce(F.sum("_rev"), F.lit(0)) - F.coalesce(F.sum("_cost_sum"), F.lit(0))
    return moves.join(per, "customer_id", "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), profit.cast(MONEY).alias("profit"))


def segment_category_profit(segmentation: DataFrame, purchases: DataFrame, courses: DataFrame) -> DataFrame:
    sold = costed_purchases(purchases.where(F.col("customer_id").isNotNull()), courses, "inner")
    per = (sold.groupBy("customer_id", "course_category")
           .agg(F.sum("amount_paid").alias("_rev"), F.sum("_cost").alias("_cost_sum"))
           .join(segmentation.select("customer_id", "segment"), "customer_id", "inner"))
    profit = (F.coalesce(F.sum("_rev"), F.lit(0)) - F.coalesce(F.sum("_cost_sum"), F.lit(0))).cast(MONEY)
    out = per.groupBy("segment", "course_category").agg(profit.alias("profit"))
    total = F.sum("profit").over(Window.partitionBy("segment"))
    return out.select("*", ratio(F.col("profit"), F.nullif(total, F.lit(0))).alias("profit_share"))


def customer_segments_page(segmentation: DataFrame, purchases: DataFrame, courses: DataFrame,
                           logins: DataFrame) -> DataFrame:
    seg = segmentation.select("customer_id", "segment", "avg_completion_rate", "avg_rating",
                              "days_since_last_purchase", "late_avg_duration")
    money = _customer_money(purchases, courses)
    visits = (logins.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_logins")))
    per = seg.join(money, "customer_id", "left").join(visits, "customer_id", "left")
    profit = (F.coalesce(F.sum("_rev"), F.lit(0)) - F.coalesce(F.sum("_cost_sum"), F.lit(0))).cast(MONEY)
    bys = per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), profit.alias("profit"),
        F.avg(F.col("avg_completion_rate").cast("double")).alias("avg_completion_rate"),
        F.avg(F.col("avg_rating").cast("double")).alias("avg_rating"),
        F.avg(F.col("days_since_last_purchase").cast("double")).alias("avg_recency"),
        F.avg("late_avg_duration").alias("avg_session_duration"),
        ratio(F.sum("_logins"), F.nullif(F.count("_logins"), F.lit(0))).alias("logins_per_user"))
    minutes = logins.agg(F.sum("login_duration").alias("_m"), F.count_distinct("login_id").alias("_ids"))
    people = visits.agg(F.sum("_logins").alias("_rows"), F.count(F.lit(1)).alias("_people"))
    platform = _one_row(minutes).join(_one_row(people), "_k", "inner").select(
        "_k", ratio(F.col("_m"), F.nullif(F.col("_ids"), F.lit(0))).alias("platform_session_duration"),
        ratio(F.col("_rows"), F.nullif(F.col("_people"), F.lit(0))).alias("platform_logins_per_user"))
    total = F.sum("profit").over(Window.partitionBy())
    out = _one_row(bys).join(F.broadcast(platform), "_k", "left")
    return out.select("segment", "customers", "profit",
                      ratio(F.col("profit"), F.nullif(total, F.lit(0))).alias("profit_share"),
                      "avg_completion_rate", "avg_rating", (F.lit(5.0) - F.col("avg_rating")).alias("rating_gap"),
                      "avg_recency", "avg_session_duration", "logins_per_user",
                      "platform_session_duration", "platform_logins_per_user")


# DuckDB statements over the platform views.
_COSTED = """costed AS (
    SELECT p.*, c.cogs_per_sale AS cost_each, c.course_category
    FROM purchases p LEFT JOIN courses c ON p.course_id = c.course_id
)"""

EXECUTIVE_KPIS_SQL = f"""
WITH {_COSTED}, m AS (
    SELECT CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_revenue,
           CAST(coalesce(sum(cost_each), 0) AS DECIMAL(22,2)) AS total_cost,
           count(*) AS total_purchases
    FROM costed
), b AS (
    SELECT count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS ret
    FROM (SELECT customer_id, count(*) AS n FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1)
)
SELECT total_revenue, total_cost, CAST(total_revenue - total_cost AS DECIMAL(22,2)) AS total_profit,
       CAST(total_revenue - total_cost AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) AS profit_margin,
       (SELECT avg(CAST(rating AS DOUBLE)) FROM assessments) AS average_rating,
       CAST(NULLIF(ret, 0) AS DOUBLE) / buyers AS repeat_purchase_rate,
       total_purchases
FROM m, b
"""

_MONTHLY_BUYERS = """buyers AS (
    SELECT month, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS returning_customers,
           count(*) FILTER (WHERE n = 1) AS new_customers
    FROM (SELECT date_trunc('month', purchase_date)::DATE AS month, customer_id, count(*) AS n
          FROM purchases WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
    GROUP BY month
)"""

KPIS_BY_MONTH_SQL = f"""
WITH {_COSTED}, money AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month,
           CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(cost_each), 0) AS DECIMAL(22,2)) AS cost, count(*) AS purchases
    FROM costed WHERE purchase_date IS NOT NULL GROUP BY 1
), {_MONTHLY_BUYERS}, j AS (
    SELECT m.month, revenue, cost, CAST(revenue - cost AS DECIMAL(22,2)) AS profit,
           CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS profit_margin, purchases,
           coalesce(b.buyers, 0) AS buyers, coalesce(b.returning_customers, 0) AS returning_customers,
           coalesce(b.new_customers, 0) AS new_customers,
           CAST(NULLIF(b.returning_customers, 0) AS DOUBLE) / b.buyers AS repeat_purchase_rate
    FROM money m LEFT JOIN buyers b ON m.month = b.month
)
SELECT j.*, p.new_customers AS prev_new_customers
FROM j LEFT JOIN j p ON p.month = j.month - INTERVAL 1 MONTH
"""

MONTHLY_TREND_VS_TARGET_SQL = f"""
WITH {_COSTED}, m AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month,
           CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(amount_paid), 0) - coalesce(sum(cost_each), 0) AS DECIMAL(22,2)) AS profit,
           count(*) AS purchases
    FROM costed WHERE purchase_date IS NOT NULL GROUP BY 1
), j AS (
    SELECT m.*, p.revenue AS prev_revenue, p.profit AS prev_profit, p.purchases AS prev_purchases,
           CAST(p.revenue AS DOUBLE) * 1.1 AS revenue_target, CAST(p.profit AS DOUBLE) * 1.1 AS profit_target,
           CAST(p.purchases AS DOUBLE) * 1.1 AS purchases_target
    FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(revenue_target, 0) - 1 AS revenue_gap,
       CAST(profit AS DOUBLE) / NULLIF(profit_target, 0) - 1 AS profit_gap,
       CAST(purchases AS DOUBLE) / NULLIF(purchases_target, 0) - 1 AS purchases_gap
FROM j
"""

AVERAGE_RATING_BY_MONTH_SQL = """
WITH m AS (
    SELECT date_trunc('month', completion_date)::DATE AS month, count(rating) AS ratings,
           avg(CAST(rating AS DOUBLE)) AS average_rating
    FROM assessments WHERE completion_date IS NOT NULL GROUP BY 1
)
SELECT m.*, p.average_rating AS prev_avg_rating
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
"""

_MONTHLY_RATES = f"""{_MONTHLY_BUYERS}, rates AS (
    SELECT month, CAST(NULLIF(returning_customers, 0) AS DOUBLE) / buyers AS repeat_purchase_rate FROM buyers
), months AS (
    SELECT DISTINCT date_trunc('month', purchase_date)::DATE AS month FROM purchases WHERE purchase_date IS NOT NULL
), r AS (
    SELECT months.month, rates.repeat_purchase_rate FROM months LEFT JOIN rates ON months.month = rates.month
)"""

MONTHLY_RETENTION_CHANGE_SQL = f"""
WITH {_MONTHLY_RATES}
SELECT r.month, r.repeat_purchase_rate, p.repeat_purchase_rate AS prev_repeat_rate,
       100.0 * (r.repeat_purchase_rate - p.repeat_purchase_rate) AS change_points
FROM r LEFT JOIN r p ON p.month = r.month - INTERVAL 1 MONTH
"""

AVG_MONTHLY_REPEAT_RATE_SQL = f"""
WITH {_MONTHLY_RATES}
SELECT avg(repeat_purchase_rate) AS avg_monthly_repeat_rate, count(repeat_purchase_rate) AS months FROM r
"""

NEW_VS_RETURNING_BY_QUARTER_SQL = """
WITH per AS (
    SELECT CAST(year(purchase_date) AS VARCHAR) || '-Q' || CAST(quarter(purchase_date) AS VARCHAR) AS quarter,
           customer_id, count(*) AS n
    FROM purchases WHERE purchase_date IS NOT NULL GROUP BY 1, 2
), q AS (
    SELECT quarter, count(customer_id) AS buyers,
           count(customer_id) FILTER (WHERE n = 1) AS new_customers,
           count(customer_id) FILTER (WHERE n > 1) AS returning_customers
    FROM per GROUP BY quarter
)
SELECT quarter, buyers, new_customers, returning_customers,
       CAST(new_customers AS DOUBLE) / NULLIF(buyers, 0) AS new_share,
       CAST(returning_customers AS DOUBLE) / NULLIF(buyers, 0) AS returning_share
FROM q
"""

_COURSE_MONEY = """cm AS (
    SELECT p.course_id, CAST(coalesce(sum(p.amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(c.cogs_per_sale), 0) AS DECIMAL(22,2)) AS cost, count(*) AS purchases
    FROM purchases p JOIN courses c ON p.course_id = c.course_id GROUP BY 1
), cr AS (
    SELECT course_id, count(rating) AS ratings, avg(CAST(rating AS DOUBLE)) AS average_rating
    FROM assessments WHERE course_id IS NOT NULL GROUP BY 1
)"""

KPIS_BY_COURSE_SQL = f"""
WITH {_COURSE_MONEY}
SELECT c.course_id, c.course_name, c.course_category,
       coalesce(cm.revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(cm.cost, 0)::DECIMAL(22,2) AS cost,
       CAST(coalesce(cm.revenue, 0) - coalesce(cm.cost, 0) AS DECIMAL(22,2)) AS profit,
       CAST(coalesce(cm.revenue, 0) - coalesce(cm.cost, 0) AS DOUBLE) / NULLIF(CAST(coalesce(cm.revenue, 0) AS DOUBLE), 0) AS profit_margin,
       coalesce(cm.purchases, 0) AS purchases, cr.average_rating
FROM courses c LEFT JOIN cm ON c.course_id = cm.course_id LEFT JOIN cr ON c.course_id = cr.course_id
"""

TOP_COURSES_BY_PROFIT_SQL = f"""
WITH {_COURSE_MONEY}, t AS (
    SELECT cm.course_id, c.course_name, CAST(revenue - cost AS DECIMAL(22,2)) AS profit
    FROM cm JOIN courses c ON cm.course_id = c.course_id
)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, course_id ASC) AS INTEGER) AS position, course_id, course_name, profit
FROM t ORDER BY profit DESC, course_id ASC LIMIT 5
"""

TOP_COURSES_BY_RATING_SQL = f"""
WITH {_COURSE_MONEY}, t AS (
    SELECT cr.course_id, c.course_name, cr.average_rating, cr.ratings
    FROM cr JOIN courses c ON cr.course_id = c.course_id WHERE cr.ratings > 0
)
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, course_id ASC) AS INTEGER) AS position,
       course_id, course_name, average_rating, ratings
FROM t ORDER BY average_rating DESC, course_id ASC LIMIT 5
"""

PROFIT_BY_CATEGORY_SQL = """
WITH c AS (
    SELECT co.course_category, CAST(coalesce(sum(p.amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(co.cogs_per_sale), 0) AS DECIMAL(22,2)) AS cost
    FROM purchases p JOIN courses co ON p.course_id = co.course_id GROUP BY 1
), d AS (SELECT *, CAST(revenue - cost AS DECIMAL(22,2)) AS profit FROM c)
SELECT *, CAST(profit AS DOUBLE) / NULLIF(CAST(sum(profit) OVER () AS DOUBLE), 0) AS profit_share FROM d
"""

MONTHLY_LOGIN_ACTIVITY_SQL = """
SELECT date_trunc('month', login_date)::DATE AS month, count(*) AS sessions,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(login_duration) AS BIGINT) AS total_minutes,
       avg(CAST(login_duration AS DOUBLE)) AS avg_duration
FROM logins WHERE login_date IS NOT NULL GROUP BY 1
"""

COURSE_ENGAGEMENT_SUMMARY_SQL = """
WITH s AS (SELECT course_id, count(*) AS sales, count(DISTINCT customer_id) AS buyers FROM purchases GROUP BY 1),
l AS (SELECT course_id, count(*) AS sessions, avg(CAST(login_duration AS DOUBLE)) AS avg_session_duration FROM logins GROUP BY 1),
a AS (SELECT course_id, count(*) AS assessments, count(completion_date) AS completed,
             avg(CAST(completion_rate AS DOUBLE)) AS avg_completion_rate, avg(CAST(rating AS DOUBLE)) AS avg_rating
      FROM assessments GROUP BY 1)
SELECT c.course_id, coalesce(s.sales, 0) AS sales, coalesce(s.buyers, 0) AS buyers,
       coalesce(l.sessions, 0) AS sessions, l.avg_session_duration,
       coalesce(a.assessments, 0) AS assessments, coalesce(a.completed, 0) AS completed,
       a.avg_completion_rate, a.avg_rating
FROM courses c LEFT JOIN s ON c.course_id = s.course_id LEFT JOIN l ON c.course_id = l.course_id
LEFT JOIN a ON c.course_id = a.course_id
"""

PURCHASE_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, customer_id, course_id, purchase_date FROM purchases),
l AS (SELECT customer_id, course_id, count(*) AS sessions, sum(login_duration) AS minutes,
             min(login_date) AS first_login_date FROM logins GROUP BY 1, 2),
a AS (SELECT customer_id, course_id, max(completion_rate) AS best_completion_rate FROM assessments GROUP BY 1, 2)
SELECT b.purchase_id, b.customer_id, b.course_id, b.purchase_date,
       coalesce(l.sessions, 0) AS sessions, CAST(coalesce(l.minutes, 0) AS BIGINT) AS minutes,
       l.first_login_date, a.best_completion_rate
FROM b LEFT JOIN l ON b.customer_id = l.customer_id AND b.course_id = l.course_id
LEFT JOIN a ON b.customer_id = a.customer_id AND b.course_id = a.course_id
"""

COHORT_REPEAT_BY_JOIN_QUARTER_SQL = """
WITH c AS (
    SELECT customer_id, min(joining_date) AS j FROM customers GROUP BY 1 HAVING min(joining_date) IS NOT NULL
), co AS (
    SELECT customer_id, CAST(year(j) AS VARCHAR) || '-Q' || CAST(quarter(j) AS VARCHAR) AS join_quarter FROM c
), sizes AS (SELECT join_quarter, count(*) AS cohort_size FROM co GROUP BY 1),
b AS (
    SELECT DISTINCT customer_id,
           CAST(year(purchase_date) AS VARCHAR) || '-Q' || CAST(quarter(purchase_date) AS VARCHAR) AS purchase_quarter
    FROM purchases WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL
), x AS (
    SELECT co.join_quarter, b.purchase_quarter, count(*) AS buyers
    FROM b JOIN co ON b.customer_id = co.customer_id GROUP BY 1, 2
)
SELECT x.join_quarter, x.purchase_quarter, s.cohort_size, x.buyers,
       CAST(x.buyers AS DOUBLE) / s.cohort_size AS buyer_share
FROM x JOIN sizes s ON x.join_quarter = s.join_quarter
"""


def course_completion_funnel(courses: DataFrame, purchases: DataFrame, logins: DataFrame,
                             assessments: DataFrame) -> DataFrame:
    """Per catalogue course: its buyers, how many of them logged a session, have an
    assessment and finished the course, and each step's share of the buyers.

    Every fact is first reduced to distinct (customer, course) pairs with flags,
    so the funnel is a join of pair tables, never of rows.
    """
    keys = ["customer_id", "course_id"]

    def pairs(df: DataFrame) -> DataFrame:
        return df.where(F.col("customer_id").isNotNull() & F.col("course_id").isNotNull())

    bought = pairs(purchases).select(*keys).distinct()
    studied = pairs(logins).select(*keys).distinct().withColumn("_login", F.lit(1))
    assessed = (pairs(assessments).groupBy(*keys)
                .agg(F.max(F.when(F.col("completion_date").isNotNull(), 1).otherwise(0)).alias("_done"))
                .withColumn("_assessed", F.lit(1)))
    steps = (bought.join(studied, keys, "left").join(assessed, keys, "left")
             .groupBy("course_id")
             .agg(F.count(F.lit(1)).alias("buyers"), F.count("_login").alias("learners"),
                  F.count("_assessed").alias("assessed"),
                  F.coalesce(F.sum("_done"), F.lit(0)).cast("long").alias("completed")))
    out = courses.select("course_id").join(steps, "course_id", "left")
    zero = F.lit(0).cast("long")
    b = F.coalesce("buyers", zero)
    return out.select(
        "course_id", b.alias("buyers"), F.coalesce("learners", zero).alias("learners"),
        F.coalesce("assessed", zero).alias("assessed"), F.coalesce("completed", zero).alias("completed"),
        ratio(F.col("learners"), F.nullif(b, zero)).alias("learner_share"),
        ratio(F.col("completed"), F.nullif(b, zero)).alias("completion_share"))


COURSE_COMPLETION_FUNNEL_SQL = """
WITH b AS (SELECT DISTINCT customer_id, course_id FROM purchases WHERE customer_id IS NOT NULL AND course_id IS NOT NULL),
l AS (SELECT DISTINCT customer_id, course_id FROM logins WHERE customer_id IS NOT NULL AND course_id IS NOT NULL),
a AS (SELECT customer_id, course_id, max(CASE WHEN completion_date IS NOT NULL THEN 1 ELSE 0 END) AS done
      FROM assessments WHERE customer_id IS NOT NULL AND course_id IS NOT NULL GROUP BY 1, 2),
s AS (
    SELECT b.course_id, count(*) AS buyers, count(l.customer_id) AS learners, count(a.customer_id) AS assessed,
           CAST(coalesce(sum(a.done), 0) AS BIGINT) AS completed
    FROM b LEFT JOIN l ON b.customer_id = l.customer_id AND b.course_id = l.course_id
    LEFT JOIN a ON b.customer_id = a.customer_id AND b.course_id = a.course_id
    GROUP BY b.course_id
)
SELECT c.course_id, coalesce(s.buyers, 0) AS buyers, coalesce(s.learners, 0) AS learners,
       coalesce(s.assessed, 0) AS assessed, coalesce(s.completed, 0) AS completed,
       CAST(s.learners AS DOUBLE) / NULLIF(coalesce(s.buyers, 0), 0) AS learner_share,
       CAST(s.completed AS DOUBLE) / NULLIF(coalesce(s.buyers, 0), 0) AS completion_share
FROM courses c LEFT JOIN s ON c.course_id = s.course_id
"""
