"""Rule-based customer segments built on RFM scores and behaviour features.

A buyer's RFM scores are joined (left) with the completion/rating means, the
session engagement and the two trend signals, and the first matching rule
names the segment:

1. Champion: r >= 4, f >= 4, completion >= 0.75 and engagement >= 1.0
2. Collector: f >= 3 and completion < 0.55
3. At Risk: f >= 3 and any of r <= 2, late session mean < 0.75 x early mean,
   late rating mean < early rating mean - 0.5
4. Loyal: r >= 3, f >= 3 and completion >= 0.55
5. New: r = 5 and f <= 2
6. Hibernating: everyone else

A comparison with a NULL feature does not match. The trend tests compare the
exact means by cross-multiplying sums and counts.

Snapshots (the segmentation as it stood on earlier dates) reuse the same code:
the facts are tagged with every snapshot date they belong to and ``by`` makes
each snapshot an independent group, so all snapshots are computed in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.dates import to_date_col
from coursepulse.operators.behavior import (CUSTOMER_BEHAVIOR_SQL, ENGAGEMENT_RATIO_SQL,
                                            assessment_sums, behavior_from_sums,
                                            customer_behavior, engagement_from_sums, engagement_stats,
                                            rating_trend_stats, session_trend_stats)
from coursepulse.operators.rfm import DEFAULT_AS_OF, RFM_COLUMNS, RFM_SCORES_SQL, rfm_scores

SEGMENTS = ["Champion", "Collector", "At Risk", "Loyal", "New", "Hibernating"]

SEGMENTATION_COLUMNS = RFM_COLUMNS + [
    "avg_completion_rate", "avg_rating", "total_sessions", "engagement_ratio",
    "early_avg_duration", "late_avg_duration", "early_avg_rating", "late_avg_rating", "segment"]


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds of the segment rules (defaults as documented above)."""
    champion_min_r: int = 4
    champion_min_f: int = 4
    champion_min_completion: str = "0.75"
    champion_min_engagement: float = 1.0
    active_min_f: int = 3
    collector_max_completion: str = "0.55"
    at_risk_max_r: int = 2
    duration_drop_num: int = 3      # late < (num/den) x early
    duration_drop_den: int = 4
    rating_drop: str = "0.5"        # late < early - rating_drop
    loyal_min_r: int = 3
    loyal_min_completion: str = "0.55"
    new_r: int = 5
    new_max_f: int = 2


def _dec(value: str) -> Column:
    return F.lit(value).cast("decimal(10,4)")


def duration_drop(stats_prefix: str = "", rules: SegmentRules = SegmentRules()) -> Column:
    """late mean < num/den x early mean, exactly, both means non-NULL."""
    wide = "decimal(38,0)"
    es, ec = F.col(f"{stats_prefix}early_sum"), F.col(f"{stats_prefix}early_cnt")
    ls, lc = F.col(f"{stats_prefix}late_sum"), F.col(f"{stats_prefix}late_cnt")
    lhs = F.lit(rules.duration_drop_den).cast(wide) * ls.cast(wide) * ec.cast(wide)
    rhs = F.lit(rules.duration_drop_num).cast(wide) * es.cast(wide) * lc.cast(wide)
    return F.when((ec > 0) & (lc > 0), lhs < rhs)


def rating_drop(stats_prefix: str = "", rules: SegmentRules = SegmentRules()) -> Column:
    """late mean < early mean - gap, exactly, both means non-NULL.

    With e = es/ec and l = ls/lc: l < e - gap  <=>  ls*ec < es*lc - gap*ec*lc.
    """
    es, ec = F.col(f"{stats_prefix}early_sum"), F.col(f"{stats_prefix}early_cnt")
    ls, lc = F.col(f"{stats_prefix}late_sum"), F.col(f"{stats_prefix}late_cnt")
    ecd, lcd = ec.cast("decimal(20,0)"), lc.cast("decimal(20,0)")
    lhs = ls.cast("decimal(30,1)") * ecd
    rhs = es.cast("decimal(30,1)") * lcd - _dec(rules.rating_drop) * ecd * lcd
    return F.when((ec > 0) & (lc > 0), lhs < rhs)


def segment_label(rules: SegmentRules = SegmentRules()) -> Column:
    r, f = F.col("r_score"), F.col("f_score")
    completion, engagement = F.col("avg_completion_rate"), F.col("engagement_ratio")
    at_risk_signal = ((r <= rules.at_risk_max_r)
                      | F.coalesce(F.col("_duration_drop"), F.lit(False))
                      | F.coalesce(F.col("_rating_drop"), F.lit(False)))
    return (F.when((r >= rules.champion_min_r) & (f >= rules.champion_min_f)
                   & (completion >= _dec(rules.champion_min_completion))
                   & (engagement >= F.lit(rules.champion_min_engagement)), F.lit("Champion"))
             .when((f >= rules.active_min_f) & (completion < _dec(rules.collector_max_completion)),
                   F.lit("Collector"))
             .when((f >= rules.active_min_f) & at_risk_signal, F.lit("At Risk"))
             .when((r >= rules.loyal_min_r) & (f >= rules.active_min_f)
                   & (completion >= _dec(rules.loyal_min_completion)), F.lit("Loyal"))
             .when((r == rules.new_r) & (f <= rules.new_max_f), F.lit("New"))
             .otherwise(F.lit("Hibernating")))


def _assemble(rfm: DataFrame, behavior: DataFrame, engagement: DataFrame, sessions: DataFrame,
              ratings: DataFrame, g: Sequence[str], rules: SegmentRules) -> DataFrame:
    sessions = sessions.select(
        *g, "early_avg_duration", "late_avg_duration",
        *[F.col(c).alias(f"_st_{c}") for c in ("early_sum", "early_cnt", "late_sum", "late_cnt")])
    ratings = ratings.select(
        *g, "early_avg_rating", "late_avg_rating",
        *[F.col(c).alias(f"_rt_{c}") for c in ("early_sum", "early_cnt", "late_sum", "late_cnt")])
    joined = (rfm.join(behavior, g, "left").join(engagement, g, "left")
                 .join(sessions, g, "left").join(ratings, g, "left"))
    flagged = joined.select("*", duration_drop("_st_", rules).alias("_duration_drop"),
                            rating_drop("_rt_", rules).alias("_rating_drop"))
    return flagged.withColumn("segment", segment_label(rules))


def segmentation_features(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                          as_of=DEFAULT_AS_OF, by: Sequence[str] = (),
                          rules: SegmentRules = SegmentRules()) -> DataFrame:
    """RFM scores with every feature, the exact trend sums and the segment."""
    g = [*by, "customer_id"]
    return _assemble(rfm_scores(purchases, as_of, by=by), customer_behavior(assessments, by),
                     engagement_stats(logins, by),
                     session_trend_stats(logins, by), rating_trend_stats(purchases, assessments, by), g, rules)


def customer_segmentation(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                          as_of=DEFAULT_AS_OF, by: Sequence[str] = (),
                          rules: SegmentRules = SegmentRules()) -> DataFrame:
    """One row per purchasing customer: RFM scores, behaviour features, segment."""
    feats = segmentation_features(purchases, assessments, logins, as_of, by, rules)
    return feats.select(*by, *SEGMENTATION_COLUMNS)


def at_risk_signals(features: DataFrame) -> DataFrame:
    """For each At Risk customer, which warning signals hold (from segmentation_features)."""
    return (features.where(F.col("segment") == "At Risk")
            .select("customer_id",
                    (F.col("r_score") <= SegmentRules().at_risk_max_r).alias("absent"),
                    F.coalesce(F.col("_duration_drop"), F.lit(False)).alias("duration_drop"),
                    F.coalesce(F.col("_rating_drop"), F.lit(False)).alias("rating_drop")))


def segment_distribution(segmentation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Customers per non-empty segment and their percentage (2 places, half up)."""
    counts = segmentation.groupBy(*by, "segment").agg(F.count(F.lit(1)).alias("segment_count"))
    # At most six segments per group: the total is a window over a handful of rows.
    total = F.sum("segment_count").over(Window.partitionBy(*by))
    pct = F.round(F.col("segment_count").cast("decimal(20,0)") * 100
                  / total.cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    return counts.select(*by, "segment", "segment_count", pct.alias("segment_percentage"))


def sample_customers_by_segment(segmentation: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``n`` customers per segment, drawn uniformly without replacement.

    Each customer gets a pseudo-random key from a seeded hash of its id; the
    sample of a segment is its ``n`` smallest keys, which is a uniform draw and
    is the same for the same seed and input. A segment may hold a third of all
    customers: Spark applies the ``row_number() <= n`` limit per map partition
    before the shuffle (a partial window group limit), so each segment's final
    ranking sees at most n rows per input partition.
    """
    key = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = segmentation.select("customer_id", "segment", key.alias("_key"))
    order = Window.partitionBy("segment").orderBy(F.col("_key"), F.col("customer_id"))
    return (keyed.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= n).select("customer_id", "segment"))


SNAPSHOT = "snapshot_date"


def _spread(df: DataFrame, snaps: Column, first: str) -> DataFrame:
    """Repeat each row for every snapshot from its first visible one on."""
    return df.select("*", F.explode(snaps).alias(SNAPSHOT)).where(F.col(first) <= F.col(SNAPSHOT))


def snapshot_segmentation(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                          dates: Sequence[str], rules: SegmentRules = SegmentRules()) -> DataFrame:
    """The segmentation as it stood at each date in ``dates``, all in one pass.

    The snapshot at D uses purchases and logins dated on or before D and
    assessments unfinished or completed by D, with as_of = D. No fact row is
    repeated per snapshot: per-buyer purchase figures and login and assessment
    sums are taken per (customer[, course], first snapshot that sees them). These
    sums are brought together by customer before they are spread over the later
    snapshots, so the spread rows are added up where they arise. Both trends look up each
    snapshot in the running totals of a customer's days.
    """
    by = [SNAPSHOT]
    g = [*by, "customer_id"]
    days = [F.lit(d).cast("date") for d in sorted(dates)]
    snaps = F.array(*days)

    def first_snapshot(date_col: str) -> Column:
        return F.coalesce(*[F.when(F.col(date_col) <= d, d) for d in days])

    def spread_by_customer(sums: DataFrame) -> DataFrame:
        return _spread(sums.where(F.col("customer_id").isNotNull()).repartition("customer_id"), snaps, "_first")

    def login_sums(*keys: str) -> DataFrame:
        return (logins.where(F.col("course_id").isNotNull() & F.col("login_date").isNotNull())
                .groupBy(*keys, first_snapshot("login_date").alias("_first"))
                .agg(F.sum("login_duration").alias("_s"), F.count("login_duration").alias("_k"), F.count(F.lit(1)).alias("_t"))
                .where(F.col("_first").isNotNull()))

    course_sums = (_spread(login_sums("course_id"), snaps, "_first").groupBy(SNAPSHOT, "course_id")
                   .agg(F.sum("_s").alias("_cs"), F.sum("_k").alias("_ck")))

    # Unfinished assessments are visible from the first snapshot on.
    assessed_first = F.when(F.col("completion_date").isNull(), F.element_at(snaps, 1)) \
                      .otherwise(first_snapshot("completion_date"))
    assessment_buckets = (assessment_sums(assessments.withColumn("_first", assessed_first),
                                          ["customer_id", "course_id", "_first"])
                          .where(F.col("_first").isNotNull()))

    bought_first = first_snapshot("purchase_date")
    buyer_buckets = (purchases.where(F.col("customer_id").isNotNull())
                     .groupBy("customer_id", bought_first.alias("_first"))
                     .agg(F.max("purchase_date").alias("_last"), F.count(F.lit(1)).alias("_n"),
                          F.sum("amount_paid").alias("_spent"))
                     .where(F.col("_first").isNotNull()))
    buyer_stats = (spread_by_customer(buyer_buckets).groupBy(SNAPSHOT, "customer_id")
                   .agg(F.max("_last").alias("last_purchase_date"),
                        F.sum("_n").alias("total_purchases"),
                        F.sum("_spent").cast("decimal(22,2)").alias("total_spent")))

    sessions = session_trend_stats(logins, by, days)
    ratings = rating_trend_stats(purchases, assessments, by, snaps, assessment_buckets)
    rfm = rfm_scores(None, F.col(SNAPSHOT), by=by, stats=buyer_stats)
    feats = _assemble(rfm, behavior_from_sums(spread_by_customer(assessment_buckets), by),
                      engagement_from_sums(spread_by_customer(login_sums("customer_id", "course_id")), course_sums, by), sessions, ratings, g, rules)
    return feats.select(*by, *SEGMENTATION_COLUMNS)


def quarter_ends(start_year: int = 2022, end_year: int = 2024) -> list[str]:
    ends = ["03-31", "06-30", "09-30", "12-31"]
    return [f"{y}-{e}" for y in range(start_year, end_year + 1) for e in ends]


def segmentation_history(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                         dates: Sequence[str]) -> DataFrame:
    """Segment sizes of the segmentation as of each date in ``dates``."""
    seg = snapshot_segmentation(purchases, assessments, logins, dates)
    return seg.groupBy("snapshot_date", "segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_moves(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                  from_date: str = "2024-06-30", to_date: str = "2024-12-31") -> DataFrame:
    """Every customer's segment at from_date and at to_date; 'none' if absent."""
    seg = snapshot_segmentation(purchases, assessments, logins, [from_date, to_date])
    src, dst = to_date_col(from_date), to_date_col(to_date)
    per_customer = seg.groupBy("customer_id").agg(
        F.max(F.when(F.col("snapshot_date") == src, F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("snapshot_date") == dst, F.col("segment"))).alias("to_segment"))
    return per_customer.fillna("none", ["from_segment", "to_segment"])


def segment_migration(purchases: DataFrame, assessments: DataFrame, logins: DataFrame,
                      from_date: str = "2024-06-30", to_date: str = "2024-12-31") -> DataFrame:
    """Customer counts per (segment at from_date, segment at to_date)."""
    moves = segment_moves(purchases, assessments, logins, from_date, to_date)
    return moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def _segmentation_sql() -> str:
    return f"""
WITH rfm AS ({RFM_SCORES_SQL}),
beh AS ({CUSTOMER_BEHAVIOR_SQL}),
eng AS ({ENGAGEMENT_RATIO_SQL}),
lr AS (
    SELECT customer_id, login_duration,
           row_number() OVER (PARTITION BY customer_id ORDER BY login_date ASC NULLS LAST, login_id ASC) AS rk,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM logins WHERE customer_id IS NOT NULL
), st AS (
    SELECT customer_id,
           CAST(sum(CASE WHEN rk <= n // 2 THEN login_duration END) AS HUGEINT) AS es,
           count(CASE WHEN rk <= n // 2 THEN login_duration END) AS ec,
           CAST(sum(CASE WHEN rk > n // 2 THEN login_duration END) AS HUGEINT) AS ls,
           count(CASE WHEN rk > n // 2 THEN login_duration END) AS lc
    FROM lr GROUP BY customer_id
), pr AS (
    SELECT customer_id, course_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date ASC NULLS LAST, purchase_id ASC) AS rk,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM purchases WHERE customer_id IS NOT NULL
), rt AS (
    SELECT a.customer_id,
           sum(CASE WHEN pr.rk <= pr.n // 2 THEN a.rating END) AS es,
           count(CASE WHEN pr.rk <= pr.n // 2 THEN a.rating END) AS ec,
           sum(CASE WHEN pr.rk > pr.n // 2 THEN a.rating END) AS ls,
           count(CASE WHEN pr.rk > pr.n // 2 THEN a.rating END) AS lc
    FROM assessments a JOIN pr ON a.customer_id = pr.customer_id AND a.course_id = pr.course_id
    WHERE a.rating IS NOT NULL GROUP BY a.customer_id
), j AS (
    SELECT rfm.*, beh.avg_completion_rate, beh.avg_rating, eng.total_sessions, eng.engagement_ratio,
           CAST(st.es AS DOUBLE) / NULLIF(st.ec, 0) AS early_avg_duration,
           CAST(st.ls AS DOUBLE) / NULLIF(st.lc, 0) AS late_avg_duration,
           CAST(rt.es AS DOUBLE) / NULLIF(rt.ec, 0) AS early_avg_rating,
           CAST(rt.ls AS DOUBLE) / NULLIF(rt.lc, 0) AS late_avg_rating,
           (st.ec > 0 AND st.lc > 0 AND 4 * st.ls * st.ec < 3 * st.es * st.lc) AS duration_drop,
           (rt.ec > 0 AND rt.lc > 0 AND rt.ls * rt.ec < rt.es * rt.lc - 0.5 * rt.ec * rt.lc) AS rating_drop
    FROM rfm LEFT JOIN beh USING (customer_id) LEFT JOIN eng USING (customer_id)
    LEFT JOIN st USING (customer_id) LEFT JOIN rt USING (customer_id)
)
SELECT customer_id, last_purchase_date, days_since_last_purchase, r_score, total_purchases, f_score,
       total_spent, m_score, rfm_score, avg_completion_rate, avg_rating, total_sessions, engagement_ratio,
       early_avg_duration, late_avg_duration, early_avg_rating, late_avg_rating,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND avg_completion_rate >= 0.75 AND engagement_ratio >= 1.0 THEN 'Champion'
            WHEN f_score >= 3 AND avg_completion_rate < 0.55 THEN 'Collector'
            WHEN f_score >= 3 AND (r_score <= 2 OR coalesce(duration_drop, false) OR coalesce(rating_drop, false)) THEN 'At Risk'
            WHEN r_score >= 3 AND f_score >= 3 AND avg_completion_rate >= 0.55 THEN 'Loyal'
            WHEN r_score = 5 AND f_score <= 2 THEN 'New'
            ELSE 'Hibernating' END AS segment,
       coalesce(duration_drop, false) AS duration_drop, coalesce(rating_drop, false) AS rating_drop
FROM j
"""


_SEGMENTATION_WITH_FLAGS_SQL = _segmentation_sql()

CUSTOMER_SEGMENTATION_SQL = f"""
SELECT * EXCLUDE (duration_drop, rating_drop) FROM ({_SEGMENTATION_WITH_FLAGS_SQL})
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT segment, count(*) AS segment_count FROM ({_SEGMENTATION_WITH_FLAGS_SQL}) GROUP BY segment)
SELECT segment, segment_count,
       CAST(round(CAST(segment_count AS DECIMAL(20,0)) * 100 / sum(segment_count) OVER (), 2) AS DECIMAL(5,2)) AS segment_percentage
FROM c
"""

AT_RISK_SIGNALS_SQL = f"""
SELECT customer_id, r_score <= 2 AS absent, duration_drop, rating_drop
FROM ({_SEGMENTATION_WITH_FLAGS_SQL}) WHERE segment = 'At Risk'
"""

_SEG = f"seg AS ({_SEGMENTATION_WITH_FLAGS_SQL})"

SEGMENT_MONTHLY_PROFIT_SQL = f"""
WITH {_SEG}
SELECT s.segment, date_trunc('month', p.purchase_date)::DATE AS month,
       CAST(coalesce(sum(p.amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(c.cogs_per_sale), 0) AS DECIMAL(22,2)) AS cost,
       CAST(coalesce(sum(p.amount_paid), 0) - coalesce(sum(c.cogs_per_sale), 0) AS DECIMAL(22,2)) AS profit,
       count(DISTINCT p.customer_id) AS buyers
FROM purchases p JOIN seg s ON p.customer_id = s.customer_id
LEFT JOIN courses c ON p.course_id = c.course_id
WHERE p.purchase_date IS NOT NULL
GROUP BY 1, 2
"""

SEGMENT_CATEGORY_PROFIT_SQL = f"""
WITH {_SEG}, x AS (
    SELECT s.segment, c.course_category,
           CAST(coalesce(sum(p.amount_paid), 0) - coalesce(sum(c.cogs_per_sale), 0) AS DECIMAL(22,2)) AS profit
    FROM purchases p JOIN seg s ON p.customer_id = s.customer_id
    JOIN courses c ON p.course_id = c.course_id
    GROUP BY 1, 2
)
SELECT *, CAST(profit AS DOUBLE) / NULLIF(CAST(sum(profit) OVER (PARTITION BY segment) AS DOUBLE), 0) AS profit_share
FROM x
"""

MEASURES_BY_SEGMENT_AND_CATEGORY_SQL = f"""
WITH {_SEG}, sold AS (
    SELECT s.segment, c.course_category, p.customer_id, p.amount_paid, c.cogs_per_sale
    FROM purchases p JOIN seg s ON p.customer_id = s.customer_id JOIN courses c ON p.course_id = c.course_id
    WHERE c.course_category IS NOT NULL
), money AS (
    SELECT segment, course_category, CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(22,2)) AS revenue,
           CAST(coalesce(sum(cogs_per_sale), 0) AS DECIMAL(22,2)) AS cost, count(*) AS purchases
    FROM sold GROUP BY 1, 2
), buyers AS (
    SELECT segment, course_category, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS returning_customers,
           count(*) FILTER (WHERE n = 1) AS new_customers
    FROM (SELECT segment, course_category, customer_id, count(*) AS n FROM sold GROUP BY 1, 2, 3) GROUP BY 1, 2
), learners AS (
    SELECT s.segment, c.course_category, a.customer_id, sum(a.rating) AS r, count(a.rating) AS n,
           floor(CAST(sum(a.completion_rate) AS DOUBLE) / count(a.completion_rate) * 100 + 0.5 + 1e-9) / 100 AS done
    FROM assessments a JOIN seg s ON a.customer_id = s.customer_id JOIN courses c ON a.course_id = c.course_id
    WHERE c.course_category IS NOT NULL GROUP BY 1, 2, 3
), learning AS (
    SELECT segment, course_category, CAST(sum(r) AS DOUBLE) / NULLIF(sum(n), 0) AS average_rating, avg(done) AS done
    FROM learners GROUP BY 1, 2
)
SELECT segment, course_category, coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost,
       coalesce(revenue - cost, 0) AS profit, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
       coalesce(returning_customers, 0) AS returning_customers, coalesce(new_customers, 0) AS new_customers,
       CAST(revenue - cost AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS profit_margin,
       NULLIF(returning_customers, 0) / buyers AS repeat_purchase_rate,
       average_rating, done AS avg_completion_rate, 1 - done AS avg_miscompletion_rate
FROM money FULL JOIN buyers USING (segment, course_category) FULL JOIN learning USING (segment, course_category)
"""

CUSTOMER_SEGMENTS_PAGE_SQL = f"""
WITH {_SEG},
money AS (
    SELECT p.customer_id, sum(p.amount_paid) AS rev, sum(c.cogs_per_sale) AS cost
    FROM purchases p LEFT JOIN courses c ON p.course_id = c.course_id
    WHERE p.customer_id IS NOT NULL GROUP BY 1
), visits AS (
    SELECT customer_id, count(*) AS n FROM logins WHERE customer_id IS NOT NULL GROUP BY 1
), per AS (
    SELECT s.segment, count(*) AS customers,
           CAST(coalesce(sum(m.rev), 0) - coalesce(sum(m.cost), 0) AS DECIMAL(22,2)) AS profit,
           avg(CAST(s.avg_completion_rate AS DOUBLE)) AS avg_completion_rate,
           avg(CAST(s.avg_rating AS DOUBLE)) AS avg_rating,
           avg(CAST(s.days_since_last_purchase AS DOUBLE)) AS avg_recency,
           avg(s.late_avg_duration) AS avg_session_duration,
           CAST(sum(v.n) AS DOUBLE) / NULLIF(count(v.n), 0) AS logins_per_user
    FROM seg s LEFT JOIN money m ON s.customer_id = m.customer_id
    LEFT JOIN visits v ON s.customer_id = v.customer_id
    GROUP BY s.segment
)
SELECT segment, customers, profit,
       CAST(profit AS DOUBLE) / NULLIF(CAST(sum(profit) OVER () AS DOUBLE), 0) AS profit_share,
       avg_completion_rate, avg_rating, 5.0 - avg_rating AS rating_gap, avg_recency, avg_session_duration,
       logins_per_user,
       (SELECT CAST(sum(login_duration) AS DOUBLE) / NULLIF(count(DISTINCT login_id), 0) FROM logins)
           AS platform_session_duration,
       (SELECT CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) FROM logins
        WHERE customer_id IS NOT NULL) AS platform_logins_per_user
FROM per
"""

EXPORT_RESULT_CSV_SQL = f"""
WITH {_SEG}
SELECT 'segmentation' AS table_name, count(*) AS rows_written FROM seg
UNION ALL SELECT 'segment_distribution', count(DISTINCT segment) FROM seg
"""

NIGHTLY_REFRESH_SQL = f"""
WITH {_SEG}
SELECT 'load_raw_tables' AS stage, 5 AS rows_out
UNION ALL SELECT 'validation_report', 10
UNION ALL SELECT 'customer_segmentation', (SELECT count(*) FROM seg)
UNION ALL SELECT 'segment_distribution', (SELECT count(DISTINCT segment) FROM seg)
UNION ALL SELECT 'export_result_csv', 2
"""


def _segmentation_as_of_sql(day: str) -> str:
    """The segmentation statement over the tables as they stood on ``day``."""
    body = _SEGMENTATION_WITH_FLAGS_SQL.replace("DATE '2024-12-31'", f"DATE '{day}'")
    for table, alias in (("purchases", "_sp"), ("assessments", "_sa"), ("logins", "_sl")):
        body = re.sub(rf"\b{table}\b", alias, body)
    return f"""(
WITH _sp AS (SELECT * FROM purchases WHERE purchase_date <= DATE '{day}'),
_sa AS (SELECT * FROM assessments WHERE completion_date IS NULL OR completion_date <= DATE '{day}'),
_sl AS (SELECT * FROM logins WHERE login_date <= DATE '{day}')
SELECT DATE '{day}' AS snapshot_date, customer_id, segment FROM ({body})
)"""


SEGMENTATION_HISTORY_BY_QUARTER_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot_date, segment, count(*) AS customers FROM {_segmentation_as_of_sql(d)} GROUP BY 1, 2"
    for d in quarter_ends(2022, 2024))

SEGMENT_MIGRATION_SQL = f"""
WITH f AS {_segmentation_as_of_sql('2024-06-30')}, t AS {_segmentation_as_of_sql('2024-12-31')}
SELECT coalesce(f.segment, 'none') AS from_segment, coalesce(t.segment, 'none') AS to_segment,
       count(*) AS customers
FROM f FULL OUTER JOIN t ON f.customer_id = t.customer_id
GROUP BY 1, 2
"""
