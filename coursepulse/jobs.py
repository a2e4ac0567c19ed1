"""Ready-to-run jobs: each takes a Spark session and the folder holding the
platform extracts (``<folder>/<table>.parquet``) and returns the result
DataFrame. Jobs whose purpose is to write tables (loading, saving the
segmentation, exports, merges, streams, the nightly run) write into a new
folder under the session's shared checkpoint folder, or into ``out_dir`` when
given, and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import (approx, behavior, campaigns, clustering, cube, engagement, forecast, integrity, lifetime,
                                    measures, profiling, recommend, repair, retention, rfm, segments, study_effect,
                                    validation)
from coursepulse.plans import cleaning, nightly
from coursepulse.session import work_dir
from coursepulse.sources import csv_export, merge, raw_load
from coursepulse.sources.tables import PlatformTables, table_path
from coursepulse.streaming import aggregates, records

AS_OF = rfm.DEFAULT_AS_OF


def _tables(spark: SparkSession, data_dir: str) -> PlatformTables:
    return PlatformTables(spark, data_dir)


# ---------------------------------------------------------------- RFM scoring

def recency_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days since each buyer's last purchase and the 1-5 recency score."""
    return rfm.recency_scores(_tables(spark, data_dir).purchases, as_of)


def frequency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per buyer and the 1-5 frequency tile."""
    return rfm.frequency_scores(_tables(spark, data_dir).purchases)


def monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid per buyer and the 1-5 monetary tile."""
    return rfm.monetary_scores(_tables(spark, data_dir).purchases)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores of every buyer and their sum."""
    return rfm.rfm_scores(_tables(spark, data_dir).purchases, as_of)


def rfm_grid(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers per (recency score, frequency score) cell with mean spend."""
    return rfm.rfm_grid(rfm.rfm_scores(_tables(spark, data_dir).purchases, as_of))


# ---------------------------------------------------------------- behaviour

def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean completion and mean rating per customer, rounded half up."""
    return behavior.customer_behavior(_tables(spark, data_dir).assessments)


def course_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session length per course."""
    return behavior.course_avg_duration(_tables(spark, data_dir).logins)


def engagement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per customer and mean session length relative to the course mean."""
    return behavior.engagement_ratio(_tables(spark, data_dir).logins)


def session_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session length of each customer's earlier and later half of sessions."""
    return behavior.session_trend(_tables(spark, data_dir).logins)


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each customer's earlier and later half of purchases."""
    t = _tables(spark, data_dir)
    return behavior.rating_trend(t.purchases, t.assessments)


# ---------------------------------------------------------------- segmentation

def segmentation_frame(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The segmentation as a lazy DataFrame (not saved)."""
    t = _tables(spark, data_dir)
    return segments.customer_segmentation(t.purchases, t.assessments, t.logins, as_of)


def save_segmentation(spark: SparkSession, data_dir: str, out_path: str,
                      as_of: str = AS_OF) -> DataFrame:
    """Compute the segmentation, write it to ``out_path`` (replacing any earlier
    output) and return the written table."""
    segmentation_frame(spark, data_dir, as_of).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def customer_segmentation(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                          out_path: str | None = None) -> DataFrame:
    """RFM scores enriched with behaviour features and a rule-based segment, saved."""
    return save_segmentation(spark, data_dir, out_path or work_dir(spark, "segmentation"), as_of)


def segment_distribution(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                         out_path: str | None = None) -> DataFrame:
    """Customers per segment and their share, written as a result file."""
    seg = customer_segmentation(spark, data_dir, as_of)
    path = out_path or work_dir(spark, "segment_distribution")
    segments.segment_distribution(seg).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def at_risk_signals(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Which warning signals each At Risk customer shows."""
    t = _tables(spark, data_dir)
    feats = segments.segmentation_features(t.purchases, t.assessments, t.logins, as_of)
    return segments.at_risk_signals(feats)


def sample_customers_by_segment(spark: SparkSession, data_dir: str, n: int = 100,
                                seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to n customers from every segment."""
    return segments.sample_customers_by_segment(segmentation_frame(spark, data_dir), n, seed)


def segment_migration(spark: SparkSession, data_dir: str, from_date: str = "2024-06-30",
                      to_date: str = "2024-12-31") -> DataFrame:
    """How customers moved between segments from one snapshot date to a later one."""
    t = _tables(spark, data_dir)
    return segments.segment_migration(t.purchases, t.assessments, t.logins, from_date, to_date)


def segmentation_history_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes at the end of every quarter from 2022-Q1 to 2024-Q4."""
    t = _tables(spark, data_dir)
    return segments.segmentation_history(t.purchases, t.assessments, t.logins,
                                         segments.quarter_ends(2022, 2024))


# ---------------------------------------------------------------- validation

def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, data_dir)
    return {name: t.table(name) for name in ("courses", "customers", "purchases", "assessments", "logins")}


def login_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins dated strictly before the joining date of their customer."""
    t = _tables(spark, data_dir)
    return validation.login_before_joining(t.customers, t.logins)


def completion_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments completed strictly before the purchase of the same course."""
    t = _tables(spark, data_dir)
    return validation.completion_before_purchase(t.purchases, t.assessments)


def orphan_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins with no purchase of that course by that customer."""
    t = _tables(spark, data_dir)
    return validation.orphan_logins(t.logins, t.purchases)


def orphan_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments with no purchase of that course by that customer."""
    t = _tables(spark, data_dir)
    return validation.orphan_assessments(t.assessments, t.purchases)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One violation count per validation check."""
    t = _tables(spark, data_dir)
    return validation.validation_report(t.customers, t.purchases, t.assessments, t.logins)


# ---------------------------------------------------------------- integrity

def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids held by more than one row of their table."""
    return integrity.duplicate_ids(_all_tables(spark, data_dir))


def repeated_course_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding more than one purchase row for the same course."""
    return integrity.repeated_course_purchases(_tables(spark, data_dir).purchases)


def value_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment values outside their allowed domains."""
    return integrity.value_domain_violations(_tables(spark, data_dir).assessments)


def event_window_violations(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Events outside the allowed time windows."""
    t = _tables(spark, data_dir)
    return integrity.event_window_violations(t.customers, t.purchases, t.logins, t.assessments, days)


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recorded at an amount different from the list price, per course."""
    t = _tables(spark, data_dir)
    return integrity.price_mismatches(t.purchases, t.courses)


def purchases_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases lacking any login or any assessment for the bought course."""
    t = _tables(spark, data_dir)
    return integrity.purchases_without_activity(t.purchases, t.logins, t.assessments)


def course_economics_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses whose profit or cost per sale disagrees with price and margin."""
    return integrity.course_economics_check(_tables(spark, data_dir).courses)


# ---------------------------------------------------------------- profiling

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each of the five tables."""
    return profiling.table_row_counts(_all_tables(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n ids of each table in id order."""
    return profiling.table_preview(_all_tables(spark, data_dir), n)


def describe_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of completion_rate."""
    return profiling.describe_decimal(_tables(spark, data_dir).assessments, "completion_rate")


def describe_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of rating."""
    return profiling.describe_decimal(_tables(spark, data_dir).assessments, "rating")


def completion_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed versus incomplete assessments."""
    return profiling.completion_status_counts(_tables(spark, data_dir).assessments)


def signups_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers joining per calendar quarter."""
    return profiling.signups_by_quarter(_tables(spark, data_dir).customers)


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, purchases, average order value and first and last purchase dates."""
    return profiling.purchase_summary(_tables(spark, data_dir).purchases)


def course_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and completion per course over rated assessments."""
    t = _tables(spark, data_dir)
    return profiling.course_quality(t.assessments, t.courses)


def course_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses ranked by purchases, ties sharing a rank."""
    t = _tables(spark, data_dir)
    return profiling.course_popularity(t.purchases, t.courses)


def inactive_signups(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers who joined but never bought."""
    t = _tables(spark, data_dir)
    return profiling.inactive_signups(t.customers, t.purchases, as_of)


# ---------------------------------------------------------------- measures

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform-wide revenue, cost, profit, margin, rating, repeat rate, purchases."""
    t = _tables(spark, data_dir)
    return measures.executive_kpis(t.purchases, t.courses, t.assessments)


def kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly money, purchases and new versus returning buyers."""
    t = _tables(spark, data_dir)
    return measures.kpis_by_month(t.purchases, t.courses)


def monthly_trend_vs_target(spark: SparkSession, data_dir: str, growth: float = measures.GROWTH) -> DataFrame:
    """Monthly revenue, profit and purchases against growth x the previous month."""
    t = _tables(spark, data_dir)
    return measures.monthly_trend_vs_target(t.purchases, t.courses, growth)


def average_rating_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per month of completion beside the previous month's."""
    return measures.average_rating_by_month(_tables(spark, data_dir).assessments)


def monthly_retention_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat purchase rate and its change in percentage points."""
    return measures.monthly_retention_change(_tables(spark, data_dir).purchases)


def monthly_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit change by new, returned, continuing and lapsed customers."""
    t = _tables(spark, data_dir)
    return retention.monthly_profit_bridge(t.purchases, t.courses)


def time_to_next_purchase(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How many customers have not bought again after how many days."""
    return retention.time_to_next_purchase(_tables(spark, data_dir).purchases, as_of)


def avg_monthly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over months of the monthly repeat purchase rate."""
    return measures.avg_monthly_repeat_rate(_tables(spark, data_dir).purchases)


def kpis_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course money, purchases and average rating."""
    t = _tables(spark, data_dir)
    return measures.kpis_by_course(t.purchases, t.courses, t.assessments)


def measures_by_grouping(spark: SparkSession, data_dir: str,
                         by: Sequence[str] = ("segment", "course_category")) -> DataFrame:
    """All money, buyer, rating and completion measures by any mix of month, quarter, course, category and segment."""
    t = _tables(spark, data_dir)
    segmentation = segmentation_frame(spark, data_dir) if "segment" in by else None
    return measures.measures_by(by, t.purchases, t.courses, t.assessments, segmentation)


def dashboard_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, buyer, rating and miscompletion measures for every mix of period, product and segment."""
    t = _tables(spark, data_dir)
    segmentation = save_segmentation(spark, data_dir, work_dir(spark, "segmentation"))
    return cube.dashboard_measures_cube(t.purchases, t.courses, t.assessments, segmentation)


def new_vs_returning_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, one-time versus repeat buyers and their shares."""
    return measures.new_vs_returning_by_quarter(_tables(spark, data_dir).purchases)


def top_courses_by_profit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most profitable courses."""
    t = _tables(spark, data_dir)
    return measures.top_courses_by_profit(t.purchases, t.courses, k)


def top_courses_by_rating(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best-rated courses."""
    t = _tables(spark, data_dir)
    return measures.top_courses_by_rating(t.assessments, t.courses, k)


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per course category and its share."""
    t = _tables(spark, data_dir)
    return measures.profit_by_category(t.purchases, t.courses)


def monthly_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, active customers and mean session length per month."""
    return measures.monthly_login_activity(_tables(spark, data_dir).logins)


def course_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers, sessions, completion and rating per course."""
    t = _tables(spark, data_dir)
    return measures.course_engagement_summary(t.courses, t.purchases, t.logins, t.assessments)


def purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, minutes, first login and best completion following each purchase."""
    t = _tables(spark, data_dir)
    return measures.purchase_activity(t.purchases, t.logins, t.assessments)


def cohort_repeat_by_join_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per later quarter from each joining-quarter cohort."""
    t = _tables(spark, data_dir)
    return measures.cohort_repeat_by_join_quarter(t.customers, t.purchases)


def segment_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, profit and buyers per segment."""
    t = _tables(spark, data_dir)
    return measures.segment_monthly_profit(segmentation_frame(spark, data_dir), t.purchases, t.courses)


def segment_transition_profit(spark: SparkSession, data_dir: str, from_date: str = "2024-06-30",
                              to_date: str = "2024-12-31") -> DataFrame:
    """Profit of customers grouped by their move between segments from one date to a later one."""
    t = _tables(spark, data_dir)
    moves = segments.segment_moves(t.purchases, t.assessments, t.logins, from_date, to_date)
    return measures.segment_transition_profit(moves, t.purchases, t.courses, to_date)


def segment_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per segment and course category with the category's share."""
    t = _tables(spark, data_dir)
    return measures.segment_category_profit(segmentation_frame(spark, data_dir), t.purchases, t.courses)


def customer_segments_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment figures behind the segments dashboard."""
    t = _tables(spark, data_dir)
    return measures.customer_segments_page(segmentation_frame(spark, data_dir), t.purchases,
                                           t.courses, t.logins)


def engagement_after_purchase(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of purchases still studied in each week after the sale, per purchase quarter."""
    t = _tables(spark, data_dir)
    return engagement.engagement_after_purchase(t.purchases, t.logins, as_of)


def study_effect_on_repurchase(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How often customers buy again with and without studying soon after a purchase, per quarter."""
    t = _tables(spark, data_dir)
    return study_effect.study_effect_on_repurchase(t.purchases, t.logins, as_of)


# ---------------------------------------------------------------- approximate

def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sketched distinct buyers per month."""
    return approx.approx_distinct_buyers_by_month(_tables(spark, data_dir).purchases)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of total spend per customer."""
    return approx.approx_spend_quantiles(_tables(spark, data_dir).purchases)


def approx_monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary scores from approximate spend cut points."""
    return approx.approx_monetary_scores(_tables(spark, data_dir).purchases)


def approx_heavy_login_customers(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Accounts producing an outsized share of login sessions."""
    return approx.approx_heavy_login_customers(_tables(spark, data_dir).logins, share)


# ---------------------------------------------------------------- loading, exports, merges

def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tables and quarantine per extract; rows read, written and quarantined."""
    return raw_load.load_raw_tables(spark, data_dir, out_dir or work_dir(spark, "load"))


def export_result_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: str = AS_OF) -> DataFrame:
    """The segmentation and its distribution as quoted CSV; rows written per table."""
    out = out_dir or work_dir(spark, "export")
    seg = save_segmentation(spark, data_dir, f"{out}/segmentation_table", as_of)
    return nightly.export_results(spark, seg, segments.segment_distribution(seg), out)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five tables as CSV files for databases and dashboards; records and bytes written per table."""
    return csv_export.export_tables(spark, _all_tables(spark, data_dir), out_dir or work_dir(spark, "tables_csv"))


def upsert_purchases(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the purchases extract into a purchases table keyed by purchase_id."""
    path = table_path or work_dir(spark, "purchases_table")
    return merge.merge_by_key(spark, path, _tables(spark, data_dir).purchases, "purchase_id")


def upsert_logins(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the logins extract into a logins table keyed by login_id."""
    path = table_path or work_dir(spark, "logins_table")
    return merge.merge_by_key(spark, path, _tables(spark, data_dir).logins, "login_id")


def repair_record_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact tables with misspelt customer and course ids repaired; every id without a match and its repair."""
    tables, out = _all_tables(spark, data_dir), out_dir or work_dir(spark, "repaired")
    repair.unmatched_ids(tables).write.mode("overwrite").parquet(f"{out}/unmatched_ids.parquet")
    report = spark.read.parquet(f"{out}/unmatched_ids.parquet")
    for name in repair.FACTS:
        repair.repair_ids(tables[name], name, report).write.mode("overwrite").parquet(table_path(out, name))
    return report


def clean_platform_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extracts split into clean tables and rows set aside with a reason; rows per table and outcome."""
    return cleaning.clean_tables(spark, _all_tables(spark, data_dir), out_dir or work_dir(spark, "clean_tables"))


def nightly_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                    as_of: str = AS_OF) -> DataFrame:
    """Load, validation, segmentation, distribution and exports in order, restartable."""
    return nightly.nightly_refresh(spark, data_dir, run_dir or work_dir(spark, "nightly"), as_of)


# ---------------------------------------------------------------- streams

def login_activity_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly login activity kept current from the logins extract read as a stream."""
    return aggregates.login_activity_stream(spark, table_path(data_dir, "logins"),
                                            out_dir or work_dir(spark, "login_stream"))


def purchase_revenue_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue, cost, profit and purchases kept current from a purchase stream."""
    return aggregates.purchase_revenue_stream(spark, table_path(data_dir, "purchases"),
                                              _tables(spark, data_dir).courses,
                                              out_dir or work_dir(spark, "revenue_stream"))


def rfm_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer last purchase, purchase rows and spend kept current from a stream."""
    return aggregates.rfm_state_stream(spark, table_path(data_dir, "purchases"),
                                       out_dir or work_dir(spark, "rfm_stream"))


def dedupe_logins_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each login_id passed on once from the logins stream."""
    return records.dedupe_logins_stream(spark, table_path(data_dir, "logins"),
                                        out_dir or work_dir(spark, "dedupe_stream"))


def login_quarantine_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving logins routed to the clean table or to quarantine with a reason."""
    t = _tables(spark, data_dir)
    return records.login_quarantine_stream(spark, table_path(data_dir, "logins"), t.customers, t.purchases,
                                           out_dir or work_dir(spark, "quarantine_stream"))


# ---------------------------------------------------------------- models

def rfm_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means clusters of customers on RFM and behaviour features."""
    return clustering.rfm_kmeans_clusters(segmentation_frame(spark, data_dir), k, seed)


def customer_lifetime_value(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                            horizon_days: int = 90) -> DataFrame:
    """BG/NBD fit: each buyer's probability of being alive and expected purchases."""
    return lifetime.customer_lifetime_value(_tables(spark, data_dir).purchases, as_of, horizon_days)


def repurchase_forecast(spark: SparkSession, data_dir: str, snapshot: str = "2024-06-30", horizon: int = 180) -> DataFrame:
    """Chance that each customer buys again within the horizon, and whether it did."""
    t = _tables(spark, data_dir)
    return forecast.repurchase_forecast(t.purchases, t.logins, t.assessments, snapshot, horizon)


def course_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k courses per customer that best match the ones bought."""
    t = _tables(spark, data_dir)
    return recommend.course_recommendations(t.purchases, t.courses, k)


def course_bundles(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Every set of courses that many customers own together, and how its courses predict each other."""
    t = _tables(spark, data_dir)
    return campaigns.course_bundles(t.purchases, t.courses, min_share)


def retention_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to win back by value, with the course to resume and the course to offer."""
    t = _tables(spark, data_dir)
    return campaigns.retention_campaign(segmentation_frame(spark, data_dir), t.purchases, t.courses, t.assessments,
                                        recommend.course_recommendations(t.purchases, t.courses, 1))


def course_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, buyers and how many of them studied, were assessed and finished."""
    t = _tables(spark, data_dir)
    return measures.course_completion_funnel(t.courses, t.purchases, t.logins, t.assessments)
