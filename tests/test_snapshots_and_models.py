"""Snapshot segmentations against one segmentation run per date, the segment
sample's laws, k-means determinism and the BG/NBD likelihood against a direct
per-customer computation."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.operators import clustering, lifetime, segments
from coursepulse.sources.tables import PlatformTables
from oracle import data_dir, run_duckdb


def _segmentation_as_of(t, d):
    day = F.lit(d).cast("date")
    p = t.purchases.where(F.col("purchase_date") <= day)
    lg = t.logins.where(F.col("login_date") <= day)
    a = t.assessments.where(F.col("completion_date").isNull() | (F.col("completion_date") <= day))
    return segments.customer_segmentation(p, a, lg, as_of=d)


def test_history_matches_separate_runs(spark):
    folder = data_dir("sf0.001")
    t = PlatformTables(spark, folder)
    dates = ["2023-06-30", "2024-12-31"]
    got = segments.segmentation_history(t.purchases, t.assessments, t.logins, dates).collect()
    got = {(str(r.snapshot_date), r.segment): r.customers for r in got}
    expected = {}
    for d in dates:
        for r in _segmentation_as_of(t, d).groupBy("segment").count().collect():
            expected[(d, r.segment)] = r["count"]
    assert got == expected


def test_migration_matches_separate_runs(spark):
    folder = data_dir("sf0.001")
    t = PlatformTables(spark, folder)
    got = {(r.from_segment, r.to_segment): r.customers
           for r in jobs.segment_migration(spark, folder).collect()}
    a = {r.customer_id: r.segment for r in _segmentation_as_of(t, "2024-06-30").collect()}
    b = {r.customer_id: r.segment for r in _segmentation_as_of(t, "2024-12-31").collect()}
    expected = {}
    for c in set(a) | set(b):
        key = (a.get(c, "none"), b.get(c, "none"))
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_quarterly_history_covers_buyers(spark):
    folder = data_dir("sf0.001")
    hist = jobs.segmentation_history_by_quarter(spark, folder).toPandas()
    assert hist.snapshot_date.nunique() == 12
    t = PlatformTables(spark, folder).purchases.toPandas()
    for d, n in hist.groupby("snapshot_date").customers.sum().items():
        buyers = t[(t.purchase_date <= d) & t.customer_id.notna()].customer_id.nunique()
        assert n == buyers


def test_sample_laws(spark):
    folder = data_dir("sf0.01")
    seg = jobs.segmentation_frame(spark, folder).select("customer_id", "segment").toPandas()
    one = jobs.sample_customers_by_segment(spark, folder, n=50, seed=3).toPandas()
    two = jobs.sample_customers_by_segment(spark, folder, n=50, seed=3).toPandas()
    assert sorted(one.customer_id) == sorted(two.customer_id)
    assert one.customer_id.is_unique
    sizes = seg.segment.value_counts()
    counts = one.segment.value_counts()
    for s, size in sizes.items():
        assert counts.get(s, 0) == min(50, size)
    merged = one.merge(seg, on="customer_id", suffixes=("", "_seg"))
    assert (merged.segment == merged.segment_seg).all() and len(merged) == len(one)
    other = jobs.sample_customers_by_segment(spark, folder, n=50, seed=4).toPandas()
    assert sorted(other.customer_id) != sorted(one.customer_id)


def test_kmeans_is_deterministic_and_complete(spark):
    folder = data_dir("sf0.001")
    a = jobs.rfm_kmeans_clusters(spark, folder, k=4, seed=1).toPandas().sort_values("customer_id")
    b = jobs.rfm_kmeans_clusters(spark, folder, k=4, seed=1).toPandas().sort_values("customer_id")
    assert list(a.cluster) == list(b.cluster)
    assert a.cluster.between(0, 3).all() and (a.distance >= 0).all()
    n = jobs.segmentation_frame(spark, folder).count()
    assert len(a) == n


def test_lgamma_matches_math():
    z = np.array([0.1, 0.5, 1.0, 2.5, 10.0, 123.4, 5000.0])
    assert np.allclose(lifetime.lgamma(z), [math.lgamma(v) for v in z], rtol=1e-12, atol=1e-12)


def _direct_ll(r, alpha, a, b, x, tx, T):
    head = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b)
            + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x))
    term = (alpha + T) ** (-(r + x))
    if x > 0:
        term += a / (b + x - 1) * (alpha + tx) ** (-(r + x))
    return head + math.log(term)


def test_distributed_likelihood_and_fit(spark):
    folder = data_dir("sf0.001")
    purchases = PlatformTables(spark, folder).purchases
    summaries = lifetime.customer_summaries(purchases, "2024-12-31")
    triples = summaries.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("w"))
    rows = summaries.collect()
    params = np.array([0.8, 7.0, 1.3, 2.9])
    direct = sum(_direct_ll(*params, r.x, r.t_x, r.T) for r in rows)
    assert lifetime._total_ll(triples, [params])[0] == pytest.approx(direct, rel=1e-9)
    fitted = lifetime.fit_bgnbd(triples)
    best = lifetime._total_ll(triples, [fitted])[0]
    nearby = lifetime._total_ll(triples, [fitted * f for f in (np.array([1.05, 1, 1, 1]),
                                                             np.array([1, 0.95, 1, 1]),
                                                             np.array([1, 1, 1.05, 1]),
                                                             np.array([1, 1, 1, 0.95]))])
    assert np.all(best >= nearby - 1e-6)
    scored = jobs.customer_lifetime_value(spark, folder).toPandas()
    assert len(scored) == len(rows)
    assert scored.p_alive.between(0, 1).all()
    assert (scored[scored.repeat_purchases == 0].p_alive == 1.0).all()


def test_lifetime_model_predicts_held_out_purchases(spark):
    # Made-up purchase histories drawn from the model itself with known parameters.
    rng = np.random.default_rng(11)
    r, alpha, a, b = 0.9, 6.0, 0.9, 3.0
    as_of = dt.date(2024, 12, 31)
    horizon_weeks = 13
    rows, holdout = [], 0
    for i in range(3000):
        lam, p = rng.gamma(r, 1 / alpha), rng.beta(a, b)
        T = rng.uniform(26, 104)
        first = as_of - dt.timedelta(days=int(round(T * 7)))
        times, t, alive = [0.0], 0.0, True
        while alive:
            t += rng.exponential(1 / lam)
            if t > T + horizon_weeks:
                break
            times.append(t)
            alive = rng.random() > p
        for k, tau in enumerate(times):
            day = first + dt.timedelta(days=int(round(tau * 7)))
            if day <= as_of:
                rows.append((f"P{i}-{k}", f"U{i:05d}", "C1", day, Decimal("10.00")))
            else:
                holdout += 1
    purchases = spark.createDataFrame(rows, "purchase_id string, customer_id string, course_id string, "
                                            "purchase_date date, amount_paid decimal(12,2)")
    scored = lifetime.customer_lifetime_value(purchases, "2024-12-31", horizon_days=91).toPandas()
    predicted = scored.expected_purchases.sum()
    assert abs(predicted - holdout) <= 0.15 * holdout, (predicted, holdout, scored.iloc[0].tolist())


def test_snapshot_rows_equal_separate_runs_on_odd_rows(spark):
    from oracle import compare
    t = PlatformTables(spark, data_dir("odd"))
    dates = ["2023-03-31", "2024-06-30"]
    snap = segments.snapshot_segmentation(t.purchases, t.assessments, t.logins, dates)
    for d in dates:
        one = snap.where(F.col("snapshot_date") == F.lit(d).cast("date")).drop("snapshot_date")
        compare(one, _segmentation_as_of(t, d).toPandas(), ["customer_id"])


def test_transition_profit_adds_up(spark):
    folder = data_dir("odd")
    got = {(r.from_segment, r.to_segment): r for r in jobs.segment_transition_profit(spark, folder).collect()}
    moves = {(r.from_segment, r.to_segment): r.customers for r in jobs.segment_migration(spark, folder).collect()}
    assert {k: r.customers for k, r in got.items()} == moves
    total = run_duckdb("""
        SELECT sum(amount_paid) - sum(cogs_per_sale) AS profit FROM purchases LEFT JOIN courses USING (course_id)
        WHERE customer_id IS NOT NULL AND purchase_date <= DATE '2024-12-31'""", folder).profit[0]
    assert abs(float(sum(r.profit for r in got.values())) - float(total)) < 0.005


def test_clusters_read_their_features_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(value):
        read.add(1)
        return value

    rows = spark.range(40).select(F.col("id").cast("string").alias("customer_id"), F.lit("New").alias("segment"),
                                  *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(clustering.FEATURES[1:])],
                                  counted(F.col("id").cast("int")).alias(clustering.FEATURES[0]))
    assert clustering.rfm_kmeans_clusters(rows, k=2).count() == 40
    assert read.value == 40
