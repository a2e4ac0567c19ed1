"""Approximate queries checked against exact answers within their stated error."""

import pandas as pd
import pytest

from coursepulse import jobs
from coursepulse.operators import approx
from oracle import data_dir, run_duckdb


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = jobs.approx_distinct_buyers_by_month(spark, folder).toPandas()
    exact = run_duckdb(approx.EXACT_DISTINCT_BUYERS_BY_MONTH_SQL, folder)
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    both = got.merge(exact, on="month")
    assert len(both) == len(got) == len(exact)
    assert (both.purchases_x == both.purchases_y).all()
    assert ((both.approx_buyers - both.exact_buyers).abs()
            <= (0.05 * both.exact_buyers).clip(lower=1)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_login_customers(spark, scale):
    folder = data_dir(scale)
    got = jobs.approx_heavy_login_customers(spark, folder).toPandas()
    exact = run_duckdb(approx.EXACT_LOGIN_COUNTS_SQL, folder)
    n = int(exact.n.iloc[0])
    heavy = set(exact[exact.sessions >= 0.005 * n].customer_id)
    assert heavy <= set(got.customer_id)
    m = got.merge(exact, on="customer_id")
    assert len(m) == len(got)
    assert (m.sessions_y >= 0.8 * 0.005 * n).all()
    assert ((m.sessions_x - m.sessions_y).abs() <= 0.001 * n).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = jobs.approx_spend_quantiles(spark, folder).toPandas().iloc[0]
    spend = jobs.monetary_scores(spark, folder).toPandas().dropna(subset=["total_spent"])
    values = sorted(spend.total_spent.astype(float))
    n = len(values)
    assert got.n_customers == n
    for name, p in approx.SPEND_PERCENTILES:
        v = float(got[name])
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        # Some position holding value v lies within 0.01 n of p n.
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (name, v, lo, hi, p * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_monetary_scores_close_to_exact(spark, scale):
    folder = data_dir(scale)
    got = jobs.approx_monetary_scores(spark, folder).toPandas()
    exact = jobs.monetary_scores(spark, folder).toPandas()
    m = got.merge(exact, on="customer_id")
    assert len(m) == len(got) == len(exact)
    diff = (m.monetary_score_x - m.monetary_score_y).abs()
    assert diff.max() <= 1
    assert (diff > 0).mean() <= 0.02
    by_spend = m.groupby("total_spent_x", dropna=False).monetary_score_x.nunique()
    assert (by_spend <= 1).all()
    s = m.dropna(subset=["total_spent_x"]).sort_values("total_spent_x")
    assert s.monetary_score_x.is_monotonic_increasing
    assert pd.Series(m.monetary_score_x).between(1, 5).all()
