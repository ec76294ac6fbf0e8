"""Analysis queries over a whole table set compared with pandas over the same dated prices."""

import math
import os

import pandas as pd
import pytest

from pricevault.functions import METAL_LABELS
from pricevault.plans import analysis_queries as aq
from pricevault.plans import model_queries as mq


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {path}")
    return path


@pytest.fixture(scope="module")
def prices(spark, folder):
    pdf = mq.join_fact_dates(spark, folder).toPandas()
    pdf["price"] = pdf["price"].astype(float)
    return pdf


def _mean(series):
    s = series.dropna()
    return s.mean() if len(s) else None


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_brent_vs_usd(spark, folder, prices):
    brent = prices[prices.entity_type == "brent"].groupby("date")["price"].apply(_mean)
    usd = prices[(prices.entity_type == "currency") & (prices.entity_code == "USD")].groupby("date")["price"].apply(_mean)
    want = {d: (brent[d], usd[d]) for d in set(brent.index) & set(usd.index)}
    got = {r.date: (r.price_brent, r.price_usd) for r in aq.brent_vs_usd(spark, folder).collect()}
    assert set(got) == set(want)
    for d, (b, u) in want.items():
        assert _close(got[d][0], b) and _close(got[d][1], u), d


def test_metal_means(spark, folder, prices):
    metals = prices[prices.entity_type == "metal"].copy()
    metals["label"] = metals.entity_code.map(METAL_LABELS)
    metals = metals.dropna(subset=["label"])
    want = metals.groupby("label")["price"].apply(_mean).to_dict()
    got = {r.label: r.mean_price for r in aq.agg_metal_mean(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)
    daily = metals.groupby(["date", "label"])["price"].apply(_mean).to_dict()
    got_daily = {(r.date, r.label): r.mean_price for r in aq.agg_metal_daily(spark, folder).collect()}
    assert set(got_daily) == set(daily)
    assert all(_close(got_daily[k], daily[k]) for k in daily)


def test_complete_dates_and_correlation(spark, folder, prices):
    cur = prices[(prices.entity_type == "currency") & prices.price.notna()]
    codes = set(cur.entity_code)
    per_date = cur.groupby("date")["entity_code"].apply(set)
    complete = sorted(d for d, s in per_date.items() if s == codes)
    assert sorted(r.date for r in aq.filter_complete_dates(spark, folder).collect()) == complete
    got = {(r.code_a, r.code_b): r.corr for r in aq.agg_corr_matrix(spark, folder).collect()}
    if len(codes) < 2:
        assert got == {}
        return
    wide = cur[cur.date.isin(complete)].groupby(["date", "entity_code"])["price"].mean().unstack().reindex(columns=sorted(codes))
    assert set(got) == {(a, b) for a in codes for b in codes}
    for (a, b), value in got.items():
        x, y = wide[a], wide[b]
        if len(complete) < 2 or x.nunique() < 2 or y.nunique() < 2:
            assert value is None
        else:
            assert math.isclose(value, x.corr(y), rel_tol=1e-7, abs_tol=1e-9), (a, b)
