"""Estimating jobs stay within their stated error of exact answers computed directly with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from postings.plans import hits, reports


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def _exact_quantile(sorted_values: np.ndarray, r: float) -> float:
    """Smallest value v with at least r*n values <= v."""
    n = len(sorted_values)
    k = max(int(math.ceil(r * n - 1e-9)), 1)
    return float(sorted_values[k - 1])


def test_form_time_quantiles_within_one_percent_rank(spark, root):
    apps = pd.read_parquet(f"{root}/application_log.parquet", columns=["job_site_id", "duration_sec"])
    apps = apps.dropna(subset=["duration_sec"])
    got = {r.job_site_id: r for r in reports.form_time_quantiles(spark, root).collect()}
    groups = dict(tuple(apps.groupby("job_site_id")))
    assert set(got) == set(groups)
    for site, g in groups.items():
        v = np.sort(g["duration_sec"].to_numpy())
        row = got[site]
        assert row.n == len(v)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = _exact_quantile(v, max(q - 0.01, 0.0)), _exact_quantile(v, min(q + 0.01, 1.0))
            assert lo <= est <= hi, (site, q, est, lo, hi)


def test_postings_per_keyword_day_within_ten_percent(spark, root):
    h = pd.read_parquet(f"{root}/search_hits.parquet", columns=["seq", "keyword", "job_id", "external_id", "scraped_at"])
    h = h.drop_duplicates("seq")
    key = h["job_id"].where(h["job_id"].fillna("") != "", h["external_id"].where(h["external_id"].fillna("") != ""))
    h = h.assign(key=key).dropna(subset=["key"])
    h = h.assign(day=pd.to_datetime(h["scraped_at"]).dt.date)
    exact = h.groupby(["keyword", "day"]).agg(distinct=("key", "nunique"), cards=("key", "size"))
    got = {(r.keyword, r.day): r for r in hits.approx_postings_per_keyword_day(spark, root).collect()}
    assert len(got) == len(exact)
    for (kw, day), e in exact.iterrows():
        r = got[(kw, day)]
        assert r.cards == e["cards"]
        assert abs(r.postings_est - e["distinct"]) <= 0.1 * e["distinct"], (kw, day)
