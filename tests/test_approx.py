"""Sketch-based estimates stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ratebook.plans import landed_reports as L
from ratebook.plans import quote_reports as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_codes_per_month(spark, folder):
    clean = L.clean_records(spark, folder).withColumn("month", F.trunc("date", "month"))
    exact = {r.month: (r.c, r.k) for r in clean.groupBy("month").agg(
        F.count_distinct("currency").alias("c"), F.count_distinct("date", "currency").alias("k")).collect()}
    est = {r.month: (r.est_currencies, r.est_keys) for r in Q.approx_codes_per_month(spark, folder).collect()}
    assert set(est) == set(exact)
    off = sum(abs(est[m][i] - exact[m][i]) > 0.05 * exact[m][i] for m in exact for i in (0, 1))
    assert off <= len(exact) * 2 / 20


def test_rate_quartiles_by_rank(spark, folder):
    hist = L.history(spark, folder)
    est = {(r.currency, r.year): r for r in Q.approx_rate_quantiles(spark, folder).collect()}
    rows = hist.where(F.col("currency").isin("EUR", "USD", "JPY", "CAD", "GBP", "NZD", "INR")
                      & F.col("rate").isNotNull()).select("currency", F.year("date").alias("y"), "rate").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.currency, r.y), []).append(r.rate)
    assert set(groups) == set(est)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert est[k].n_rates == n
        for p, q in ((0.25, est[k].q25), (0.5, est[k].q50), (0.75, est[k].q75)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            target = p * (n - 1)
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


def test_top_codes(spark, folder):
    lines = L.landing_quarantine(spark, folder).where("reason IS NULL")
    exact = {r.currency: r["count"] for r in lines.groupBy("currency").count().collect()}
    total = sum(exact.values())
    top = {r.currency: r.est_lines for r in Q.approx_top_codes(spark, folder).collect()}
    assert len(top) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    assert all(abs(top[c] - exact[c]) <= 0.01 * total for c in top)
    assert all(c in top for c, n in exact.items() if n > tenth + 0.02 * total)
