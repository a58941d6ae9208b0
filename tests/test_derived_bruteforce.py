"""Reports derived from payloads, checked against brute-force Python versions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ratebook.plans import payload_reports as P
from ratebook.plans import quote_reports as Q
from ratebook.plans import run_reports as U
from ratebook.plans import table_jobs as T
from tests.test_payload_bruteforce import TRACKED, decode

START, AS_OF = dt.date(2018, 1, 1), dt.date(2025, 6, 30)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "rate_responses.parquet")).to_pylist()}
    decoded = {rid: decode(r["http_status"], r["body"]) for rid, r in rows.items()}
    return folder, rows, decoded


def _quotes(rows, decoded):
    for rid, (err, days) in decoded.items():
        if err is None:
            for d, day in days.items():
                for c, v in day.items():
                    yield rid, rows[rid], d, c, v


def _latest(rows, decoded):
    best = {}
    for rid, r, d, c, v in _quotes(rows, decoded):
        rank = (r["fetched_at"], rid)
        if (d, c) not in best or rank > best[(d, c)][0]:
            best[(d, c)] = (rank, v)
    return {k: v for k, (_, v) in best.items()}


def _close(a, b):
    return {k: round(v, 9) if isinstance(v, float) else v for k, v in a.items()} == \
        {k: round(v, 9) if isinstance(v, float) else v for k, v in b.items()}


def test_payload_dates_and_nested_filter(spark, feed):
    folder, rows, decoded = feed
    dates, nested = set(), set()
    for rid, (err, days) in decoded.items():
        if err is None:
            for d, day in days.items():
                dates.add((rid, d, len(day)))
                kept = sum(c in TRACKED for c in day)
                nested.add((rid, d, kept, len(day) - kept))
    assert {tuple(r) for r in P.payload_dates(spark, folder).collect()} == dates
    assert {tuple(r) for r in P.filter_currencies_nested(spark, folder).collect()} == nested


def test_date_range_and_prepare_history(spark, feed):
    folder, rows, decoded = feed
    quotes = [(rid, d, c, v) for rid, _, d, c, v in _quotes(rows, decoded)]
    in_range = Counter(q for q in quotes if dt.date(2018, 1, 1) <= q[1] <= dt.date(2024, 12, 31))
    assert Counter(tuple(r) for r in P.filter_date_range(spark, folder).collect()) == in_range
    want = Counter([("landed", *q) for q in quotes] + [("filtered", *q) for q in quotes if q[2] in TRACKED])
    assert Counter(tuple(r) for r in T.prepare_history(spark, folder).collect()) == want


def test_snapshot_jobs(spark, feed):
    folder, rows, decoded = feed
    snap = {(d, c, v) for _, _, d, c, v in _quotes(rows, decoded) if START <= d <= AS_OF}
    stored = {tuple(r.values()) for r in pq.read_table(os.path.join(folder, "warehouse_history.parquet")).to_pylist()}
    full = [tuple(r) for r in T.full_refresh(spark, folder).collect()]
    assert len(full) == len(set(full)) and set(full) == snap
    diff = {tuple(r) for r in Q.snapshot_diff(spark, folder).collect()}
    assert diff == {("added", *x) for x in snap - stored} | {("removed", *x) for x in stored - snap}
    tracked = {tuple(r) for r in T.tracked_full_refresh(spark, folder).collect()}
    assert tracked == {x for x in snap if x[1] in TRACKED}
    feed_codes = {c for _, _, _, c, _ in _quotes(rows, decoded)}
    withdrawn = defaultdict(list)
    for d, c, _ in stored:
        if c not in feed_codes:
            withdrawn[c].append(d)
    assert {tuple(r) for r in P.withdrawn_codes(spark, folder).collect()} == {
        (c, len(ds), max(ds)) for c, ds in withdrawn.items()}


def test_history_as_known_at(spark, feed):
    folder, rows, decoded = feed
    cut = dt.datetime(2023, 3, 31, tzinfo=dt.timezone.utc)
    want = {(d, c, v) for _, r, d, c, v in _quotes(rows, decoded) if r["fetched_at"] <= cut}
    assert {tuple(r) for r in Q.history_as_known_at(spark, folder).collect()} == want


def test_quote_analytics(spark, feed):
    folder, rows, decoded = feed
    latest = _latest(rows, decoded)
    by_code = defaultdict(dict)
    for (d, c), v in latest.items():
        if c in TRACKED and v is not None and v > 0:
            by_code[c][d] = v
    jumps = set()
    for c, series in by_code.items():
        ds = sorted(series)
        for p, d in zip(ds, ds[1:]):
            ch = series[d] / series[p] - 1
            if abs(ch) > 0.05:
                jumps.add((c, d, p, series[p], series[d], round(ch, 9)))
    got = {(r.currency, r.date, r.prev_date, r.prev_rate, r.rate, round(r.change, 9))
           for r in Q.rate_jumps(spark, folder).collect()}
    assert got == jumps
    cross = {}
    for d in {d for s in by_code.values() for d in s if True}:
        codes = {c: s[d] for c, s in by_code.items() if d in s and c != "EUR"}
        if codes:
            codes["EUR"] = 1.0
            for a, ra in codes.items():
                for b, rb in codes.items():
                    if a != b:
                        cross[(d, a, b)] = rb / ra
    got = {(r.date, r.from_currency, r.to_currency): r.rate for r in Q.cross_rates(spark, folder).collect()}
    assert set(got) == set(cross) and all(math.isclose(got[k], cross[k], rel_tol=1e-12) for k in got)


def test_monthly_summary_and_fill(spark, feed):
    folder, rows, decoded = feed
    latest = _latest(rows, decoded)
    groups = defaultdict(list)
    for (d, c), v in latest.items():
        groups[(c, d.replace(day=1))].append((d, v))
    want = {}
    for k, vals in groups.items():
        nn = sorted((d, v) for d, v in vals if v is not None)
        rs = [v for _, v in nn]
        want[k] = (len(rs), len(vals) - len(rs), round(sum(rs) / len(rs), 9) if rs else None,
                   min(rs) if rs else None, max(rs) if rs else None,
                   nn[0][1] if nn else None, nn[-1][1] if nn else None)
    got = {(r.currency, r.month): (r.n_days, r.n_null, None if r.mean_rate is None else round(r.mean_rate, 9),
                                   r.min_rate, r.max_rate, r.first_rate, r.last_rate)
           for r in Q.monthly_rate_summary(spark, folder).collect()}
    assert got == want
    fill = {}
    for c in TRACKED:
        series = {d: v for (d, cc), v in latest.items() if cc == c and v is not None}
        if not series:
            continue
        d, last = min(series), None
        while d <= max(series):
            if d in series:
                last = (d, series[d])
            if d.weekday() < 5:
                fill[(c, d)] = (last[1], d not in series, last[0])
            d += dt.timedelta(days=1)
    got = {(r.currency, r.date): (r.rate, r.filled, r.source_date) for r in Q.filled_daily_rates(spark, folder).collect()}
    assert got == fill


def test_run_reports(spark, feed):
    folder, rows, decoded = feed
    runs = {r["attempt_id"]: r for r in pq.read_table(os.path.join(folder, "run_requests.parquet")).to_pylist()}
    checks = {r.attempt_id: r for r in U.validate_run_arguments(spark, folder).collect()}
    want = set()
    for rid, r, d, c, v in _quotes(rows, decoded):
        a = checks.get(r["attempt_id"])
        if a is not None and a.error is None and a.window_start <= d <= a.window_end:
            want.add((r["attempt_id"], d, c, v))
    assert {tuple(x) for x in U.attempt_history(spark, folder).collect()} == want
    audit = {r.attempt_id: (r.n_responses, r.n_valid, r.n_quotes) for r in U.run_audit(spark, folder).collect()}
    expect = {a: [0, 0, 0] for a in runs}
    for rid, (err, days) in decoded.items():
        a = rows[rid]["attempt_id"]
        if a in expect:
            expect[a][0] += 1
            if err is None:
                expect[a][1] += 1
                expect[a][2] += sum(len(x) for x in days.values())
    assert audit == {a: tuple(v) for a, v in expect.items()}
