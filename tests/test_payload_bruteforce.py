"""Payload decoding checked against a brute-force decoder written with the json module."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ratebook.plans import payload_reports as P
from ratebook.plans import quote_reports as Q

TRACKED = {"EUR", "USD", "JPY", "CAD", "GBP", "NZD", "INR"}
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _date(key):
    if not DATE.fullmatch(key):
        return None
    try:
        return dt.date.fromisoformat(key)
    except ValueError:
        return None


def decode(status, body):
    """(error, {date: {code: rate}}) for one response, checks in their fixed order."""
    if status is None:
        return "no_response", None
    if not 200 <= status <= 299:
        return "bad_status", None
    if body is None:
        return "bad_json", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    rates = doc.get("rates")
    if not isinstance(rates, dict):
        return "no_rates", None
    if not rates:
        return "empty_rates", None
    if any(_date(k) is None for k in rates):
        return "bad_date", None
    if any(not isinstance(v, dict) for v in rates.values()):
        return "bad_day", None
    for day in rates.values():
        for v in day.values():
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return "bad_rate", None
    return None, {_date(k): {c: (None if v is None else float(v)) for c, v in day.items()}
                  for k, day in rates.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = pq.read_table(os.path.join(folder, "rate_responses.parquet")).to_pylist()
    by_id = {}
    for r in rows:
        by_id[r["response_id"]] = r
    return folder, by_id


def test_parse_payload(spark, case):
    folder, by_id = case
    want = {}
    for rid, r in by_id.items():
        err, days = decode(r["http_status"], r["body"])
        want[rid] = (err, None if err else len(days), None if err else sum(len(d) for d in days.values()))
    got = {r.response_id: (r.error, r.n_days, r.n_quotes) for r in P.parse_payload(spark, folder).collect()}
    assert got == want


def _quotes(by_id):
    for rid, r in by_id.items():
        err, days = decode(r["http_status"], r["body"])
        if err is None:
            for d, day in days.items():
                for c, v in day.items():
                    yield rid, r, d, c, v


def test_flatten_rates(spark, case):
    folder, by_id = case
    want = Counter((rid, d, c, v) for rid, _, d, c, v in _quotes(by_id))
    got = Counter(tuple(r) for r in P.flatten_rates(spark, folder).collect())
    assert got == want


def test_tracked_history(spark, case):
    folder, by_id = case
    want = {(d, c, v) for _, _, d, c, v in _quotes(by_id) if c in TRACKED}
    got = [tuple(r) for r in P.tracked_history(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_latest_quote(spark, case):
    folder, by_id = case
    best = {}
    for rid, r, d, c, v in _quotes(by_id):
        rank = (r["fetched_at"], rid)
        if (d, c) not in best or rank > best[(d, c)][0]:
            best[(d, c)] = (rank, v, rid)
    want = {(d, c, v, rid) for (d, c), (_, v, rid) in best.items()}
    got = {tuple(r) for r in Q.latest_quote(spark, folder).collect()}
    assert got == want


def test_sample_day_and_window_coverage(spark, case):
    folder, by_id = case
    want_sample, want_cov = set(), set()
    for rid, r in by_id.items():
        err, days = decode(r["http_status"], r["body"])
        if err:
            continue
        first = min(days)
        want_sample |= {(rid, first, c, v) for c, v in days[first].items()}
        inside = sum(r["window_start"] <= d <= r["window_end"] for d in days)
        want_cov.add((rid, inside, len(days) - inside, first, max(days)))
    assert {tuple(r) for r in P.sample_day(spark, folder).collect()} == want_sample
    assert {tuple(r) for r in P.window_coverage(spark, folder).collect()} == want_cov
