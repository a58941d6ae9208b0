"""Attempt-level reconciliation and sink read-backs against brute-force versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from ratebook.plans import run_reports as U
from ratebook.plans import table_jobs as T
from tests.test_payload_bruteforce import decode

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _parse(text):
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    resp = {r["response_id"]: r for r in pq.read_table(os.path.join(folder, "rate_responses.parquet")).to_pylist()}
    lines = {}
    for r in pq.read_table(os.path.join(folder, "landed_records.parquet")).to_pylist():
        lines[(r["landing_file"], r["line_no"])] = r
    return folder, resp, lines


def _reason(r):
    if r["date"] is None:
        return "null_date"
    if _parse(r["date"]) is None:
        return "bad_date"
    if r["currency"] in (None, ""):
        return "null_currency"
    return None


def test_attempt_reconcile_and_line_audit(spark, data):
    folder, resp, lines = data
    a_sets, b_sets = defaultdict(set), defaultdict(set)
    for rid, r in resp.items():
        err, days = decode(r["http_status"], r["body"])
        if err is None:
            for d, day in days.items():
                for c, v in day.items():
                    a_sets[r["attempt_id"]].add((d, c, v))
    n_lines, n_bad = Counter(), Counter()
    for r in lines.values():
        n_lines[r["attempt_id"]] += 1
        if _reason(r):
            n_bad[r["attempt_id"]] += 1
        else:
            b_sets[r["attempt_id"]].add((_parse(r["date"]), r["currency"], r["rate"]))
    want = set()
    for a in set(a_sets) | set(b_sets):
        A, B = a_sets[a], b_sets[a]
        if A or B:
            want.add((a, len(A), len(B), len(A & B), A == B))
    assert {tuple(r) for r in U.attempt_reconcile(spark, folder).collect()} == want
    audit = {r.attempt_id: (r.n_lines, r.n_quarantined) for r in U.run_audit(spark, folder).collect()}
    assert all(audit[a] == (n_lines[a], n_bad[a]) for a in audit)


def test_json_sink_equals_quotes(spark, data):
    folder, resp, _ = data
    want = Counter()
    for rid, r in resp.items():
        err, days = decode(r["http_status"], r["body"])
        if err is None:
            for d, day in days.items():
                for c, v in day.items():
                    want[(d.isoformat(), c, v)] += 1
    assert Counter(tuple(r) for r in T.json_sink(spark, folder).collect()) == want
