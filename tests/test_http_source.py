"""The rate-history data source: one request per month window, decoded downstream."""

import datetime as dt
import os

import pytest

from ratebook.operators import payloads as P
from ratebook.sources.http_source import month_windows, read_rate_history
from ratebook.sources.workspace import new_folder
from ratebook.streaming.ingest import follow_service


def test_month_windows_cover_the_range_exactly():
    w = month_windows(dt.date(2024, 1, 15), dt.date(2024, 3, 2))
    assert w == [(dt.date(2024, 1, 15), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                 (dt.date(2024, 3, 1), dt.date(2024, 3, 2))]


def test_reads_one_payload_per_month(spark):
    root = new_folder(spark, "t-service")
    # Made-up payloads served as files, one per month.
    payloads = {
        "2024-01": '{"rates": {"2024-01-31": {"USD": 1.08, "GBP": 0.85}}, "base": "EUR"}',
        "2024-02": '{"rates": {"2024-02-01": {"USD": 1.09}, "2024-02-02": {}}}',
    }
    for month, body in payloads.items():
        with open(os.path.join(root, f"{month}.json"), "w") as fh:
            fh.write(body)
    raw = read_rate_history(spark, f"file://{root}/{{start:%Y-%m}}.json", "2024-01-15", "2024-02-10")
    rows = raw.select("window_start", "window_end", "http_status").orderBy("window_start").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 15), dt.date(2024, 1, 31), 200),
                                        (dt.date(2024, 2, 1), dt.date(2024, 2, 10), 200)]
    quotes = P.flatten_quotes(P.valid_payloads(P.decode_payloads(raw)), keep=())
    assert sorted((r.date.isoformat(), r.currency, r.rate) for r in quotes.collect()) == [
        ("2024-01-31", "GBP", 0.85), ("2024-01-31", "USD", 1.08), ("2024-02-01", "USD", 1.09)]


def test_transport_error_fails_the_read(spark):
    root = new_folder(spark, "t-service")
    raw = read_rate_history(spark, f"file://{root}/{{start:%Y-%m}}.json", "2024-01-01", "2024-01-31")
    with pytest.raises(Exception):
        raw.collect()


DAY = dt.timedelta(days=1)


@pytest.fixture
def service(spark):
    """Made-up payloads for six months, each with a quote for every day; returns their folder."""
    root = new_folder(spark, "t-service")
    for month in range(1, 7):
        days = [dt.date(2024, month, 1) + i * DAY for i in range(31)]
        rates = ", ".join(f'"{day}": {{"USD": {day.toordinal()}}}' for day in days if day.month == month)
        write(root, month, f'{{"rates": {{{rates}}}}}')
    return root


def write(root, month, body):
    with open(os.path.join(root, f"2024-{month:02}.json"), "w") as file:
        file.write(body)


def url(root):
    return f"file://{root.removeprefix('file://')}/{{start:%Y-%m}}.json"


def followed(spark, target):
    return sorted(map(tuple, spark.read.parquet(target).collect()))


def test_a_restart_requests_only_new_days(spark, service):
    target, checkpoint = new_folder(spark, "t-followed"), new_folder(spark, "t-checkpoint")
    follow = lambda end: follow_service(spark, url(service), target, checkpoint, end, dt.date(2024, 1, 5))
    follow("2024-03-10")
    first = followed(spark, target)
    assert {r[:2] for r in first} == {(dt.date(2024, 1, 5), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 3, 10))}
    for month in (1, 2):  # a second request for these would fail
        os.remove(os.path.join(service.removeprefix("file://"), f"2024-{month:02}.json"))
    follow("2024-03-10")
    assert followed(spark, target) == first
    write(service, 5, "<html>busy</html>")
    with pytest.raises(Exception, match="no usable payload"):
        follow("2024-05-02")
    assert followed(spark, target) == first
    write(service, 5, '{"rates": {}}')
    follow("2024-05-02")
    last = followed(spark, target)
    assert [r[2] for r in last] == [dt.date(2024, 1, 5) + i * DAY for i in range(117)]
    assert (dt.date(2024, 3, 11), dt.date(2024, 3, 31)) in {r[:2] for r in last}
    with pytest.raises(Exception, match="requested before"):
        follow("2024-02-01")
