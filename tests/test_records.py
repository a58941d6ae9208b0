"""Landed-line checks, exact deduplication and history operators on hand-built rows."""

import datetime as dt

from ratebook.operators import records as R
from ratebook.operators import quotes as Q
from ratebook.schemas import LANDED_SCHEMA

T0 = dt.datetime(2024, 5, 7, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    """Landed lines of one made-up file from (date text, code, rate) triples."""
    return spark.createDataFrame(
        [("f1", i + 1, 1, T0, d, c, r) for i, (d, c, r) in enumerate(rows)], LANDED_SCHEMA)


def test_line_reasons(spark):
    rows = [("2024-05-06", "USD", 1.0), (None, "USD", 1.0), (" 2024-05-06", "USD", 1.0),
            ("2020-02-30", "USD", 1.0), ("2019", "USD", 1.0), ("2024/05/06", "USD", 1.0),
            ("", "USD", 1.0), ("2024-05-06", None, 1.0), ("2024-05-06", "", 1.0),
            ("2024-05-06", "usd", None), ("2024-05-06", "CAD ", 2.0)]
    got = [r.reason for r in R.check_lines(_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [None, "null_date", "bad_date", "bad_date", "bad_date", "bad_date", "bad_date",
                   "null_currency", "null_currency", None, None]


def test_dedup_keeps_revisions_and_merges_nulls_and_zeros(spark):
    rows = [("2024-05-06", "USD", 1.0), ("2024-05-06", "USD", 1.0), ("2024-05-06", "USD", 1.1),
            ("2024-05-06", "GBP", None), ("2024-05-06", "GBP", None), ("2024-05-06", "CAD", 0.0),
            ("2024-05-06", "CAD", -0.0), ("2024-05-06", "usd", 1.0)]
    hist = R.history_from_landed(_lines(spark, rows))
    assert hist.count() == 5
    assert R.dedup_exact(hist).count() == 5


def test_row_index_is_gap_free(spark):
    rows = [(f"2024-05-{d:02d}", c, float(d)) for d in range(1, 20) for c in ("USD", "GBP", "JPY")]
    idx = R.with_row_index(R.history_from_landed(_lines(spark, rows))).orderBy("index").collect()
    assert [r["index"] for r in idx] == list(range(len(rows)))
    assert [(r.date, r.currency) for r in idx] == sorted((r.date, r.currency) for r in idx)


def test_normalized_codes(spark):
    rows = [("2024-05-06", "usd", 1.0), ("2024-05-06", " USD", 1.0), ("2024-05-06", "USD ", 1.0),
            ("2024-05-06", "US", 1.0), ("2024-05-06", "IND", 2.0)]
    clean = R.clean_lines(R.check_lines(_lines(spark, rows)))
    got = {(r.currency, r.n_spellings) for r in R.normalized_history(clean).collect()}
    assert got == {("USD", 3), ("IND", 1)}


def test_weekday_gaps_and_fill(spark):
    # Made-up quotes: Friday 2024-05-03 and Tuesday 2024-05-07; Monday is a gap.
    rows = [("2024-05-03", "USD", 1.0), ("2024-05-07", "USD", 1.2)]
    hist = R.history_from_landed(_lines(spark, rows))
    gaps = [r.date.isoformat() for r in Q.weekday_gaps(hist).collect()]
    assert gaps == ["2024-05-06"]
    latest = hist.withColumn("response_id", hist.rate.cast("long"))
    filled = {r.date.isoformat(): (r.rate, r.filled) for r in Q.filled_weekdays(latest).collect()}
    assert filled == {"2024-05-03": (1.0, False), "2024-05-06": (1.0, True), "2024-05-07": (1.2, False)}


def test_cross_rate_laws(spark):
    rows = [("2024-05-06", "USD", 1.08), ("2024-05-06", "GBP", 0.86), ("2024-05-06", "JPY", 167.0)]
    latest = R.history_from_landed(_lines(spark, rows))
    cr = {(r.from_currency, r.to_currency): r.rate for r in Q.cross_rates(latest).collect()}
    assert len(cr) == 12
    assert abs(cr[("USD", "GBP")] * cr[("GBP", "USD")] - 1) < 1e-12
    assert abs(cr[("USD", "JPY")] - cr[("USD", "GBP")] * cr[("GBP", "JPY")]) < 1e-9
    assert cr[("EUR", "USD")] == 1.08


def test_clean_lines_are_parsed_once_to_filter_and_once_to_type(spark):
    landed = spark.createDataFrame([], LANDED_SCHEMA)
    plan = R.clean_lines(R.check_lines(landed)).select("date", "currency", "rate")._jdf.queryExecution().analyzed()
    optimized = spark._jsparkSession.sessionState().optimizer().execute(plan).toString()
    assert optimized.count("RLIKE") <= 2
