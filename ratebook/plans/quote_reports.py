"""Jobs over quotes resolved from the responses: revisions, cross rates, fills, gaps."""


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES
from ratebook.operators import payloads as P
from ratebook.operators import quotes as Q
from ratebook.operators import records as R
from ratebook.plans import landed_reports as L
from ratebook.sources import tables


def quotes_with_fetch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of valid responses with the response's fetch time.

    Repeated deliveries repeat identical quotes, which the resolution below
    absorbs, so the responses are not deduplicated first.
    """
    decoded = P.decode_payloads(P.spread_responses(tables.responses(spark, folder)))
    return P.flatten_quotes(P.valid_payloads(decoded), keep=("response_id", "fetched_at"))


def latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """One current rate per (date, currency) from the latest-fetched response."""
    return Q.latest_quotes(quotes_with_fetch_time(spark, folder))


def quote_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of each quote and when it was known, so that past reports can be reproduced."""
    return Q.quote_versions(quotes_with_fetch_time(spark, folder))


def history_as_known_at(spark: SparkSession, folder: str,
                        known_at: str = "2023-03-31T00:00:00Z") -> DataFrame:
    """The history as it could be known at an instant: responses fetched by then only.

    The fetch-time predicate reaches the Parquet scan.
    """
    cut = F.to_timestamp(F.lit(known_at))
    responses = tables.responses(spark, folder).where(F.col("fetched_at") <= cut)
    quotes = P.flatten_quotes(P.valid_payloads(P.decode_payloads(P.spread_responses(responses))), keep=())
    return R.dedup_exact(quotes)


def cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cross_rates(latest_quote(spark, folder), TRACKED_CODES)


def rate_jumps(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    return Q.rate_jumps(latest_quote(spark, folder), threshold, TRACKED_CODES)


def monthly_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.monthly_summary(latest_quote(spark, folder))


def filled_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.filled_weekdays(latest_quote(spark, folder), TRACKED_CODES)


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays without a quote inside each tracked code's span of landed history."""
    return Q.weekday_gaps(L.history(spark, folder), TRACKED_CODES)


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    return Q.refetch_months(quote_gaps(spark, folder))


def snapshot(spark: SparkSession, folder: str, start="2018-01-01", as_of="2025-06-30") -> DataFrame:
    """Distinct quotes of valid responses dated within [start, as_of]."""
    decoded = P.decode_payloads(P.spread_responses(tables.responses(spark, folder)))
    quotes = P.flatten_quotes(P.valid_payloads(decoded), keep=())
    return R.dedup_exact(R.filter_date_range(quotes, start, as_of))


def snapshot_diff(spark: SparkSession, folder: str, start="2018-01-01", as_of="2025-06-30") -> DataFrame:
    """Rows a full refresh would add to, or remove from, the stored history."""
    snap = snapshot(spark, folder, start, as_of)
    stored = R.dedup_exact(tables.stored_history(spark, folder))
    added = snap.subtract(stored).withColumn("change", F.lit("added"))
    removed = stored.subtract(snap).withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("change", "date", "currency", "rate")


def approx_codes_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_month_cardinality(L.clean_records(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_yearly_quartiles(L.history(spark, folder), TRACKED_CODES)


def approx_top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten code spellings with the most clean landed lines, estimated; repeated lines count once."""
    return Q.top_codes(R.clean_lines(R.check_lines(tables.landed(spark, folder))), 10)




# Specification SQL (DuckDB dialect) for the gap reports over the landed history.
QUOTE_GAPS_SQL = """
WITH clean AS (
  SELECT DISTINCT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, currency
  FROM landed_records
  WHERE date IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AND currency IS NOT NULL AND currency <> ''
    AND currency IN ('EUR', 'USD', 'JPY', 'CAD', 'GBP', 'NZD', 'INR')
), spans AS (
  SELECT currency, min(date) AS lo, max(date) AS hi FROM clean GROUP BY currency
), days AS (
  SELECT currency, CAST(d AS DATE) AS date
  FROM spans, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d)
), gaps AS (
  SELECT currency, date FROM days WHERE isodow(date) <= 5
  EXCEPT SELECT currency, date FROM clean
)
"""

REFETCH_PLAN_SQL = QUOTE_GAPS_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, min(date) AS fetch_start, max(date) AS fetch_end,
       count(*) AS n_gaps, CAST(count(DISTINCT currency) AS INTEGER) AS n_currencies
FROM gaps GROUP BY 1
"""

QUOTE_GAPS_SQL = QUOTE_GAPS_SQL + "SELECT currency, date FROM gaps"


def rate_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volatility of each tracked code's resolved daily rates."""
    return Q.monthly_volatility(latest_quote(spark, folder), TRACKED_CODES)
