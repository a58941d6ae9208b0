"""Jobs over run attempts: argument checks, windows, URIs, audits and retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.operators import runs as U
from ratebook.sources import tables


def resolved_runs(spark: SparkSession, folder: str) -> DataFrame:
    return U.resolve_arguments(tables.run_requests(spark, folder))


def validate_run_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: resolved target, landing name, window and first argument problem."""
    return resolved_runs(spark, folder).select(
        "attempt_id", "target_kind", "landing_name", "window_start", "window_end", "error")


def fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month request windows of every valid attempt."""
    return U.month_windows(U.valid_attempts(resolved_runs(spark, folder)))


def landing_uri(spark: SparkSession, folder: str) -> DataFrame:
    """The landing URI and load URI of every valid attempt with a target path."""
    return U.landing_uris(U.valid_attempts(resolved_runs(spark, folder)))


def retry_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per run key: attempts made and the outcome of the latest one."""
    return U.last_attempt_per_run(resolved_runs(spark, folder)).drop("window_start", "window_end")


def _attempt_quotes(spark: SparkSession, folder: str):
    decoded = P.decode_payloads(P.unique_responses(tables.responses(spark, folder)))
    return decoded, P.flatten_quotes(P.valid_payloads(decoded), keep=("response_id", "attempt_id"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: responses, usable responses, quotes, landed lines and rejects."""
    decoded = P.decode_payloads(P.unique_responses(tables.responses(spark, folder)))
    fetched = decoded.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("error").isNull()).alias("n_valid"),
        F.coalesce(F.sum("n_quotes"), F.lit(0)).cast("long").alias("n_quotes"),
    )
    lines = R.check_lines(R.unique_lines(tables.landed(spark, folder))).groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )
    counts = ["n_responses", "n_valid", "n_quotes", "n_lines", "n_quarantined"]
    return (
        tables.run_requests(spark, folder).select("attempt_id")
        .join(fetched, "attempt_id", "left")
        .join(lines, "attempt_id", "left")
        .fillna(0, subset=counts)
        .select("attempt_id", *counts)
    )


def attempt_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: do its clean landed records equal its fetched quotes, as sets?"""
    _, quotes = _attempt_quotes(spark, folder)
    fetched = quotes.select("attempt_id", "date", "currency", "rate").distinct().withColumn("_a", F.lit(1))
    clean = R.clean_lines(R.check_lines(tables.landed(spark, folder)))
    landed = clean.select("attempt_id", "date", "currency", "rate").distinct().withColumn("_b", F.lit(1))
    cond = [
        fetched["attempt_id"] == landed["attempt_id"],
        fetched["date"] == landed["date"],
        fetched["currency"] == landed["currency"],
        fetched["rate"].eqNullSafe(landed["rate"]),
    ]
    both = fetched.join(landed, cond, "full_outer").select(
        F.coalesce(fetched["attempt_id"], landed["attempt_id"]).alias("attempt_id"),
        F.col("_a"), F.col("_b"))
    return both.groupBy("attempt_id").agg(
        F.count("_a").alias("n_fetched"),
        F.count("_b").alias("n_landed"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("n_common"),
    ).withColumn("matched", (F.col("n_fetched") == F.col("n_common")) & (F.col("n_landed") == F.col("n_common")))


def late_landings(spark: SparkSession, folder: str, max_hours: float = 24.0) -> DataFrame:
    """Landing files that arrived more than max_hours after their attempt started."""
    files = tables.landed(spark, folder).groupBy("landing_file").agg(
        F.min("attempt_id").alias("attempt_id"), F.min("landed_at").alias("landed_at"))
    runs = tables.run_requests(spark, folder).select("attempt_id", "requested_at")
    lag = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / 3.6e9
    return (
        files.join(runs, "attempt_id")
        .select("landing_file", "attempt_id", "landed_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > max_hours)
    )


def attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid attempt: its own quotes inside its resolved window, deduplicated."""
    attempts = U.valid_attempts(resolved_runs(spark, folder)).select(
        "attempt_id", "window_start", "window_end")
    wanted = tables.responses(spark, folder).join(attempts.select("attempt_id"), "attempt_id", "left_semi")
    decoded = P.decode_payloads(P.unique_responses(wanted))
    quotes = P.flatten_quotes(P.valid_payloads(decoded), keep=("attempt_id",))
    return (
        quotes.join(attempts, "attempt_id")
        .where(F.col("date").between(F.col("window_start"), F.col("window_end")))
        .select("attempt_id", "date", "currency", "rate")
        .distinct()
    )


# Specification SQL (DuckDB dialect) for the argument checks and what derives from them.
RESOLVED_RUNS_SQL = """
WITH resolved AS (
  SELECT *,
         CASE WHEN upper(target_file_system) IN ('LOCAL', 'LOCAL_DRIVE', 'LOCAL_STORAGE') THEN 'local'
              WHEN upper(target_file_system) = 'S3' THEN 's3' END AS target_kind,
         coalesce(target_file_name, 'currency_hist_records') AS landing_name,
         coalesce(start_at, DATE '2018-01-01') AS window_start,
         coalesce(end_at, logical_date) AS window_end
  FROM run_requests
), checked AS (
  SELECT *,
         CASE WHEN target_kind IS NULL THEN 'unknown_target'
              WHEN target_kind = 's3' AND (s3_bucket IS NULL OR s3_bucket = '') THEN 'missing_bucket'
              WHEN target_kind = 's3' AND (s3_creds IS NULL OR s3_creds.role_arn IS NULL
                   OR s3_creds.external_id IS NULL OR s3_creds.region_name IS NULL) THEN 'missing_s3_creds'
              WHEN psql_creds IS NULL OR psql_creds.databasename IS NULL OR psql_creds.username IS NULL
                   OR psql_creds.password IS NULL OR psql_creds.host IS NULL THEN 'missing_db_field'
              WHEN window_start > window_end THEN 'bad_window' END AS error
  FROM resolved
)
"""

VALIDATE_RUN_ARGUMENTS_SQL = RESOLVED_RUNS_SQL + (
    "SELECT attempt_id, target_kind, landing_name, window_start, window_end, error FROM checked")

FETCH_WINDOWS_SQL = RESOLVED_RUNS_SQL + """
SELECT attempt_id, CAST(m AS DATE) AS month,
       greatest(window_start, CAST(m AS DATE)) AS fetch_start,
       least(window_end, CAST(last_day(m) AS DATE)) AS fetch_end
FROM checked, LATERAL (SELECT unnest(generate_series(date_trunc('month', window_start),
                                                     date_trunc('month', window_end), INTERVAL 1 MONTH)) AS m)
WHERE error IS NULL
"""

LANDING_URI_SQL = RESOLVED_RUNS_SQL + """
SELECT attempt_id, uri, coalesce(json_read_path, uri) AS read_uri FROM (
  SELECT attempt_id, json_read_path,
         CASE WHEN target_kind = 'local' THEN 'file:' || target_path || '/' || landing_name
              ELSE 's3a://' || s3_bucket || '/' || regexp_replace(target_path, '^/+', '') || '/' || landing_name
         END AS uri
  FROM checked WHERE error IS NULL AND target_path IS NOT NULL)
"""

RETRY_OUTCOME_SQL = RESOLVED_RUNS_SQL + """
SELECT run_key, CAST(count(*) AS INTEGER) AS n_attempts,
       arg_max(attempt_id, (requested_at, try_number, attempt_id)) AS last_attempt_id,
       arg_max(error, (requested_at, try_number, attempt_id)) AS last_error,
       arg_max(logical_date, (requested_at, try_number, attempt_id)) AS logical_date
FROM checked GROUP BY run_key
"""

LATE_LANDINGS_SQL = """
SELECT f.landing_file, f.attempt_id, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(r.requested_at)) / 3.6e9 AS lag_hours
FROM (SELECT landing_file, min(attempt_id) AS attempt_id, min(landed_at) AS landed_at
      FROM landed_records GROUP BY landing_file) f
JOIN run_requests r USING (attempt_id)
WHERE (epoch_us(f.landed_at) - epoch_us(r.requested_at)) / 3.6e9 > 24
"""
