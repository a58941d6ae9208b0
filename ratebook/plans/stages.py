"""The two stages of the rate job and the refresh, merge and reload jobs built on them.

Stage one decodes fetched responses, sets invalid ones aside, flattens every
quote and lands the unfiltered records as JSON; the tracked records are its
second output. Stage two reads a landing with the declared schema, sets bad
lines aside, deduplicates exactly and replaces the history and currency
tables together.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import CURRENCY_TABLE, DEFAULT_LANDING_NAME, HISTORY_TABLE, TRACKED_CODES
from ratebook.functions.dates import month_start
from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.schemas import HISTORY_SCHEMA
from ratebook.sources import landing as LND
from ratebook.sources import object_store as OS
from ratebook.sources.http_source import month_windows
from ratebook.sources.warehouse import ParquetStore
from ratebook.sources.workspace import checkpoint_root

TARGET_KINDS = ("local", "s3")


class EmptySnapshotError(RuntimeError):
    """A refresh found nothing to load and refused to empty the warehouse."""


class RefreshInterrupted(RuntimeError):
    """A refresh stopped after landing and before its load committed."""


@dataclass
class StageOneResult:
    landed: DataFrame
    filtered: DataFrame
    landing_uri: str
    quarantine_uri: str | None


def _uri_exists(spark: SparkSession, uri: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def prepare_history(spark: SparkSession, responses: DataFrame, target_kind: str, target_path: str,
                    name: str | None = None, codes=TRACKED_CODES, quarantine_uri: str | None = None,
                    on_error: str = "fail", start=None, end=None, bucket: str | None = None, s3_creds=None) -> StageOneResult:
    """Stage one. Lands all quotes of valid responses; returns them and the tracked ones.

    An invalid response fails the run; with on_error='flag' it is set aside in
    ``quarantine_uri`` with its reason. start/end bound the quote dates, both
    inclusive. An ``s3`` landing needs a bucket and its credentials.
    """
    if target_kind not in TARGET_KINDS:
        raise LND.LandingError(f"unknown landing target {target_kind!r}")
    if on_error not in ("fail", "flag") or on_error == "flag" and not quarantine_uri:
        raise ValueError("on_error is 'fail', or 'flag' with a quarantine folder")
    if target_kind == "s3":
        OS.check_s3_args(bucket, s3_creds)
    checkpoint_root(spark)
    # Decoded once: the quarantine, the landing and both outputs read the checkpoint.
    decoded = P.decode_payloads(P.unique_responses(responses)).checkpoint(eager=True)
    if on_error == "fail":
        P.require_valid(decoded)
    else:
        P.invalid_payloads(decoded).write.mode("overwrite").parquet(quarantine_uri)
    quotes = P.flatten_quotes(P.valid_payloads(decoded))
    if start is not None or end is not None:
        quotes = R.filter_date_range(quotes, start or "0001-01-01", end or "9999-12-31")
    name = name or DEFAULT_LANDING_NAME
    if target_kind == "s3":
        uri = OS.land_in_bucket(spark, quotes, bucket, target_path, name, s3_creds)
    else:
        uri = LND.landing_path(target_path, name)
        LND.write_landing(quotes, uri, "lines")
    return StageOneResult(quotes, R.filter_codes(quotes, codes), uri, quarantine_uri)


def load_warehouse(spark: SparkSession, lines: DataFrame, store, quarantine_uri: str | None = None,
                   allow_empty: bool = False, codes=None) -> DataFrame:
    """Stage two over landed lines (date as text); returns the committed history.

    Bad lines go to ``quarantine_uri``; the history and currency tables are
    replaced together or not at all.
    """
    checked = R.check_lines(lines)
    if quarantine_uri:
        R.rejected_lines(checked).write.mode("overwrite").parquet(quarantine_uri)
    clean = R.clean_lines(checked)
    if codes is not None:
        clean = R.filter_codes(clean, codes)
    history = R.dedup_exact(clean).persist()
    if not allow_empty and history.isEmpty():
        history.unpersist()
        raise EmptySnapshotError("the landing holds no clean record; the warehouse is left as it was")
    try:
        store.write_tables({
            HISTORY_TABLE: history,
            CURRENCY_TABLE: R.project_currency(history),
        })
    finally:
        history.unpersist()
    return store.read_table(HISTORY_TABLE)


def load_landing(spark: SparkSession, uri: str, store, layout: str = "lines", **kw) -> DataFrame:
    """Stage two reading a JSON landing with the declared record schema."""
    return load_warehouse(spark, LND.read_landing(spark, uri, layout), store, **kw)


def table_counts(store) -> DataFrame:
    """Rows per table and currency of the committed history and currency tables."""
    out = None
    for name in (HISTORY_TABLE, CURRENCY_TABLE):
        counts = store.read_table(name).groupBy("currency").agg(F.count(F.lit(1)).alias("n_rows"))
        counts = counts.select(F.lit(name).alias("table_name"), "currency", "n_rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def _fingerprint(responses: DataFrame) -> str:
    """Tells which responses these are by their narrow columns, whatever their order."""
    narrow = [c for c in responses.columns if c not in ("body", "request_url")]
    total = F.sum(F.xxhash64(*narrow).cast("decimal(20,0)"))
    n, total = responses.agg(F.count(F.lit(1)), F.coalesce(total, F.lit(0))).first()
    return f"{n}-{int(total) % 2**64:016x}"


def full_refresh(spark: SparkSession, responses: DataFrame, store, landing_root: str,
                 start, as_of, codes=None, allow_empty: bool = False,
                 stop_after_landing: bool = False) -> DataFrame:
    """Make the warehouse equal the snapshot of quotes dated in [start, as_of].

    Lands the unfiltered quotes first, then loads, optionally only ``codes``. The
    landing's name holds a fingerprint of the responses: a restart over the
    same ones resumes from it, and any other response makes a new landing.
    as_of is always an argument, never the clock.
    """
    name = f"{DEFAULT_LANDING_NAME}_{start}_{as_of}_{_fingerprint(responses)}"
    uri = LND.landing_path(landing_root, name)
    if not _uri_exists(spark, f"{uri}/_SUCCESS"):
        prepare_history(spark, responses, "local", landing_root, name, on_error="flag",
                        quarantine_uri=f"{landing_root}/quarantine_{name}", start=start, end=as_of)
    if stop_after_landing:
        raise RefreshInterrupted(f"stopped after landing {uri}")
    return load_landing(spark, uri, store, allow_empty=allow_empty, codes=codes)


def catch_up(spark: SparkSession, missed: DataFrame, attempts: DataFrame, responses: DataFrame, store,
             landing_root: str) -> DataFrame:
    """Leave the warehouse as if every missed run had happened in the order of logical dates.

    ``missed``: last_attempt_id, logical_date, window_start, window_end. A run is a
    full refresh of its window from all responses that it or an earlier attempt
    had fetched. Each replaces the one before, so only the last that finds a quote
    has to run; earlier ones are tried only after an empty one.
    """
    started = attempts.select("attempt_id", "requested_at")
    runs = missed.join(started, F.col("last_attempt_id") == F.col("attempt_id"))
    order = [F.desc("logical_date"), F.desc("last_attempt_id")]
    for run in runs.select("last_attempt_id", "logical_date", "requested_at", "window_start", "window_end").orderBy(*order).toLocalIterator():
        seen = responses.join(started.where(F.col("requested_at") <= F.lit(run.requested_at)), "attempt_id", "left_semi")
        try:
            return full_refresh(spark, seen, store, landing_root, run.window_start, run.window_end)
        except EmptySnapshotError:
            continue
    return store.read_table(HISTORY_TABLE)


def seed_store(spark: SparkSession, store, history: DataFrame) -> None:
    """Commit a history (and its currency table) as a store's current contents."""
    store.write_tables({HISTORY_TABLE: history, CURRENCY_TABLE: R.project_currency(history)})


def merge_history(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each (date, currency) in ``fresh`` replaces its stored rates; others stay."""
    new = R.dedup_exact(fresh)
    kept = stored.join(new.select("date", "currency").distinct(), ["date", "currency"], "left_anti")
    return kept.unionByName(new)


def upsert_history(spark: SparkSession, store, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` records into the committed history, committed atomically."""
    merged = merge_history(store.read_table(HISTORY_TABLE), fresh).persist()
    try:
        store.write_tables({HISTORY_TABLE: merged, CURRENCY_TABLE: R.project_currency(merged)})
    finally:
        merged.unpersist()
    return store.read_table(HISTORY_TABLE)


def write_month_partitions(history: DataFrame, path: str) -> None:
    """Store history as one Parquet partition per calendar month, replacing what ``path`` held."""
    store = ParquetStore(history.sparkSession, path)
    store.write_partitions(HISTORY_TABLE, history.select("date", "currency", "rate", month_start(F.col("date")).alias("month")), "month")


def read_month_partitions(spark: SparkSession, path: str, months: list | None = None) -> DataFrame:
    """The stored history with its month; only the partitions of ``months`` (first days), if given."""
    held = ParquetStore(spark, path).partitions(HISTORY_TABLE)
    folders = [folder for part, folder in held.items() if months is None or part in {f"month={m}" for m in months}]
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], HISTORY_SCHEMA)
    return rows.withColumn("month", month_start(F.col("date")))


def replace_range(spark: SparkSession, path: str, fresh: DataFrame, start, end) -> DataFrame:
    """Replace the rows dated in [start, end] of a month-partitioned history.

    Only the months overlapping the range are read and written. The two boundary months keep
    their rows outside the range; months inside it that get no new row are emptied. One
    commit does all of it, so a stop leaves the old range or the new one.
    """
    lo, hi = (day if isinstance(day, dt.date) else dt.date.fromisoformat(day) for day in (start, end))
    months = [first.replace(day=1) for first, _ in month_windows(lo, hi)]
    stored = read_month_partitions(spark, path, months[:1] + months[-1:])
    carried = stored.where(~F.col("date").between(F.lit(lo), F.lit(hi))).drop("month")
    replacement = R.dedup_exact(carried.unionByName(R.dedup_exact(R.filter_date_range(fresh, start, end))))
    ParquetStore(spark, path).write_partitions(HISTORY_TABLE, replacement.withColumn("month", month_start(F.col("date"))), "month", months)
    return read_month_partitions(spark, path)
