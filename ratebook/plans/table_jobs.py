"""Sink, load and refresh jobs over the project tables.

Each job writes under a fresh folder of the session's checkpoint directory
(see ``ratebook.sources.workspace``) and returns what it reads back, so the
result shows what the sink really holds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import CURRENCY_TABLE, HISTORY_TABLE, TRACKED_CODES
from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.operators import runs as U
from ratebook.plans import stages as S
from ratebook.plans.landed_reports import CHECKED_LINES_SQL
from ratebook.sources import landing as LND
from ratebook.sources import tables
from ratebook.sources.warehouse import JdbcStore, ParquetStore, RefusingStore, check_db_args, write_with_failover
from ratebook.sources.workspace import checkpoint_root, materialised, new_folder


# Opens the database inside the session's process, which stands in where no server is given.
EMBEDDED_DATABASE = {"databasename": "ratebook", "username": "ratebook", "password": "ratebook", "host": "localhost"}


def _valid_quotes(spark, folder, keep=("response_id",)):
    decoded = P.decode_payloads(P.unique_responses(tables.responses(spark, folder)))
    return P.flatten_quotes(P.valid_payloads(decoded), keep=keep)


def _prior_store(spark: SparkSession, folder: str) -> ParquetStore:
    """A warehouse holding the stored history as its current contents."""
    store = ParquetStore(spark, new_folder(spark, "warehouse"))
    S.seed_store(spark, store, tables.stored_history(spark, folder))
    return store


def landing_cleanup(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy the landing without the files whose records later ones hold; report on every file.

    The copy lies in ``landing`` under ``target`` (by default a new folder), the rejected lines of the files
    left out in ``quarantine`` beside it, written first. The landing itself is not touched.
    """
    target = target or new_folder(spark, "cleaned-landing")
    lines = tables.landed(spark, folder)
    checked = R.check_lines(lines)
    report = materialised(R.files_to_keep(checked))
    removable = report.where("removable").select("landing_file")
    R.rejected_lines(checked).join(removable, "landing_file", "left_semi").write.parquet(f"{target}/quarantine")
    lines.join(removable, "landing_file", "left_anti").select(lines.columns).write.parquet(f"{target}/landing")
    return report


def json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land all quotes of valid responses twice at one place; read the landing back."""
    uri = LND.landing_path(new_folder(spark, "landing"), "currency_hist_records")
    quotes = _valid_quotes(spark, folder)
    LND.write_landing(quotes, uri)
    LND.write_landing(quotes, uri)
    return LND.read_landing(spark, uri)


def json_layout_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history in both JSON layouts and read each back with the declared schema."""
    hist = R.history_from_landed(tables.landed(spark, folder)).persist()
    root = new_folder(spark, "layouts")
    out = None
    for layout in LND.LAYOUTS:
        LND.write_landing(hist, f"{root}/{layout}", layout)
        back = LND.read_landing(spark, f"{root}/{layout}", layout).select(
            F.lit(layout).alias("layout"), F.to_date("date").alias("date"), "currency", "rate")
        out = back if out is None else out.unionByName(back)
    return out


def prepare_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one on the responses: the landed quotes and the whitelisted second output."""
    root = new_folder(spark, "stage-one")
    res = S.prepare_history(spark, tables.responses(spark, folder), "local", root, on_error="flag",
                            quarantine_uri=f"{root}/quarantine")
    return res.landed.select(F.lit("landed").alias("output"), "*").unionByName(
        res.filtered.select(F.lit("filtered").alias("output"), "*"))


def warehouse_load(spark: SparkSession, folder: str, creds=None) -> DataFrame:
    """Stage two on the landed lines; rows per table and currency read back.

    ``creds`` names the database, by default the embedded one; its fields are checked
    before anything is read or written.
    """
    check_db_args(creds or EMBEDDED_DATABASE)
    root = new_folder(spark, "stage-two")
    store = ParquetStore(spark, f"{root}/warehouse")
    S.load_warehouse(spark, tables.landed(spark, folder), store, quarantine_uri=f"{root}/quarantine")
    return S.table_counts(store)


def full_refresh(spark: SparkSession, folder: str, start="2018-01-01", as_of="2025-06-30") -> DataFrame:
    """Rebuild the stored history from the responses dated in [start, as_of]."""
    store = _prior_store(spark, folder)
    return S.full_refresh(spark, tables.responses(spark, folder), store,
                          new_folder(spark, "refresh"), start, as_of)


def tracked_full_refresh(spark: SparkSession, folder: str, start="2018-01-01",
                         as_of="2025-06-30") -> DataFrame:
    """Full refresh that loads only the tracked codes; the landing keeps all codes."""
    store = _prior_store(spark, folder)
    return S.full_refresh(spark, tables.responses(spark, folder), store,
                          new_folder(spark, "refresh"), start, as_of, codes=TRACKED_CODES)


def refresh_empty_guard(spark: SparkSession, folder: str, start="2030-01-01",
                        as_of="2030-01-31") -> DataFrame:
    """A refresh over a range without quotes is refused; the stored history stays."""
    store = _prior_store(spark, folder)
    try:
        S.full_refresh(spark, tables.responses(spark, folder), store,
                       new_folder(spark, "refresh"), start, as_of)
    except S.EmptySnapshotError:
        pass
    return store.read_table(HISTORY_TABLE)


def refresh_restart(spark: SparkSession, folder: str, start="2018-01-01", as_of="2025-06-30") -> DataFrame:
    """A refresh stopped between landing and commit, then restarted from its landing."""
    store = _prior_store(spark, folder)
    root = new_folder(spark, "refresh")
    responses = tables.responses(spark, folder)
    try:
        S.full_refresh(spark, responses, store, root, start, as_of, stop_after_landing=True)
    except S.RefreshInterrupted:
        pass
    return S.full_refresh(spark, responses, store, root, start, as_of)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clean landed records into the stored history."""
    store = _prior_store(spark, folder)
    fresh = R.clean_lines(R.check_lines(tables.landed(spark, folder)))
    return S.upsert_history(spark, store, fresh)


def refresh_range(spark: SparkSession, folder: str, start="2024-01-15", end="2024-06-10") -> DataFrame:
    """Replace one date range of the month-partitioned stored history."""
    checkpoint_root(spark)
    path = new_folder(spark, "history-by-month")
    S.write_month_partitions(tables.stored_history(spark, folder), path)
    fresh = R.clean_lines(R.check_lines(tables.landed(spark, folder)))
    return S.replace_range(spark, path, fresh, start, end).select("date", "currency", "rate")


def history_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landed history by month and report each partition's contents."""
    path = new_folder(spark, "history-by-month")
    S.write_month_partitions(R.history_from_landed(tables.landed(spark, folder)), path)
    return S.read_month_partitions(spark, path).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("currency").cast("int").alias("n_currencies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def embedded_store(spark: SparkSession, creds=None) -> JdbcStore:
    """A JdbcStore on a new in-process Derby database, for sessions whose tasks share that process."""
    name = new_folder(spark, "db").rsplit("/", 1)[-1].replace("-", "_")
    url = f"jdbc:derby:memory:{name};create=true"
    return JdbcStore.from_creds(spark, creds or EMBEDDED_DATABASE, url=url, driver="org.apache.derby.jdbc.EmbeddedDriver")


def jdbc_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored history table over JDBC with the landed history, twice; read it back."""
    hist = R.history_from_landed(tables.landed(spark, folder))
    store = embedded_store(spark)
    store.write_tables({HISTORY_TABLE: tables.stored_history(spark, folder)})
    store.write_tables({HISTORY_TABLE: hist})
    store.write_tables({HISTORY_TABLE: hist})
    return _typed(store.read_table(HISTORY_TABLE, by="date"))


def _typed(history: DataFrame) -> DataFrame:
    return history.select(F.col("date").cast("date"), F.col("currency").cast("string"), F.col("rate").cast("double"))


def load_landing_file(spark: SparkSession, landing: str, store: JdbcStore) -> DataFrame:
    """Stage two on a landing of JSON arrays: both database tables replaced together, and read back as rows.

    ``landing`` is the folder that stage one wrote to. A missing or malformed file raises and leaves
    both tables as they were. Rows are (table_name, date, currency, rate); the currency
    table has no dates and rates.
    """
    S.load_landing(spark, landing, store, layout="array")
    history = _typed(store.read_table(HISTORY_TABLE, by="date")).select(F.lit(HISTORY_TABLE).alias("table_name"), "*")
    codes = store.read_table(CURRENCY_TABLE).select(
        F.lit(CURRENCY_TABLE), F.lit(None).cast("date"), F.col("currency").cast("string"), F.lit(None).cast("double"))
    return history.union(codes)


def failover_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write both tables while the primary warehouse refuses; report the route used."""
    hist = R.history_from_landed(tables.landed(spark, folder))
    fallback = ParquetStore(spark, new_folder(spark, "fallback"))
    routes = write_with_failover(
        {HISTORY_TABLE: hist, CURRENCY_TABLE: R.project_currency(hist)},
        [("primary", RefusingStore()), ("fallback", fallback)])
    out = None
    for name, (label, store) in routes.items():
        n = store.read_table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(label).alias("sink"), "n_rows")
        out = n if out is None else out.unionByName(n)
    return out


def catchup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled days missed since the stored history stopped, in order.

    Missed runs are the scheduled run keys whose logical date lies after the
    stored history's last date; each is represented by its latest attempt,
    which must pass the argument checks. Without missed runs the warehouse
    stays as it was.
    """
    store = _prior_store(spark, folder)
    last_stored = tables.stored_history(spark, folder).agg(F.max("date").alias("d")).first()["d"]
    attempts = tables.run_requests(spark, folder)
    runs = U.last_attempt_per_run(U.resolve_arguments(attempts))
    missed = runs.where(F.col("run_key").startswith("scheduled__") & F.col("last_error").isNull())
    if last_stored is not None:
        missed = missed.where(F.col("logical_date") > F.lit(last_stored))
    return S.catch_up(spark, missed, attempts, tables.responses(spark, folder), store, new_folder(spark, "catch-up"))


# Specification SQL (DuckDB dialect) for what the sink and merge jobs read back.

HISTORY_READ_BACK_SQL = CHECKED_LINES_SQL + "SELECT date, currency, rate FROM history"

JSON_LAYOUT_ROUNDTRIP_SQL = CHECKED_LINES_SQL + """
SELECT layout, date, currency, rate FROM history, (VALUES ('lines'), ('array')) v(layout)
"""

WAREHOUSE_LOAD_SQL = CHECKED_LINES_SQL + """
SELECT t AS table_name, currency, count(*) AS n_rows
FROM history, (VALUES ('historical_data_df'), ('currency_df')) v(t) GROUP BY ALL
"""

FAILOVER_SINK_SQL = CHECKED_LINES_SQL + """
SELECT t AS table_name, 'fallback' AS sink, (SELECT count(*) FROM history) AS n_rows
FROM (VALUES ('historical_data_df'), ('currency_df')) v(t)
"""

HISTORY_MONTH_PARTITIONS_SQL = CHECKED_LINES_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_rows,
       CAST(count(DISTINCT currency) AS INTEGER) AS n_currencies, min(date) AS first_date, max(date) AS last_date
FROM history GROUP BY 1
"""

HISTORY_UPSERT_SQL = CHECKED_LINES_SQL + """
SELECT w.date, w.currency, w.rate FROM warehouse_history w
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.date = w.date AND h.currency = w.currency)
UNION ALL
SELECT date, currency, rate FROM history
"""

REFRESH_RANGE_SQL = CHECKED_LINES_SQL + """
SELECT date, currency, rate FROM warehouse_history
WHERE date NOT BETWEEN DATE '2024-01-15' AND DATE '2024-06-10'
UNION ALL
SELECT date, currency, rate FROM history WHERE date BETWEEN DATE '2024-01-15' AND DATE '2024-06-10'
"""
