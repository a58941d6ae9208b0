"""Structured Streaming jobs over landing files and fetched responses.

Every job reads a folder of Parquet files as a file stream with a declared
schema, keeps its progress in a checkpoint folder and writes through a sink
that is exactly-once across restarts: the file sink (append) or a versioned
Parquet store committed per micro-batch with an idempotent merge. Each run
processes what is available and stops (``availableNow``), which is how a
scheduled daily ingest becomes a resumable stream.

Deduplicating streams keep one state entry per distinct key in the state
store. Without a lateness bound that state grows with the distinct history
(bounded by days x currencies x revisions) or, for line and response
deduplication, with the lines and responses seen; with one, old keys are
evicted and records older than the bound are dropped. Each query picks its
state store by that bound, unless the session already names a provider:
state that grows with the data (line and response keys) lives on executor
disk in RocksDB with changelog checkpointing; state bounded by the calendar
stays in the default in-memory store, which commits small state faster.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.constants import CURRENCY_TABLE, HISTORY_START, TRACKED_CODES
from ratebook.functions.codes import canonical_rate
from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.schemas import LANDED_SCHEMA, RESPONSE_SCHEMA
from ratebook.sources.http_source import stream_rate_history, window_quotes
from ratebook.sources.warehouse import ParquetStore


#: Parts of a changing table that are read as they are; more are merged into one.
MERGED_PARTS = 20

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# Changes instead of snapshots at each commit, and no disk reserved ahead: with
# hundreds of state partitions the reserved space exceeds the state itself.
ROCKSDB_SETTINGS = {
    CHANGELOG_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 16
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@contextmanager
def state_store(spark: SparkSession, grows_with_data: bool):
    """Start the queries inside this block on a state store fitting their state.

    A query copies the session settings when it starts and records its
    provider in its checkpoint, so a resumed query keeps the store it began
    with; the session's own choice, if any, is left alone.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is not None:
        yield
        return
    settings = {STATE_PROVIDER_KEY: HDFS_PROVIDER}
    if grows_with_data:
        settings = {STATE_PROVIDER_KEY: ROCKSDB_PROVIDER} | {
            k: v for k, v in ROCKSDB_SETTINGS.items() if spark.conf.get(k, None) is None}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def few_state_partitions(spark: SparkSession):
    """Give new queries started inside this block no more state partitions than the cores can use.

    Each partition is loaded and committed with every batch, however little it holds. This suits
    state of records, responses or attempts; state of every landed line is dealt out as the
    session says. A resumed query keeps the number that it began with.
    """
    chosen = spark.conf.get(PARTITIONS_KEY)
    usable = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS_KEY, min(int(chosen), usable))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_KEY, chosen)


def _file_stream(spark: SparkSession, schema, source: str, max_files: int | None, max_bytes: int | None) -> DataFrame:
    """The folder's new files; a micro-batch takes at most ``max_files`` of them, or files of ``max_bytes`` in all.

    By size, many small files make no more batches than a few large ones, and each batch has
    its fixed cost for the state.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(source)


def landed_stream(spark: SparkSession, source: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    return _file_stream(spark, LANDED_SCHEMA, source, max_files, max_bytes)


def response_stream(spark: SparkSession, source: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    return _file_stream(spark, RESPONSE_SCHEMA, source, max_files, max_bytes)


def append(df: DataFrame, path: str, checkpoint: str, grows_with_data: bool = True):
    """Start appending the stream's rows to Parquet files, until all that is available is read."""
    with state_store(df.sparkSession, grows_with_data):
        return (df.writeStream.format("parquet").outputMode("append")
                .option("path", path).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def _into_store(df: DataFrame, store: ParquetStore, table: str, checkpoint: str, mode: str = "complete",
                grows_with_data: bool = True):
    """Commit each micro-batch's full result, which must be small, as the table's next version."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write_tables({table: batch})
    with state_store(df.sparkSession, grows_with_data):
        return (df.writeStream.outputMode(mode).foreachBatch(commit)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _changes_into_store(df: DataFrame, store: ParquetStore, table: str, checkpoint: str, key: str):
    """Commit the rows that each micro-batch changes as a part of the table; ``changing_table`` reads it.

    So a batch costs what it changes, not what the table holds. Every MERGED_PARTS
    batches the parts become one. Repeating a batch after a stop changes nothing.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        changed, parts = batch.withColumn("_batch", F.lit(batch_id).cast("long")), store.partitions(table)
        if len(parts) > MERGED_PARTS:
            merged = _latest(df.sparkSession.read.parquet(*parts.values()), key)
            store.write_part(table, f"before={batch_id}", merged, instead_of=parts)
        store.write_part(table, f"batch={batch_id}", changed)

    with state_store(df.sparkSession, grows_with_data=True):
        return (df.writeStream.outputMode("update").foreachBatch(commit)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _latest(changes: DataFrame, key: str) -> DataFrame:
    """The last state of each key."""
    last = F.max_by(F.struct(*changes.columns), "_batch").alias("last")
    return changes.groupBy(key).agg(last).select("last.*")


def changing_table(store: ParquetStore, table: str, key: str) -> DataFrame:
    """The current rows of a table that a stream keeps up to date by its changes."""
    return _latest(store.spark.read.parquet(*store.partitions(table).values()), key).drop("_batch")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def ingest_history(spark: SparkSession, source: str, target: str, checkpoint: str,
                   quarantine: str | None = None, lateness: str | None = None,
                   max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Append each distinct clean record once; set rejected lines aside once each.

    ``lateness`` (e.g. '30 days') bounds how far a record's quote date may
    lag the newest date seen; later records are dropped.
    """
    checked = R.check_lines(landed_stream(spark, source, max_files, max_bytes))
    clean = R.clean_lines(checked).select(
        "date", "currency", canonical_rate(F.col("rate")).alias("rate"))
    if lateness:
        clean = (clean.withColumn("_t", F.col("date").cast("timestamp"))
                 .withWatermark("_t", lateness)
                 .dropDuplicates(["date", "currency", "rate", "_t"])
                 .drop("_t"))
    else:
        clean = clean.dropDuplicates(["date", "currency", "rate"])
    # Keys are distinct history rows: bounded by days x currencies x revisions.
    with few_state_partitions(spark):
        queries = [append(clean, target, f"{checkpoint}/history", grows_with_data=False)]
        if quarantine:
            rejected = R.rejected_lines(checked).select(
                "landing_file", "line_no", F.col("raw_date").alias("date"), "currency", "rate", "reason"
            ).dropDuplicates(["landing_file", "line_no"])
            queries.append(append(rejected, quarantine, f"{checkpoint}/quarantine"))
    _await(*queries)


def quarantine_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Write each rejected landed line once, with its raw date text and reason."""
    checked = R.check_lines(landed_stream(spark, source, max_files, max_bytes))
    rejected = R.rejected_lines(checked).select(
        "landing_file", "line_no", F.col("raw_date").alias("date"), "currency", "rate", "reason"
    ).dropDuplicates(["landing_file", "line_no"])
    _await(append(rejected, target, checkpoint))


def _decoded(spark, source, max_files, max_bytes=None):
    raw = response_stream(spark, source, max_files, max_bytes).dropDuplicates(["response_id"])
    return P.decode_payloads(raw)


def flatten_responses(spark: SparkSession, source: str, target: str, checkpoint: str,
                      quarantine: str | None = None, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Append the quotes of each newly seen valid response; set invalid ones aside."""
    decoded = _decoded(spark, source, max_files, max_bytes)
    queries = [append(P.flatten_quotes(P.valid_payloads(decoded)), target, f"{checkpoint}/quotes")]
    if quarantine:
        bad = P.invalid_payloads(_decoded(spark, source, max_files, max_bytes)).select(
            "response_id", "attempt_id", "fetched_at", "error")
        queries.append(append(bad, quarantine, f"{checkpoint}/quarantine"))
    _await(*queries)


def tracked_history(spark: SparkSession, source: str, target: str, checkpoint: str,
                    quarantine: str | None = None, codes=TRACKED_CODES,
                    max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Append each distinct tracked record of the valid responses once."""
    decoded = _decoded(spark, source, max_files, max_bytes)
    tracked = P.filter_days_to_codes(P.valid_payloads(decoded), codes)
    recs = P.flatten_quotes(tracked, keep=()).select(
        "date", "currency", canonical_rate(F.col("rate")).alias("rate")
    ).dropDuplicates(["date", "currency", "rate"])
    with few_state_partitions(spark):
        queries = [append(recs, target, f"{checkpoint}/history")]
        if quarantine:
            bad = P.invalid_payloads(_decoded(spark, source, max_files, max_bytes)).select(
                "response_id", "attempt_id", "fetched_at", "error")
            queries.append(append(bad, quarantine, f"{checkpoint}/quarantine"))
    _await(*queries)


def follow_service(spark: SparkSession, url_template: str, target: str, checkpoint: str, end, start=HISTORY_START,
                   timeout: float = 30) -> None:
    """Append the quotes of every day up to ``end`` that no earlier start with this checkpoint has requested.

    Each month's days are one request. A failed request or an invalid payload fails the
    stream, and the next start asks again for the same days.
    """
    quotes = window_quotes(stream_rate_history(spark, url_template, start, end, timeout), keep=("window_start", "window_end"))
    _await(append(quotes.withColumnsRenamed({"window_start": "fetch_start", "window_end": "fetch_end"}), target, checkpoint, grows_with_data=False))


def latest_upsert(spark: SparkSession, source: str, store: ParquetStore, table: str,
                  checkpoint: str, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Keep one current rate per (date, currency), merging each micro-batch.

    The merge takes, per key, the quote of the latest (fetched_at,
    response_id) among the stored row and the batch, so replaying a batch
    after a restart changes nothing. Each commit rewrites the table, whose
    size is bounded by the calendar: one row per quoted day and code.
    """
    decoded = P.decode_payloads(response_stream(spark, source, max_files, max_bytes))
    quotes = P.flatten_quotes(P.valid_payloads(decoded), keep=("response_id", "fetched_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("date", "currency", "rate", "response_id", "fetched_at")
        if table in store.current():
            fresh = store.read_table(table).unionByName(fresh)
        win = F.max_by(F.struct("rate", "response_id", "fetched_at"), F.struct("fetched_at", "response_id"))
        merged = fresh.groupBy("date", "currency").agg(win.alias("w")).select(
            "date", "currency", "w.rate", "w.response_id", "w.fetched_at")
        store.write_tables({table: merged})

    _await(quotes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())


def currency_counts(spark: SparkSession, source: str, store: ParquetStore, table: str,
                    checkpoint: str, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Running count of distinct history rows per currency."""
    clean = R.clean_lines(R.check_lines(landed_stream(spark, source, max_files, max_bytes))).select(
        "date", "currency", canonical_rate(F.col("rate")).alias("rate"))
    counts = clean.dropDuplicates(["date", "currency", "rate"]).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_rows"))
    with few_state_partitions(spark):
        query = _into_store(counts, store, table, checkpoint, grows_with_data=False)
    _await(query)


def run_progress(spark: SparkSession, source: str, store: ParquetStore, table: str,
                 checkpoint: str, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Per attempt: responses seen, usable ones, their quotes and the last fetch time."""
    decoded = _decoded(spark, source, max_files, max_bytes)
    progress = decoded.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("error").isNull()).alias("n_valid"),
        F.coalesce(F.sum("n_quotes"), F.lit(0)).cast("long").alias("n_quotes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    with few_state_partitions(spark):
        query = _changes_into_store(progress, store, table, checkpoint, "attempt_id")
    _await(query)


def landing_files(spark: SparkSession, source: str, store: ParquetStore, table: str,
                  checkpoint: str, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Register each landing file once with its line count and rejects."""
    lines = landed_stream(spark, source, max_files, max_bytes).dropDuplicates(["landing_file", "line_no"])
    files = R.check_lines(lines).groupBy("landing_file").agg(
        F.min("attempt_id").alias("attempt_id"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )
    _await(_changes_into_store(files, store, table, checkpoint, "landing_file"))


def snapshot_refresh(spark: SparkSession, source: str, store: ParquetStore, table: str,
                     checkpoint: str, start, as_of, max_files: int | None = None, max_bytes: int | None = None) -> None:
    """Keep the stored history equal to the snapshot of all responses seen so far.

    Each micro-batch's distinct quotes in [start, as_of] are merged into the
    snapshot, which then replaces the stored history as one commit. The snapshot
    itself tells which quotes are new, so the stream keeps no state of them.
    """
    decoded = _decoded(spark, source, max_files, max_bytes)
    quotes = R.filter_date_range(P.flatten_quotes(P.valid_payloads(decoded), keep=()), start, as_of)
    recs = quotes.select("date", "currency", canonical_rate(F.col("rate")).alias("rate"))
    snap_table = f"{table}_snapshot"

    def commit(batch: DataFrame, batch_id: int) -> None:
        if snap_table in store.current():
            batch = store.read_table(snap_table).unionByName(batch)
        snap = batch.distinct().persist()
        try:
            store.write_tables({table: snap, CURRENCY_TABLE: R.project_currency(snap)}, same={snap_table: table})
        finally:
            snap.unpersist()

    with few_state_partitions(spark), state_store(spark, grows_with_data=True):
        query = (recs.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    _await(query)


