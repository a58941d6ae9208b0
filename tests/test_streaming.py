"""Stream jobs over hand-built landing files: exactly once across restarts."""

import datetime as dt
import os

from ratebook.operators import records as R
from ratebook.schemas import LANDED_SCHEMA, RESPONSE_SCHEMA
from ratebook.sources.warehouse import ParquetStore
from ratebook.sources.workspace import new_folder
from ratebook.streaming import ingest

T0 = dt.datetime(2024, 5, 7, tzinfo=dt.timezone.utc)


def _file(spark, name, rows):
    """Landed lines of one made-up landing file."""
    return spark.createDataFrame(
        [(name, i + 1, 1, T0, d, c, r) for i, (d, c, r) in enumerate(rows)], LANDED_SCHEMA)


BATCHES = [
    [("2024-05-06", "USD", 1.08), ("2024-05-06", "GBP", None), ("2024-05-06", "USD", 1.08)],
    [("2024-05-06", "USD", 1.08), ("2024-05-06", "USD", 1.09), ("2020-02-30", "USD", 1.0)],
    [("2024-05-06", "GBP", None), ("2024-05-07", "usd", 1.1), (None, "JPY", 160.0)],
]


def test_ingest_appends_each_record_once_across_restarts(spark):
    src, out, ckpt, quar = (new_folder(spark, x) for x in ("t-src", "t-out", "t-ckpt", "t-quar"))
    frames = []
    for i, rows in enumerate(BATCHES):
        f = _file(spark, f"file:/landing/{i}.json", rows)
        frames.append(f)
        f.write.mode("append").parquet(src)
        ingest.ingest_history(spark, src, out, ckpt, quar, max_files=1)
    ingest.ingest_history(spark, src, out, ckpt, quar, max_files=1)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = sorted(map(tuple, R.history_from_landed(union).collect()), key=str)
    assert got == want
    reasons = sorted(r.reason for r in spark.read.parquet(quar).collect())
    assert reasons == ["bad_date", "null_date"]


def test_running_counts_update_in_place(spark):
    src, ckpt = new_folder(spark, "t-src"), new_folder(spark, "t-ckpt")
    store = ParquetStore(spark, new_folder(spark, "t-store"))
    for i, rows in enumerate(BATCHES):
        _file(spark, f"file:/landing/{i}.json", rows).write.mode("append").parquet(src)
        ingest.currency_counts(spark, src, store, "counts", ckpt, max_files=1)
    got = {r.currency: r.n_rows for r in store.read_table("counts").collect()}
    assert got == {"USD": 2, "GBP": 1, "usd": 1}


def test_state_store_follows_state_bound(spark):
    key = ingest.STATE_PROVIDER_KEY
    assert spark.conf.get(key, None) is None
    with ingest.state_store(spark, grows_with_data=True):
        assert spark.conf.get(key) == ingest.ROCKSDB_PROVIDER
        assert spark.conf.get(ingest.CHANGELOG_KEY) == "true"
    with ingest.state_store(spark, grows_with_data=False):
        assert spark.conf.get(key) == ingest.HDFS_PROVIDER
    assert spark.conf.get(key, None) is None
    assert spark.conf.get(ingest.CHANGELOG_KEY, None) is None


def test_state_store_keeps_session_choice(spark):
    key = ingest.STATE_PROVIDER_KEY
    spark.conf.set(key, ingest.HDFS_PROVIDER)
    try:
        with ingest.state_store(spark, grows_with_data=True):
            assert spark.conf.get(key) == ingest.HDFS_PROVIDER
        assert spark.conf.get(key) == ingest.HDFS_PROVIDER
    finally:
        spark.conf.unset(key)


def test_changes_add_up_to_the_whole_result(spark, odd, monkeypatch):
    """Landing files register over many starts, with their parts merged on the way."""
    monkeypatch.setattr(ingest, "MERGED_PARTS", 2)
    landed = spark.read.parquet(f"{odd}/landed_records.parquet")
    store, source, checkpoint = ParquetStore(spark, new_folder(spark, "t-store")), new_folder(spark, "t-source"), new_folder(spark, "t-ckpt")
    for part in range(6):  # lines of one file come with several parts
        landed.where(f"pmod(line_no, 6) = {part}").write.mode("append").parquet(source)
        ingest.landing_files(spark, source, store, "files", checkpoint)
        assert len(store.partitions("files")) <= 4
    lines = landed.dropDuplicates(["landing_file", "line_no"]).groupBy("landing_file").count()
    got = ingest.changing_table(store, "files", "landing_file")
    assert got.columns == ["landing_file", "attempt_id", "landed_at", "n_lines", "n_rejected"]
    assert sorted(map(tuple, got.select("landing_file", "n_lines").collect())) == sorted(map(tuple, lines.collect()))


def test_batches_follow_the_size_of_files_not_their_number(spark):
    store = ParquetStore(spark, new_folder(spark, "t-store"))
    source = new_folder(spark, "t-source")
    for i in range(6):
        _file(spark, f"file:/landing/{i}.json", BATCHES[i % 3]).coalesce(1).write.mode("append").parquet(source)
    for size, batches in ((2**30, 1), (1, 6)):
        checkpoint, table = new_folder(spark, "t-ckpt"), f"files_{size}"
        ingest.landing_files(spark, source, store, table, checkpoint, max_bytes=size)
        assert len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()]) == batches
        assert ingest.changing_table(store, table, "landing_file").count() == 6


def test_snapshot_keeps_state_of_responses_only(spark):
    """The stored snapshot tells which quotes are new, also within the first batch and after a restart."""
    source, checkpoint = new_folder(spark, "t-src"), new_folder(spark, "t-ckpt")
    store, day = ParquetStore(spark, new_folder(spark, "t-store")), dt.date(2024, 5, 6)
    body = '{"rates": {"2024-05-06": {"USD": %s, "GBP": 0.85}}}'  # made up for the test
    for ids, rate in (((1, 2), "1.08"), ((3,), "1.09"), ((4,), "1.08")):
        rows = [(i, 1, "", day, day, T0, 200, "application/json", body % rate) for i in ids]
        spark.createDataFrame(rows, RESPONSE_SCHEMA).write.mode("append").parquet(source)
        ingest.snapshot_refresh(spark, source, store, "history", checkpoint, "2024-01-01", "2024-12-31")
    got = sorted((r.currency, r.rate) for r in store.read_table("history").collect())
    assert got == [("GBP", 0.85), ("USD", 1.08), ("USD", 1.09)]
    assert [name for name in os.listdir(f"{checkpoint}/state") if name.isdigit()] == ["0"]


def _state_partitions(spark, start, rows, parts):
    """State partitions of the streams that ``start(source, checkpoint)`` starts anew while the session asks for 60."""
    source, checkpoint, before = new_folder(spark, "t-src"), new_folder(spark, "t-ckpt"), spark.conf.get(ingest.PARTITIONS_KEY)
    rows.write.mode("append").parquet(source)
    spark.conf.set(ingest.PARTITIONS_KEY, "60")
    try:
        start(source, checkpoint)
        assert spark.conf.get(ingest.PARTITIONS_KEY) == "60"
    finally:
        spark.conf.set(ingest.PARTITIONS_KEY, before)
    return {len([n for n in os.listdir(f"{checkpoint}/{part}state/0") if n.isdigit()]) for part in parts}


def _usable(spark):
    return {max(ingest.LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)}


def _response(spark):
    """One response, made up for the test."""
    day = dt.date(2024, 5, 6)
    return spark.createDataFrame([(1, 1, "", day, day, T0, 200, "", '{"rates": {"2024-05-06": {"USD": 1.08}}}')], RESPONSE_SCHEMA)


def test_tracked_history_has_no_more_state_partitions_than_the_cores_can_use(spark):
    target, invalid = new_folder(spark, "t-out"), new_folder(spark, "t-quar")
    got = _state_partitions(spark, lambda source, checkpoint: ingest.tracked_history(spark, source, target, checkpoint, invalid),
                            _response(spark), ["history/", "quarantine/"])
    assert got == _usable(spark)
    assert [r.rate for r in spark.read.parquet(target).collect()] == [1.08]


def test_counts_have_no_more_state_partitions_than_the_cores_can_use(spark):
    store = ParquetStore(spark, new_folder(spark, "t-store"))
    got = _state_partitions(spark, lambda source, checkpoint: ingest.currency_counts(spark, source, store, "counts", checkpoint),
                            _file(spark, "file:/landing/0.json", BATCHES[0]), [""])
    assert got == _usable(spark)
    assert store.read_table("counts").count() == 2


def test_ingest_has_no_more_state_partitions_than_the_cores_can_use(spark):
    target, rejected = new_folder(spark, "t-out"), new_folder(spark, "t-quar")
    got = _state_partitions(spark, lambda source, checkpoint: ingest.ingest_history(spark, source, target, checkpoint, rejected),
                            _file(spark, "file:/landing/0.json", BATCHES[0]), ["history/", "quarantine/"])
    assert got == _usable(spark)
    assert spark.read.parquet(target).count() == 2


def test_run_progress_has_no_more_state_partitions_than_the_cores_can_use(spark):
    store = ParquetStore(spark, new_folder(spark, "t-store"))
    got = _state_partitions(spark, lambda source, checkpoint: ingest.run_progress(spark, source, store, "progress", checkpoint),
                            _response(spark), [""])
    assert got == _usable(spark)
    assert [r.n_quotes for r in ingest.changing_table(store, "progress", "attempt_id").collect()] == [1]


def test_ingest_with_a_lateness_bound_has_no_more_state_partitions_than_the_cores_can_use(spark):
    target = new_folder(spark, "t-out")
    got = _state_partitions(spark, lambda source, checkpoint: ingest.ingest_history(spark, source, target, checkpoint, lateness="30 days"),
                            _file(spark, "file:/landing/0.json", BATCHES[0]), ["history/"])
    assert got == _usable(spark)
