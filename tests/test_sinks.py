"""Landings, warehouse stores and refresh jobs: round trips, atomicity and reruns."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ratebook.constants import CURRENCY_TABLE, HISTORY_TABLE
from ratebook.operators import records as R
from ratebook.plans import stages as S
from ratebook.schemas import HISTORY_SCHEMA, LANDED_SCHEMA
from ratebook.sources.warehouse import (JdbcStore, ParquetStore, RefusingStore, WarehouseError,
                                        check_db_args, write_with_failover)
from ratebook.sources.workspace import new_folder

D = dt.date


@pytest.fixture()
def history(spark):
    # Made-up rates.
    rows = [(D(2024, 1, 31), "USD", 1.08), (D(2024, 2, 1), "USD", None), (D(2024, 2, 1), "USD", 1.09),
            (D(2024, 3, 15), "GBP", 0.86), (D(2024, 6, 30), "JPY", 160.0), (D(2024, 7, 1), "JPY", 161.0)]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _set(df):
    return {tuple(r) for r in df.select("date", "currency", "rate").collect()}


def test_parquet_store_commits_tables_together(spark, history):
    store = ParquetStore(spark, new_folder(spark, "t-store"))
    S.seed_store(spark, store, history)
    broken = history.withColumn("rate", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(WarehouseError):
        store.write_tables({HISTORY_TABLE: history.limit(1), CURRENCY_TABLE: broken})
    assert _set(store.read_table(HISTORY_TABLE)) == _set(history)
    assert store.read_table(CURRENCY_TABLE).count() == history.count()


def test_jdbc_swap_keeps_old_table_on_failure(spark, history):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    store = JdbcStore(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    store.write_tables({HISTORY_TABLE: history})
    store.write_tables({HISTORY_TABLE: history})
    broken = history.withColumn("rate", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(WarehouseError):
        store.write_tables({HISTORY_TABLE: broken})
    back = store.read_table(HISTORY_TABLE).select(F.col("date").cast("date"), "currency", "rate")
    assert _set(back) == _set(history) and back.count() == history.count()


def test_db_args_checked_before_connecting():
    with pytest.raises(WarehouseError):
        check_db_args({"databasename": "h", "username": "u", "password": "p", "host": None})


def test_failover_uses_one_route_and_raises_when_all_fail(spark, history):
    fallback = ParquetStore(spark, new_folder(spark, "t-fallback"))
    routes = write_with_failover({HISTORY_TABLE: history, CURRENCY_TABLE: R.project_currency(history)},
                                 [("primary", RefusingStore()), ("fallback", fallback)])
    assert {label for label, _ in routes.values()} == {"fallback"}
    assert fallback.read_table(CURRENCY_TABLE).columns == ["currency"]
    with pytest.raises(WarehouseError):
        write_with_failover({HISTORY_TABLE: history}, [("a", RefusingStore()), ("b", RefusingStore())])


def _lines(spark, rows):
    t0 = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("f", i, 1, t0, d, c, r) for i, (d, c, r) in enumerate(rows)], LANDED_SCHEMA)


def test_replace_range_keeps_boundaries_and_clears_empty_months(spark, history):
    path = new_folder(spark, "t-months")
    S.write_month_partitions(history, path)
    fresh = R.clean_lines(R.check_lines(_lines(spark, [("2024-02-05", "USD", 1.1), ("2024-08-01", "USD", 9.9)])))
    out = S.replace_range(spark, path, fresh, "2024-02-01", "2024-06-29")
    want = {(D(2024, 1, 31), "USD", 1.08), (D(2024, 2, 5), "USD", 1.1),
            (D(2024, 6, 30), "JPY", 160.0), (D(2024, 7, 1), "JPY", 161.0)}
    assert _set(out) == want
    again = S.replace_range(spark, path, fresh, "2024-02-01", "2024-06-29")
    assert _set(again) == want and again.count() == len(want)


def test_a_stop_leaves_the_old_range_or_the_new_one(spark, history, monkeypatch):
    path = new_folder(spark, "t-months")
    S.write_month_partitions(history, path)
    fresh = R.clean_lines(R.check_lines(_lines(spark, [("2024-02-05", "USD", 1.1)])))

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("_commit", "partitions"):
        with monkeypatch.context() as patched:
            patched.setattr(ParquetStore, step, stop)
            with pytest.raises(KeyboardInterrupt):
                S.replace_range(spark, path, fresh, "2024-02-01", "2024-06-29")
        assert _set(S.read_month_partitions(spark, path).drop("month")) == _set(history)
    commits = len(ParquetStore(spark, path)._commits())
    S.replace_range(spark, path, fresh, "2024-02-01", "2024-06-29")
    assert len(ParquetStore(spark, path)._commits()) == commits + 1


def test_upsert_replaces_keys_and_is_idempotent(spark, history):
    store = ParquetStore(spark, new_folder(spark, "t-upsert"))
    S.seed_store(spark, store, history)
    fresh = R.clean_lines(R.check_lines(_lines(spark, [("2024-02-01", "USD", 1.5)])))
    once = _set(S.upsert_history(spark, store, fresh))
    twice = _set(S.upsert_history(spark, store, fresh))
    assert once == twice
    assert {r for r in once if r[0] == D(2024, 2, 1)} == {(D(2024, 2, 1), "USD", 1.5)}
    assert len(once) == history.count() - 1


def test_empty_snapshot_refused(spark, history):
    store = ParquetStore(spark, new_folder(spark, "t-guard"))
    S.seed_store(spark, store, history)
    with pytest.raises(S.EmptySnapshotError):
        S.load_warehouse(spark, _lines(spark, [(None, "USD", 1.0)]), store)
    assert _set(store.read_table(HISTORY_TABLE)) == _set(history)
