"""Stage two on a JSON array over JDBC; the records are made up for the test."""

import datetime as dt
import json

import pytest

from ratebook.plans import table_jobs as T
from ratebook.sources.warehouse import JdbcStore, WarehouseError

RECORDS = [("2024-01-02", "USD", 1.5), ("2024-01-02", "USD", 1.5), ("2024-01-02", "USD", 1.6), ("2024-01-03", "us}d", None), ("2024-01-03", "us}d", None)]


def landing(folder, records, indent=None):
    folder.mkdir()
    (folder / "currency_hist_records.json").write_text(json.dumps([dict(zip(("date", "currency", "rate"), r)) for r in records], indent=indent))
    return str(folder)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def expected(records):
    history = {(dt.date.fromisoformat(d), c, r) for d, c, r in records}
    return sorted([("historical_data_df", *h) for h in history] + [("currency_df", None, h[1], None) for h in history], key=repr)


def test_both_tables_are_replaced(spark, tmp_path):
    store = T.embedded_store(spark)
    T.load_landing_file(spark, landing(tmp_path / "old", [("2020-01-01", "GBP", 1.0)]), store)
    folder = landing(tmp_path / "new", RECORDS)
    assert rows(T.load_landing_file(spark, folder, store)) == expected(RECORDS)
    assert rows(T.load_landing_file(spark, folder, store)) == expected(RECORDS)
    turned = landing(tmp_path / "turned", [r for r in reversed(RECORDS)], indent=3)
    assert rows(T.load_landing_file(spark, turned, store)) == expected(RECORDS)


def test_malformed_or_missing_file_changes_nothing(spark, tmp_path):
    store = T.embedded_store(spark)
    loaded = rows(T.load_landing_file(spark, landing(tmp_path / "good", RECORDS), store))
    bad = tmp_path / "bad"
    landing(bad, RECORDS)
    (bad / "currency_hist_records.json").write_text((bad / "currency_hist_records.json").read_text()[:-20])
    for folder in (str(bad), str(tmp_path / "none")):
        with pytest.raises(Exception):
            T.load_landing_file(spark, folder, store)
    assert rows(store.read_table("historical_data_df")) == [r[1:] for r in loaded if r[0] == "historical_data_df"]


def test_missing_database_field_is_refused_first(spark):
    with pytest.raises(WarehouseError, match="password"):
        T.embedded_store(spark, {**T.EMBEDDED_DATABASE, "password": ""})
    with pytest.raises(WarehouseError, match="host"):
        JdbcStore.from_creds(spark, {**T.EMBEDDED_DATABASE, "host": None})
    with pytest.raises(WarehouseError, match="host"):
        T.warehouse_load(spark, "no such folder", {**T.EMBEDDED_DATABASE, "host": None})


def test_ranges_of_dates_are_read_apart_and_keep_null_dates(spark):
    store = T.embedded_store(spark)
    days = [(None, "n", 0.0), *((dt.date(2024, 1, 1) + dt.timedelta(days=i), "USD", float(i)) for i in range(90))]
    store.write_tables({"t": spark.createDataFrame(days, "date date, currency string, rate double")})
    found = store.read_table("t", by="date")
    sizes = [len(part) for part in found.rdd.glom().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 40
    assert rows(found) == sorted(days, key=repr)
    store.write_tables({"t": spark.createDataFrame(days[:1], "date date, currency string, rate double")})
    assert rows(store.read_table("t", by="date")) == days[:1]
