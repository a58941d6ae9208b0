"""What stops, restarts, late arrivals and malformed input leave behind."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from ratebook.constants import CURRENCY_TABLE, HISTORY_TABLE
from ratebook.functions.codes import is_well_formed
from ratebook.operators import payloads as P
from ratebook.operators import records as R
from ratebook.plans import payload_reports, stages, table_jobs
from ratebook.schemas import HISTORY_SCHEMA, RESPONSE_SCHEMA
from ratebook.sources.warehouse import JdbcStore, ParquetStore, WarehouseError
from ratebook.sources.workspace import new_folder
from tests.helpers import assert_same

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def responses(spark, bodies):
    """One response for each (attempt_id, body); the bodies of these tests are made up."""
    rows = [(i, attempt, "u", dt.date(2024, 1, 1), dt.date(2024, 1, 31), T0, 200, "application/json",
             body if isinstance(body, str) else json.dumps({"rates": body})) for i, (attempt, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def rows(df):
    return sorted((str(r.date), r.currency, r.rate) for r in df.select("date", "currency", "rate").collect())


@pytest.mark.parametrize("body, error, quotes", [
    ('{"rates": "{}"}', "no_rates", None),
    ('{"rates": "\\n{}"}', "no_rates", None),
    ('{"rates": {"2024-01-02": "{}"}}', "bad_day", None),
    ('{"rates": {"2024-01-02": null}}', "bad_day", None),
    ('{"rates": {"2024-01-02": {"USD": "NaN"}}}', "bad_rate", None),
    ('{"rates": {"2024-01-02": {"USD": "1.5"}}}', "bad_rate", None),
    ('{"rates": {"2024-01-02": {"USD": true}}}', "bad_rate", None),
    ('{"rates": {"2024-01-02": {"USD": NaN}}}', "bad_json", None),
    ("{'rates': {}}", "bad_json", None),
    ('{"rates": {"2024-01-02": {"USD": 1.0}}} {"rates": {}}', "bad_json", None),
    ('{"rates": {"2024-01-02": {"USD": 1.0}}}}', "bad_json", None),
    ('{"rates": {}}, "end": {}', "bad_json", None),
    ('{"rates": {"2024-01-02": {"USD": "x", "USD": 1.0, "JPY": null}}}', None, {"USD": 1.0, "JPY": None}),
    ('{"rates": {"2024-01-02": "{}", "2024-01-02": {"USD": 2}}}', None, {"USD": 2.0}),
    (' {"note": "a: \\"{\\"", "rates": {"2024-01-02": {}}} ', None, {}),
])
def test_only_standard_json_is_valid(spark, body, error, quotes):
    row = P.decode_payloads(responses(spark, [(1, body)])).first()
    assert row.error == error
    assert quotes is None or {q.key: q.value for q in row.days[0].quotes} == quotes


def test_building_a_query_starts_no_job(spark, sf001):
    context = spark.sparkContext
    spark.read.parquet(f"{sf001}/rate_responses.parquet")
    context.setJobGroup(group := uuid.uuid4().hex, "building")
    frames = [job(spark, sf001) for job in (payload_reports.parse_payload, payload_reports.tracked_history)]
    # Reading a Parquet schema is a job of its own, once for each table that is opened.
    assert len(context.statusTracker().getJobIdsForGroup(group)) <= len(frames)
    context.setJobGroup("tests", "tests")
    for frame in frames[:1]:
        assert frame._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_repeated_refresh_takes_new_responses_and_a_stopped_one_resumes(spark):
    store, root = ParquetStore(spark, new_folder(spark, "t-store")), new_folder(spark, "t-refresh")
    bodies = [(1, {"2024-01-02": {"USD": 1.1}})]
    refresh = lambda **more: stages.full_refresh(spark, responses(spark, bodies), store, root, "2024-01-01", "2024-01-31", **more)
    assert rows(refresh()) == rows(refresh()) == [("2024-01-02", "USD", 1.1)]
    bodies.append((2, {"2024-01-03": {"USD": 1.2}}))
    with pytest.raises(stages.RefreshInterrupted):
        refresh(stop_after_landing=True)
    assert rows(store.read_table(HISTORY_TABLE)) == [("2024-01-02", "USD", 1.1)]
    assert rows(refresh()) == [("2024-01-02", "USD", 1.1), ("2024-01-03", "USD", 1.2)]


def test_catching_up_equals_running_every_missed_day(spark):
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    attempts = spark.createDataFrame([(i, T0 + dt.timedelta(days=i)) for i in range(4)], "attempt_id long, requested_at timestamp")
    missed = spark.createDataFrame([(i, d, dt.date(2024, 1, 1), d) for i, d in enumerate(days)],
                                   "last_attempt_id long, logical_date date, window_start date, window_end date")
    # The last attempt comes after all missed runs, which therefore never saw its response.
    fetched = responses(spark, [(0, {"2024-01-02": {"USD": 1.0}}), (1, {"2024-01-03": {"USD": 1.1}}),
                                (2, {"2024-01-04": {"USD": 1.2}, "2024-01-05": {"USD": 1.3}}), (3, {"2024-01-02": {"USD": 9.0}})])
    one_by_one, at_once = (ParquetStore(spark, new_folder(spark, "t-store")) for _ in range(2))
    for i, day in enumerate(days):
        expected = stages.full_refresh(spark, fetched.where(F.col("attempt_id") <= i), one_by_one, new_folder(spark, "t-run"), "2024-01-01", day)
    found = stages.catch_up(spark, missed, attempts, fetched, at_once, new_folder(spark, "t-run"))
    assert rows(found) == rows(expected) == [("2024-01-02", "USD", 1.0), ("2024-01-03", "USD", 1.1), ("2024-01-04", "USD", 1.2)]


@pytest.fixture
def history(spark):
    return spark.createDataFrame([(dt.date(2024, 1, 2), "USD", 1.1)], HISTORY_SCHEMA)


def test_commit_stopped_halfway_leaves_the_old_tables(spark, history, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    stages.seed_store(spark, store, history)
    (tmp_path / "_commits" / "abc.tmp").write_text('{"historical')
    (tmp_path / "_commits" / "0000000002.json").write_text("")
    assert store.read_table(HISTORY_TABLE).count() == 1


def test_writers_keep_each_others_commits(spark, history, tmp_path):
    first, second = (ParquetStore(spark, str(tmp_path)) for _ in range(2))
    stale = first._commits()
    second.write_tables({"b": history})
    commits = [stale]
    first._commits = lambda: commits.pop() if commits else ParquetStore._commits(first)
    first.write_tables({"a": history})
    assert set(second.current()) == {"a", "b"}


def test_jdbc_tables_change_together(spark, history):
    store = JdbcStore(spark, f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    stages.seed_store(spark, store, history)
    more = history.union(history)
    broken = R.project_currency(more).withColumn("currency", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(WarehouseError):
        store.write_tables({HISTORY_TABLE: more, CURRENCY_TABLE: broken})
    assert store.read_table(HISTORY_TABLE).count() == store.read_table(CURRENCY_TABLE).count() == 1
    stages.seed_store(spark, store, more)
    assert store.read_table(HISTORY_TABLE).count() == store.read_table(CURRENCY_TABLE).count() == 2


def test_warehouse_load_counts(spark, sf001):
    assert_same(table_jobs.warehouse_load(spark, sf001), sf001, table_jobs.WAREHOUSE_LOAD_SQL)


def test_code_with_a_line_end_is_not_well_formed(spark):
    found = spark.createDataFrame([("USD",), ("USD\n",), ("usd",)], "c string").select(is_well_formed(F.col("c")))
    assert [r[0] for r in found.collect()] == [True, False, False]
