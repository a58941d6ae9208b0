"""Missing-landing alarms against a plain look-up, whatever the batches; attempts and landings are made up for the test."""

import datetime as dt
import random

import pytest

from ratebook.schemas import LANDED_SCHEMA, RUN_SCHEMA
from ratebook.sources.workspace import new_folder
from ratebook.streaming.alarms import missing_landings

START, HOUR = dt.datetime(2024, 3, 1, tzinfo=dt.UTC), dt.timedelta(hours=1)


def attempt(i, at, target="local"):
    return (i, f"manual__{i}", 1, START.date(), at, None, None, target, "/a", None, None, None, None, ("d", "u", "p", "h"))


def made(seed):
    draw = random.Random(seed)
    attempts = [attempt(i, START + draw.randrange(200) * HOUR, draw.choice(["local", "local", "ftp"])) for i in range(40)]
    landings = [(f"f{i}", line, a[0], a[4] + draw.choice([-3, 1, 5, 24, 24.001, 25, 90]) * HOUR, None, "USD", 1.0)
                for i in range(45) for a in [draw.choice(attempts)] for line in range(2)]
    landings += [("stray", 1, 999, START + 9 * HOUR, None, "USD", 1.0)] + landings[:4]
    return attempts, landings


def expected(attempts, landings):
    for a in attempts:
        if a[7] != "ftp":
            times = [row[3] for row in landings if row[2] == a[0] and row[3] <= a[4] + 24 * HOUR]
            yield a[0], a[4], min(times, default=None), not times


def found(spark, target):
    return sorted((r.attempt_id, r.requested_at.astimezone(dt.UTC), r.landed_at and r.landed_at.astimezone(dt.UTC), r.alarm) for r in spark.read.parquet(target).collect())


@pytest.mark.parametrize("seed,steps", [(1, [(40, 95)]), (2, [(10, 0), (40, 0), (40, 60), (40, 95)]), (3, [(0, 95), (25, 95), (40, 95)]), (4, [(20, 40), (20, 40), (40, 95)])])
def test_one_row_for_each_attempt(spark, seed, steps):
    """steps: how many attempts and landings have arrived at each start."""
    attempts, landings = made(seed)
    attempts.sort(key=lambda a: a[4])
    landings.sort(key=lambda row: row[3])
    requests, landed, target, checkpoint = (new_folder(spark, f"t-{name}") for name in ("requests", "landed", "alarms", "alarms-checkpoint"))
    before = (0, 0)
    for step in steps:
        spark.createDataFrame(attempts[before[0] : step[0]], RUN_SCHEMA).write.mode("append").parquet(requests)
        spark.createDataFrame(landings[before[1] : step[1]], LANDED_SCHEMA).write.mode("append").parquet(landed)
        # Nothing earlier than the first row that is still to come.
        rest = [a[4] for a in attempts[step[0]:]] + [row[3] for row in landings[step[1]:]]
        missing_landings(spark, requests, landed, target, checkpoint, min(rest, default=START + 2000 * HOUR))
        before = step
    assert found(spark, target) == sorted(expected(attempts, landings))


def test_alarms_when_landings_stop(spark):
    requests, landed, target, checkpoint = (new_folder(spark, f"t-{name}") for name in ("requests", "landed", "alarms", "alarms-checkpoint"))
    spark.createDataFrame([attempt(1, START), attempt(2, START + 30 * HOUR)], RUN_SCHEMA).write.mode("append").parquet(requests)
    spark.createDataFrame([], LANDED_SCHEMA).write.mode("append").parquet(landed)
    for hours, alarms in ((23, []), (26, [1]), (27, [1]), (60, [1, 2])):
        missing_landings(spark, requests, landed, target, checkpoint, START + hours * HOUR)
        assert [r[0] for r in (found(spark, target) if alarms else [])] == alarms
