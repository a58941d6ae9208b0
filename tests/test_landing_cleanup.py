"""Landing files that later ones make redundant."""

import os
from collections import defaultdict

import pytest

from ratebook.operators import records as R
from ratebook.plans import table_jobs as T


def rows(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_report_and_laws(spark, data_dir, tmp_path, sf):
    folder = os.path.join(data_dir, sf)
    report = {r.landing_file: tuple(r)[1:] for r in T.landing_cleanup(spark, folder, str(tmp_path)).collect()}

    landed, held = {}, defaultdict(set)
    for r in R.check_lines(spark.read.parquet(f"{folder}/landed_records.parquet")).collect():
        landed[r.landing_file] = min(r.landed_at, landed.get(r.landing_file, r.landed_at))
        if r.reason is None:
            held[r.date, r.currency, r.rate].add(r.landing_file)
    want = {name: [0, 0] for name in landed}
    for files in held.values():
        for name in files:
            want[name][0] += 1
        want[max(files, key=lambda name: (landed[name], name))][1] += 1
    assert report == {name: (*counts, counts[1] == 0) for name, counts in want.items()}

    # What remains holds the same history, and a second cleanup finds nothing to remove.
    os.rename(tmp_path / "landing", tmp_path / "landed_records.parquet")
    left = spark.read.parquet(str(tmp_path / "landed_records.parquet"))
    every = spark.read.parquet(f"{folder}/landed_records.parquet")
    assert rows(R.history_from_landed(left)) == rows(R.history_from_landed(every))
    assert T.landing_cleanup(spark, str(tmp_path), str(tmp_path / "again")).where("removable").isEmpty()
    gone = [name for name, counts in report.items() if counts[2]]
    rejected = R.rejected_lines(R.check_lines(every)).where(R.F.col("landing_file").isin(gone))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected.count()
