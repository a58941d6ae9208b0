"""Reading, storing and streaming rows between the steps of a corpus job."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.workspace import new_folder, ship_package


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Cuts the lineage: later steps read files that survive a lost executor
    instead of computing the rows again.
    """
    path = f"{new_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_batches(rows: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``step`` to Arrow batches on the executors; a step may return None for no rows."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = step(batch)
            if out is not None and out.num_rows:
                yield out

    return rows.mapInArrow(run, schema)


def map_groups(rows: DataFrame, key: str, step: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``step`` to the rows of each value of the integer column ``key``.

    Rows are dealt out and sorted by the key, so one Python task walks through
    thousands of small groups and holds one of them at a time.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, key):
            out = step(group)
            if out is not None and out.num_rows:
                yield out

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and keys[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.Table.from_batches(held)
