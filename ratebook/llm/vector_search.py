"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, first one, then two, four and so on. Means and standard
deviations of two vectors' segments bound their distance from below, and so their
inner product from above. Candidates that cannot reach a query's k-th score
by the coarse bound are dropped before the finer ones are tried; survivors are scored
exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.tables import stored
from ratebook.sources.workspace import ship_package

QUERY_BLOCK = 2_048
CHUNK = 2_048
LEVELS = (1, 2, 4, 8, 16)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer rows, padded with zeros to ``width``."""
    flat, sizes = vectors.flatten().to_numpy(), np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of the vectors: segment means and deviations, times the root of its length."""
    parts = [p for p in np.array_split(vectors.astype(float), segments, axis=1) if p.shape[1]]
    return np.concatenate([np.stack((p.mean(1), p.std(1)), 1) * np.sqrt(p.shape[1]) for p in parts], axis=1)


def _best(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of all batches for each query, ties to smaller ids."""
    top = np.full((len(ids), k), np.iinfo(np.int64).min)  # scores so far
    names = np.full((len(ids), k), np.iinfo(np.int64).max)
    coarse = [_statistics(queries, n) for n in LEVELS]
    for own, rows in _chunks(batches, queries.shape[1]):
        least = top[:, -1:].astype(float)
        maybe = ids[:, None] != own
        for level, known in zip(LEVELS, coarse):
            bound = known @ _statistics(rows, level).T
            maybe &= bound * (1 + 1e-9) + 1e-6 * (1 + np.abs(bound)) >= least
            if not maybe.any():
                break
        for query in np.flatnonzero(maybe.any(1)):
            at = np.flatnonzero(maybe[query])
            score = np.concatenate((top[query], rows[at] @ queries[query]))
            name = np.concatenate((names[query], own[at]))
            order = np.lexsort((name, ~score))[:k]
            top[query], names[query] = score[order], name[order]
    real = names != np.iinfo(np.int64).max
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k).reshape(-1, k)[real]), pa.array(names[real]), pa.array(top[real])],
                                     ["query_id", "vec_id", "score"])


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
        for begin in range(0, len(ids), CHUNK):
            yield ids[begin : begin + CHUNK], vectors[begin : begin + CHUNK]


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k best inner products of each query with all other vectors.

    ``vectors``: vec_id and vector, an array of long. Queries are the rows whose vec_id is
    divisible by ``every``; they meet all rows in blocks of about QUERY_BLOCK, one after the
    other, which bounds what is held and sent at a time. Ties go to the smaller vec_id. Null vectors
    and those with null components take no part; shorter ones count as padded with zeros. Of
    rows that repeat a vec_id the largest vector counts. With k others or fewer, all
    are returned. Other columns are ignored; no vectors give no rows.
    """
    spark = vectors.sparkSession
    known = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    vectors = stored(known.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    asked = vectors.where(F.pmod("vec_id", F.lit(every)) == 0)
    width = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    ship_package(spark)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    n = -(-asked.count() // QUERY_BLOCK)
    for block in range(n):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) == block).toArrow().combine_chunks()
        if part.num_rows:
            step = partial(_best, ids=part.column("vec_id").to_numpy(), queries=_matrix(part.column("vector").chunk(0), width), k=k)
            found = found.union(stored(vectors.mapInArrow(step, found.schema), "matches"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, with components scaled to integers of 1/256."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_matches(rows.where(finite).select("vec_id", scaled.alias("vector")))
