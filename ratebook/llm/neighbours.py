"""Nearest neighbours by cosine from products of small integers.

Unit vectors are rounded to int8 codes and packed into blocks. Blocks of queries
meet blocks of candidates in tiles: one product of their codes estimates every cosine of
a tile, and the lengths of the rounding errors bound how far off it can be. Only pairs
that may still enter a query's k best are computed again from the original vectors;
a heap for each query keeps the best of them.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.tables import stored
from ratebook.sources.workspace import ship_package

#: Vectors in a block, and candidate blocks that at most meet the queries in one task.
BLOCK = 1_024
TASK_BLOCKS = 256

PACKED = "ids binary, vectors binary, codes binary, scales binary, errors binary"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales and error lengths of the unit vectors: each is scale * code plus an error of that length."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scales = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit - codes * scales[:, None], axis=1)


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            rows = part.column("vector")
            vectors = np.zeros((len(rows), width))
            vectors[np.arange(width) < np.diff(rows.offsets.to_numpy())[:, None]] = rows.flatten().to_numpy()
            parts = (part.column("vec_id").to_numpy(), vectors, *quantised(vectors))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts],
                                             ["ids", "vectors", "codes", "scales", "errors"])


class Block:
    """A packed block of vectors, read from the columns of a tile that begin with ``side``."""

    def __init__(self, tile: dict, side: str):
        read = lambda name, kind: np.frombuffer(tile[side + name], kind)
        self.ids, self.scales, self.errors = read("ids", np.int64), read("scales", float), read("errors", float)
        self.vectors = read("vectors", float).reshape(len(self.ids), -1)
        self.codes = read("codes", np.int8).reshape(self.vectors.shape)


def upper_bounds(queries: Block, others: Block) -> np.ndarray:
    """For each pair a number that its cosine does not exceed.

    With u = a + e and v = b + f, where a and b are the scaled codes, u.v = a.b + a.f + e.v,
    and the last two are at most |a||f| + |e|, as v has length one.
    """
    # Sums of products of codes stay exact in single precision up to 2**24.
    kind = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    product = queries.codes.astype(kind) @ others.codes.astype(kind).T
    estimate = product * queries.scales[:, None] * others.scales
    return estimate + (1 + queries.errors[:, None]) * others.errors + queries.errors[:, None] + 1e-9


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In double precision, each row on its own: equal vectors have equal scores wherever they lie."""
    length = lambda rows: np.sqrt((rows * rows).sum(-1))
    scaled = lambda rows: rows / np.exp2(np.floor(np.log2(np.abs(rows).max(-1, keepdims=True))))
    query, others = scaled(query), scaled(others)
    return (others * query).sum(1) / (length(others) * length(query))


class Heaps:
    """The k best of each query of one block, as (score, -vec_id)."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.best: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def meet(self, others: Block) -> None:
        maybe = (upper_bounds(self.queries, others) >= self.least[:, None]) & (self.queries.ids[:, None] != others.ids)
        for row in np.flatnonzero(maybe.any(1)):
            at = np.flatnonzero(maybe[row])
            scores = cosines(self.queries.vectors[row], others.vectors[at])
            if len(at) > self.k:  # ties at the edge stay in
                at, scores = (x[scores >= np.partition(scores, -self.k)[-self.k]] for x in (at, scores))
            found = zip(scores.tolist(), (-others.ids[at]).tolist())
            self.best[row] = heapq.nlargest(self.k, [*self.best[row], *found])
            if len(self.best[row]) == self.k:
                self.least[row] = self.best[row][-1][0]

    def rows(self) -> pa.RecordBatch:
        found = [(query, -name, score) for query, best in zip(self.queries.ids.tolist(), self.best) for score, name in best]
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Tiles of the same queries follow each other, so one set of heaps is held at a time."""
    asked, heaps = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            tile = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            if tile["q_ids"] != asked:
                if heaps:
                    yield heaps.rows()
                asked, heaps = tile["q_ids"], Heaps(Block(tile, "q_"), k)
            heaps.meet(Block(tile, ""))
    if heaps:
        yield heaps.rows()


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k largest cosines of each query with all other vectors.

    ``vectors``: vec_id and vector, an array of numbers. Queries are the rows whose vec_id is
    divisible by ``every``. Ties go to the smaller vec_id; with k others or fewer, all are
    returned. Vectors that are null, empty or zero, or hold a null or a component that is not
    finite, take no part; shorter ones count as padded with zeros. Of rows that repeat a
    vec_id the largest vector counts. Other columns are ignored; no vectors give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    rows = stored(rows, "vectors")
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    ship_package(spark)
    packed = lambda part: part.mapInArrow(lambda batches: _pack(batches, width), PACKED)
    others = stored(packed(rows), "candidate-blocks")
    asked = rows.where(F.pmod("vec_id", F.lit(every)) == 0)
    # Full blocks, however few queries each of the files holds.
    queries = stored(packed(asked.repartition(max(1, -(-asked.count() // (8 * BLOCK))))), "query-blocks")
    tasks = max(spark.sparkContext.defaultParallelism, -(-others.count() // TASK_BLOCKS))
    dealt = others.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    copied = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    tiles = copied.join(dealt.hint("shuffle_merge"), "task").drop("task")
    found = tiles.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(rows.select("vec_id", F.col("embedding").alias("vector")))
