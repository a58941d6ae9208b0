"""Packing documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths matters for which lengths go together, and it has
no more entries than a sequence has tokens. The configuration linear program
over it - how many sequences to fill with each combination of lengths - is solved by
multiplicative weights: lengths that are still uncovered grow dearer, and
a knapsack finds the combination worth most at these prices. The solution is rounded
down, and best fit places what is left. Spark then deals the pieces of each length
to the places that the plan has for them.
"""

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.ordering import running_total, shuffled_block
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches, stored
from ratebook.llm.tokens import default_vocabulary, token_ids

Pattern = tuple[tuple[int, int], ...]  # (length, how many of it), longest first


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each length fill one sequence at the highest total price; ``lengths`` ascend."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        n = np.searchsorted(lengths, room, "right")
        worth = prices[:n] + best[room - lengths[:n]]
        choice[room] = worth.argmax()
        best[room] = worth[choice[room]]
    found, room = np.zeros(len(lengths), np.int64), capacity
    while room >= lengths[0]:
        found[choice[room]] += 1
        room -= lengths[choice[room]]
    return found


def fractional_packing(counts: np.ndarray, capacity: int, rounds: int, rate: float = 8.0) -> dict[tuple, float]:
    """Combinations of lengths and how many sequences use each; no length is used more often than it occurs."""
    lengths = np.flatnonzero(counts)
    need, covered, used = counts[lengths].astype(float), np.zeros(len(lengths)), {}
    for _ in range(rounds):
        prices = lengths / capacity * np.exp(-rate * covered / need) * (covered < need)
        if not prices.any():
            break
        take = knapsack(lengths, prices, capacity)
        take[covered >= need] = 0
        some = take > 0
        room = ((need - covered)[some] / take[some]).min()
        step = min(room, max(1.0, 0.25 * (need[some] / take[some]).min()))
        covered += step * take
        covered[need - covered < 1e-6] = need[need - covered < 1e-6]
        key = tuple(zip(lengths[some][::-1].tolist(), take[some][::-1].tolist()))
        used[key] = used.get(key, 0.0) + step
    return used


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Fill each sequence with the longest piece left, then the longest that still fits.

    A combination is used as often as its pieces allow, so there are no more
    combinations than lengths.
    """
    left, out = counts.copy(), []
    while (lengths := np.flatnonzero(left)).size:
        pattern, room = [], capacity
        while (at := np.searchsorted(lengths, room, "right")) > 0:
            length = int(lengths[at - 1])
            n = min(room // length, int(left[length]))
            pattern.append((length, n))
            room -= n * length
            lengths = lengths[: at - 1]
        times = min(int(left[length]) // n for length, n in pattern)
        for length, n in pattern:
            left[length] -= n * times
        out.append((tuple(pattern), times))
    return out


def packing_plan(counts: np.ndarray, rounds: int = 300) -> list[tuple[Pattern, int]]:
    """Combinations of lengths and how many sequences to fill with each, every piece once.

    ``counts`` has the number of pieces of each length, index 0 unused; the last
    index is the capacity. The better of the rounded program and best fit alone.
    """
    capacity = len(counts) - 1
    plain = best_fit(counts, capacity)
    left, rounded = counts.copy(), []
    for pattern, times in fractional_packing(counts, capacity, rounds).items():
        if times := int(times + 1e-6):
            rounded.append((pattern, times))
            for length, n in pattern:
                left[length] -= n * times
    rounded += best_fit(left, capacity)
    return min(rounded, plain, key=lambda plan: sum(times for _, times in plan))


def _pieces(batch: pa.RecordBatch, vocabulary: str, capacity: int, end_id: int) -> pa.RecordBatch:
    encoder, end, rows = token_ids(vocabulary), end_id.to_bytes(4, "little"), []
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids = encoder.encode(text.as_py()) + end
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])


def _place(batch: pa.RecordBatch, first: np.ndarray, slots: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """Where the pieces go. ``slots``: a row for each length of each combination, in the order of its places."""
    place = begins[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
    at = np.searchsorted(first, place, "right") - 1
    sequence, each, offset = slots[at].T
    nth = place - first[at]
    offset = offset + nth % each * batch.column("length").to_numpy()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(sequence + nth // each), pa.array(offset)],
                                      [*names, "sequence_id", "offset"])


def pack(documents: DataFrame, vocabulary: str | None = None, capacity: int = 4096, end_id: int = 1, seed: int = 0) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each piece of a document lies.

    A document is its token ids and ``end_id``; a null or empty text is the end alone.
    Only documents longer than ``capacity`` are cut, and only their last piece may
    be shorter than it. Sequences have no gaps between pieces. Rows that repeat a doc_id
    are packed as documents of their own; other columns are ignored.
    """
    step = partial(_pieces, vocabulary=vocabulary or default_vocabulary(), capacity=capacity, end_id=end_id)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(map_batches(documents.select("doc_id", "text"), step, columns), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    sequence, rows = 0, []
    for pattern, times in packing_plan(counts):
        offset = 0
        for length, n in pattern:
            rows.append((length, n * times, sequence, n, offset))
            offset += n * length
        sequence += times
    rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
    ranked = running_total(pieces.withColumn("one", F.lit(1)), "length", shuffled_block(pieces, "doc_id", "piece", seed=seed),
                           ["doc_id", "piece", "start", "ids_crc32"], "one", "rank").drop("one")
    place = partial(_place, first=np.cumsum(rows[:, 1]) - rows[:, 1], slots=rows[:, 2:], begins=np.cumsum(counts) - counts)
    return map_batches(ranked, place, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(read_documents(spark, folder))
