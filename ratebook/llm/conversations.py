"""Repair of damaged conversations with as few edits as possible.

A sound conversation is empty, or alternates between user and assistant, ends with the
assistant and may open with a system message. Rows are kept, given the role that is
due, deleted, or joined by empty rows, each edit at a price. Which roles may follow
depends only on the last one, so a row turns the least costs of four states into new
ones. The edits are found by Hirschberg's method: costs from the beginning and costs from
the end meet in the middle of a conversation, the best state to cross there splits it
into halves, and these are solved alike. That takes one byte of memory for each row, and
the texts themselves stream by once.
"""

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.sources.workspace import ship_package

#: States: nothing yet, after the system message, after the user, after the assistant.
STATES = range(4)
#: The role due after each state; a system message may also come first.
DUE = ("user", "user", "assistant", "user")
AFTER = {"user": 2, "assistant": 3}
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NEVER = 1 << 40

#: A row's kind: whether it must go (blank or a duplicate), is truncated, and its role's initial.
KINDS = tuple(product((False, True), (False, True), ("s", "u", "a", "")))

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _ways(must_go: bool, truncated: bool, initial: str) -> dict[tuple[int, int], tuple[int, str, tuple]]:
    """The cheapest way of one row from one state to another: its cost, the edits and the rows it leaves.

    Rows may be inserted before it. Rows left are (role, whether they are inserted); None is the row's own role.
    """
    found: dict = {}

    def offer(start, end, *way):
        found[start, end] = min(way, found.get((start, end), (NEVER, "", ())), key=lambda w: w[:2])

    for start in STATES:
        state, cost, edits, left = start, 0, "", ()
        for _ in range(3):
            role = DUE[state]
            offer(start, state, cost + DELETE_COST, edits + "D", left)
            if not must_go:
                price = cost + TRUNCATED_COST * truncated
                if initial == role[0]:
                    offer(start, AFTER[role], price, edits + "K", (*left, (None, False)))
                elif initial == "s" and state == 0:
                    offer(start, 1, price, edits + "K", (*left, (None, False)))
                offer(start, AFTER[role], price + ROLE_COST, edits + "R", (*left, (role, False)))
            state, cost, edits, left = AFTER[role], cost + INSERT_COST, edits + "I", (*left, (role, True))
    return found


WAYS = [_ways(*kind) for kind in KINDS]
#: What it costs to end in each state, and the rows inserted for that.
ENDS = ((0, ()), (2 * INSERT_COST, ("user", "assistant")), (INSERT_COST, ("assistant",)), (0, ()))


@lru_cache(maxsize=100_000)
def forward(costs: tuple[int, ...], ranks: tuple[int, ...], kind: int) -> tuple:
    """Least costs after one more row, less their minimum; that minimum; ranks of the edits so far; the states they came from.

    Edits that lead to different states differ, and their order is settled where they
    first do, so of equally cheap edits the least are those with the least rank before this row.
    """
    best: list = [(NEVER, 9, "", 0)] * 4
    for (start, end), (cost, edits, _) in WAYS[kind].items():
        if costs[start] < NEVER:
            best[end] = min(best[end], (costs[start] + cost, ranks[start], edits, start))
    least = min(b[0] for b in best)
    order = sorted(STATES, key=lambda s: best[s][1:3])
    return tuple(min(b[0] - least, NEVER) if b[0] < NEVER else NEVER for b in best), least, tuple(map(order.index, STATES)), tuple(b[3] for b in best)


@lru_cache(maxsize=100_000)
def backward(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Least costs to go on from each state before a row, given those after it; less their minimum."""
    best = [NEVER] * 4
    for (start, end), (cost, _, _) in WAYS[kind].items():
        best[start] = min(best[start], costs[end] + cost)
    least = min(best)
    return tuple(b - least if b < NEVER else NEVER for b in best)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in STATES)


def cheapest_edits(kinds: bytes, start: int = 0, ends: tuple[int, ...] = tuple(cost for cost, _ in ENDS)) -> str:
    """The cheapest edits of the rows, first in the alphabet among equals; ``ends`` are the costs to end in each state."""
    if not kinds:
        return ""
    if len(kinds) == 1:
        return min((cost + ends[end], edits) for (begin, end), (cost, edits, _) in WAYS[kinds[0]].items() if begin == start)[1]
    middle = len(kinds) // 2
    ahead, ranks = _only(start), (0, 1, 2, 3)
    for kind in kinds[:middle]:
        ahead, _, ranks, _ = forward(ahead, ranks, kind)
    behind = ends
    for kind in reversed(kinds[middle:]):
        behind = backward(behind, kind)
    cross = min(STATES, key=lambda s: (ahead[s] + behind[s], ranks[s]))
    return cheapest_edits(kinds[:middle], start, _only(cross)) + cheapest_edits(kinds[middle:], cross, ends)


class Conversation:
    """What is known of one conversation while its rows stream by in order."""

    def __init__(self, name: int):
        self.name, self.kinds = name, bytearray()
        self.first = self.last = self.previous = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.costs, self.ranks = _only(0), (0, 1, 2, 3)
        # A running hash of the repaired text for each state it may be in.
        self.repaired: list = [None] * 4

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.previous is not None and self.previous + initial not in ("su", "ua", "au")
        self.previous = initial
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        kind = KINDS.index((fault in ("blank", "duplicate"), fault == "truncated", initial if initial in ("s", "u", "a") else ""))
        self.kinds.append(kind)
        self.costs, least, self.ranks, origins = forward(self.costs, self.ranks, kind)
        self.cost += least
        self.repaired = [
            None if self.costs[end] == NEVER else _extended(self.repaired[start], [
                f"{own or role}:{'' if inserted else text}" for own, inserted in WAYS[kind][start, end][2]])
            for end, start in enumerate(origins)]

    def result(self) -> tuple:
        end = min(STATES, key=lambda s: (self.costs[s] + ENDS[s][0], self.ranks[s]))
        edits = cheapest_edits(bytes(self.kinds)) + "I" * len(ENDS[end][1]) if self.kinds else ""
        text = _extended(self.repaired[end], [f"{role}:" for role in ENDS[end][1]]) or sha256()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.name, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                self.cost + self.costs[end] + ENDS[end][0], edits, text.hexdigest())


def _extended(text, lines: list[str]):
    """The running hash of a text (None if it has no lines yet) with more lines; the one given stays as it is."""
    if not lines:
        return text
    more = "\n".join(lines).encode()
    if text is None:
        return sha256(more)
    text = text.copy()
    text.update(b"\n" + more)
    return text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done = None, []
    for batch in batches:
        for name, turn, role, text, fault, is_row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "is_row"))):
            if current is None or current.name != name:
                done += [current.result()] if current else []
                current = Conversation(name)
            if is_row:
                current.add(turn, role, text, fault)
        yield _results(done)
        done = []
    if current:
        yield _results([current.result()])


def _results(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def faults(rows: DataFrame) -> DataFrame:
    """Add each row's first fault: blank, duplicate of an earlier row, or truncated (no end mark); else null."""
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    visible = r"[^\x20\x09-\x0D]"
    return rows.withColumn("again", again).withColumn("fault", (
        F.when(~F.col("text").rlike(visible), "blank").when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")))


def repair(rows: DataFrame, is_row: Column | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that repair it and the hash of what they leave.

    ``rows``: conv_id, turn, role and text, neither role nor text null. ``gaps`` counts the turns
    missing between the first and the last; null turns come first and count for nothing.
    Rows of one turn go by role and text. ``illegal`` counts neighbours whose roles may not follow
    each other. A conversation whose rows all fail ``is_row`` is returned as empty. Other
    columns are ignored; no rows give no rows. One task reads a conversation
    from its beginning, as its hash demands, but holds no more than a byte for each row.
    """
    ship_package(rows.sparkSession)
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", (is_row if is_row is not None else F.lit(True)).alias("is_row"))
    found = faults(rows.where("is_row")).drop("again").union(
        rows.where("NOT is_row").select("conv_id", "turn", F.lit("").alias("role"), F.lit("").alias("text"), "is_row", F.lit(None).cast("string").alias("fault")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == "duplicate"]
    return found.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair, RESULT)


def damage(rows: DataFrame) -> DataFrame:
    """Damage rows by a hash of conversation and turn: some are dropped (is_row), emptied, stripped of end marks, repeated or given to the user."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    key = F.concat(F.col("conv_id").cast("string"), F.lit(":"), F.coalesce(F.col("turn").cast("string"), F.lit(" ")))
    hit = F.crc32(key) % 20
    return rows.withColumn("hit", hit).select(
        "conv_id", "turn", F.when(F.col("hit") == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(F.col("hit") == 1, "").when(F.col("hit") == 2, F.regexp_replace("text", "[.!?]", "")).otherwise(F.col("text")).alias("text"),
        (F.col("hit") != 0).alias("is_row"), F.explode(F.when(F.col("hit") == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("copy")).drop("copy")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the conversations table after damaging a fifth of its rows."""
    rows = damage(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))
    return repair(rows, F.col("is_row"))
