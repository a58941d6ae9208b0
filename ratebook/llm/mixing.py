"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks.

The documents of a source are shuffled and laid end to end, and the line is cut into
blocks of equally many words. A golden-ratio sequence of points, mapped through the
cumulative weights of the sources, says whose block comes next; the r-th slot of
a source takes its r-th block and starts over after the last one. At any
point of the mix the sources are therefore near their weights.
"""

from itertools import accumulate, cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.ordering import BLOCK_ROWS, running_total, shuffled_block
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import stored

MAX_EPOCHS = 3
BLOCK_WORDS = 4096
#: Small sources get smaller blocks: so many in their size and in their target.
LEAST_BLOCKS = 256
CELLS = 1024
PLAN = "source string, source_no long, source_size long, target double, width long, n_blocks long, quota long, low double, high double"


def shares(sizes: list[int], weights: list[float]) -> list[float]:
    """Divide the sum of ``sizes`` by weight, no share above MAX_EPOCHS times its size.

    What a capped share leaves goes to the others by their weights, again and again.
    """
    total, caps = float(sum(sizes)), [MAX_EPOCHS * s for s in sizes]
    out, free = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s and weights[i] > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > caps[i]]
        for i in full or free:
            out[i] = float(caps[i]) if full else weights[i] * unit
            total -= out[i]
        free = [i for i in free if i not in full] if full else []
    return out


def _plan(sources: list[tuple[str | None, int]], weights: dict[str | None, float] | None) -> list[tuple]:
    """One PLAN row for each source; without ``weights`` they are 1, 2, 3, 1, ... in order of name, null last."""
    sources = sorted(sources, key=lambda x: (x[0] is None, x[0] or ""))
    factors = [weights.get(s, 0) for s, _ in sources] if weights is not None else [w for _, w in zip(sources, cycle((1, 2, 3)))]
    rows = []
    for number, ((source, size), target) in enumerate(zip(sources, shares([n for _, n in sources], factors))):
        width = max(1, min(BLOCK_WORDS, int(min(size, target or size)) // LEAST_BLOCKS))
        blocks, epochs = -(-size // width), int(target // size) if size else 0
        rows.append((source, number, size, target, width, blocks, epochs * blocks + min(blocks, round((target - epochs * size) / width))))
    slots = sum(r[-1] for r in rows) or 1
    ends = list(accumulate(r[-1] / slots for r in rows))
    return [(*r, low, high) for r, low, high in zip(rows, [0.0, *ends], ends)]


def _schedule(spark: SparkSession, plan: DataFrame, slots: int) -> DataFrame:
    """Rows (slot, source_no, block): whose block, and which, each slot of the mix takes."""
    golden = F.pmod(F.pmod("slot", F.lit(2**30)) * 2654435769, F.lit(2**32)) / 2**32
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", golden)
    cells = plan.where("high > low").withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    drawn = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(
        cells.select("cell", "source_no", "low", "high"), "cell").where("point >= low AND point < high")
    ranked = running_total(drawn.select("slot", "source_no", F.lit(1).alias("one")), "source_no",
                           F.floor(F.col("slot") / BLOCK_ROWS), ["slot"], "one", "rank").select("slot", "source_no", "rank")
    # The points give a source its quota but for a few slots; the last ones are put right.
    drawn = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn"))
    short = (plan.join(drawn, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < quota")
             .withColumn("rank", F.explode(F.sequence("drawn", F.col("quota") - 1)))
             .select((F.col("rank") + slots).alias("slot"), "source_no", "rank"))
    return (ranked.union(short).join(plan.select("source_no", "quota", "n_blocks"), "source_no").where("rank < quota")
            .select("slot", "source_no", F.pmod("rank", "n_blocks").alias("block")))


class Mix:
    """The mix of a documents table. Null texts have no words; words are separated by ASCII white space.

    ``documents``: doc_id, size, source_size and target (of its source), ``source_no`` and
    ``before``, the words that lie before it in its source's line. ``schedule``: slots in
    the order of the mix. Each source, of which there are few as each has a weight, is one
    row of a plan made on the driver. Sources without words have a target of 0. Rows that
    repeat a doc_id are documents of their own. The same table, seed and weights give
    the same mix.
    """

    def __init__(self, documents: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0):
        spark = documents.sparkSession
        size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        sized = stored(documents.select("doc_id", "source", size.alias("size")), "sizes")
        sources = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
        rows = _plan(sources, weights)
        self.plan = spark.createDataFrame(rows, PLAN)
        named = self.plan.select(F.col("source").alias("name"), "source_no", "source_size", "target", "width")
        placed = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        placed = running_total(placed.withColumn("_order", F.xxhash64(F.lit(~seed), "doc_id")), "source_no",
                               shuffled_block(sized, "doc_id", seed=seed), ["_order", "doc_id", "size"], "size", "before")
        self.documents = stored(placed.drop("_order"), "placed")
        self.schedule = stored(_schedule(spark, self.plan, sum(r[6] for r in rows)), "schedule")

    def pieces(self) -> DataFrame:
        """Rows (slot, source_no, before, doc_id, first_word, n_words): the mix itself, in the order of slot, before."""
        first, last = F.floor(F.col("before") / F.col("width")), F.floor((F.col("before") + F.col("size") - 1) / F.col("width"))
        cut = self.documents.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        begin = F.greatest("before", F.col("block") * F.col("width"))
        end = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * F.col("width"))
        cut = cut.select("source_no", "block", "before", "doc_id", (begin - F.col("before")).alias("first_word"), (end - begin).alias("n_words"))
        return self.schedule.join(cut, ["source_no", "block"]).drop("block")

    def copies(self) -> DataFrame:
        """Rows (doc_id, copies): how often whole documents enter the mix, by the block of their first word.

        Documents without words enter once.
        """
        times = self.schedule.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("copies"))
        block = F.when(F.col("size") > 0, F.floor(F.col("before") / F.col("width")))
        taken = self.documents.withColumn("block", block).join(times, ["source_no", "block"], "left")
        return taken.select("doc_id", F.when(F.col("size") == 0, 1).otherwise(F.coalesce("copies", F.lit(0))).alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, with its source's size and target."""
    mix = Mix(read_documents(spark, folder))
    key = ["source_no", "before", "doc_id"]
    taken = mix.pieces().groupBy(*key).agg(F.sum("n_words").alias("n_words"))
    words = F.when(F.col("size") > 0, F.coalesce("n_words", F.lit(0))).otherwise(0).cast("long")
    return mix.documents.join(taken, key, "left").select("doc_id", "size", "source_size", "target", words.alias("taken"))
