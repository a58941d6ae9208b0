"""A Merkle manifest of a dataset, and proofs that its rows are unchanged.

Leaves are digests of rows. Those of one source, in the order of their ids, are hashed in
runs of ``FAN`` into nodes, these again, and so on up to the source's subroot; the
subroots give the root in the same way. Built levels are kept as one row for each run,
linked to the place of the node it makes. A recursive query then climbs from every leaf
as it was presented: it folds the leaf with its siblings, run by run, and ends at the
root only if nothing has changed.

A place in the manifest is (tree, height, pos). Sources are trees 1, 2, ... in their
order; tree 0 stands on all subroots and begins above the highest of them.
"""

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import stored

FAN = 3
#: Runs that are copied to every executor at most: those high up, where many leaves meet in one.
COPIED_RUNS = 20_000
#: Stops a recursive query after so many rows, unless it is -1.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf, tree, height, pos, folded, CAST(NULL AS BINARY) AS siblings FROM {leaves}
  UNION ALL
  SELECT HINT leaf, up_tree, up_height, up_pos,
         unhex(sha2(lower(hex(concat(left_of(digests), folded, right_of(digests)))), 256)),
         concat(left_of(digests), right_of(digests))
  FROM climb JOIN {runs} AS run ON tree = run_tree AND height = run_height AND pos DIV FAN = run_pos
)
SELECT leaf, height, siblings, CASE WHEN height >= LAST THEN tree END AS tree, CASE WHEN height >= LAST THEN pos END AS pos,
       CASE WHEN height >= LAST THEN folded END AS folded
FROM climb
""".replace("left_of(digests)", "substring(digests, 1, 32 * (pos % FAN))").replace(
    "right_of(digests)", "substring(digests, 32 * (pos % FAN) + 33)").replace("FAN", str(FAN))


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def combined(digests: Column) -> Column:
    """SHA-256 of joined digests, taken as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add leaf (unique), tree, size (leaves of the source) and pos (from 0, by doc_id and digest).

    Rows are dealt out by ranges of source and doc_id, so a large source is spread over
    many tasks and only the row counts of its ranges meet in one.
    """
    source = F.col("source").asc_nulls_first()
    order = [source, F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]
    dealt = rows.repartitionByRange(*order).withColumns({"range": F.spark_partition_id(), "leaf": F.monotonically_increasing_id()})
    dealt = stored(dealt, "leaves")
    earlier = lambda window: window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda n, window: F.coalesce(F.sum(n).over(earlier(window)), F.lit(0))

    counts = dealt.groupBy("source", "range").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("source")
    counts = counts.withColumns({"size": F.sum("n").over(own), "base": before("n", own), "begins": F.min("range").over(own)})
    # Sources are numbered within the range where they begin, after those of earlier ranges.
    begun = counts.where(F.col("range") == F.col("begins")).groupBy("range").agg(F.count(F.lit(1)).alias("sources"))
    begun = begun.select(F.col("range").alias("begins"), before("sources", Window.partitionBy(F.lit(0))).alias("sources"))
    number = F.dense_rank().over(Window.partitionBy("begins").orderBy(source))
    counts = counts.withColumn("number", number).join(begun, "begins").select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), (F.col("sources") + F.col("number")).alias("tree"), "size", "base")

    within = F.row_number().over(Window.partitionBy("source", "range").orderBy(*order)) - 1
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))
    return dealt.withColumn("within", within).join(counts, same).select(
        *rows.columns, "leaf", "tree", "size", (F.col("base") + F.col("within")).alias("pos"))


def _place(size: Column, height: int, pos: Column, top: int, prefix: str = "") -> list[Column]:
    """Where a node stands: in its own tree, or on tree 0 if it is the subroot of a source."""
    tree = F.col("tree")
    done = (size == 1) & (tree > 0)
    return [F.when(done, here).otherwise(other).cast(kind).alias(prefix + name) for name, here, other, kind in (
        ("tree", F.lit(0), tree, "long"), ("height", F.lit(top), F.lit(height), "int"), ("pos", tree - 1, pos, "long"))]


def _build(level: DataFrame, height: int, top: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level above ``level``, and the last node of each tree."""
    columns, built = ["tree", "size", "pos", "digest"], []
    last = level.where("size = 1").select(columns)
    most = level.agg(F.max("size")).first()[0] or 1
    joined = F.aggregate(F.array_sort("nodes"), F.lit(b""), lambda digests, node: F.concat(digests, node["digest"]))
    while most > 1:
        runs = level.where("size > 1").groupBy("tree", F.floor(F.col("pos") / FAN).alias("run_pos")).agg(
            F.ceil(F.max("size") / FAN).alias("size"), F.collect_list(F.struct("pos", "digest")).alias("nodes"))
        runs = runs.select("tree", "run_pos", "size", joined.alias("digests"))
        built.append(stored(runs.select(
            F.col("tree").alias("run_tree"), F.lit(height).alias("run_height"), "run_pos", "digests", "size",
            combined(F.col("digests")).alias("digest"), *_place(F.col("size"), height + 1, F.col("run_pos"), top, "up_")), "runs"))
        level = built[-1].select(F.col("run_tree").alias("tree"), "size", F.col("run_pos").alias("pos"), "digest")
        last, most, height = last.union(level.where("size = 1")), -(-most // FAN), height + 1
    return built, last


@contextmanager
def _unlimited(spark: SparkSession):
    """Let recursive queries that run inside this block return any number of rows."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def _climb(leaves: DataFrame, levels: list[DataFrame], last: int, hint: str = "") -> DataFrame:
    """A row for each leaf as it stands, without siblings, and one for each run of ``levels`` on its way up.

    Only where it ends, at height ``last`` or above, is its place and what it folds to.
    """
    spark = leaves.sparkSession
    linked = reduce(DataFrame.union, levels).select("run_tree", "run_height", "run_pos", "digests", "up_tree", "up_height", "up_pos")
    with _unlimited(spark):
        return stored(spark.sql(CLIMB.replace("HINT", hint).replace("LAST", str(last)), leaves=leaves, runs=stored(linked, "linked-runs")), "climb")


def _climbed(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The whole way of every leaf. The small levels high up are copied to every executor, the others joined by their places."""
    runs, copied = 0, len(levels)
    while copied and (runs := runs + levels[copied - 1].count()) <= COPIED_RUNS:
        copied -= 1
    way = _climb(leaves, levels[:copied], copied) if copied else None
    if copied == len(levels):
        return way if way is not None else leaves.select("leaf", "height", F.lit(None).cast("binary").alias("siblings"), "tree", "pos", "folded")
    start = leaves if way is None else way.where(F.col("height") >= copied).drop("siblings")
    rest = _climb(start, levels[copied:], len(levels), "/*+ BROADCAST(run) */")
    if way is None:
        return rest
    # Where the first way ends the second begins: what it folds to there is no longer wanted.
    return way.withColumn("folded", F.lit(None).cast("binary")).union(rest.where("siblings IS NOT NULL"))


def verify(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``digest`` and fold ``presented``, each row's digest as found later, up to the root.

    ``rows``: source, doc_id, digest and presented (both binary). Returns them with
    subroot, root, proof (the combined siblings on the way, lower levels first) and
    folded_root, all binary; a row is unchanged if folded_root equals root. A null source is
    a source and comes first. Rows that repeat a doc_id are leaves of their own, in the order
    of their digests. Other columns are ignored; no rows give no rows.
    """
    leaves = stored(_numbered(rows.select("source", "doc_id", "digest", "presented")), "numbered")
    largest, top = leaves.agg(F.max("size")).first()[0] or 1, 0
    while largest > 1:
        largest, top = -(-largest // FAN), top + 1
    built, subroots = _build(leaves, 0, top)
    subroots = stored(subroots.select("tree", F.col("digest").alias("subroot")), "subroots")
    trunk = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"),
                            (F.col("tree") - 1).alias("pos"), F.col("subroot").alias("digest"))
    above, root = _build(trunk, top, top)

    way = _climbed(leaves.select("leaf", *_place(F.col("size"), 0, F.col("pos"), top), F.col("presented").alias("folded")), built + above)
    way = way.groupBy("leaf").agg(
        F.array_sort(F.collect_list(F.struct("height", "siblings"))).alias("way"), F.first("folded", ignorenulls=True).alias("folded_root"))
    siblings = F.aggregate("way", F.lit(b""), lambda joined, step: F.concat(joined, F.coalesce(step["siblings"], F.lit(b""))))
    way = way.select("leaf", combined(siblings).alias("proof"), "folded_root")
    return leaves.join(way, "leaf").join(subroots, "tree").join(F.broadcast(root.select(F.col("digest").alias("root")))).select(
        "source", "doc_id", "digest", "presented", "subroot", "root", "proof", "folded_root")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the documents table against its manifest after every second document, by a hash of its doc_id, lost its line breaks."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = verify(read_documents(spark, folder).select(
        "source", "doc_id", digest(*fields, F.col("text")).alias("digest"), digest(*fields, damaged).alias("presented")))
    text = lambda name: F.lower(F.hex(name))
    return found.select("doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
                        text("proof").alias("proof_sha256"), text("folded_root").alias("folded_root"),
                        (F.col("folded_root") == F.col("root")).alias("verified"))
