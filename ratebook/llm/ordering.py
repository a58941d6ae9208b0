"""Running totals over rows in an order, without one task per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000


def running_total(rows: DataFrame, key: str, block: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``key``.

    The order is by ``block``, then ``order``. Only the rows of one block of one
    key meet in a window; the totals of whole blocks are summed beforehand, so a
    key that holds a third of all rows is spread over as many tasks as it has blocks.
    """
    rows = rows.withColumn("_block", block)
    totals = rows.groupBy(key, "_block").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(key, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(bases, [key, "_block"])
        .withColumn(name, F.col("_base") + F.col("_within"))
        .drop("_block", "_base", "_within")
    )


def shuffled_block(rows: DataFrame, *columns: str, seed: int = 0) -> Column:
    """A block number for each row by the hash of ``columns``, for blocks of about BLOCK_ROWS rows."""
    n = max(1, -(-rows.count() // BLOCK_ROWS))
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(n))
