"""Held-out rows and bounded samples for the models that are trained here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def sample(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, always the same ones: those whose doc_id has the smallest hashes."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
