"""Access to the project tables stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Parquet carries its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_responses")


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed record lines; their checks are cheap, so the scan's layout is kept."""
    return read_table(spark, folder, "landed_records")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_history")
