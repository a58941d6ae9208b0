"""Alarms for run attempts that land nothing in time.

Attempts and landings are two streams that an outer join brings together. An attempt's alarm is
due once both streams have passed its deadline; a stream that goes silent never does, so
each start also tells both of them how late it is.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.runs import resolve_arguments, valid_attempts
from ratebook.schemas import RUN_SCHEMA
from ratebook.streaming.ingest import append, landed_stream

DEADLINE = "INTERVAL 24 HOURS"
# A row as old as the newest one seen is not late.
ARRIVAL = "1 second"
TICKS = "attempt_id bigint, at timestamp"


def _timed(rows: DataFrame, ticks: DataFrame, time: str) -> DataFrame:
    """The rows with a watermark on ``time`` that the ticks move on as well."""
    both = rows.select("attempt_id", time).union(ticks.select("attempt_id", F.col("at").alias(time)))
    # Ticks end here. The test of the time keeps this filter above the watermark, which has to see them.
    return both.withWatermark(time, ARRIVAL).where(F.col("attempt_id").isNotNull() | F.col(time).isNull())


def missing_landings(spark: SparkSession, requests: str, landings: str, target: str, checkpoint: str, now: dt.datetime) -> None:
    """Append one row for each valid attempt whose deadline has passed: its earliest landing in time, or an alarm.

    ``requests`` and ``landings`` are folders of Parquet files that arrive in the order of requested_at and
    landed_at; ``now`` says that all up to then have come. A landing counts up to a day after the
    attempt's start, or before it, with all lines rejected as well. Rows are (attempt_id,
    requested_at, landed_at, alarm). Start it again with the same checkpoint to go on.
    """
    clock = f"{checkpoint}/clock"
    spark.createDataFrame([(None, now)], TICKS).coalesce(1).write.mode("append").parquet(clock)
    ticks = lambda: spark.readStream.schema(TICKS).parquet(clock)
    started = valid_attempts(resolve_arguments(spark.readStream.schema(RUN_SCHEMA).parquet(requests)))
    attempts = _timed(started, ticks(), "requested_at")
    # A landing has one time for all its lines.
    landed = _timed(landed_stream(spark, landings), ticks(), "landed_at").dropDuplicates(["attempt_id", "landed_at"])
    landed = landed.withColumnRenamed("attempt_id", "landed_by")
    in_time = (F.col("attempt_id") == F.col("landed_by")) & F.expr(f"landed_at <= requested_at + {DEADLINE}")
    found = attempts.join(landed, in_time, "left").groupBy("attempt_id", "requested_at").agg(F.min("landed_at").alias("landed_at"))
    append(found.withColumn("alarm", F.col("landed_at").isNull()), target, f"{checkpoint}/query").awaitTermination()
