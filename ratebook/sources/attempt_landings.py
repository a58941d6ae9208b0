"""Landing the records of many run attempts at once, each at its own target.

The attempts are the partitions of one table, and each partition lies where its
attempt wants its records. So a single write fills all targets, however many there are.
"""

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.json_payload import STRICT_JSON
from ratebook.schemas import RECORD_JSON_SCHEMA
from ratebook.sources.landing import as_json_records
from ratebook.sources.object_store import check_s3_args, use_all_credentials
from ratebook.sources.workspace import materialised, new_folder, remove_own_folder

#: Partitions named by one statement.
BATCH = 500

#: Most tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def target_uri(attempt: Row, root: str | None = None) -> str:
    """Where an attempt lands; under ``root``, if given, which then stands for all buckets and disks."""
    bucket = attempt["s3_bucket"] if attempt["target_kind"] == "s3" else None
    start = f"{root}/{bucket or 'local'}" if root else f"s3a://{bucket}" if bucket else "file:"
    parts = [start, *(attempt["target_path"] or "").strip("/").split("/"), attempt["landing_name"]]
    return "/".join(p for p in parts if p)


def _rounds(attempts: list[Row], root: str | None) -> list[dict]:
    """Attempts with their URIs, cut into rounds in which each bucket has one attempt's credentials.

    Of attempts with the same URI only the last has one: it replaces what the others land.
    """
    last = {target_uri(a, root): a["attempt_id"] for a in attempts}
    roles: dict = {}
    rounds: list[dict] = []
    for attempt in attempts:
        uri, turn = target_uri(attempt, root), 0
        if last[uri] != attempt["attempt_id"]:
            uri = None
        elif attempt["target_kind"] == "s3":
            known = roles.setdefault(attempt["s3_bucket"], [])
            if attempt["s3_creds"] not in known:
                known.append(attempt["s3_creds"])
            turn = known.index(attempt["s3_creds"])
        rounds += [{} for _ in range(turn + 1 - len(rounds))]
        rounds[turn][attempt["attempt_id"]] = (uri, attempt)
    return rounds


def _land(lines: DataFrame, places: dict) -> tuple[str, str]:
    """Write the lines of the attempts in ``places``; returns the table whose partitions they are, and its own folder."""
    spark = lines.sparkSession
    roles = {attempt["s3_bucket"]: attempt["s3_creds"] for uri, attempt in places.values() if uri and attempt["target_kind"] == "s3"}
    if roles:
        use_all_credentials(spark, roles)
    table, folder = f"landings_{uuid.uuid4().hex}", new_folder(spark, "replaced-landings")
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE TABLE {table} (value STRING, attempt_id BIGINT) USING text OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY (attempt_id) LOCATION {quoted(folder)}")
    own = [f"PARTITION (attempt_id = {attempt}) LOCATION {quoted(uri)}" for attempt, (uri, _) in places.items() if uri]
    for begin in range(0, len(own), BATCH):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(own[begin : begin + BATCH])}")
    ids = spark.createDataFrame([(attempt,) for attempt in places], "attempt_id long")
    lines = lines.join(F.broadcast(ids), "attempt_id", "left_semi")
    # An attempt without records leaves an empty line, so that nothing of an earlier landing stays.
    empty = ids.join(lines.select("attempt_id").distinct(), "attempt_id", "left_anti").select("attempt_id", F.lit("").alias("value"))
    lines.union(empty).repartitionByRange("attempt_id", F.xxhash64("value")).select("value", "attempt_id").write.insertInto(table, overwrite=True)
    return table, folder


@contextmanager
def _listed_by_few_tasks(spark: SparkSession):
    """Let each task inside this block list many folders, unless the session has its own setting.

    Such a task is sent the settings of all buckets, so that a task for each folder would
    make the work grow with the square of the attempts.
    """
    own = spark.conf.get(LISTING_TASKS, None) is not None
    if not own:
        spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if not own:
            spark.conf.unset(LISTING_TASKS)


def land_attempts(records: DataFrame, attempts: DataFrame, report: Callable[[DataFrame], DataFrame], root: str | None = None) -> DataFrame:
    """Land each attempt's ``records`` (attempt_id, date, currency, rate) at its target; return a report on them.

    ``attempts``: attempt_id, requested_at, target_kind, s3_bucket, target_path, landing_name and
    s3_creds, all valid. They take effect in the order of requested_at, then attempt_id. Records
    are JSON lines and replace what was landed there before. ``report`` gets them as read back,
    with attempt_id and the date as text, while their credentials hold. The number of Spark
    jobs does not grow with the attempts; a bucket needs a round for each of its roles.
    """
    spark = records.sparkSession
    columns = ["attempt_id", "target_kind", "s3_bucket", "target_path", "landing_name", "s3_creds"]
    # One row per run attempt: its size follows the schedule, not the data.
    listed = attempts.orderBy("requested_at", "attempt_id").select(columns).collect()
    for attempt in listed:
        if attempt["target_kind"] == "s3":
            check_s3_args(attempt["s3_bucket"], attempt["s3_creds"])
    flat = as_json_records(records.select("date", "currency", "rate", "attempt_id"), "attempt_id")
    lines = materialised(flat.select("attempt_id", F.to_json(F.struct("date", "currency", "rate"), {"ignoreNullFields": "false"}).alias("value")))
    found = None
    for places in _rounds(listed, root) or [{}]:
        table, folder = _land(lines, places)
        try:
            record = F.from_json("value", RECORD_JSON_SCHEMA, {**STRICT_JSON, "mode": "FAILFAST"})
            landed = spark.table(table).select("attempt_id", F.inline(F.when(F.col("value") != "", F.array(record))))
            with _listed_by_few_tasks(spark):
                part = materialised(report(landed))
        finally:
            spark.sql(f"DROP TABLE {table}")
            remove_own_folder(spark, folder)
        found = part if found is None else found.union(part)
    return found
