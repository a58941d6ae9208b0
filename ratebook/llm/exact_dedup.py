"""Exact deduplication of texts with a stream's disk-backed keyed state.

Documents arrive as narrow fingerprints. The stream keeps one state entry for each
digest, without expiry: the identifier of the document that stays, where its content
lies, and how many documents carried the digest. The state lives in RocksDB on the
executors' disks with its changes in the shared checkpoint, so a later run with
more documents goes on from it. A digest seen more than once is a hit; hits are
then compared on their full bytes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import stored
from ratebook.sources.workspace import new_folder
from ratebook.streaming.ingest import state_store

#: A digest is frequent if at least one row in so many has it, so there are never more frequent ones than that.
FREQUENT = 10_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def stream_state(spark: SparkSession, arrivals: str, schema, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over all fingerprint files under ``arrivals`` that it has not seen; return its state.

    ``folder`` holds the stream's checkpoint and the changed state entries of every
    batch. Calling it again with the same folder after more files came resumes it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(arrivals).groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("stays"), F.count(F.lit(1)).alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/state/batch={batch}")

    with state_store(spark, grows_with_data=True):
        query = (state.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    changes = spark.read.parquet(f"{folder}/state")
    latest = F.max_by(F.struct("stays", "group_size"), "batch").alias("latest")
    return changes.groupBy("digest").agg(latest).select(
        "digest", F.col("latest.stays.doc_id").alias("keep_id"), "latest.stays.locator", "latest.group_size")


def _with_verdicts(seen: DataFrame, state: DataFrame) -> DataFrame:
    """Each document's digest with its state; the rows of frequent digests stay where they are instead of meeting in one task."""
    state = state.select("digest", "keep_id", "group_size")
    is_frequent = F.col("group_size") * FREQUENT >= seen.count()
    frequent = F.broadcast(state.where(is_frequent))
    rare = seen.join(frequent.select("digest"), "digest", "left_anti").join(state.where(~is_frequent), "digest")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return seen.join(frequent, "digest").select(columns).union(rare.select(columns))


def exact_duplicates(documents: DataFrame, locator: Column | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Rows (doc_id, digest, keep_id, group_size): the document that stays for each text.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the one
    with the largest doc_id stays. Rows that repeat a doc_id and its text share a
    verdict and both count. ``locator`` says where a document's content lies, such as
    its file. Other columns are ignored; no documents give no rows.
    """
    spark = documents.sparkSession
    locator = locator if locator is not None else F.lit("")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seen = texts.select("doc_id", digest(F.col("text")).alias("digest"), locator.alias("locator"))
    folder = new_folder(spark, "exact-dedup")
    seen.write.parquet(f"{folder}/arrivals")
    seen = spark.read.schema(seen.schema).parquet(f"{folder}/arrivals")
    state = stored(stream_state(spark, f"{folder}/arrivals", seen.schema, folder), "digests")

    verdicts = stored(_with_verdicts(seen, state), "verdicts")
    hits = verdicts.where("group_size > 1").select("doc_id", "digest").distinct()
    texts = texts.withColumn("digest", digest(F.col("text"))).join(hits, ["doc_id", "digest"])
    by_bytes = texts.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clashing = stored(by_bytes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "clashes")
    if clashing.isEmpty():
        return verdicts
    split = texts.join(clashing, "digest", "left_semi").join(by_bytes, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
    return verdicts.join(clashing, "digest", "left_anti").select(split.columns).union(split)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of the documents table, with the text's SHA-256."""
    found = exact_duplicates(read_documents(spark, folder), F.input_file_name())
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))
