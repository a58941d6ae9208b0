"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, tables folder). ``run`` writes the result
of every stage to the shared folder and reads it again as the next one's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import exact_dedup, language, mixing, near_dedup, packing
from ratebook.llm.tables import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without letters, or between two languages."""
    found = language.identify(docs, language.learn(documents(spark, sf_dir)))
    return docs.join(found.where("rejected").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one of rows that repeat a doc_id and its text."""
    found = stored(exact_dedup.exact_duplicates(docs), "exact-verdicts")
    kept = docs.join(found.where("doc_id != keep_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = near_dedup.near_duplicates(docs)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of their sources does; a repeated document is a repeated row."""
    copies = mixing.Mix(docs).copies().groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # As a struct, a document may have columns of any name.
    taken = docs.select(F.struct("*").alias("document")).join(copies, F.col("document.doc_id") == F.col("doc_id"))
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
