"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language some
labelled texts become a zstandard raw-content dictionary; a text is encoded with every
one of them, piece by piece, and the language of the smallest result is chosen. Only
letters and spaces count, in lower case.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.folds import fold
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches

#: Labelled texts of each language that make its dictionary, and the bytes it may have.
EXAMPLES, DICTIONARY_BYTES = 200, 200_000
PIECE_BYTES = 4_096
#: Share of the second-best size by which the best must be smaller.
LEAST_MARGIN = 0.002
#: Parts of a dictionary that encode a text once more, each alone, if whole ones leave the margin narrow.
PARTS = 8
UNKNOWN = "und"
#: ASCII characters other than letters and spaces.
DROPPED = bytes(b for b in range(128) if not chr(b).isalpha() and b != 32)


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang``, from at most EXAMPLES of its texts."""
    spark = labelled.sparkSession
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= EXAMPLES)
    chosen = spark.createDataFrame(chosen.toArrow()) if not chosen.isEmpty() else chosen
    size = F.length("text").cast("long")
    before = F.sum(size).over(Window.partitionBy("lang").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1))
    # Texts are added until the dictionary is full; only the last one is cut.
    room = F.lit(DICTIONARY_BYTES) - F.coalesce(before, F.lit(0))
    texts = (rows.select("doc_id", "text").join(chosen, "doc_id").withColumn("room", room).where("room > 0")
             .select("lang", "nth", F.substring("text", F.lit(1), F.col("room").cast("int")).alias("text")))
    found: dict[str, list[str]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r.lang, r.nth)):
        found.setdefault(row.lang, []).append(row.text)
    return {lang: _letters(" ".join(parts))[:DICTIONARY_BYTES] for lang, parts in found.items()}


def _letters(text: str) -> bytes:
    return text.lower().replace("\n", " ").encode().translate(None, DROPPED)


@lru_cache(maxsize=2)
def _encoders(dictionaries: tuple[bytes, ...], parts: int) -> list[list]:
    """For each language an encoder for every part of its dictionary."""
    import zstandard as zstd

    def encoder(data: bytes) -> zstd.ZstdCompressor:
        made = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=3)
        return zstd.ZstdCompressor(level=3, dict_data=made, write_content_size=False, write_dict_id=False)

    return [[encoder(d[i * len(d) // parts : (i + 1) * len(d) // parts]) for i in range(parts)] for d in dictionaries]


def _sizes(text: bytes, dictionaries: tuple[bytes, ...], parts: int) -> np.ndarray:
    pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
    return np.array([sum(len(e.compress(p)) for e in own for p in pieces) for own in _encoders(dictionaries, parts)], float)


def _is_narrow(sizes: np.ndarray) -> bool:
    best, *others = np.sort(sizes)
    return bool(others) and others[0] - best < LEAST_MARGIN * others[0]


def _identify(batch: pa.RecordBatch, languages: tuple[str, ...], dictionaries: tuple[bytes, ...]) -> pa.RecordBatch:
    chosen, scores, narrow = [], [], []
    for value in batch.column("text"):
        text = value.as_py() or ""
        if not languages or next(filter(str.isalpha, text), None) is None:
            chosen.append(UNKNOWN), scores.append(0.0), narrow.append(True)
            continue
        text = _letters(text)
        sizes = _sizes(text, dictionaries, 1)
        if _is_narrow(sizes):
            sizes += _sizes(text, dictionaries, PARTS)
        best = int(sizes.argmin())
        chosen.append(languages[best])
        scores.append(1 / np.exp(np.maximum(sizes[best] - sizes, -50)).sum())
        narrow.append(_is_narrow(sizes))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (chosen, scores, narrow))],
                                      ["doc_id", "lang_pred", "score", "rejected"])


def identify(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Rows (doc_id, lang_pred, score, rejected) for every text.

    Null texts and texts without a letter are ``und`` with a score of 0 and rejected; other
    texts are rejected when the best two languages are too close to tell. Ties go to the
    language that sorts first. Without dictionaries everything is ``und``.
    """
    known = sorted(dictionaries.items())
    step = partial(_identify, languages=tuple(k for k, _ in known), dictionaries=tuple(d for _, d in known))
    return map_batches(documents.select("doc_id", "text"), step, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_documents(spark, folder)
    found = identify(documents, learn(documents.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
