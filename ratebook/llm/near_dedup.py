"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

Every document is sketched once: 128 registers, each with the leading zeros of
the smallest shingle hash of its bucket and 26 bits of what follows. Bands of four
registers bring similar documents together. Within a band's bucket the Jaccard
estimate, corrected for chance collisions, only decides which documents are
candidates of each other; families of candidates then meet once with their whole
sets, where every link is decided exactly. Groups hand on a spanning forest of
their links, never all pairs, and copies with equal sets take part once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.components import connected_components
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches, map_groups, stored
from ratebook.llm.text import WHITE_SPACE, Words, alphabet, blocks, mixed

REGISTERS, BAND = 128, 4
MANTISSA_BITS, HASH_BITS = 26, 57
#: Standard deviations that an estimate may lie below the threshold.
MARGIN = 6
#: Buckets with more members link them all as candidates: they can only be one large family.
BUCKET_MEMBERS = 1_000
#: Shingles of one part of a family; larger families meet part by part, each with each.
PART_SHINGLES = 500_000


def shingles(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block of texts, sorted by (text, hash).

    A text with fewer than ``words`` words has one shingle, its whole word sequence;
    a text without words has none.
    """
    found = Words(offsets, data, alphabet(WHITE_SPACE))
    hashes, text = found.hashes(), found.text
    count = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    starts = [(words, np.flatnonzero(text[: max(0, len(text) - words + 1)] == text[words - 1 :]))]
    starts += [(n, first[count == n]) for n in range(1, words)]
    rows, values = [], []
    for length, at in starts:
        value = np.full(len(at), length, np.uint64)
        for j in range(length):
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + hashes[at + j])
        rows.append(text[at])
        values.append(value)
    text, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _registers(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """One row of registers for each text; 0 where a bucket has no shingle."""
    bucket = (value >> np.uint64(HASH_BITS)).astype(np.int64)
    slot = text * REGISTERS + bucket
    lowest = np.ones(len(slot), bool)
    lowest[1:] = slot[1:] != slot[:-1]  # sorted by hash, so the first of a bucket is its smallest
    rest = (value[lowest] & np.uint64((1 << HASH_BITS) - 1)).astype(np.float64)
    fraction, exponent = np.frexp(np.maximum(rest, 0.5))
    zeros = (HASH_BITS - exponent + 1).clip(1, 63).astype(np.uint32)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint32)
    out = np.zeros(n * REGISTERS, np.uint32)
    out[slot[lowest]] = (zeros << np.uint32(MANTISSA_BITS)) | mantissa
    return out.reshape(n, REGISTERS)


def _binary(rows: list[bytes]) -> pa.Array:
    return pa.array(rows, pa.binary())


def _sketch(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    counts, keys, others, sketches = [], [], [], []
    for _, offsets, data in blocks(batch.column("text")):
        n = len(offsets) - 1
        text, value = shingles(offsets, data, words)
        count = np.bincount(text, minlength=n)
        spread = mixed(value)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread)))
        more = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(spread ^ np.uint64(1)))))
        end = np.cumsum(count)
        counts.append(count)
        keys.append((sums[end] - sums[end - count]).view(np.int64))
        others.append((more[end] - more[end - count]).view(np.int64))
        sketches += [row.tobytes() for row in _registers(text, value, n)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (counts, keys, others)), _binary(sketches)],
        ["doc_id", "n_shingles", "set_key", "set_key_2", "registers"],
    )


def _forest(n: int, alike) -> tuple[list[int], list[int]]:
    """Links of a spanning forest: ``alike(row, waiting)`` gives the waiting rows that are linked with a row."""
    waiting = np.ones(n, bool)
    left, a, b = n, [], []
    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root], left, queue = False, left - 1, [root]
        while queue and left:
            row = queue.pop()
            found = alike(row, waiting)
            waiting[found] = False
            left -= len(found)
            a += [row] * len(found)
            b += (found := found.tolist())
            queue += found
        if not left:
            break
    return a, b


def _links(ids: np.ndarray, forest: tuple[list[int], list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[np.array(x, np.int64)]) for x in forest], ["a", "b"])


def _candidates(group: pa.Table, similarity: float) -> pa.RecordBatch:
    """Links of documents in one bucket whose estimated similarity may reach the threshold."""
    ids = group.column("doc_id").to_numpy()
    size = group.column("n_shingles").to_numpy().astype(float)
    registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint32).reshape(len(ids), REGISTERS)
    edge = np.exp(-np.outer(size / REGISTERS, 0.5 ** np.arange(HASH_BITS + 1)))
    level = edge[:, 1:] - edge[:, :-1]  # chance that a register has so many leading zeros

    def alike(row: int, waiting: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(waiting)
        theirs, own = registers[others], registers[row]
        union = ((theirs | own) != 0).sum(1)
        same = ((theirs == own) & (own != 0)).sum(1)
        by_chance = REGISTERS * (level[others] @ level[row]) / 2**MANTISSA_BITS
        estimate = (same - by_chance) / union
        return others[estimate >= similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / union)]

    return _links(ids, _forest(len(ids), alike))


def _whole_sets(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    sets = []
    for _, offsets, data in blocks(batch.column("text")):
        text, value = shingles(offsets, data, words)
        end = np.cumsum(np.bincount(text, minlength=len(offsets) - 1))
        sets += [x.tobytes() for x in np.split(value, end[:-1])]
    names = ["doc_id", "family", "parts"]
    return pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), _binary(sets)], [*names, "shingles"])


def _confirmed(group: pa.Table, percent: int) -> pa.RecordBatch:
    """Links of documents whose whole sets reach the threshold."""
    ids = group.column("doc_id").to_numpy()
    sets = group.column("shingles").to_pylist()
    size = np.array([len(x) // 8 for x in sets])
    values, term = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), size)
    having = owner[np.argsort(term, kind="stable")]
    count = np.bincount(term, minlength=len(values))
    begin, end = np.cumsum(count) - count, np.cumsum(size)

    def alike(row: int, waiting: np.ndarray) -> np.ndarray:
        terms = term[end[row] - size[row] : end[row]]
        terms = terms[count[terms] > 1]
        n = count[terms]
        at = np.repeat(begin[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(having[at], minlength=len(ids))
        return np.flatnonzero(waiting & (shared > 0) & (100 * shared >= percent * (size + size[row] - shared)))

    return _links(ids, _forest(len(ids), alike))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): which documents are near copies of each other.

    Two documents are linked if ``100 * intersection >= percent * union`` holds for
    their sets of distinct ``words``-word shingles; words are separated by ASCII white
    space, and A-Z count as a-z. component_id is the smallest doc_id that links reach.
    Null and empty texts and texts without words have no shingles and stand alone.
    Rows that repeat a doc_id get the same component. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    sketches = stored(
        map_batches(
            documents,
            partial(_sketch, words=words),
            "doc_id long, n_shingles long, set_key long, set_key_2 long, registers binary",
        ),
        "sketches",
    )
    key = ["n_shingles", "set_key", "set_key_2"]
    known = sketches.select("doc_id", *key)
    members = stored(known.join(known.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first")), key, "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "equal-sets")
    distinct = stored(sketches.select("doc_id", "n_shingles", "registers").where("n_shingles > 0")
                      .join(members.where("doc_id != first").select("doc_id"), "doc_id", "left_anti"), "distinct-sets")
    families = connected_components(_candidate_links(distinct, percent / 100)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    parts = (
        families.join(distinct.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("family")
        .agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    )
    sets = map_batches(documents.join(families.join(parts, "family"), "doc_id"), partial(_whole_sets, words=words),
                       "doc_id long, family long, parts long, shingles binary")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    meeting = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        F.xxhash64("family", F.least(part, "other"), F.greatest(part, "other")).alias("meeting"), "doc_id", "shingles")
    links = map_groups(meeting, "meeting", partial(_confirmed, percent=percent), "a long, b long")
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    return members.join(components, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _candidate_links(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all documents which share a band and may be similar enough."""
    width = 4 * BAND
    bands = F.array(*(F.substring("registers", i * width + 1, width) for i in range(REGISTERS // BAND)))
    held = (
        distinct.select("doc_id", F.posexplode(bands).alias("band", "part"))
        .where(F.col("part") != F.lit(bytes(width)))
        .select("doc_id", F.xxhash64("band", "part").alias("bucket"))
    )
    # Close documents share many buckets; one of those with the same members is enough.
    buckets = (
        held.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .where("n > 1")
        .groupBy("n", "low", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    shared = stored(held.join(buckets.drop("who"), "bucket"), "buckets")
    large = shared.where(F.col("n") > BUCKET_MEMBERS).select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    small = shared.where(F.col("n") <= BUCKET_MEMBERS).select("bucket", "doc_id").join(distinct, "doc_id")
    return large.union(map_groups(small, "bucket", partial(_candidates, similarity=similarity), "a long, b long"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents by three-word shingles at a similarity of 0.85; the smallest doc_id stays."""
    found = near_duplicates(read_documents(spark, folder), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
