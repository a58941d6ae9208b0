"""Token ids of a corpus in files compressed by a grammar, with random access.

Documents are laid out in the order of doc_id and written as shards. Each shard
carries its own Re-Pair grammar: frequent pairs of neighbouring ids are replaced by
new symbols, again and again, and each symbol's expansion length is kept, so the
place of any token is found without decoding what lies before it.
"""

from functools import partial
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches
from ratebook.llm.tokens import default_vocabulary, token_ids
from ratebook.sources.workspace import new_folder, ship_package

SHARD_TOKENS = 1_000_000
PARTITION_DOCUMENTS = 20_000
LEAST_USES = 16
TABLE_BITS = 20
#: Symbols, ids of the vocabulary included, fit into 16 bits, or into 32 if the vocabulary is larger.
SYMBOLS = 1 << 16

#: The file format: one row for each shard, numbered in the order of the corpus. Binary columns are little-endian arrays of
#: doc_ids int64, lengths int64, symbols and rules (pairs) uint16,
#: or uint32 if n_ids is above SYMBOLS, and sizes int64.
FORMAT = "shard long, first_doc long, n_tokens long, n_ids int, doc_ids binary, lengths binary, symbols binary, rules binary, sizes binary"


def _symbol_type(n_ids: int) -> type:
    return np.uint16 if n_ids <= SYMBOLS else np.uint32


def _hashed(pairs: np.ndarray) -> np.ndarray:
    """Places in a table of 2**TABLE_BITS for pairs of 32 or 64 bits."""
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> pairs.dtype.type(bits - TABLE_BITS)


def compress(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, sizes): rule r is the pair that symbol ``n_ids + r`` stands for; sizes are of all rules' expansions.

    A round replaces many pairs at once; of overlapping places every second one is replaced.
    It ends when no pair is frequent any more or no symbol is left.
    """
    kind = _symbol_type(n_ids)
    wide, bits = (np.uint32, 16) if kind is np.uint16 else (np.uint64, 32)
    symbols, rules, length = ids.astype(wide), np.zeros((0, 2), wide), np.ones(n_ids, np.int64)
    while (room := (1 << bits) - n_ids - len(rules)) > 0 and len(symbols) > 1:
        pairs = symbols[:-1] * wide(1 << bits) + symbols[1:]
        found, uses = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(uses >= LEAST_USES)
        often = np.sort(often[np.argsort(-uses[often], kind="stable")][: min(room, SYMBOLS // 8)])
        if not len(often):
            break
        # Looked up by a hash; a pair whose place another one takes waits for the next round.
        chosen, table = found[often], np.zeros(1 << TABLE_BITS, np.int32)
        table[_hashed(chosen)] = np.arange(len(chosen))
        chosen = chosen[table[_hashed(chosen)] == np.arange(len(chosen))]
        table[_hashed(chosen)] = np.arange(len(chosen))
        at = table[_hashed(pairs)]
        places = np.flatnonzero(chosen[at] == pairs)
        run = np.ones(len(places), bool)
        run[1:] = places[1:] != places[:-1] + 1
        start = np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - start) % 2 == 0]
        symbols[places] = n_ids + len(rules) + at[places]
        symbols = np.delete(symbols, places + 1)
        pair = np.stack((chosen >> wide(bits), chosen & wide((1 << bits) - 1)), 1)
        rules = np.concatenate((rules, pair))
        length = np.concatenate((length, length[pair].sum(1)))
    return symbols.astype(kind), rules.astype(kind), length[n_ids:]


class Shard:
    """One row of the file format, opened."""

    def __init__(self, row: dict):
        self.n_ids = row["n_ids"]
        self.doc_ids, self.lengths, self.sizes = (np.frombuffer(row[x], np.int64) for x in ("doc_ids", "lengths", "sizes"))
        self.symbols = np.frombuffer(row["symbols"], _symbol_type(self.n_ids))
        self.rules = np.frombuffer(row["rules"], _symbol_type(self.n_ids)).reshape(-1, 2)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._ends = np.cumsum(np.concatenate((np.ones(self.n_ids, np.int64), self.sizes))[self.symbols])

    def tokens(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` to before ``end``; expands only the symbols that hold them."""
        first, last = np.searchsorted(self._ends, [begin, end - 1], "right")
        ids = self.symbols[first : last + 1].astype(np.int64)
        skipped = int(self._ends[first - 1]) if first else 0
        while (at := np.flatnonzero(ids >= self.n_ids)).size:
            pair = self.rules[ids[at] - self.n_ids]
            ids[at] = pair[:, 0]
            ids = np.insert(ids, at + 1, pair[:, 1])
        return ids[begin - skipped : end - skipped].astype("<u4")

    def document(self, nth: int) -> np.ndarray:
        return self.tokens(int(self.starts[nth]), int(self.starts[nth] + self.lengths[nth]))


def _shards(batches, vocabulary: str, end_id: int):
    """Shards of about SHARD_TOKENS ids from documents in order; a longer document is a shard of its own."""
    encoder, end, held, size = token_ids(vocabulary), end_id.to_bytes(4, "little"), [], 0
    n_ids = encoder.tokenizer.get_vocab_size()
    numbers = count(TaskContext.get().partitionId() << 32)

    def shard() -> pa.RecordBatch:
        doc_ids, parts = zip(*held)
        lengths = np.array([len(x) // 4 for x in parts], np.int64)
        symbols, rules, sizes = compress(np.frombuffer(b"".join(parts), "<u4"), n_ids)
        values = [next(numbers), doc_ids[0], int(lengths.sum()), n_ids, np.array(doc_ids, np.int64).tobytes(),
                  *(x.tobytes() for x in (lengths, symbols, rules, sizes))]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [x.split()[0] for x in FORMAT.split(", ")])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            held.append((doc_id, encoder.encode(text.as_py()) + end))
            size += len(held[-1][1]) // 4
            if size >= SHARD_TOKENS:
                yield shard()
                held, size = [], 0
    if held:
        yield shard()


def write_tokens(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Write the ids of all documents, each with ``end_id`` after it, in ascending order of doc_id.

    Null texts count as empty and leave the end id alone. Rows that repeat a doc_id are
    written one after the other. Other columns are ignored; no documents write no shards.
    """
    ship_package(documents.sparkSession)
    n = -(-documents.select("doc_id").count() // PARTITION_DOCUMENTS)
    step = partial(_shards, vocabulary=vocabulary or default_vocabulary(), end_id=end_id)
    ordered = documents.select("doc_id", "text").repartitionByRange(max(1, n), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(step, FORMAT).write.parquet(path)


def _index(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = [[], [], [], []]
    for row in batch.to_pylist():
        shard = Shard(row)
        ids = shard.tokens(0, int(shard.lengths.sum()))
        columns[0].append(shard.doc_ids)
        columns[1].append(shard.starts + row["_base"])
        columns[2].append(shard.lengths)
        columns[3].append(np.array([crc32(ids[a : a + n]) for a, n in zip(shard.starts, shard.lengths)], np.int64))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) decoded from the files: where each document lies in the corpus."""
    shards = spark.read.schema(FORMAT).parquet(path)
    # One narrow row for each million tokens is all that meets in this window.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", "n_tokens").withColumn("_base", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))).drop("n_tokens")
    return map_batches(shards.join(bases, "shard"), _index, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed shards and index them from the files."""
    path = f"{new_folder(spark, 'tokens')}/shards"
    write_tokens(read_documents(spark, folder), path)
    return read_index(spark, path)
