"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples. A term that toxic examples hold more often than chance explains weighs
more by how much it tells; among such terms are also the beginnings of words, which
inflected forms share. The examples lie in an inverted index whose postings are cut into
blocks with the greatest weight of each, so a search skips every block that
cannot hold one of the nearest examples and still finds exactly those. The few words
that most examples hold have a matrix instead, multiplied with many texts at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.folds import fold, sample
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches, stored
from ratebook.llm.text import NON_WORD, Words, alphabet, blocks

#: Labelled rows used at most.
EXAMPLES = 10_000
#: Bytes of the word beginnings that may be terms beside whole words.
BEGINNINGS = (4, 5, 6, 7)
BLOCK, NEAREST, EVIDENCE = 256, 15, 3
#: Terms of the matrix, and texts that are multiplied with it at once.
FREQUENT, TEXTS = 512, 256
#: Blocks that are searched before the others' bounds are looked at again.
FIRST_BLOCKS = 4
#: A vote counts the inverse square of its distance, one less the cosine, plus this.
CLOSEST = 0.05
TOXIC = 0.7


def terms(offsets: np.ndarray, data: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of a block of texts, sorted; with ``known``, sorted terms, only those, by their number.

    Terms are hashes, odd for whole words and even for beginnings.
    """
    words = Words(offsets, data, alphabet(NON_WORD))
    text, value = [], []
    for first in (None, *BEGINNINGS):
        own = slice(None) if first is None else words.end - words.start > first
        hashes = (words.hashes(first)[own] ^ np.uint64(first or 0)) & ~np.uint64(1) | np.uint64(first is None)
        rows = words.text[own]
        if known is not None:
            at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
            hit = known[at] == hashes
            rows, hashes = rows[hit], at[hit].astype(np.uint64)
        text.append(rows)
        value.append(hashes)
    text, value = np.concatenate(text), np.concatenate(value)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (value[1:] != value[:-1])))) if len(text) else order
    return text[new], value[new], np.diff(np.append(new, len(text)))


def _example_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    parts = []
    for row, offsets, data in blocks(batch.column("text")):
        text, value, count = terms(offsets, data)
        parts.append((text + row, value.view(np.int64), count))
    text, value, count = map(np.concatenate, zip(*parts))
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), batch.column("toxic").take(pa.array(text)), pa.array(value), pa.array(count)],
                                      ["doc_id", "toxic", "term", "count"])


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each begin to its end."""
    size = end - begin
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class Examples:
    """Block-max inverted index of the labelled examples.

    ``rows``: doc_id, toxic, term (the hash) and count. ``known``: every term with the
    number of examples that hold it (both) and how much more it weighs than others (factor).
    """

    def __init__(self, rows: pa.Table, known: pa.Table, n_examples: int, n_toxic: int):
        value, both, factor = (known.column(x).to_numpy() for x in ("term", "both", "factor"))
        order = np.argsort(value.view(np.uint64))
        self.terms, both = value.view(np.uint64)[order], both[order]
        self.idf = (np.log((n_examples + 1) / both) + 1) * factor[order]
        self.rate = n_toxic / max(n_examples, 1)
        term = np.searchsorted(self.terms, rows.column("term").to_numpy().view(np.uint64)).astype(np.int32)
        weight = (self.idf[term] * (1 + np.log(rows.column("count").to_numpy()))).astype(np.float32)
        doc_ids, first, example = np.unique(rows.column("doc_id").to_numpy(), return_index=True, return_inverse=True)
        # Examples that share their heaviest term lie together, so that few blocks matter to a text.
        heaviest = np.zeros(len(doc_ids), np.int32)
        rising = np.argsort(weight, kind="stable")
        heaviest[example[rising]] = term[rising]
        moved = np.argsort(heaviest, kind="stable")
        self.doc_ids, self.toxic = doc_ids[moved], rows.column("toxic").to_numpy()[first][moved].astype(float)
        example = np.argsort(moved).astype(np.int32)[example]
        weight /= np.sqrt(np.bincount(example, weight.astype(float) ** 2))[example]

        #: The row of the matrix for each frequent term, else -1.
        self.row = np.full(len(self.terms), -1, np.int32)
        frequent = np.argsort(-both, kind="stable")[:FREQUENT]
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(doc_ids)), np.float32)
        inside = self.row[term] >= 0
        self.matrix[self.row[term[inside]], example[inside]] = weight[inside]

        term, example, weight = term[~inside], example[~inside], weight[~inside]
        order = np.lexsort((example, term))
        term, self.example, self.weight = term[order], example[order], weight[order]
        # A cell holds the postings of one term in one block.
        block = self.example // BLOCK
        new = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.cell, self.block = np.append(new, len(term)).astype(np.int32), block[new]
        self.greatest = np.maximum.reduceat(self.weight, new) if len(new) else self.weight
        self.begin = np.searchsorted(term[new], np.arange(len(self.terms) + 1)).astype(np.int32)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, given as its terms and their counts, (examples, cosines) of the NEAREST that share a term, nearest first."""
        for begin in range(0, len(texts), TEXTS):
            some = texts[begin : begin + TEXTS]
            weights = [self.idf[term] * (1 + np.log(count)) for term, count in some]
            weights = [w / np.sqrt((w**2).sum()) for w in weights]
            asked = np.zeros((len(some), len(self.matrix)), np.float32)
            for line, (term, _), weight in zip(asked, some, weights):
                inside = self.row[term] >= 0
                line[self.row[term[inside]]] = weight[inside]
            for (term, _), weight, cosine in zip(some, weights, asked @ self.matrix):
                rest = self.row[term] < 0
                yield self._finished(term[rest], weight[rest], cosine)

    def _finished(self, term: np.ndarray, weight: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add what the other terms contribute, block by block from the most promising ones on."""
        size = self.begin[term + 1] - self.begin[term]
        cells, weight = _ranges(self.begin[term], self.begin[term + 1]), np.repeat(weight, size)
        block = self.block[cells]
        bound = np.maximum.reduceat(cosine, np.arange(0, len(cosine), BLOCK))
        bound = (bound + np.bincount(block, weight * self.greatest[cells], len(bound))) * (1 + 1e-5)
        score, wanted = np.zeros(len(cosine)), np.zeros(len(bound), bool)
        wanted[np.argpartition(-bound, FIRST_BLOCKS)[:FIRST_BLOCKS] if len(bound) > FIRST_BLOCKS else slice(None)] = True
        rest = ~wanted
        while wanted.any():
            mine = np.flatnonzero(wanted[block])
            begin, end = self.cell[cells[mine]], self.cell[cells[mine] + 1]
            at = _ranges(begin, end)
            more = np.bincount(self.example[at], np.repeat(weight[mine], end - begin) * self.weight[at], len(cosine))
            own = np.repeat(wanted, BLOCK)[: len(score)]
            score[own] = cosine[own] + more[own]
            least = np.partition(score, -NEAREST)[-NEAREST] if len(score) > NEAREST else 0
            wanted, rest = rest & (bound >= least), rest & (bound < least)
        found = np.flatnonzero(score >= max(least, 1e-9))
        found = found[np.lexsort((found, -score[found]))[:NEAREST]]
        return found, score[found]

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """Votes weighted by nearness, with the general rate as one more distant voter, and the nearest examples."""
        for found, cosine in self.nearest(texts):
            votes = (1 + CLOSEST - np.minimum(cosine, 1)) ** -2
            yield float((votes @ self.toxic[found] + self.rate) / (votes.sum() + 1)), self.doc_ids[found[:EVIDENCE]].tolist()


def _score(batch: pa.RecordBatch, examples: Examples) -> pa.RecordBatch:
    scores, evidence = np.full(batch.num_rows, examples.rate), [[] for _ in range(batch.num_rows)]
    for row, offsets, data in blocks(batch.column("text")) if len(examples.terms) else ():
        text, term, count = terms(offsets, data, examples.terms)
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        texts = [(term[begin:end].astype(np.int64), count[begin:end]) for begin, end in zip(cuts, [*cuts[1:], len(text)])]
        for at, found in zip(row + text[cuts], examples.scores(texts)):
            scores[at], evidence[at] = found
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                                      ["doc_id", "score", "evidence"])


def learn(documents: DataFrame, labelled: DataFrame) -> Examples:
    """The index over all words of at most EXAMPLES rows of ``labelled`` (doc_id, toxic)."""
    chosen = sample(labelled.where("toxic IS NOT NULL").select("doc_id", "toxic"), EXAMPLES)
    chosen = labelled.sparkSession.createDataFrame(chosen.toArrow()) if not chosen.isEmpty() else chosen
    n, toxic = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    found = stored(map_batches(texts, _example_terms, "doc_id long, toxic int, term long, count long"), "example-terms")
    # Log-likelihood ratio of the term among toxic examples against the general rate.
    both, own = F.count(F.lit(1)), F.sum("toxic")
    rate = toxic / max(n, 1)
    ratio = F.col("own") * F.log(F.col("own") / (F.col("both") * max(rate, 1e-9))) + F.when(
        F.col("both") > F.col("own"), (F.col("both") - F.col("own")) * F.log((F.col("both") - F.col("own")) / (F.col("both") * max(1 - rate, 1e-9)))
    ).otherwise(0)
    counted = stored(found.groupBy("term").agg(both.alias("both"), own.alias("own")), "term-counts")
    # Of so many terms, one reaches this ratio by chance.
    by_chance = float(np.log(max(counted.count(), 1)))
    telling = (F.col("own") > F.col("both") * rate) & (ratio >= by_chance)
    known = stored(counted.select("term", "both", F.when(telling, 1 + ratio).otherwise(1.0).alias("factor")).where("factor > 1 OR term % 2 != 0"), "known-terms")
    rows = found.join(known.select("term"), "term", "left_semi").select("doc_id", "toxic", "term", F.col("count").cast("int"))
    return Examples(rows.toArrow(), known.toArrow(), n, toxic)


def toxicity_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (doc_id, score, evidence) for every text: the chance that it is toxic and the nearest examples.

    Whole texts are compared, however long. Null and empty texts and those that share no word with
    an example get the general rate and no evidence. ``labelled`` holds the training rows;
    without any, every score is 0. Rows that repeat a doc_id are scored one by one. Other
    columns are ignored; no documents give no rows.
    """
    return map_batches(documents.select("doc_id", "text"), partial(_score, examples=learn(documents, labelled)),
                       "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    found = toxicity_scores(documents, labels.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
