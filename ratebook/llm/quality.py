"""Text quality by positive-unlabelled learning.

Trusted good texts are the only labelled class; all other web text is a mixture
of good and bad. A small network minimises the non-negative unbiased risk: the risk on
unlabelled text as if it were all bad, less the part that good texts in it account
for, which is never allowed to fall below zero.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.folds import fold, sample
from ratebook.llm.tables import documents as read_documents
from ratebook.llm.tables import map_batches, stored
from ratebook.llm.text import WHITE_SPACE, Words, alphabet, blocks

#: Rows of each class that the model is trained on.
SAMPLE = 20_000
HIDDEN, STEPS, RATE = 24, 800, 0.02
GOOD = 0.7


def features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A row of statistics for each text of a block: sizes, how varied words and lines are, and kinds of characters."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    columns = []
    for letters in (alphabet(WHITE_SPACE), alphabet(b"\n")):
        words = Words(offsets, data, letters)
        hashes, text = words.hashes(), words.text
        count = np.bincount(text, minlength=n)
        order = np.lexsort((hashes, text))
        new = np.ones(len(text), bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        distinct = np.bincount(text[order][new], minlength=n)
        columns += [np.log1p(count), np.log1p(distinct), distinct / np.maximum(count, 1), np.log1p(size / np.maximum(count, 1))]
    owner = np.repeat(np.arange(n), size)
    shares = np.bincount(owner * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128) / np.maximum(size, 1)[:, None]
    groups = [range(48, 58), range(65, 91), range(97, 123), [127], *[[c] for c in range(33, 127) if not chr(c).isalnum()]]
    columns += [np.sqrt(shares[:, list(g)].sum(1)) for g in groups]
    return np.stack(columns, 1).astype(np.float32)


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [x.tobytes() for _, offsets, data in blocks(batch.column("text")) for x in features(offsets, data)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])


def _matrix(rows: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = rows.to_pylist()
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1).astype(float)


class Model:
    """One hidden layer; ``score`` is the chance that a text is good."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0):
        self.centre, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        random = np.random.default_rng(seed)
        width = unlabelled.shape[1]
        self.weights = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        rows = self._scaled(np.concatenate((positive, unlabelled)))
        n = len(positive)
        for step in range(1, STEPS + 1):
            hidden = np.tanh(rows @ self.weights[0] + self.weights[1])
            good = self._chance(hidden)
            # Mean logistic losses: of positives as good, and of both samples as bad.
            bad_risk = -np.log(1 - good[n:] + 1e-12).mean() + prior * np.log(1 - good[:n] + 1e-12).mean()
            slope = np.concatenate((prior * good[:n] / n * -1, good[n:] / len(unlabelled)))
            if bad_risk < 0:
                slope = -slope
            else:
                slope[:n] += prior * (good[:n] - 1) / n
            back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            for i, g in enumerate((rows.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()]))):
                g = g + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] -= RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale).clip(-8, 8)

    def _chance(self, hidden: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]).clip(-30, 30)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self._chance(np.tanh(self._scaled(rows) @ self.weights[0] + self.weights[1]))


def _score(batch: pa.RecordBatch, model: Model | None) -> pa.RecordBatch:
    scores = model.score(_matrix(batch.column("features"))) if model else np.full(batch.num_rows, 0.5)
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def quality_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (doc_id, score) for every text; null texts count as empty.

    ``labelled``: doc_id and quality of training rows. Rows of quality 1 are the trusted
    positives; the share of them is the estimate of the class prior. Of either class at
    most SAMPLE rows are used. Without positives every score is 0.5.
    """
    rows = stored(map_batches(documents.select("doc_id", "text"), _features, "doc_id long, features binary"), "features")
    labelled = labelled.where("quality IS NOT NULL").select("doc_id", "quality")
    good, n = labelled.agg(F.count_if(F.col("quality") == 1), F.count(F.lit(1))).first()
    positive = sample(labelled.where("quality = 1").join(rows, "doc_id"), SAMPLE).toArrow().column("features")
    model = None
    if len(positive):
        model = Model(_matrix(positive), _matrix(sample(rows, SAMPLE).toArrow().column("features")), good / n)
    return map_batches(rows, partial(_score, model=model), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    found = quality_scores(read_documents(spark, folder), labels.where(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
