"""Held-out accuracy of the trained scores, and exactness of the example search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import quality, toxicity
from ratebook.llm.folds import fold
from ratebook.llm.tables import documents


def held_out(scores, labels, name):
    rows = scores.join(labels.where(F.col(name).isNotNull()).select("doc_id", name), "doc_id").select("score", name).collect()
    score, label = np.array(rows, float).T
    order = score[label == 1][:, None] - score[label == 0]
    return ((order > 0).mean() + 0.5 * (order == 0).mean()), ((score >= 0.7) == label).mean()


@pytest.fixture
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")


def test_quality(spark, data_dir, labels):
    docs = documents(spark, f"{data_dir}/sf0.1")
    found = quality.quality_scores(docs, labels.where(fold(4) != 2))
    ranked, right = held_out(found.where(fold(4) == 2), labels, "quality")
    assert ranked > 0.9 and right > 0.85


def test_toxicity(spark, data_dir, labels):
    docs = documents(spark, f"{data_dir}/sf0.1")
    found = toxicity.toxicity_scores(docs, labels.where(fold(3) != 1))
    ranked, right = held_out(found.where(fold(3) == 1), labels, "toxic")
    assert ranked > 0.9 and right > 0.9


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_odd_rows(spark, make_docs, odd_texts, scores, label):
    docs = make_docs(odd_texts)
    known = spark.createDataFrame([(3, 1), (4, 0), (7, 0), (6, None), (None, 1), (99, 1)], f"doc_id long, {label} int")
    for labelled in (known, known.where("doc_id < 0"), known.where(f"{label} = 1")):
        rows = scores(docs, labelled).collect()
        assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert scores(make_docs([]), known).collect() == []


@pytest.mark.parametrize("frequent", [0, 7, 512])
def test_nearest_examples_equal_all_cosines(monkeypatch, frequent):
    import pyarrow as pa

    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    random = np.random.default_rng(5)
    n, terms = 900, 60
    count = random.integers(0, 4, (n, terms)) * (random.random((n, terms)) < 0.15)
    doc, term = np.nonzero(count)
    toxic = random.integers(0, 2, n)
    rows = pa.table({"doc_id": doc * 10, "toxic": toxic[doc], "term": term + 1, "count": count[doc, term]})
    known = pa.table({"term": np.arange(terms)[::-1] + 1, "both": (count > 0).sum(0)[::-1], "factor": random.choice([1.0, 1.0, 9.0], terms)})
    index = toxicity.Examples(rows, known, n, int(toxic.sum()))
    own = np.unique(doc)
    weight = np.where(count > 0, (1 + np.log(np.maximum(count, 1))) * index.idf, 0)[own]
    weight /= np.linalg.norm(weight, axis=1, keepdims=True)
    for row in range(0, len(own), 40):
        asked = np.flatnonzero(count[own[row]])
        [(found, cosine)] = index.nearest([(asked, count[own[row], asked])])
        every = np.sort(weight @ weight[row])[::-1][: toxicity.NEAREST]
        place = np.searchsorted(own * 10, index.doc_ids[found])
        assert np.allclose(cosine, every, atol=1e-5) and np.allclose((weight @ weight[row])[place], cosine, atol=1e-5)


def test_a_copy_of_an_example_finds_it(spark, make_docs):
    """Made-up texts; the only rude word occurs in a single example, too seldom to tell."""
    random = np.random.default_rng(2)
    word = lambda: "".join(random.choice(list("abcdefgh"), 4))
    texts = [" ".join(word() for _ in range(30)) for _ in range(200)]
    texts[7] += " blockhead"
    labelled = spark.createDataFrame([(i, int(i == 7 or i % 40 == 1)) for i in range(200)], "doc_id long, toxic int")
    docs = make_docs([*enumerate(texts), (900, texts[7]), (901, texts[8])])
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labelled).collect()}
    assert found[900].evidence[0] == 7 and found[900].score > 0.7
    assert found[901].evidence[0] == 8 and found[901].score < 0.3
