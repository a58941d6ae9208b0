from collections import Counter, defaultdict

import corpus_pipeline
from ratebook.llm.tables import documents, stored


def test_stages_on_odd_rows(spark, make_docs, odd_texts, sf001):
    for docs in (make_docs(odd_texts), make_docs([])):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, sf001)
            rows = kept.collect()
            if name != "packing":
                assert kept.columns == docs.columns
            if name == "exact copies" and rows:
                assert Counter(r.text or "" for r in rows).most_common(1)[0][1] == 1


def test_decisions_take_effect(spark, sf001):
    docs = documents(spark, sf001)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, sf001), "kept")
    kept = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) == len({texts[i] for i in kept}) and 0.5 * len(texts) < len(kept) < len(texts)


def test_packed_sequences(spark, sf001):
    length = defaultdict(int)
    for r in corpus_pipeline.run(spark, sf001).collect():
        length[r.sequence_id] += r.length
    assert max(length.values()) <= 4096 and sum(length.values()) > 0.98 * 4096 * (len(length) - 1)


def test_columns_of_any_name_stay(spark, sf001):
    rows = [(i, f"some words of document {i}", "en", "web", 1, 2, "c", "d") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _copies int, _copy int, document string, copies string")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows), name
