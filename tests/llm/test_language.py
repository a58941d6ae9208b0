from pyspark.sql import functions as F

from ratebook.llm.folds import fold
from ratebook.llm.language import UNKNOWN, identify, learn
from ratebook.llm.tables import documents


def test_held_out_languages(spark, sf001, make_docs, odd_texts):
    docs = documents(spark, sf001)
    learned = learn(docs.where(fold(4) != 2))
    held_out = docs.where((fold(4) == 2) & F.col("lang").isNotNull() & (F.length("text") > 40))
    right, n = (identify(held_out, learned).join(held_out.select("doc_id", "lang"), "doc_id")
                .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first())
    assert n > 100 and right > 0.96

    odd = identify(make_docs(odd_texts + [(20, "123 !?")]), learned).collect()
    assert len(odd) == len(odd_texts) + 1
    for r in odd:
        assert (r.lang_pred == UNKNOWN) == (r.doc_id in (0, 1, 2, 20)) and 0 <= r.score <= 1
        assert r.rejected or r.lang_pred != UNKNOWN


def test_without_labels_or_documents(make_docs):
    assert learn(make_docs([])) == {}
    assert [r.lang_pred for r in identify(make_docs([(1, "some text")]), {}).collect()] == [UNKNOWN]
    assert identify(make_docs([]), {"en": b"the and of"}).collect() == []


def test_equally_close_languages_are_rejected(make_docs):
    row = identify(make_docs([(1, "the cat and the dog")]), {"en": b"the and of " * 9, "xx": b"the and of " * 9}).first()
    assert row.lang_pred == "en" and row.rejected
