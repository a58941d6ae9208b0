from collections import defaultdict

from pyspark.sql import functions as F

from ratebook.llm import exact_dedup
from ratebook.llm.exact_dedup import exact_duplicates, stream_state


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((doc_id, max(groups[text or ""]), len(groups[text or ""])) for doc_id, text in rows)


def verdicts(found):
    return sorted((r.doc_id, r.keep_id, r.group_size) for r in found.collect())


def test_largest_id_of_equal_texts_stays(make_docs, odd_texts):
    assert verdicts(exact_duplicates(make_docs(odd_texts))) == expected(odd_texts)


def test_clashing_digests_are_told_apart_by_their_bytes(make_docs, odd_texts):
    rows = odd_texts[:7] + [(9, "one"), (10, "two")]
    assert verdicts(exact_duplicates(make_docs(rows), digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))) == expected(rows)
    assert verdicts(exact_duplicates(make_docs(rows), digest=lambda text: F.concat(F.lit("one"), F.substring(text, 1, 0)))) == expected(rows)


def test_frequent_and_rare_texts_get_the_same_verdicts(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT", 4)
    rows = odd_texts + [(100 + i, "the same") for i in range(9)]
    assert verdicts(exact_duplicates(make_docs(rows))) == expected(rows)


def test_no_documents(make_docs):
    assert exact_duplicates(make_docs([])).collect() == []


def test_stream_goes_on_from_its_state(spark, tmp_path):
    schema = "doc_id long, digest string, locator string"

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        state = stream_state(spark, f"{tmp_path}/in", schema, f"{tmp_path}/run")
        return {r.digest: (r.keep_id, r.locator, r.group_size) for r in state.collect()}

    assert arrive([(1, "a", "f1"), (3, "a", "f1"), (2, "b", "f1")]) == {"a": (3, "f1", 2), "b": (2, "f1", 1)}
    assert arrive([(2, "a", "f2"), (9, "b", "f2"), (4, "c", "f2")]) == {"a": (3, "f1", 3), "b": (9, "f2", 2), "c": (4, "f2", 1)}
