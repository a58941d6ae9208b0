import random
import re

import pytest

from ratebook.llm.components import connected_components
from ratebook.llm.near_dedup import near_duplicates


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = [(doc_id, shingle_set(text, n)) for doc_id, text in rows]
    lead = {doc_id: doc_id for doc_id, _ in rows}

    def root(x):
        while lead[x] != x:
            x = lead[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((root(a), root(b)))
                lead[high] = low
    return sorted((doc_id, len(s), root(doc_id)) for doc_id, s in sets)


def family(random_, words, copies, edits):
    """A text and copies of it with some words changed."""
    base = [f"t{random_.randrange(3000)}" for _ in range(words)]
    for _ in range(copies):
        own = list(base)
        for _ in range(random_.randrange(edits + 1)):
            own[random_.randrange(words)] = f"e{random_.randrange(3000)}"
        yield " ".join(own)


@pytest.mark.parametrize("words, percent", [(5, 80), (3, 85)])
def test_components_equal_all_pairs(make_docs, odd_texts, words, percent):
    r = random.Random(7)
    texts = [t for size in (4, 9, 40, 150, 400) for _ in range(12) for t in family(r, size, 5, max(1, size // 25))]
    rows = odd_texts + [(100 + i, t.title() if i % 7 == 0 else t) for i, t in enumerate(texts)]
    found = near_duplicates(make_docs(rows), words=words, percent=percent)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == expected(rows, words, percent)


def test_group_larger_than_a_bucket(make_docs):
    base = [f"t{i}" for i in range(60)]
    texts = [" ".join([*base[:-1], f"own{i}"]) for i in range(1_300)]
    found = near_duplicates(make_docs(list(enumerate(texts))))
    assert {r.component_id for r in found.collect()} == {0}


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
