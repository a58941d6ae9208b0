import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from ratebook.llm import manifest
from ratebook.llm.manifest import document_proofs, verify


def join(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes):
    """The root of the nodes and each one's way to it: (place in the run, the run) for each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            way.append((place % 3, nodes[place // 3 * 3 : place // 3 * 3 + 3]))
        nodes, at = [join(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], ways


def expected(docs):
    """docs: (doc_id, source, lang, n_chars, text), every other one presented without its line breaks."""
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((d for d in docs if d[1] == s), key=lambda d: (d[0], leaf(d))) for s in sources]
    built = [climb([leaf(d) for d in group]) for group in groups]
    root, upper = climb([subroot for subroot, _ in built]) if built else (None, [])
    for group, (subroot, ways), last in zip(groups, built, upper):
        for doc, way in zip(group, ways):
            text = doc[4] if zlib.crc32(str(doc[0]).encode()) % 2 or doc[4] is None else doc[4].replace("\n", "")
            folded = leaf((*doc[:4], text))
            for place, run in way + last:
                folded = join([*run[:place], folded, *run[place + 1 :]])
            proof = join(node for place, run in way + last for i, node in enumerate(run) if i != place)
            yield doc[0], leaf(doc), subroot, root, proof, folded, folded == root


def check(spark, folder, docs):
    path = str(folder / f"{len(docs)}")
    rows = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, source string, lang string, n_chars long, text string, tree int")
    rows.repartition(3).write.parquet(f"{path}/documents.parquet")
    got = sorted(map(tuple, document_proofs(spark, path).collect()))
    assert got == sorted(expected(docs))
    return got


def documents(n):
    """Made-up texts; one source holds half of them, others one to three each."""
    return [(i * 7 % 1009 - 300, None if i % 11 == 3 else "big" if i % 2 else f"é{i // 3}", [None, "en"][i % 2], i, None if i % 13 == 5 else f"a\nb {i}")
            for i in range(n)]


def test_equals_brute_force(spark, tmp_path):
    assert {row[-1] for row in check(spark, tmp_path, documents(400))} == {True, False}


def test_with_few_levels_copied(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "COPIED_RUNS", 20)
    check(spark, tmp_path, documents(300))


def test_no_level_copied(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "COPIED_RUNS", 0)
    check(spark, tmp_path, documents(40))


def test_small_tables(spark, tmp_path):
    for n in (0, 1, 2, 4):
        check(spark, tmp_path, documents(n))


def test_repeated_rows_are_leaves(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 1, "w"), ("b", 1, "x")], "source string, doc_id long, value string")
    found = verify(rows.withColumns({"digest": manifest.digest(F.col("value")), "presented": manifest.digest(F.col("value"))})).collect()
    assert len(found) == 4 and all(r.folded_root == r.root for r in found)
