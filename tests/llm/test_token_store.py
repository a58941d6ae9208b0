from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratebook.llm import token_store
from ratebook.llm.token_store import Shard, compress, read_index, write_tokens
from ratebook.llm.tokens import TokenIds


@pytest.mark.parametrize("ids", [[], [3], [5] * 5000, [1, 2, 3, 4] * 700 + [9] * 33, np.random.default_rng(1).zipf(1.3, 40_000) % 300])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    symbols, rules, sizes = compress(ids, 300)
    shard = Shard({"n_ids": 300, "doc_ids": b"", "lengths": b"", "symbols": symbols.tobytes(), "rules": rules.tobytes(), "sizes": sizes.tobytes()})
    assert len(symbols) <= len(ids)
    for begin in range(0, len(ids), max(1, len(ids) // 7)):
        for end in {begin + 1, min(len(ids), begin + 777), len(ids)}:
            assert (shard.tokens(begin, end) == ids[begin:end]).all()


@pytest.mark.parametrize("n_ids", [65_536, 65_537, 250_000])
def test_ids_of_large_vocabularies_are_kept(n_ids):
    ids = np.array([n_ids - 1, 7, n_ids - 2] * 500 + [n_ids - 1], np.uint32)
    symbols, rules, sizes = compress(ids, n_ids)
    shard = Shard({"n_ids": n_ids, "doc_ids": b"", "lengths": b"", "symbols": symbols.tobytes(), "rules": rules.tobytes(), "sizes": sizes.tobytes()})
    assert (shard.tokens(0, len(ids)) == ids).all()


def test_files_hold_the_ids_in_order(spark, make_docs, odd_texts, vocabulary, tmp_path):
    tokenizer, expected, start = Tokenizer.from_file(vocabulary), [], 0
    rows = odd_texts + [(50 + i, f"document {i} of a few") for i in range(300)]
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    write_tokens(make_docs(rows), f"{tmp_path}/tokens", vocabulary)
    assert sorted(map(tuple, read_index(spark, f"{tmp_path}/tokens").collect())) == expected


def test_no_documents(spark, make_docs, vocabulary, tmp_path):
    write_tokens(make_docs([]), f"{tmp_path}/tokens", vocabulary)
    assert read_index(spark, f"{tmp_path}/tokens").collect() == []


def test_ids_equal_the_tokenizers(spark, sf001, vocabulary):
    own, plain = TokenIds(vocabulary), Tokenizer.from_file(vocabulary)
    texts = [r.text for f in ("documents", "benchmark") for r in spark.read.parquet(f"{sf001}/{f}.parquet").select("text").collect() if r.text]
    texts += ["İstanbul ǅ ß K Å ﬁ", "a b c\x1cd\x85e", "x́ éÀ", "naïve…don’t“q”", "[UNK] <s> </s> <pad>", "a_b-c.d,e/1234567.89", "\x00\x01a\x7f", "ΑΣ ΑΣ. Σ"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:80]


def test_passages_that_recur_become_single_symbols():
    passage = np.arange(256, dtype=np.uint32)
    ids = np.concatenate([np.append(passage, [300 + i]) for i in range(60)]).astype(np.uint32)
    symbols, _, sizes = compress(ids, 400)
    assert len(symbols) == 120 and sizes.max() == 256


def test_long_documents_that_repeat(spark, make_docs, vocabulary, tmp_path, monkeypatch):
    """Two rows of one doc_id and size, each larger than a shard."""
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 500)
    text = "one two " * 600
    write_tokens(make_docs([(5, text), (5, text), (6, "end")]), f"{tmp_path}/tokens", vocabulary)
    rows = read_index(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(5, 0), (5, rows[0].n_tokens), (6, 2 * rows[0].n_tokens)]
