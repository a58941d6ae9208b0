from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from ratebook.llm.packing import pack, packing_plan


def test_pieces_fill_sequences_without_gaps(make_docs, odd_texts, vocabulary):
    capacity, tokenizer, ids = 512, Tokenizer.from_file(vocabulary), defaultdict(list)
    for doc_id, text in odd_texts + (more := [(100 + i, "plain words " * (i % 90)) for i in range(400)]):
        ids[doc_id].append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"))
    rows = pack(make_docs(odd_texts + more), vocabulary, capacity).collect()
    assert sum(r.length for r in rows) == sum(len(x) for own in ids.values() for x in own)
    ends = defaultdict(list)
    for r in rows:
        whole = ids[r.doc_id][0]
        assert r.start == r.piece * capacity and r.length == min(capacity, len(whole) - r.start)
        assert r.ids_crc32 == crc32(whole[r.start : r.start + r.length].tobytes())
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for spans in map(sorted, ends.values()):
        assert [0, *(end for _, end in spans)][:-1] == [begin for begin, _ in spans] and spans[-1][1] <= capacity
    assert len(ends) <= np.ceil(sum(r.length for r in rows) / capacity) + 1


def test_plan_uses_every_piece_once_and_beats_best_fit_where_it_wastes():
    counts = np.zeros(101, np.int64)
    counts[[26, 37, 51, 23, 100]] = 60, 60, 30, 30, 3  # 26 + 37 + 37 and 51 + 26 + 23 fill a sequence
    plan, used = packing_plan(counts), np.zeros(101, np.int64)
    for pattern, times in plan:
        assert sum(length * n for length, n in pattern) <= 100
        for length, n in pattern:
            used[length] += n * times
    assert (used == counts).all() and sum(times for _, times in plan) <= 66


def test_no_documents(make_docs, vocabulary):
    assert pack(make_docs([]), vocabulary).collect() == []
