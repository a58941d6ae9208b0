import random
import re
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pytest

from ratebook.llm.conversations import KINDS, cheapest_edits, damage, repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, again string, hit int"
SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """rows: (initial, must_go, truncated). Least (cost, edits, roles) over all edits, by plain recursion."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        add = lambda cost, edit, role, rest: found.append((cost + rest[0], edit + rest[1], (*role, *rest[2]))) if rest else None
        if inserted < 3:
            for role in set(follow[last]) - {"s"}:
                add(5, "I", [(role, None)], best(i, role, inserted + 1))
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            add(2, "D", [], best(i + 1, last, 0))
            for role in () if must_go else follow[last]:
                if role == initial or role != "s":
                    add(5 * truncated + (role != initial), "K" if role == initial else "R", [(role, i)], best(i + 1, role, 0))
        return min(found, key=lambda f: f[:2], default=None)

    return best(0, "", 0)


def expected(rows):
    """rows: (turn, role, text), in order."""
    names, kinds, counts = {"s": "system", "u": "user", "a": "assistant"}, [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for i, (_, role, text) in enumerate(rows):
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in [r[1:] for r in rows[:i]] else "truncated" if bare[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        kinds.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits, left = cheapest(tuple(kinds))
    assert re.fullmatch("(s?(ua)+)?", "".join(role for role, _ in left))
    lines = [f"{names[role]}:" if i is None else f"{rows[i][1] if rows[i][1][:1] == role else names[role]}:{rows[i][2]}" for role, i in left]
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("seed", range(300))
def test_edits_equal_brute_force(seed):
    draw = random.Random(seed)
    rows = tuple((draw.choice("suaua "), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randrange(14)))
    kinds = bytes(KINDS.index((must_go, truncated and not must_go, initial.strip())) for initial, must_go, truncated in rows)
    assert cheapest_edits(kinds) == cheapest(tuple((i, m, t and not m) for i, m, t in rows))[1]


def test_repair_equals_brute_force(spark):
    """Made-up chat turns with every fault, null turns, two rows in a turn and roles that don't exist."""
    draw = random.Random(1)
    texts = ["Yes.", "No?", "and then", "", " \t", "Fine! \n", "é…", "So it goes."]
    talks = {name: [(draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "user", "assistant", "system", " ", "tool"]), draw.choice(texts))
                    for _ in range(draw.randrange(1, 12))] for name in range(150)}
    talks[150] = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3_000)]
    frame = spark.createDataFrame([(name, *row, "x", "y", 1) for name, rows in talks.items() for row in rows], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in repair(frame).collect()}
    order = lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    small = {name: expected(sorted(rows, key=order)) for name, rows in talks.items() if name < 150}
    assert {name: got[name] for name in small} == small
    assert got[150][:-1] == (0, 0, 0, 0, 0, 0, "K" * 3_000)


def test_no_rows(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []


def test_damage_keeps_every_conversation(spark):
    """Made-up turns: each stays, goes, or changes in one way."""
    rows = [(i, None if i % 50 == 7 else i % 3, None if i % 40 == 3 else "assistant", None if i % 30 == 2 else f"One. Two! {i}?", "x", "y", 1) for i in range(600)]
    damaged = damage(spark.createDataFrame(rows, SCHEMA))
    found = damaged.collect()
    assert {r.conv_id for r in found} == set(range(600))
    assert all(r.role and r.text is not None for r in found)
    kinds = {(r.is_row, r.role, r.text == "", any(c in r.text for c in ".!?")) for r in found}
    assert len(kinds) >= 5 and len(found) > 600
    repaired = {r.conv_id: r for r in repair(damaged, damaged.is_row).collect()}
    assert len(repaired) == 600
    gone = [r.conv_id for r in found if not r.is_row]
    assert gone and all(tuple(repaired[i])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest()) for i in gone)
