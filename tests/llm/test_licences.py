import textwrap

import pytest
from pyspark.sql import functions as F

from ratebook.llm.licences import KNOWN_TEXTS, canonical_lines, licence_texts, scan_licences

MIT = next(text for name, text in KNOWN_TEXTS if name == "MIT" and "\n" in text)


@pytest.mark.parametrize("text, licences, whole", [
    ("Released under the MIT License.", ["MIT"], True),
    ("Some prose.\n  released under the mit LICENCE\nMore prose.", ["MIT"], False),
    ("Copyright (c) 2020 A. Writer\nAll rights reserved.\n\n" + MIT.upper().replace(", ", " , "), ["MIT"], True),
    ("© 2021 Somebody\nLicensed under CC BY-SA 4.0.\nLicensed under the Apache License, v2.0", ["Apache-2.0", "CC-BY-SA-4.0"], False),
    ("Licensed under CC BY Non-Commercial", [], False),
    ("He was released under the MIT License. Then he left.", [], False),
    ("Copyright law is a subject of its own", [], False),
    ("", [], False),
    (None, [], False),
])
def test_notices(make_docs, text, licences, whole):
    row = scan_licences(make_docs([(1, text)])).first()
    assert (row.doc_id, row.licences, row.whole_text) == (1, licences, whole)


def test_a_text_may_repeat_a_word_many_times(make_docs):
    row = scan_licences(make_docs([(1, "the " * 20_000 + "end\nReleased under the MIT License.")])).first()
    assert (row.licences, row.whole_text) == (["MIT"], False)


@pytest.mark.parametrize("line, held", [
    ("(c) A. Writer", False), ("(c) one two three four  ", False), ("(c) one two three four five", True), ("(c) 2020 one two three four five", False),
    ("(c) one two three four\u2028five six", False), ("(c) " + "x" * 3000 + " a b c d", True)])
def test_a_copyright_line_is_no_item_of_a_list(make_docs, line, held):
    form = make_docs([(1, line)]).select(canonical_lines(F.col("text"))).first()[0]
    assert bool(form.strip()) == held


def test_every_row_gets_a_result(make_docs, odd_texts):
    assert sorted(r.doc_id for r in scan_licences(make_docs(odd_texts)).collect()) == sorted(i for i, _ in odd_texts)
    assert scan_licences(make_docs([])).collect() == []


def test_each_known_text_is_found(make_docs):
    found = {r.doc_id: r.licences for r in scan_licences(make_docs([(i, t) for i, (_, t) in enumerate(KNOWN_TEXTS)])).collect()}
    assert all(name in found[i] for i, (name, _) in enumerate(KNOWN_TEXTS))


def test_entire_licences_are_found_however_they_are_wrapped(make_docs):
    texts, rows = licence_texts(), []
    for i, (_, text) in enumerate(texts):
        paragraphs = "\n\n".join(" ".join(x.split()) for x in text.split("\n\n"))
        rows += [(4 * i, text), (4 * i + 1, f"A tool.\n\n{text}\nMore about it."), (4 * i + 2, paragraphs),
                 (4 * i + 3, "/*\n" + "\n".join(f" * {x}" for x in text.split("\n")) + "\n */\nint main() {}")]
    found = scan_licences(make_docs(rows)).collect()
    assert {r.doc_id: r.licences for r in found} == {i: [texts[i // 4][0]] for i, _ in rows}
    assert all(r.whole_text == (r.doc_id % 4 == 0) for r in found if r.doc_id % 4 != 2)


WRAPPED_MIT = "\n".join(textwrap.fill(x, 78) + "\n" for x in MIT.split("\n"))
APACHE = next(text for name, text in KNOWN_TEXTS if name == "Apache-2.0" and "\n" in text)
BSD = dict(licence_texts())["BSD-3-Clause"]


@pytest.mark.parametrize("text, licences, whole", [
    ("MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + WRAPPED_MIT, ["MIT"], True),
    ("The MIT License (MIT)\n\n(c) A. Writer\n\n" + WRAPPED_MIT, ["MIT"], True),
    ("# Copyright 2020 A. Writer\n#\n" + textwrap.indent(textwrap.fill(APACHE, 70), "# ") + "\n\nimport os\n", ["Apache-2.0"], False),
    ("BSD 3-Clause License\n\nCopyright (c) 2020, A. Writer\nAll rights reserved.\n" + BSD.replace("the University", "A. Writer")
     .replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), ["BSD-3-Clause"], True),
    ("Some prose.\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\nMore prose.", ["GPL-3.0-only"], False),
    (WRAPPED_MIT.replace("free of charge", "for a fee"), [], False),
])
def test_wrapped_notices(make_docs, text, licences, whole):
    row = scan_licences(make_docs([(1, text)])).first()
    assert (row.licences, row.whole_text) == (licences, whole)
