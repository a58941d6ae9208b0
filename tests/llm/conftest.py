import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, digest string, family string, score string, before string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table of (doc_id, text) or (doc_id, text, source); its other columns clash with names that the jobs use."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, 7, "x", "y", "z", "b") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, a very long one, ties and a repeated row."""
    return [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "same words here"), (5, "same words here"), (5, "same words here"),
            (6, "éa ß Ünïcode — 漢字 \U0001f600 <|end|> don't"), (7, " ".join(f"w{i % 5000}" for i in range(60_000))), (-8, "same words  here")]


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
