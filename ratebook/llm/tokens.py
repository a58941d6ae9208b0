"""Token ids of texts with the tokenizers library, encoding each different word once."""

import json
import os
from array import array
from functools import lru_cache

import regex

#: Words of each of the two generations of the cache, and pieces of words.
WORDS, PIECES = 300_000, 50_000
#: Punctuation that often ends a word, without the apostrophes that the vocabularies' patterns treat apart.
ENDINGS = "!$%&*+,-./:;?|)]"
#: Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Pieces(dict):
    """Ids of the lower-case pieces that the vocabulary's pattern cuts words into."""

    def __init__(self, tokenize):
        self.tokenize = tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES:
            self.clear()
        self[piece] = ids = self.ids(piece)
        return ids

    def ids(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isalpha()):  # such letters stand for themselves
            piece = piece.encode().decode("latin-1").translate(BYTES)
        return array("I", [t.id for t in self.tokenize(piece)]).tobytes()


class TokenIds(dict):
    """Encodes texts as the tokenizer does, without special tokens, into 32-bit ids.

    For byte-level tokenizers that drop white space and lower the case, so a text's ids are
    those of its words one after the other. Words of Latin letters are cut by the
    tokenizer's own pattern; any other word goes through the tokenizer as it is. Words are
    cached in two generations, so that those in use stay when the cache is full.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self.tokenizer.model.tokenize)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._word(word)
        if len(self) >= WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if not text.isascii():
            if max(text) >= "ɐ":
                return self._plain(text)
            text = text.lower()
        stem = text.rstrip(ENDINGS)
        if stem.isalpha():  # letters are one piece, the punctuation after them another
            return self.pieces.ids(text) if stem == text else self[stem.encode()] + self.pieces[text[len(stem) :]]
        return b"".join([self.pieces[x] for x in self.cut(text)])

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids; none for null."""
        text = text or ""
        if any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=1)
def token_ids(vocabulary: str) -> TokenIds:
    """One encoder for each Python worker, kept from task to task."""
    return TokenIds(vocabulary)
