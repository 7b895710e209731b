"""Token ids of texts by a `tokenizers` file, with a memory of the pieces already encoded.

Words repeat, so a task encodes each blank-separated piece once and then joins remembered
ids. A cut before a blank that follows a character other than white space never changes
the ids: no pre-token of the tokenizers used here reaches across it.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

from tokenizers import Tokenizer

#: White space, a blank and white space: there, cutting at blanks could split one run in two.
_INSIDE_RUN = re.compile(r"\s \s")
#: Letters, then at most some signs; every tokenizer here cuts between the two.
_LETTERS_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s']*)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _has_mark(signs: str) -> bool:
    """Whether a combining mark, such as an accent written apart from its letter, is among the signs."""
    return any(unicodedata.category(sign)[0] == "M" for sign in signs)


class _Memory(dict):
    """Remembers `make(key)` for the keys used last: `most` to twice as many of them."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceTokenizer:
    """Encodes texts without special tokens; strings of special tokens are ordinary text."""

    def __init__(self, path: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self._lower = self._normalize("AZ") == "az"
        self._keeps_blank = len(self.tokenizer.encode(" ", add_special_tokens=False).ids) > 0
        self._tokenize = self.tokenizer.model.tokenize
        self._words = _Memory(self._word_ids, remembered)
        self._signs = _Memory(self._whole_ids, remembered)
        self._pieces = _Memory(self._piece_ids, remembered)

    def _word_ids(self, word: str) -> bytes:
        """Ids of one word of letters, with the blank before it."""
        plain = word.lower() if self._lower and word.isascii() else self._normalize(word)
        if not plain.isalpha():
            return self._whole_ids(" " + word)
        if not plain.isascii():
            plain = plain.encode().decode("latin-1").translate(_BYTE_LETTERS)
        letters = _BYTE_LETTERS[32] * self._keeps_blank + plain
        return array("I", [token.id for token in self._tokenize(letters)]).tobytes()

    def _whole_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece_ids(self, piece: str) -> bytes | None:
        """Ids of a piece with the blank before it; None if white space follows that blank."""
        if not piece or piece[0].isspace():
            return None
        # A mark after the letters may join the last one, and a letter may end in a mark once it is normalised.
        if (m := _LETTERS_SIGNS.fullmatch(piece)) and (m[1].isascii() or self._normalize(m[1]).isalpha()) and (m[2].isascii() or not _has_mark(m[2])):
            return self._words[m[1]] + (self._signs[m[2]] if m[2] else b"")
        return self._whole_ids(" " + piece)

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        ids = list(map(self._pieces.__getitem__, rest))
        if None in ids:
            if _INSIDE_RUN.search(text):
                return self._whole_ids(text)
            ids = [self._whole_ids(" " + piece) if i is None else i for piece, i in zip(rest, ids)]
        return (self._whole_ids(first) if first else b"") + b"".join(ids)


_LOADED: dict[tuple[str, int], PieceTokenizer] = {}


def piece_tokenizer(path: str, remembered: int = 400_000) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if (path, remembered) not in _LOADED:
        _LOADED[path, remembered] = PieceTokenizer(path, remembered)
    return _LOADED[path, remembered]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
