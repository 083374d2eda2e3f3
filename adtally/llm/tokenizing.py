"""Token ids of whole texts with a vocabulary file of the tokenizers library.

Neither byte-level nor word-end vocabularies join tokens across white space, so
a text is cut there and each distinct piece is encoded once per task; frequent
words then cost a dictionary lookup.  Ids are kept as little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable

import numpy as np

#: What a byte-level pre-tokenizer never joins: a word with the space before it,
#: white space up to the last one before a word, and single white space.
_SPACED = re.compile(r" ?[^\s]+|\s+(?!\S)|\s")
#: White space to Python, but not to the vocabularies' own patterns.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, int]:
    """The visible letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes take the
    letters from U+0100 on in ascending order.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Ids of pieces without inner white space; unknown ones are encoded on access."""

    def __init__(self, tokenizer, keep_spaces: bool):
        self._encode = tokenizer.encode
        self._model = tokenizer.model.tokenize
        self._lower = not keep_spaces
        self._letters = _byte_letters()
        self._space = chr(self._letters[32])
        self._bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def _as_word(self, piece: str) -> str | None:
        """The piece as the model takes it, if it is one word in plain spelling."""
        if not piece.lstrip(" ").isalpha():
            return None
        if self._lower:
            # Letters whose small form depends on their place or has a mark of
            # its own are left to the vocabulary's normalizer.
            piece = (piece if piece.isascii() else unicodedata.normalize("NFC", piece)).lower()
            if not piece.isascii() and (not piece.isalpha() or "\u03c2" in piece):
                return None
        if piece.isascii():
            return piece.replace(" ", self._space)
        return piece.encode().decode("latin-1").translate(self._letters)

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(".,")
        own = self._bytes
        if word and len(word) < len(piece) and word != " ":  # a run of punctuation is always apart
            ids = self[word] + self[piece[len(word) :]] if self._as_word(word) else None
        else:
            plain = self._as_word(piece)
            ids = None if plain is None else b"".join([own[t.id] for t in self._model(plain)])
        if ids is None:
            ids = b"".join([own[i] for i in self._encode(piece, add_special_tokens=False).ids])
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to id bytes; `json` is the content of the vocabulary file.

    `keep_spaces` is true for byte-level vocabularies, which encode white space,
    and false for lower-case vocabularies with word ends, which drop it.  About
    `limit` distinct pieces are remembered at a time.
    """

    def __init__(self, json: str, keep_spaces: bool, limit: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(json)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self._cut = _SPACED.findall if keep_spaces else str.split
        self._known = _Pieces(self._tokenizer, keep_spaces)
        self._limit = limit

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if _SEPARATORS.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self._known) > self._limit:
            self._known.clear()
        known = self._known
        return b"".join([known[piece] for piece in self._cut(text)])


def encode_texts(texts: Iterable[str | None], encoder: TextEncoder, end_id: int) -> Iterable[bytes]:
    """The ids of each text followed by the id that ends a document."""
    end = np.array([end_id], "<u4").tobytes()
    return (encoder(text) + end for text in texts)
