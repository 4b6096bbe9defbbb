"""Token ids of whole texts with a public tokenizer, each distinct piece encoded once.

Tokenizers that split a text into words before merging give a word the same
ids wherever it stands. Texts are cut only where the tokenizer itself always
cuts: at a single space or line break between characters that are no white
space. Encoding the pieces and joining their ids then equals
encoding the whole text, and words seen before cost only a lookup.
"""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

from tokenizers import Tokenizer

# Pieces that an encoder remembers, about 60 MB. Frequent ones come early; those
# first seen later are encoded again each time.
PIECES_HELD = 400_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s")
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # Latin letters that are one letter in lower case too

# How byte-level vocabularies write bytes: printable ones as themselves, others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_MARKS = ".,;:!?"


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the executors (a few MB).

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class _Pieces(dict[str, bytes]):
    """Ids of pieces, encoded when first asked for. ``before`` stands in front of each in its text."""

    def __init__(self, tokenizer: Tokenizer, before: str, held: int) -> None:
        self.tokenizer, self.before, self.held = tokenizer, before, held
        # How the tokenizer's model sees a plain word: perhaps with a mark for the space, perhaps in lower case.
        probe = before + "Ab"
        if tokenizer.normalizer:
            probe = tokenizer.normalizer.normalize_str(probe)
        (seen, _), *more = tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        self.plain = not more and seen.lower().endswith("ab") and "ByteLevel" in str(tokenizer.pre_tokenizer)
        self.mark, self.lower = seen[:-2], seen.endswith("ab")
        self.marks = {mark: self._ids(mark) for mark in _MARKS}

    def __missing__(self, piece: str) -> bytes:
        if self.plain and _PLAIN.fullmatch(piece):
            word = piece.lower() if self.lower else piece
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTES)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(self.mark + word)]).tobytes()
        elif piece[-1:] in self.marks and _PLAIN.fullmatch(piece[:-1]):
            # A mark after a letter is always split off.
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            ids = self._ids(self.before + piece)
        if len(self) < self.held:
            self[piece] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        # Only the first word of a line stands without a space before it.
        self.first, self.spaced = (_Pieces(tokenizer, before, PIECES_HELD * share // 4)
                                   for before, share in (("", 1), (" ", 3)))
        self.newline = self.first["\n"]

    def __call__(self, text: str) -> bytes:
        """The ids of a text."""
        if _WIDE.search(text):
            return self._line(_CUT.split(text))
        return self.newline.join([self._line(line.split(" ")) for line in text.split("\n")])

    def _line(self, pieces: list[str]) -> bytes:
        return self.first[pieces[0]] + b"".join(map(self.spaced.__getitem__, pieces[1:]))
