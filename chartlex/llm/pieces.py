"""Tokenizer values of texts, worked out once per distinct piece of text.

A byte-level tokenizer with the usual split pattern never joins a character to the white
space after it.  Text can therefore be cut there, and the tokens of a piece do not depend on
what surrounds it.  Pieces repeat far more often than texts do.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import islice
from typing import Generic, TypeVar

from tokenizers import Tokenizer

#: Characters that the split pattern takes for white space.
SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
         "\u2028\u2029\u202f\u205f\u3000")

V = TypeVar("V")


class IrregularSpacing(Exception):
    """A simple split would cut inside a run of white space."""


def can_cut(tokenizer_json: str) -> bool:
    """Whether the tokenizer is byte-level and changes nothing before it splits."""
    parts = json.loads(tokenizer_json)
    split = parts.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not parts.get("normalizer")
            and not parts.get("truncation") and not parts.get("padding")
            and not any(_has_space(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in parts.get("added_tokens", [])))


def _has_space(text: str) -> bool:
    return any(c in SPACE for c in text)


class _Led(dict):
    """Values of pieces, keyed without the space that leads them."""

    def __init__(self, value: Callable[[str], V], join: Callable[[V, V], V], limit: int):
        super().__init__()
        self.value, self.join, self.limit = value, join, limit
        self.marks = {mark: value(mark) for mark in ",."}

    def __missing__(self, piece: str) -> V:
        if not piece or piece[-1] in SPACE:
            raise IrregularSpacing
        if piece[-1] in self.marks and len(piece) > 1 and piece[-2].isalpha() and piece[-2] < "ɐ":
            # A letter and a mark after it are never one token.
            found = self.join(self[piece[:-1]], self.marks[piece[-1]])
        else:
            found = self.value(piece if piece[0] == "\n" else " " + piece)
        if len(self) < self.limit:
            self[piece] = found
        return found


class PieceValues(Generic[V]):
    """Values of a text's pieces, in order; ``value`` must work for any piece of text.

    ``join`` combines the values of two adjoining pieces.  The first ``limit`` values are
    remembered, which the frequent pieces are among.
    """

    def __init__(self, value: Callable[[str], V], join: Callable[[V, V], V], limit: int = 850_000):
        self.value = value
        self.led = _Led(value, join, limit)

    def of(self, text: str) -> Iterable[V]:
        pieces = text.replace("\n", " \n").split(" ")
        try:
            if pieces[0] and pieces[0][-1] in SPACE:
                raise IrregularSpacing
            first = [self.value(pieces[0])] if pieces[0] else []
            return first + list(map(self.led.__getitem__, islice(pieces, 1, None)))
        except IrregularSpacing:
            return [self.value(p) for p in cut_before_space(text)]


def cut_before_space(text: str) -> list[str]:
    """Pieces of ``text`` that each start where white space follows another character."""
    pieces, start, after_space = [], 0, True
    for i, c in enumerate(text):
        space = c in SPACE
        if space and not after_space:
            pieces.append(text[start:i])
            start = i
        after_space = space
    if start < len(text):
        pieces.append(text[start:])
    return pieces


class PieceEncoder:
    """Token ids of a piece by the tokenizers library, skipping its split where it is plain."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # Byte-level models spell each byte as one printable character.
        self.spelling = {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.space = self.spelling[32]

    def __call__(self, piece: str) -> list[int]:
        word = piece[1:]
        if piece[0] == " " and word.isalpha():
            if word.isascii():
                return [t.id for t in self.model.tokenize(self.space + word)]
            if max(word) < "ɐ":
                spelled = piece.encode().decode("latin-1").translate(self.spelling)
                return [t.id for t in self.model.tokenize(spelled)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids
