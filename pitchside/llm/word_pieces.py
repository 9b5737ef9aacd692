"""Cutting text into the words that a byte-level tokenizer merges on their own."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import regex

#: The split pattern of byte-level vocabularies: contractions, words, numbers and
#: signs, each with one space before it, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = regex.compile(r"\s")
#: Characters of a text that are cut up at a time.
PIECE = 1 << 20
#: Chunks whose value is remembered; the table is emptied when it is full.
CHUNKS = 200_000


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each tokenised as in the whole.

    A word always starts at a space before a character that isn't white space.
    """
    start = 0
    while start < len(text):
        end = text.find(" ", start + size)
        while end >= 0 and (end + 1 == len(text) or _SPACE.match(text, end + 1)):
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


class ChunkValues(dict):
    """What ``value`` gives for a space and the chunk after it, computed once per chunk.

    Chunks are what stands between spaces.  One that is empty or starts with white space
    belongs to a longer run of white space and has no value of its own: None.
    """

    def __init__(self, value: Callable[[str], Any]) -> None:
        super().__init__()
        self.value = value

    def __missing__(self, chunk: str) -> Any:
        found = None if not chunk or _SPACE.match(chunk) else self.value(" " + chunk)
        if len(self) >= CHUNKS:
            self.clear()
        self[chunk] = found
        return found

    def of(self, text: str, total: Callable[[list], Any]) -> list:
        """Values of parts of ``text``; ``total`` joins those of chunks and fails on None."""
        found = []
        for piece in pieces(text):
            first, *chunks = piece.split(" ")
            try:
                found.append(total([self.value(first), *map(self.__getitem__, chunks)]))
            except TypeError:
                found.append(self.value(piece))
        return found
