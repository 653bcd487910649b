"""Texts in chunks that a tokenizer encodes independently.

Byte-level BPE splits a text by a pattern in which a space can only open a
piece.  So a text may be cut before every single space between two other
characters, and the ids of the chunks, put together, are those of the text.
Most chunks are words that occur again and again, which a cache answers.
"""

from __future__ import annotations

import re
from collections.abc import Callable

CACHE_SIZE = 200_000
_UNSAFE = re.compile(r"\s\s|\0")
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


def split_chunks(text: str) -> list[str]:
    """The chunks of a text, in order; joined they are the text."""
    if _UNSAFE.search(text):
        return _BOUNDARY.split(text)
    return text.replace(" ", "\0 ").split("\0")


class ChunkCache(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers, kept up to a number of chunks."""

    def __init__(self, encode: Callable[[str], bytes], size: int = CACHE_SIZE):
        super().__init__()
        self.encode, self.size = encode, size

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(self) < self.size and len(chunk) < 100:
            self[chunk] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split_chunks(text)))
