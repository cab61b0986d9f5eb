"""Encode texts chunk by chunk and remember words, which repeat a lot."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Words that a worker process remembers at most: about 120 MB.
MAX_REMEMBERED = 600_000
#: With punctuation, longer words repeat too seldom to be worth the memory.
SHORT = 8
_SPACE_IN_RUN = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")


class RememberedEncoder:
    """Ids of whole texts for byte-level BPE vocabularies that split text before a space and a word.

    ``encode`` turns sorted chunks into ids, each id 4 bytes, little-endian. A space before anything
    but white space always begins a new piece for such vocabularies, so chunks can be encoded apart.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self.encode = encode
        self.known: dict[str, bytes] = {}  # by chunk, without the space before it

    def ids(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        chunks = [_BEFORE_WORD.split(x) if _SPACE_IN_RUN.search(x) else x.split(" ") for x in texts]
        first = [own.pop(0) for own in chunks]
        seen: set[str] = set()
        for own in chunks:
            seen.update(own)
        new = sorted(seen.difference(self.known))
        rare = {}
        for chunk, ids in zip(new, self.encode([" " + x for x in new]), strict=True):
            (self.known if len(chunk) < SHORT or chunk.isalpha() else rare)[chunk] = ids
        begin = dict(zip(order := sorted(set(first) - {""}), self.encode(order), strict=True)) | {"": b""}
        out = []
        for head, own in zip(first, chunks, strict=True):
            parts = list(map(self.known.get, own))
            if None in parts:
                parts = [rare[x] if ids is None else ids for x, ids in zip(own, parts, strict=True)]
            out.append(begin[head] + b"".join(parts))
        return out
