"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can be the last of its encoding. It is the
suffix token whose neighbour, the last token of what remains, is stable beside it: merging the two by
rank gives them back. Storing that token for each prefix gives the encoding of all prefixes at once:
bytes can be appended, and after an edit only what follows it is computed anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mendtab.llm.columns import map_batches
from mendtab.llm.remembered import MAX_REMEMBERED, RememberedEncoder

#: How a text is cut into pieces before merging: contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters for \s above.
WHITE = "\t-\r \x85\xa0  -     　"


class Encoder:
    """Encodes pieces by ``ranks``: the bytes of each token, by merge order."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.stable: dict[tuple[int, int], bool] = {}
        self.growth: dict[int, tuple[list[int], list[int]]] = {}
        self.longest = max(map(len, ranks))
        self.suffixes = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.suffixes.add_word(token.decode("latin-1"), (len(token), rank))
        self.suffixes.make_automaton()

    def _edges(self, token: int) -> tuple[list[int], list[int]]:
        """The parts at the left and at the right end of a token as it is merged, from one byte to all of it."""
        if token not in self.growth:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            left, right = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
            while len(parts) > 1:
                options = [(r, i) for i in range(len(parts) - 1)
                           if (r := self.ranks.get(parts[i] + parts[i + 1])) is not None]
                if not options:
                    break
                rank, i = min(options)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left.append(rank)
                if i == len(parts) - 1:
                    right.append(rank)
            self.growth[token] = (left, right) if len(parts) == 1 else ([], [])
        return self.growth[token]

    def _is_stable(self, one: int, two: int) -> bool:
        """Whether ``one`` beside ``two`` stays so: no merge across the border comes before those within."""
        rising, falling = self._edges(one)[1], self._edges(two)[0]
        if not rising or not falling:
            return False
        i = j = 0
        last = len(self.ranks) + 1
        while True:
            across = self.ranks.get(self.tokens[rising[i]] + self.tokens[falling[j]], last)
            grow_one = rising[i + 1] if i + 1 < len(rising) else last
            grow_two = falling[j + 1] if j + 1 < len(falling) else last
            # Of equal merges the leftmost is first.
            if across < grow_one and across <= grow_two and across < last:
                return False
            if grow_one == grow_two == last:
                return True
            if grow_one <= grow_two:
                i += 1
            else:
                j += 1

    def extend(self, last: list[int], data: bytes, start: int = 0) -> list[int]:
        """The last token of each prefix of ``data``; the first ``start`` of them are known in ``last``."""
        last, known = last[:start], self.stable
        offset = max(0, start - self.longest) if start else 0
        # Matches come by where they end, the longest first; the first stable one settles its prefix.
        for end, (length, token) in self.suffixes.iter(data[offset:].decode("latin-1")):
            end += offset
            if end != len(last):
                continue
            if length > end:
                good = bool(self._edges(token)[0])
            else:
                pair = last[end - length] << 32 | token
                good = known.get(pair)
                if good is None:
                    if len(known) > MAX_REMEMBERED:
                        known.clear()
                    good = known[pair] = self._is_stable(last[end - length], token)
            if good:
                last.append(token)
        if len(last) != len(data):
            raise ValueError(f"the vocabulary has no token for byte {data[len(last)]}")
        return last

    def read(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes spell, from the end to the beginning."""
        out, i = [], len(last)
        while i:
            out.append(last[i - 1])
            i -= len(self.tokens[last[i - 1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        return self.read(self.extend([], piece))

    def edit(self, last: list[int], old: bytes, new: bytes) -> list[int]:
        """The prefix table of ``new`` from that of ``old``: only what follows the first change is computed."""
        return self.extend(last, new, len(os.path.commonprefix([old, new])))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Spelling:
    """Byte strings by id, for spelling out long runs of ids at once."""

    def __init__(self, strings: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.size = np.array([len(x) for x in strings], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def spell(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        before = np.cumsum(size) - size
        return self.data[np.repeat(self.start[ids] - before, size) + np.arange(int(size.sum()))].tobytes()


class TextEncoder:
    """Encodes and decodes whole texts; pieces are encoded by :class:`Encoder` and remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoder = Encoder(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE}").replace(r"\s", f"[{WHITE}]")
                                    .replace(r"\S", f"[^{WHITE}]"))
        self.known: dict[str, bytes] = {}
        self.last: list[int] = []
        self.before = b""
        self.chunks = RememberedEncoder(self._encode)
        names = [self.encoder.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.tokens, self.numbers = Spelling(names), Spelling([b"%d " % i for i in range(len(names))])

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        for x in chunks:
            yield self._new(x) if x[0] == " " and x[1:].isalpha() else b"".join(map(self._piece, self.pieces.findall(x)))

    def _new(self, piece: str) -> bytes:
        # Sorted words begin alike: only what follows the common beginning is computed.
        data = piece.encode()
        self.last, self.before = self.encoder.edit(self.last, self.before, data), data
        return np.array(self.encoder.read(self.last), "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        # A word after a space may be known as a chunk of its own.
        known, key = (self.chunks.known, piece[1:]) if piece[0] == " " else (self.known, piece)
        ids = known.get(key)
        if ids is None:
            ids = known[key] = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self.chunks.ids(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.spell(ids)

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers between spaces."""
        return self.numbers.spell(ids)[:-1]


@cache
def encoder_of(path: str) -> TextEncoder:
    """One encoder for each worker process, kept between tasks."""
    return TextEncoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str, digests: bool = False) -> DataFrame:
    """Encode the whole text of each row of ``docs`` and decode it again.

    Returns ``(doc_id, n_tokens, ids, decoded)``: an array of ids and the bytes that they stand for;
    with ``digests``, SHA-256 digests ``ids_sha256`` (of decimal ids between spaces) and
    ``decoded_sha256`` take the place of the last two. NULL counts as empty and has no tokens. Every
    executor must find the vocabulary at ``ranks_path``.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        encoder = encoder_of(ranks_path)
        n, ids, decoded = [], [], []
        for own in encoder.encode([text.as_py() or "" for text in columns["text"]]):
            data = encoder.decode(own)
            n.append(len(own))
            ids.append(hashlib.sha256(encoder.decimal(own)).hexdigest() if digests else own)
            decoded.append(hashlib.sha256(data).hexdigest() if digests else data)
        names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
        return {"doc_id": columns["doc_id"], "n_tokens": n, names[0]: ids, names[1]: decoded}

    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded binary"
    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, {kinds}")
