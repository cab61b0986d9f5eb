"""Normalised keys, character bigrams and MinHash signatures of text values."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters whose ASCII spelling is not their decomposed base letter.
SPECIAL_LATIN = {
    "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ß": "ss", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "TH", "ħ": "h", "Ħ": "H", "ı": "i",
    "ŧ": "t", "Ŧ": "T",
}

# Spaces (U+0020 only) and ASCII punctuation, deleted from keys.
SPACE_AND_PUNCTUATION = r"[ \p{Punct}]"

SIGNATURE_LENGTH = 12


@lru_cache(maxsize=1)
def latin_to_ascii() -> tuple[dict[str, str], dict[str, str]]:
    """ASCII spellings of the Latin letters U+00C0-U+024F, derived from Unicode decomposition.

    Returns one map of single-character replacements (for ``translate``) and one of longer ones.
    Characters without an ASCII base letter are left out and so stay unchanged.
    """
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        if ch in SPECIAL_LATIN:
            ascii_form = SPECIAL_LATIN[ch]
        else:
            decomposed = unicodedata.normalize("NFKD", ch)
            ascii_form = "".join(c for c in decomposed if ord(c) < 128 and c.isalpha())
        if not ascii_form or ascii_form == ch:
            continue
        (single if len(ascii_form) == 1 else multi)[ch] = ascii_form
    return single, multi


def transliterate(c: Column) -> Column:
    """Replace accented Latin letters by their ASCII spelling (é→e, æ→ae, ß→ss); keep the rest."""
    single, multi = latin_to_ascii()
    out = F.translate(c, "".join(single), "".join(single.values()))
    for src, dst in multi.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def norm_key(c: Column) -> Column:
    """Clustering key: lower-case, drop spaces and ASCII punctuation, then transliterate."""
    return transliterate(F.regexp_replace(F.lower(c), SPACE_AND_PUNCTUATION, ""))


def bigrams(key: Column) -> Column:
    """Distinct two-character substrings of a key, sorted by code point; empty below 2 characters."""
    grams = F.transform(F.sequence(F.lit(1), F.length(key) - 1), lambda i: F.substring(key, i, 2))
    return F.when(F.length(key) >= 2, F.array_sort(F.array_distinct(grams))).otherwise(
        F.array().cast("array<string>"))


def minhash(grams: Column, length: int = SIGNATURE_LENGTH) -> Column:
    """MinHash signature: position i is the minimum of the fixed hash h_i over the grams.

    h_i is 64-bit xxHash of the gram salted with i, so signatures are stable across runs,
    processes and partitionings.
    """
    return F.array(*[F.array_min(F.transform(grams, _salted_hash(i))) for i in range(length)])


def _salted_hash(i: int):
    """h_i as a one-argument function (a second argument would receive the element's index)."""
    return lambda g: F.xxhash64(F.lit(i), g)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)
