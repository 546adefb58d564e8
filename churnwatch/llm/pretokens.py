"""Cutting text into the pieces that byte-level BPE encodes one by one.

The pieces are contractions, words, numbers and symbol runs (each with at most
one leading blank) and white space. Which characters are letters or numbers
depends on the Unicode version, so the character classes are read from the
installed tokenizer library and written out as ranges; the standard ``re``
module then matches them from a bitmap, several times faster than by property.
"""

from __future__ import annotations

import re
from functools import lru_cache

BMP_END = 0x10000


def _ranges(chars: list[str]) -> str:
    """A character-class body for sorted characters."""
    out, start, last = [], None, None
    for code in [*map(ord, chars), None]:
        if start is not None and code != last + 1:
            out.append(f"\\U{start:08x}-\\U{last:08x}")
            start = None
        if start is None:
            start = code
        last = code
    return "".join(out)


def _pattern(letters: str, numbers: str, spaces: str) -> str:
    return ("'s|'t|'re|'ve|'m|'ll|'d"
            f"| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


@lru_cache(maxsize=1)
def split_patterns() -> tuple[str, str]:
    """The split pattern for texts within the basic plane, and for all texts."""
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    one_byte = {bytes([b]): b for b in range(256)}

    def members(prop: str) -> list[str]:
        """The characters that the library's pattern engine puts in a class."""
        only = tiktoken.Encoding("class", pat_str=prop, mergeable_ranks=one_byte,
                                 special_tokens={})
        return sorted(bytes(only.encode_ordinary(every)).decode())

    classes = [members(p) for p in (r"\p{L}", r"\p{N}", r"\s")]
    basic = [[ch for ch in chars if ord(ch) < BMP_END] for chars in classes]
    return _pattern(*map(_ranges, basic)), _pattern(*map(_ranges, classes))


class Splitter:
    """Splits a text into its pieces; joined, they are the text again."""

    def __init__(self, patterns: tuple[str, str]):
        self._basic, self._full = (re.compile(p).findall for p in patterns)
        self._astral = re.compile("[\U00010000-\U0010ffff]").search

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self._astral(text):
            return self._basic(text)
        return self._full(text)
