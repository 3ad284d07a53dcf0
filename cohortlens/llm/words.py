"""Splitting text into the pre-tokens of byte-level BPE, and remembering what each one encodes to.

Byte-level vocabularies are applied to pre-tokens: a word with its leading space, a number, a run
of punctuation, or white space. A corpus repeats most of them, so operators split each text here
and encode every distinct pre-token once per worker.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

# Unicode's White_Space characters.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The letters below U+0250, and what a text must not hold to be split by these letters and 0-9 alone.
LATIN_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
BEYOND_LATIN = re.compile(r"[\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")

# A text longer than this many characters is split in pieces, so that its pre-tokens are not all
# held at once. Pieces end where a pre-token must end.
PIECE_CHARS = 1_000_000

# Distinct pre-tokens remembered per worker before starting afresh.
REMEMBERED_WORDS = 400_000


def _char_class(major: str) -> str:
    """The characters of one major Unicode category, as the inside of a regex set."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(re.escape(chr(start)) + ("-" + re.escape(chr(code - 1)) if code - 1 > start else ""))
            start = None
    return "".join(ranges)


def _split_pattern(letter: str, number: str) -> re.Pattern:
    """The byte-level split pattern, its classes spelled out because ``re`` lacks ``\\p{L}``."""
    return re.compile(
        f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{SPACES}{letter}{number}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


LATIN_SPLIT = _split_pattern(LATIN_LETTERS, "0-9")


@lru_cache(maxsize=1)
def full_split() -> re.Pattern:
    """The split pattern for texts in any script; slower than the Latin one."""
    return _split_pattern(_char_class("L"), _char_class("N"))


_SAFE_CUT = re.compile(f"[^{SPACES}](?= [^{SPACES}])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before a single space between words.

    A pre-token always starts at such a space, so the parts' pre-tokens are those of the text.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def pretokens(text: str) -> list[str]:
    """The pre-tokens of ``text``, in order; joined they give the text again."""
    return (full_split() if BEYOND_LATIN.search(text) else LATIN_SPLIT).findall(text)


class WordTable(dict):
    """What each distinct pre-token encodes to, filled by ``encode_many`` for unseen ones.

    ``trim`` empties a table that has grown past ``limit`` entries, which bounds its memory.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self._encode_many = encode_many
        self._limit = limit

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not in the table yet."""
        unseen = [w for w in set(words) if w not in self]
        if unseen:
            self.update(zip(unseen, self._encode_many(unseen)))

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()
