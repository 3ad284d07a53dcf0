"""Finding secrets in text: known forms, and random strings that a tokenizer handles badly.

A vocabulary learned from ordinary text needs few tokens for words and many for random characters.
A run of letters and digits with few characters per token is therefore likely a key or a
password. Digests and identifiers are random too but no secrets, so their known forms are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vocabulary import read_ranks

# Kinds of spans, in the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

ASSIGNMENT = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

PART = re.compile(r"[A-Za-z0-9]+")

# Random-looking strings that are no secrets: UUIDs, digests of the usual lengths, and numbers.
UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])")
KNOWN_IDENTIFIER = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64})"
    r"|[0-9_=+/-]+"
)

# Words run at 3 or more characters per token, random strings at about 1.5.
MAX_CHARACTERS_PER_TOKEN = 2.2

# Long words of languages that the vocabulary knows little run at about 2, so letters of one case, as words have
# them, must cost more. That leaves 0.4% of words with 16 letters or more, and finds nine in ten random strings.
MAX_IN_ONE_CASE = 1.9
ONE_CASE = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Shortest random strings. Names joined by separators, as in x86_64-linux, need more characters to tell.
LEAST_WITH_DIGITS, LEAST_LETTERS, LEAST_JOINED = 12, 16, 20

# Shorter parts between separators may well belong to a key.
LEAST_WORD = 6

SPAN_TYPE = "array<struct<start:long,end:long,kind:string>>"


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(ranks), special_tokens={})


def is_random(text: str, ranks: str) -> bool:
    """Whether a run of characters costs so many tokens that it must be random."""
    least = LEAST_LETTERS if text.isalpha() else LEAST_WITH_DIGITS if text.isalnum() else LEAST_JOINED
    if len(text) < least or KNOWN_IDENTIFIER.fullmatch(text):
        return False
    if not text.isalnum() and not re.search("[0-9]", text):  # short words and their separators look random
        return False
    return not _has_words(text, ranks, MAX_IN_ONE_CASE if ONE_CASE.fullmatch(text) else MAX_CHARACTERS_PER_TOKEN)


def _has_words(text: str, ranks: str, limit: float = MAX_CHARACTERS_PER_TOKEN) -> bool:
    return len(text) > limit * len(_encoding(ranks).encode_ordinary(text))


def random_parts(run: str, ranks: str) -> list[tuple[int, int]]:
    """Where a run of characters holds random strings, without the ordinary words that separators join to them.

    A key may hold separators itself, so neighbouring parts that are no words are judged together first.
    """
    parts = [m.span() for m in PART.finditer(run)]
    if not parts or len(run) < LEAST_WITH_DIGITS:
        return []
    is_word = [b - a >= LEAST_WORD and _has_words(run[a:b], ranks) for a, b in parts]
    # One separator joins two parts; what else stands there, or at the ends of the run, belongs to a part.
    parts = [(before + 1, end) for before, (_, end) in zip([-1, *(p[1] for p in parts)], parts)]
    parts[-1] = (parts[-1][0], len(run))
    if all(is_word):
        return [(0, len(run))] if is_random(run, ranks) else []
    if is_random(run, ranks):
        first, last = is_word.index(False), len(parts) - 1 - is_word[::-1].index(False)
        start, end = parts[first][0], parts[last][1]
        if KNOWN_IDENTIFIER.fullmatch(run, start, end):
            return []
        return [(start, end) if is_random(run[start:end], ranks) else (0, len(run))]
    found = []
    for word, group in groupby(zip(is_word, parts), key=lambda p: p[0]):
        spans = [span for _, span in group]
        start, end = spans[0][0], spans[-1][1]
        if word or KNOWN_IDENTIFIER.fullmatch(run, start, end):
            continue
        found += [(start, end)] if is_random(run[start:end], ranks) else [s for s in spans if is_random(run[slice(*s)], ranks)]
    return found


def _between(start: int, end: int, cuts: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the ``cuts``, sorted by start, leave of the stretch from ``start`` to ``end``."""
    for a, b in cuts:
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(text: str, ranks: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in characters, by start, then in the order of ``KINDS``.

    Spans of different kinds may overlap, but random strings are listed only outside the others.
    """
    spans = [(m.start(), m.end(), ASSIGN) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), m.end(), ACCESS) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), HEX) for m in HEX_RUN.finditer(text)]
    known, reach, i = sorted(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        cuts = [(0, reach)]
        while i < len(known) and known[i][0] < m.end():
            cuts.append(known[i][:2])
            reach, i = max(reach, known[i][1]), i + 1
        cuts += [u.span() for u in UUID.finditer(text, m.start(), m.end())]
        for start, end in _between(m.start(), m.end(), sorted(cuts)):
            spans += [(start + a, start + b, RANDOM) for a, b in random_parts(text[start:end], ranks)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, ranks: str) -> Column:
    """All secrets in a text column, as an array of spans. Null and empty texts have none."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t, ranks) if t else [] for t in texts.to_pylist()]
        keys = ("start", "end", "kind")
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        return pa.array([[dict(zip(keys, s)) for s in each] for each in found], kind)

    return spans.asNondeterministic()(text)  # so that several uses of the column scan once


def scan_secrets(documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, the spans found in its whole text.

    Null and empty texts have none. Repeated rows are scanned each on their own; other columns are ignored.
    """
    return documents.select(F.col(id_col), secret_spans(F.col(text_col), ranks).alias("secrets"))


def redact_secrets(documents: DataFrame, ranks: str, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mark``; other texts stay as they are.

    Overlapping spans are replaced as one. All rows and columns stay.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([t and _without(t, find_secrets(t, ranks), mark) for t in texts.to_pylist()], pa.string())

    return documents.withColumn(text_col, redact(F.col(text_col)))


def _without(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
