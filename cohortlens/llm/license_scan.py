"""Finding license statements in documents, slightly changed ones included.

Documents and license templates are cut into overlapping windows of a few words. A window of a document
whose MinHash shares a band with a template's window names that template as a candidate; the template's
word pairs are then looked up exactly in the text around the window. Short statements are found by the
license's exact name behind words such as "licensed under", or behind another license in a list.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import minhash
from cohortlens.llm.license_templates import NAMES, TEMPLATES

# Words in a window, and from one window of a document to the next. Every run of five words lies whole
# in some window.
WINDOW = 8
STRIDE = 4

# One-value bands. Windows that share half of their word pairs meet in one with a probability of 0.9998.
BANDS = 12

# Part of a template's word pairs that the text must hold.
CONTAINMENT = 0.8

# What stands before a license's name in a statement, and between the names of a list.
_FILLER = r"(?: (?:the|a|an|terms|conditions|and|of|either|both|version|this|license|licenses|following|international))*"
LEAD = re.compile(
    r"(?:\b(?:licensed|released|distributed|redistributed|published|provided|available|offered|covered|dedicated)"
    r"(?: \S+){0,5}? )?\b(?:under|covered by|licensed by|license identifier|license is|public domain|licensed)" + _FILLER + " $"
)
LIST = re.compile(r"(?: (?:license|licenses|and|or|the|a|an|either|under|at|your|option|later|any|version|as|well|international))* ")
LEAD_WORDS = 14

SPAN_TYPE = "array<struct<license:string,start:long,end:long,containment:double>>"

# Words are compared in lower case and without ASCII punctuation; the translation keeps byte positions.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start and end."""
    edges = np.diff(np.concatenate([[0], (data != 32).view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _word_pairs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    words = minhash.stretch_hashes(data, starts, ends)
    return (words[:-1] * np.uint64(3) + words[1:]) * np.uint64(0x9E3779B97F4A7C15)


def _window_values(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of the windows that begin at the given word pairs; one row per window."""
    ends = np.minimum(starts + WINDOW - 1, len(pairs))
    bounds = np.stack([starts, np.minimum(ends, len(pairs))], axis=1).ravel()
    padded = np.append(pairs, pairs[-1:])  # so that the last window may end at the end
    values = (padded >> np.uint64(32)).astype(np.uint32)
    flips, factors = minhash.hash_functions(BANDS)
    return np.stack([np.minimum.reduceat((values ^ a) * b, bounds)[::2] for a, b in zip(flips, factors)], axis=1)


class LicenseIndex:
    """Templates by the MinHash values of their windows."""

    def __init__(self, templates: dict[str, list[str]], names: dict[str, list[str]] | None = None):
        self._names = {tuple(n.encode().split()): known for known, each in (names or {}).items() for n in each}
        self._longest = max(map(len, self._names), default=0)
        firsts = [np.frombuffer(n, np.uint8) for n in sorted({n[0] for n in self._names})]
        self._firsts = np.array([minhash.stretch_hashes(w, np.array([0]), np.array([len(w)]))[0] for w in firsts], np.uint64)
        self._pairs: list[tuple[str, np.ndarray]] = []
        self._telling: list[np.ndarray] = []
        entries = []
        for license_name, texts in templates.items():
            for text in texts:
                data = np.frombuffer(text.encode().translate(_PLAIN), dtype=np.uint8)
                pairs = _word_pairs(data, *_words(data))
                windows = np.arange(max(1, len(pairs) - WINDOW + 2))
                values = _window_values(pairs, windows)
                entries += [(band, int(v), len(self._pairs)) for row in values for band, v in enumerate(row)]
                self._pairs.append((license_name, np.unique(pairs)))
                marked = [np.frombuffer(t.encode().translate(_PLAIN), np.uint8) for t in re.findall(r"{(.*?)}", text)]
                self._telling.append(np.concatenate([np.empty(0, np.uint64), *(_word_pairs(m, *_words(m)) for m in marked)]))
        self._bands = []
        for band in range(BANDS):
            own = sorted({(v, template) for b, v, template in entries if b == band})
            self._bands.append((np.array([v for v, _ in own], np.uint32), np.array([t for _, t in own], np.int64)))

    def _candidates(self, values: np.ndarray) -> set[tuple[int, int]]:
        """Numbers of windows and of the templates with which they share a band."""
        found = set()
        for band, (known, template) in enumerate(self._bands):
            low = np.searchsorted(known, values[:, band])
            hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == values[:, band])
            high = np.searchsorted(known, values[hits, band], side="right")
            for window, first, last in zip(hits.tolist(), low[hits].tolist(), high.tolist()):
                found.update((window, t) for t in template[first:last].tolist())
        return found

    def _named(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, str, float]]:
        """First and last word of statements that name a license."""
        found: list[tuple[int, int, str, float]] = []
        after = 0
        for at in np.flatnonzero(np.isin(minhash.stretch_hashes(data, starts, ends), self._firsts)).tolist():
            if at < after:
                continue
            words = tuple(data[starts[at] : ends[min(at + self._longest, len(ends)) - 1]].tobytes().split())
            size = next((n for n in range(len(words), 0, -1) if words[:n] in self._names), 0)
            if not size:
                continue
            first = max(after, at - LEAD_WORDS)
            before = " ".join(["", *data[starts[first] : starts[at]].tobytes().decode("latin-1").split(), ""])
            lead = LEAD.search(before)
            if lead:
                start = first + before[: lead.start()].count(" ") - 1
            elif found and first == after and LIST.fullmatch(before):
                start = at
            else:
                continue
            after = at + size
            found.append((start, after - 1, self._names[words[:size]], 1.0))
        return found

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """License, first and end character, and containment of every statement, in text order."""
        encoded = text.encode("utf-8", "surrogatepass")
        data = np.frombuffer(encoded.translate(_PLAIN), dtype=np.uint8)
        starts, ends = _words(data)
        if len(starts) < 2:
            return []
        pairs = _word_pairs(data, starts, ends)
        windows = np.arange(0, max(1, len(pairs) - WINDOW + 1 + STRIDE), STRIDE)
        windows = windows[windows < len(pairs)]
        around: dict[int, list[list[int]]] = {}
        for window, template in sorted(self._candidates(_window_values(pairs, windows))):
            at, size = int(windows[window]), len(self._pairs[template][1])
            regions = around.setdefault(template, [])
            if regions and at - size - WINDOW <= regions[-1][1]:
                regions[-1][1] = at + size + 2 * WINDOW
            else:
                regions.append([max(0, at - size - WINDOW), at + size + 2 * WINDOW])
        found = []
        for template, regions in around.items():
            license_name, wanted = self._pairs[template]
            least = CONTAINMENT * len(wanted)
            for first, end in regions:
                held = first + np.flatnonzero(np.isin(pairs[first:end], wanted))
                if len(np.unique(pairs[held])) >= least:
                    for a, b, number in _stretches(held.tolist(), pairs[held].tolist(), least):
                        if np.isin(self._telling[template], pairs[a : b + 1]).all():
                            found.append((a, b + 1, license_name, number / len(wanted)))
        found += self._named(data, starts, ends) if self._names else []
        # Characters before each byte: all bytes but those that continue a character start one.
        before = np.append(0, np.cumsum((np.frombuffer(encoded, np.uint8) & 0xC0) != 0x80))
        return [(name, int(before[starts[a]]), int(before[ends[b]]), share) for a, b, name, share in _best_apart(found)]


def _stretches(places: list[int], pairs: list[int], least: float) -> list[tuple[int, int, int]]:
    """First and last place, and number of different pairs, of each short stretch that holds enough of a template.

    ``places`` are those of a template's word pairs in the text. A stretch ends where no new pair follows
    within a window, so the next statement in the same words starts one of its own.
    """
    found, begin = [], 0
    while begin < len(places):
        counts: Counter[int] = Counter()
        left, last = begin, -1
        for i in range(begin, len(places)):
            if last >= 0 and places[i] - places[last] > WINDOW:
                break
            is_new = not counts[pairs[i]]
            counts[pairs[i]] += 1
            start, spare = left, Counter()
            while counts[pairs[start]] - spare[pairs[start]] > 1:
                spare[pairs[start]] += 1
                start += 1
            # Once there is enough, leave out earlier repeats only if that makes the stretch shorter.
            if last < 0 or places[i] - places[start] < places[last] - places[left]:
                counts, left = counts - spare, start
                last = i if last >= 0 or len(counts) >= least else -1
            elif is_new or places[i] == places[last] + 1:
                last = i
        if last < 0:
            break
        found.append((places[left], places[last], len(set(pairs[left : last + 1]))))
        begin = last + 1
    return found


def _best_apart(found: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Of spans that share over half of the shorter one, that with most of its template, then the longest."""
    chosen: list[tuple[int, int, str, float]] = []
    group: list[tuple[int, int, str, float]] = []
    reach = -1
    for span in [*sorted(set(found)), None]:
        if group and (span is None or span[0] > reach):
            apart: list[tuple[int, int, str, float]] = []
            for s in sorted(group, key=lambda s: (s[3], s[1] - s[0], s[2]), reverse=True):
                if all(2 * (min(s[1], t[1]) - max(s[0], t[0])) <= min(s[1] - s[0], t[1] - t[0]) for t in apart):
                    apart.append(s)
            chosen += sorted(apart)
            group, reach = [], -1
        if span:
            group.append(span)
            reach = max(reach, span[1])
    return chosen


@lru_cache(maxsize=4)
def _index(templates: tuple[tuple[str, tuple[str, ...]], ...] | None) -> LicenseIndex:
    """The index of the given templates, or of all known licenses."""
    return LicenseIndex({name: list(texts) for name, texts in templates}) if templates else LicenseIndex(TEMPLATES, NAMES)


def scan_licenses(
    documents: DataFrame,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and ``licenses``, the statements found in its whole text.

    Each has the ``license``, its ``start`` and ``end`` in characters, and ``containment``, the part of the
    template's word pairs it holds. Where statements overlap, the closest match counts. Null and empty
    texts have none; repeated rows stay apart, and other columns are ignored.
    """
    known = tuple((name, tuple(texts)) for name, texts in (templates or {}).items())

    @F.arrow_udf(SPAN_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        keys = ("license", "start", "end", "containment")
        types = (pa.string(), pa.int64(), pa.int64(), pa.float64())
        rows = [[dict(zip(keys, s)) for s in _index(known).find(t)] if t else [] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(list(zip(keys, types)))))

    return documents.select(F.col(id_col), scan(F.col(text_col)).alias("licenses"))
