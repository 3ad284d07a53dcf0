"""Finding stretches of text that repeat themselves, such as a sentence pasted over and over.

A run is a stretch of words in which words ``period`` apart are identical, at least three periods long.
Periods are searched by scale: blocks of 8, 16, 32, ... words are compared with the words that follow
them, one to two block lengths later. A number-theoretic transform gives the sum of squared differences
between a block and the text at every such distance; where it is zero the block occurs again, and the
distance is extended to both sides as far as it holds. A run contains a whole block of its period's
scale together with that block's next occurrence, so none is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST_BLOCK = 8
LEAST_WORDS = 24
LEAST_PERIODS = 3

# The field of the transforms, and 3, which generates its multiplicative group. Residues lie between -PRIME / 2
# and PRIME / 2, so that sums of their products are whole numbers that a double holds exactly.
PRIME = 65_537
GENERATOR = 3

# Longest block that one transform compares; longer ones are compared by their beginning.
LONGEST_BLOCK = 1 << 15

# Size up to which a transform is one matrix product, and numbers held at once.
MATRIX_SIZE = 64
HELD = 1 << 20

RUNS_TYPE = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _residue(x: np.ndarray) -> np.ndarray:
    return x - np.rint(x * (1 / PRIME)) * PRIME


@lru_cache(maxsize=64)
def _roots(rows: int, columns: int, size: int, sign: int) -> np.ndarray:
    """Powers ``row * column`` of a root of unity of order ``size``, or of its inverse."""
    root = pow(GENERATOR, sign * (PRIME - 1) // size, PRIME)
    powers = np.ones(size)
    for i in range(1, size):
        powers[i] = powers[i - 1] * root % PRIME
    return _residue(powers)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(x: np.ndarray, sign: int = 1) -> np.ndarray:
    """The number-theoretic transform of each row; with ``sign`` -1 its inverse times the row's size."""
    rows, size = x.shape
    if size <= MATRIX_SIZE:
        return _residue(x @ _roots(size, size, size, sign))
    rest = size // MATRIX_SIZE
    columns = _residue(_roots(MATRIX_SIZE, MATRIX_SIZE, MATRIX_SIZE, sign) @ x.reshape(rows, MATRIX_SIZE, rest))
    columns = _residue(columns * _roots(MATRIX_SIZE, rest, size, sign))
    inner = transform(columns.reshape(-1, rest), sign).reshape(rows, MATRIX_SIZE, rest)
    return inner.transpose(0, 2, 1).reshape(rows, size)


def _recurrences(values: np.ndarray, blocks: np.ndarray, size: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances from ``low`` to ``low + size - 1`` at which they seem to occur again.

    ``values`` are random residues of the words. Different words can add up to zero by chance, once in
    65,537 comparisons, so callers compare the words themselves.
    """
    windows = np.lib.stride_tricks.sliding_window_view(values, 2 * size)
    scale = pow(2 * size, -1, PRIME)
    found = []
    for part in np.array_split(blocks, len(blocks) * 2 * size // HELD + 1):
        later = windows[part + low]
        block = np.zeros_like(later)
        block[:, :size] = windows[part, :size]
        products = _residue(transform(_residue(transform(block, -1) * transform(later)), -1) * scale)[:, :size]
        sums = np.cumsum(later * later, axis=1)
        squares = sums[:, size - 1 : -1] - sums[:, :size] + (later * later)[:, :size] + (block * block).sum(axis=1)[:, None]
        row, distance = np.nonzero(_residue(squares - 2 * products) == 0)
        found.append((part[row], distance + low))
    return tuple(np.concatenate(x) for x in zip(*found))


def _agree(words: np.ndarray, at: np.ndarray, distance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Whether the words at ``at + steps`` equal those ``distance`` later; one row per position."""
    last = len(words) - 1
    here = np.clip(at[:, None] + steps, 0, last)
    return words[here] == words[np.minimum(here + distance[:, None], last)]


def _occurs(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Whether each block of ``size`` words at ``at`` really occurs again ``distance`` later."""
    steps = np.arange(size)
    parts = len(at) * size // HELD + 1
    pairs = zip(np.array_split(at, parts), np.array_split(distance, parts))
    return np.concatenate([_agree(words, a, d, steps).all(axis=1) for a, d in pairs])


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, direction: int) -> np.ndarray:
    """How many words from ``at`` on, in a direction, equal those ``distance`` later."""
    length, open_ = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    steps = np.arange(32) * direction
    while len(open_):
        same = _agree(words, at[open_] + direction * length[open_], distance[open_], steps)
        ended = ~same.all(axis=1)
        length[open_] += np.where(ended, same.argmin(axis=1), len(steps))
        open_ = open_[~ended]
        if len(steps) * len(open_) < HELD // 4:
            steps = np.arange(2 * len(steps)) * direction
    return length


def find_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs in the texts ``words[start:end]``: rows of start, end and smallest period, by start, then period.

    ``words`` are word numbers. A number that occurs nowhere else must stand before and after each text.
    """
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    values = _residue((mixed >> np.uint64(32)).astype(np.float64))
    longest = int((ends - starts).max(initial=0))
    runs = np.empty((0, 3), dtype=np.int64)
    step, low = SHORTEST_BLOCK, 0
    while max(LEAST_WORDS, LEAST_PERIODS * low) <= longest:
        size = min(step, LONGEST_BLOCK)
        runs = _with_scale(words, values, starts, ends, runs, step, size, low)
        step, low = (step, step) if low == 0 else (2 * low, 2 * low)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_scale(words, values, starts, ends, runs, step: int, size: int, low: int) -> np.ndarray:
    """``runs`` and those with periods from ``low`` to ``low + step - 1``."""
    blocks = np.arange(0, len(words), step)
    text = np.searchsorted(starts, blocks, side="right") - 1
    inside = (text >= 0) & (blocks + size + low <= ends[text]) & (ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * low))[text]
    blocks = blocks[inside]
    if not len(blocks):
        return runs
    padded = np.concatenate([values, np.zeros(low + step + 2 * size)])
    found = [_recurrences(padded, blocks, size, low + part) for part in range(0, step, size)]
    at, distance = (np.concatenate(x) for x in zip(*found))
    # Within a run of a smaller period, blocks also recur at each multiple of it, which tells nothing new.
    covered, period = np.zeros(len(words) // step + 1, np.int64), np.ones(len(words) // step + 1, np.int64)
    first, last = -(-runs[:, 0] // step), (runs[:, 1] - low - size) // step
    number = np.maximum(last - first + 1, 0)
    places = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
    covered[places], period[places] = np.repeat(runs[:, 1], number), np.repeat(runs[:, 2], number)
    known = (at + distance + size <= covered[at // step]) & (distance % period[at // step] == 0)
    new = (distance > 0) & ~known
    at, distance = at[new], distance[new]
    real = _occurs(words, at, distance, size)
    at, distance = at[real], distance[real]
    if not len(at):
        return runs
    # Neighbouring blocks that recur at one distance belong to one run.
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    joined = (np.diff(distance) == 0) & (np.diff(at) == size)
    head, tail = np.append(True, ~joined), np.append(~joined, True)
    start = at[head] - _reach(words, at[head] - 1, distance[head], -1)
    end = at[tail] + size
    end += _reach(words, end, distance[tail], 1) + distance[tail]
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance[head])
    runs = np.concatenate([runs, np.stack([start, end, distance[head]], axis=1)[long_enough]])
    # Multiples of a period give the same stretch; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs


def _texts_with_runs(texts: list[str | None]) -> Iterator[dict]:
    """What :func:`periodic_runs` returns for each text."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # at ASCII white space
    numbers: defaultdict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    flat = [np.zeros(1, np.int64)]
    for i, words in enumerate(split):
        flat += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([i + 1])]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.cumsum(sizes + 1) - sizes
    runs = find_runs(np.concatenate(flat), starts, starts + sizes)
    bounds = np.searchsorted(runs[:, 0], np.append(starts, starts[-1] + sizes[-1] + 1))
    for i, words in enumerate(split):
        own = (runs[bounds[i] : bounds[i + 1]] - [starts[i], starts[i], 0]).tolist()
        if own:
            kept = np.ones(len(words), dtype=bool)
            for start, end, period in own:
                kept[start + period : end] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        yield {
            "n_words": int(sizes[i]),
            "runs": [{"start": start, "length": end - start, "period": period} for start, end, period in own],
            "collapsed": b" ".join(words).decode("utf-8", "surrogatepass"),
        }


def _groups(texts: list[str | None], characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in groups of about ``characters`` characters, at least one text each."""
    group: list[str | None] = []
    held = 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= characters:
            yield group
            group, held = [], 0
    if group:
        yield group


def periodic_runs(text: Column) -> Column:
    """Per text ``n_words``, its ``runs`` and ``collapsed``, the text with one period of each run.

    Words are what ASCII white space separates. A run has its ``start`` (word number, from 0), ``length``
    in words and smallest ``period``; it has at least 24 words and three periods, and no neighbouring word
    continues it. ``collapsed`` leaves out every word that some run holds after its first period, and joins
    the others by single spaces. Null and empty texts have no words.
    """

    @F.arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
        return pa.array([row for group in _groups(texts.to_pylist()) for row in _texts_with_runs(group)], kind)

    return find.asNondeterministic()(text)  # so that several uses of the column search once


def scan_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the fields of :func:`periodic_runs` for its whole text.

    Repeated rows are searched each on their own, and other columns are ignored.
    """
    found = documents.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("_found"))
    return found.select(id_col, "_found.*")
