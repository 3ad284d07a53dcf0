"""Shingles of texts as 64-bit hashes, MinHash signatures, and exact Jaccard similarity, in numpy.

All functions work on many texts at once. The hash of any stretch of text comes from prefix sums, so a
shingle costs the same whatever its length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number."""
    for shift, factor in ((np.uint64(30), 0xBF58476D1CE4E5B9), (np.uint64(27), 0x94D049BB133111EB)):
        values = (values ^ (values >> shift)) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``symbols[start:end]``."""
    size = 1 << max(20, int(len(symbols) + 1).bit_length())
    weighted = (symbols.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(symbols)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def even_words(text: str) -> str:
    """``text`` in lower case with single spaces: the form in which words are compared."""
    return " ".join(text.lower().split())


def word_shingles(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text after text, and their number in each text.

    A shorter text gives one shingle with all its words, an empty one gives none. Texts must have
    the form of :func:`even_words`.
    """
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    last_word = data[ends] == 10
    starts = np.append(0, ends[:-1] + 1)
    owner = np.cumsum(last_word) - last_word
    real = ends > starts
    starts, ends, owner = starts[real], ends[real], owner[real]
    return _runs(data, starts, ends, owner, len(texts), words)


def character_shingles(texts: list[str], characters: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_shingles`, with runs of characters."""
    data = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    at = np.arange(len(data))
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    return _runs(data, at, at + 1, owner, len(texts), characters)


def _runs(data, starts, ends, owner, texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    units = np.bincount(owner, minlength=texts)
    first = np.cumsum(units) - units
    at, last = np.arange(len(starts)), (first + units - 1)[owner]
    used = (at + length - 1 <= last) | (at == first[owner])
    stop = np.minimum(at + length - 1, last)[used]
    return stretch_hashes(data, starts[used], ends[stop]), np.bincount(owner[used], minlength=texts)


@lru_cache(maxsize=4)
def hash_functions(number: int) -> tuple[np.ndarray, np.ndarray]:
    """What to flip and then to multiply 32-bit shingle hashes with, for each MinHash value."""
    random = np.random.default_rng(20_011)
    return (
        random.integers(0, 1 << 32, number, dtype=np.uint32),
        random.integers(0, 1 << 31, number, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
    )


def signatures(hashes: np.ndarray, sizes: np.ndarray, number: int) -> np.ndarray:
    """``number`` MinHash values for each text that has shingles, one row per such text."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    result = np.empty((len(starts), number), dtype=np.uint32)
    if len(starts):
        hashed = np.empty_like(values)
        for i, (flip, factor) in enumerate(zip(*hash_functions(number))):
            np.multiply(np.bitwise_xor(values, flip, out=hashed), factor, out=hashed)
            result[:, i] = np.minimum.reduceat(hashed, starts)
    return result


def common_shingles(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each pair of texts shares, and how many each text has."""
    texts = len(sizes)
    owner = np.repeat(np.arange(texts), sizes)
    different, number = np.unique(hashes, return_inverse=True)
    pairs = np.unique(number.astype(np.int64) * texts + owner)
    number, owner = pairs // texts, pairs % texts
    distinct = np.bincount(owner, minlength=texts)
    spread = np.bincount(number, minlength=len(different)) > 1
    kept = spread[number]
    owner, column = owner[kept], (np.cumsum(spread) - 1)[number[kept]]
    shared = np.zeros((texts, texts), dtype=np.float64)
    for first in range(0, int(spread.sum()), 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((texts, 4096), dtype=np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        shared += holds @ holds.T
    return shared, distinct


def similar_pairs(hashes: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """A symmetric matrix: whether two different texts have a Jaccard similarity of ``threshold``."""
    shared, distinct = common_shingles(hashes, sizes)
    union = distinct[:, None] + distinct[None, :] - shared
    similar = (shared >= threshold * union - 1e-9) & (shared > 0)
    np.fill_diagonal(similar, False)
    return similar


def similar_classes(hashes: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """For each text the first one that similar texts connect it to, itself if there is none before it.

    Each text found similar is compared with those not yet connected to any, so near copies cost little.
    """
    texts = len(sizes)
    different, number = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.repeat(np.arange(texts), sizes) * len(different) + number)
    owner, number = pairs // max(1, len(different)), pairs % max(1, len(different))
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    distinct = np.diff(bounds)
    root, held = np.full(texts, -1), np.zeros(len(different), dtype=bool)
    free_owner, free_number = owner, number  # shingles of the texts that are not connected yet
    for first in range(texts):
        if root[first] >= 0:
            continue
        root[first], reached = first, [first]
        while reached:
            one = reached.pop()
            own = number[bounds[one] : bounds[one + 1]]
            held[own] = True
            shared = np.bincount(free_owner, weights=held[free_number], minlength=texts)
            held[own] = False
            # The slack is that of similar_pairs.
            similar = (shared > 0) & (shared >= threshold * (distinct[one] + distinct - shared) - 1e-9) & (root < 0)
            if similar.any() or one == first:
                root[similar] = first
                reached += np.flatnonzero(similar).tolist()
                free = root[free_owner] < 0
                free_owner, free_number = free_owner[free], free_number[free]
    return root


def classes_in_groups(hashes: np.ndarray, sizes: np.ndarray, group: np.ndarray, threshold: float) -> np.ndarray:
    """As :func:`similar_classes`, for texts that are compared only within their ``group``; groups lie together.

    In most groups all texts are similar to the first one, which is found for all groups at once.
    """
    texts = len(sizes)
    bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    first = np.repeat(bounds[:-1], np.diff(bounds))
    different, number = np.unique(hashes, return_inverse=True)
    held = np.unique(np.repeat(np.arange(texts), sizes) * len(different) + number)
    owner, number = held // max(1, len(different)), held % max(1, len(different))
    distinct = np.bincount(owner, minlength=texts)
    wanted = first[owner] * len(different) + number
    common = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
    shared = np.bincount(owner, weights=common, minlength=texts)
    similar = (shared > 0) & (shared >= threshold * (distinct + distinct[first] - shared) - 1e-9)
    roots, ends = first.copy(), np.append(0, np.cumsum(sizes))
    for a, b in zip(bounds, bounds[1:]):
        if not similar[a:b].all():
            roots[a:b] = a + similar_classes(hashes[ends[a] : ends[b]], sizes[a:b], threshold)
    return roots


def spanning_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes joined by the edges ``a``-``b``, the smallest node it is connected to."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while not np.array_equal(root, root[root]):
        root = root[root]
    return root
