"""Packing tokenised documents into sequences of a fixed length with almost no padding.

Each document is cut where its own length says: whole windows, then one piece that fills a multiple
of ``unit`` tokens, then a short rest. Which pieces share a sequence is decided on the histogram of
piece lengths alone. All ways to fill a window with a few multiples of ``unit`` are enumerated, their
repeat counts solved by non-negative least squares and rounded, and what remains, rests included,
is packed greedily. Pieces then take their places by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vocabulary import read_json_vocabulary
from cohortlens.llm.words import WordTable, pieces, pretokens

PIECE_TYPE = "array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long,ids:binary>>"


class DocumentEncoder:
    """Whole texts to packed ids (little-endian unsigned 32-bit), special strings included."""

    def __init__(self, path: str):
        vocabulary = read_json_vocabulary(path)
        merged = [new for _, _, new in vocabulary.merges]
        if merged != sorted(set(merged)):
            raise ValueError(f"{path} does not number its tokens in merge order")
        ranks = {token: i for i, token in vocabulary.tokens.items()}
        encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._words = WordTable(
            lambda words: [np.array(encoding.encode_ordinary(w), dtype="<u4").tobytes() for w in words]
        )
        self._special = vocabulary.special_pattern()
        self._special_ids = {s: np.uint32(i).tobytes() for s, i in vocabulary.special.items()}

    def encode(self, text: str) -> bytes:
        self._words.trim()
        found = []
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                found.append(self._special_ids[part])
                continue
            for piece in pieces(part):
                words = pretokens(piece)
                self._words.learn(words)
                found.append(b"".join(map(self._words.__getitem__, words)))
        return b"".join(found)


@lru_cache(maxsize=2)
def _encoder(path: str) -> DocumentEncoder:
    return DocumentEncoder(path)


def piece_lengths(total: int, window: int, unit: int) -> Iterator[int]:
    """Cuts ``total`` tokens into whole windows, one multiple of ``unit``, and a rest."""
    yield from [window] * (total // window)
    rest = total % window
    if rest >= unit:
        yield rest - rest % unit
    if rest % unit:
        yield rest % unit


def cut_documents(
    documents: DataFrame,
    tokenizer: str,
    window: int,
    unit: int,
    end_id: int,
    with_ids: bool,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """One row per piece: the document's id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids``."""
    end = np.uint32(end_id).tobytes()

    @F.arrow_udf(PIECE_TYPE)
    def cut(texts: pa.Array) -> pa.Array:
        counts, rows = [0], []
        for text in texts.to_pylist():
            ids = memoryview(_encoder(tokenizer).encode(text or "") + end)
            total, start = len(ids) // 4, 0
            for length in piece_lengths(total, window, unit):
                part = ids[4 * start : 4 * (start + length)]
                rows.append((start, length, zlib.crc32(part), total, bytes(part) if with_ids else None))
                start += length
            counts.append(len(rows))
        names = ["start", "length", "ids_crc32", "doc_tokens", "ids"]
        columns = [list(c) for c in zip(*rows)] or [[]] * 5
        values = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(values, names))

    return documents.select(F.col(id_col), F.explode(cut(F.col(text_col))).alias("piece")).select(id_col, "piece.*")


def fillings(units: int, parts: int, largest: int | None = None) -> Iterator[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of 2 to ``parts`` positive whole numbers, largest first."""
    largest = units - 1 if largest is None else min(largest, units)
    if parts == 0:
        return
    for first in range(largest, 0, -1):
        if first == units:
            yield (first,)
        elif first * parts >= units:
            for others in fillings(units - first, parts - 1, first):
                yield (first, *others)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-10 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


@dataclass(frozen=True)
class Recipe:
    """``repeats`` sequences that each hold ``parts``: pairs of a length and its number of pieces."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def solve_recipes(histogram: dict[int, int], window: int, unit: int, depth: int = 4) -> list[Recipe]:
    """Recipes that use every piece of ``histogram`` (length to number of pieces) exactly once.

    The work depends on the number of different lengths, at most ``window / unit + unit``, not on
    the number of pieces.
    """
    left = {length: n for length, n in histogram.items() if n}
    recipes = []

    def use(parts: dict[int, int], repeats: int) -> None:
        if repeats:
            recipes.append(Recipe(tuple(sorted(parts.items(), reverse=True)), repeats))
            for length, n in parts.items():
                left[length] -= n * repeats

    use({window: 1}, left.get(window, 0))
    grid = [length for length in left if length < window and length % unit == 0]
    if grid:
        ways = [w for w in fillings(window // unit, depth) if all(p * unit in left for p in w)]
        if ways:
            matrix = np.array([[w.count(length // unit) for w in ways] for length in grid], dtype=float)
            wanted = np.array([left[length] for length in grid], dtype=float)
            solved = non_negative_least_squares(matrix, wanted / wanted.max()) * wanted.max()
            for i in np.argsort(-solved, kind="stable"):
                parts = {p * unit: ways[i].count(p) for p in set(ways[i])}
                use(parts, min(round(solved[i]), *(left[length] // n for length, n in parts.items())))
    while any(left.values()):
        room, parts = window, {}
        for length in sorted(left, reverse=True):
            if n := min(left[length], room // length):
                parts[length] = n
                room -= n * length
        use(parts, min(left[length] // n for length, n in parts.items()))
    return recipes


def _places(recipes: list[Recipe]) -> list[tuple[int, int, int, int, int, int]]:
    """For each part of each recipe, which ranks of its length go where."""
    rows, used, sequence = [], {}, 0
    for recipe in recipes:
        offset = 0
        for length, n in recipe.parts:
            first = used.get(length, 0)
            used[length] = first + n * recipe.repeats
            rows.append((length, first, used[length], n, sequence, offset))
            offset += n * length
        sequence += recipe.repeats
    return rows


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    window: int = 2048,
    unit: int = 64,
    end_id: int = 1,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; one row per piece.

    A document's tokens are those of the JSON vocabulary ``tokenizer`` for its whole text, then
    ``end_id``; null and empty texts have that id alone. Columns: the id, ``start`` (the document's
    tokens before the piece), ``length``, ``ids_crc32`` of the packed ids, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence, and with ``with_ids`` the packed ``ids``. Every
    token is in exactly one piece. Repeated rows are packed each on their own.
    """
    if window % unit:
        raise ValueError("window must be a multiple of unit")
    spark = documents.sparkSession
    cut = cut_documents(documents, tokenizer, window, unit, end_id, with_ids, id_col, text_col)
    if not with_ids:
        cut = cut.drop("ids")
    # Written once: the plan below needs the histogram first, and encoding is the costly part.
    cut = cut.withColumn("slice", F.pmod(F.xxhash64(id_col, "start"), F.lit(_slices(spark)))).checkpoint()
    sizes = cut.groupBy("length", "slice").agg(F.count("*").alias("pieces")).persist()
    histogram = {r["length"]: r["pieces"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.createDataFrame(
        _places(solve_recipes(histogram, window, unit)),
        "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long",
    )
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "slice", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    in_slice = Window.partitionBy("length", "slice").orderBy(id_col, "start", "ids_crc32")
    ranked = (
        cut.withColumn("rank", F.row_number().over(in_slice) - 1)
        .join(starts, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
    )
    nth = F.col("rank") - F.col("first_rank")
    # A few rows per length and recipe: their number is bounded by the window, not by the corpus.
    return ranked.join(
        F.broadcast(places.withColumnRenamed("length", "place_length")),
        (F.col("length") == F.col("place_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank")),
    ).select(
        *[c for c in cut.columns if c != "slice"],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def _slices(spark) -> int:
    """Pieces of one length are ranked in this many groups, so that a common length is no hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed ``with_ids``: ``sequence_id`` and ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
