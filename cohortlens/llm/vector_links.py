"""Finding nearly equal embeddings with an inverted multi-index.

The two halves of the vectors have codebooks of their own, whose pairs of entries form a grid of cells; each
vector is stored in its nearest cell. A search visits cells from the nearest on, by the sum of both halves'
distances, until a neighbour at the threshold would have been met with the wanted probability. All vectors
in the visited cells are then compared exactly. Every vector is searched for, so a pair is found if either
of the two meets the other.

Dense groups, such as copies of one text, are taken out of the comparison: two vectors that are both within
half the threshold's angle of a common centre are certainly linked, so counting them is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.minhash import spanning_roots
from cohortlens.llm.similarity import whole_cells
from cohortlens.llm.vectors import comparable_vectors, matrix

# Vectors from which codebooks, dense groups and the reach of a search are learned: those whose ids have the
# smallest hashes. Everything else covers all vectors.
FITTED_VECTORS = 8000

# Vectors a cell holds on average, up to the largest codebook that the fitted vectors support.
CELL_VECTORS = 16
LARGEST_CODEBOOK = 256

# Members that a dense group must have among the fitted vectors.
DENSE_GROUP = 20

# Vectors of a cell, and searches that visit it, which one comparison takes.
BLOCK = 1000


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1; rows of zeros stay."""
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, initial=0), 1e-300)[:, None]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]


def _codebook(points: np.ndarray, size: int, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres of ``size`` clusters of the points, by k-means."""
    centres = points[random.permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        number = np.bincount(nearest, minlength=len(centres))
        centres = np.where(number[:, None] > 0, sums / np.maximum(number, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own square."""
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T


def _dense_centres(points: np.ndarray, threshold: float) -> np.ndarray:
    """Centres around which many of the points lie within half the threshold's angle."""
    close = np.concatenate([part @ points.T >= threshold for part in np.array_split(points, len(points) // 1000 + 1)])
    free, centres = np.ones(len(points), dtype=bool), []
    for start in np.argsort(-close.sum(axis=1), kind="stable"):
        around = close[start] & free
        if not free[start] or around.sum() < DENSE_GROUP:
            continue
        centre = unit_vectors(points[around].mean(axis=0)[None])[0]
        core = free & (points @ centre >= _half_angle(threshold))
        if core.sum() >= DENSE_GROUP:
            centres.append(centre)
            free &= ~core
    return np.array(centres).reshape(len(centres), points.shape[1])


def _half_angle(threshold: float, part: float = 0.5) -> float:
    """Cosine of half the angle at the threshold, or of another ``part`` of it, on the safe side."""
    return float(np.cos(np.arccos(threshold) * part)) + (1e-9 if part < 1 else -1e-9)


@dataclass
class MultiIndex:
    """Codebooks for both halves, how far a search goes, and the centres of dense groups."""

    first: np.ndarray
    second: np.ndarray
    reach: float
    dense: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, points: np.ndarray, threshold: float, recall: float, codebook: int) -> MultiIndex:
        """Learns the index; a search reaches a share ``recall`` of neighbours at the threshold."""
        random = np.random.default_rng(7)
        half = (points.shape[1] + 1) // 2
        books = [_codebook(part, codebook, random) for part in (points[:, :half], points[:, half:])]
        index = cls(*books, 0.0, _dense_centres(points, threshold), threshold)
        # Random neighbours at the threshold show how far away the cells lie that hold them.
        aside = random.standard_normal(points.shape)
        aside = unit_vectors(aside - (aside * points).sum(axis=1)[:, None] * points)
        home = index.homes(threshold * points + (1 - threshold**2) ** 0.5 * aside)
        rows = np.arange(len(points))
        first, second = index.excess(points)
        index.reach = float(np.quantile(first[rows, home // len(books[1])] + second[rows, home % len(books[1])], recall))
        return index

    def excess(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther than the nearest one each entry of both codebooks is."""
        half = self.first.shape[1]
        both = _distances(points[:, :half], self.first), _distances(points[:, half:], self.second)
        return tuple(d - d.min(axis=1)[:, None] for d in both)

    def homes(self, points: np.ndarray) -> np.ndarray:
        first, second = self.excess(points)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def groups(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The dense group of each point, counted from 1, or 0; and which groups may hold neighbours of it."""
        if not len(self.dense):
            return np.zeros(len(points), np.int64), np.zeros((len(points), 0), dtype=bool)
        cosine = points @ self.dense.T
        nearest = cosine.argmax(axis=1)
        own = np.where(cosine.max(axis=1) >= _half_angle(self.threshold), nearest + 1, 0)
        near = cosine >= _half_angle(self.threshold, 1.5)
        near[own > 0, nearest[own > 0]] = False  # all of these are linked anyway
        return own, near

    def visits(self, points: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells that the search for each point visits, as rows and keys; a dense group has cells of its own."""
        first, second = self.excess(points)
        row, i = np.nonzero(first <= self.reach)
        pair, j = np.nonzero(second[row] <= (self.reach - first[row, i])[:, None])
        row, cell = row[pair], i[pair] * len(self.second) + j
        at, group = np.nonzero(near[row])
        rows = np.concatenate([row, row[at]])
        keys = np.concatenate([self.key(cell, 0), self.key(cell[at], group + 1)])
        order = np.argsort(rows, kind="stable")
        return rows[order], keys[order]

    def key(self, cell: np.ndarray, group: np.ndarray | int) -> np.ndarray:
        return cell * (len(self.dense) + 1) + group


def _placed(batches: Iterator[pa.RecordBatch], index: MultiIndex) -> Iterator[pa.RecordBatch]:
    """Each vector at length 1 with its own cell, its dense group, and the cells its search visits."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            points = unit_vectors(matrix(part.column("vector")))
            group, near = index.groups(points)
            rows, keys = index.visits(points, near)
            offsets = np.searchsorted(rows, np.arange(len(points) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([p.tobytes() for p in points], pa.binary()),
                    pa.array(index.key(index.homes(points), group)),
                    pa.array(group),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
                ],
                ["id", "vector", "home", "dense", "visits"],
            )


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Vectors and searches side by side: each search meets each vector of the cells it visits in one block."""
    stored = placed.select("id", "vector", "home", "visits", F.col("home").alias("key"), F.lit(True).alias("stored"))
    searches = placed.select(
        "id", "vector", "home", F.lit(None).cast("array<long>").alias("visits"), F.explode("visits").alias("key"),
        F.lit(False).alias("stored"),
    )
    sizes = (
        placed.select(F.explode(F.array_append(F.transform("visits", lambda v: F.struct(v.alias("key"), F.lit(0).alias("stored"))),
                                               F.struct(F.col("home").alias("key"), F.lit(1).alias("stored")))).alias("end"))
        .groupBy("end.key")
        .agg(F.sum("end.stored").alias("vectors"), F.count_if(F.col("end.stored") == 0).alias("searches"))
        .where("vectors > 0 and searches > 0")
    )

    def blocks(number: str):
        return F.ceil(F.col(number) / BLOCK).cast("int")

    own = F.when(F.col("stored"), blocks("vectors")).otherwise(blocks("searches"))
    others = F.when(F.col("stored"), blocks("searches")).otherwise(blocks("vectors"))
    met = stored.unionByName(searches).join(sizes, "key").select(
        "id", "vector", "home", "visits", "key", "stored",
        F.pmod(F.xxhash64("id"), own).alias("own"),
        F.explode(F.sequence(F.lit(0), others - 1)).alias("other"),
    )
    pair = [F.when(F.col("stored"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own"))]
    return met.withColumn("cell", F.xxhash64("key", *pair)).drop("own", "other")


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of the vectors in each block: how many each has, and one vector that it is connected to.

    A search counts the vectors it meets. A stored vector counts a search only if its own does not visit that
    one's cell, so that each of the two counts the link once.
    """
    for table in whole_cells(batches):
        table = table.combine_chunks()
        cell = table.column("cell").to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        for first, last in zip(bounds, bounds[1:]):
            rows = table.slice(first, last - first)
            # Hashes of different blocks may agree, so keys are compared as well.
            stored, key = rows.column("stored").to_numpy(), rows.column("key").to_numpy()
            if stored.all() or not stored.any():
                continue
            points = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(len(rows), -1)
            here, searches = np.flatnonzero(stored), np.flatnonzero(~stored)
            number = rows.column("id").combine_chunks().dictionary_encode().indices.to_numpy()
            linked = (points[searches] @ points[here].T >= threshold) & (key[searches][:, None] == key[here])
            linked &= number[searches][:, None] != number[here]
            if not linked.any():
                continue
            homes, home = np.unique(rows.column("home").to_numpy()[searches], return_inverse=True)
            lists = rows.column("visits").combine_chunks().take(pa.array(here))
            visited, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(here)), lists.value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
            meets = np.zeros((len(homes), len(here)), dtype=bool)
            meets[place[homes[place] == visited], owner[homes[place] == visited]] = True
            count = np.zeros(len(rows), dtype=np.int64)
            count[searches] = linked.sum(axis=1)
            count[here] = (linked & ~meets[home]).sum(axis=0)
            a, b = np.nonzero(linked)
            root = spanning_roots(len(rows), searches[a], here[b])
            involved = np.flatnonzero((count > 0) | (root != np.arange(len(rows))))
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(involved)), pa.array(count[involved]), ids.take(pa.array(root[involved]))],
                ["id", "links", "root"],
            )


def link_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``threshold`` are linked, and links connect components, whose smallest
    id is kept. ``recall`` is the part of random neighbours right at the threshold that one search meets;
    as each pair is searched from both sides, far more pairs are found. Null, empty, zero and non-finite
    vectors and those of an unusual length have no links. An id names one vector: of rows that repeat an id,
    the smallest vector is compared, and all rows stay with its result. Rows without an id have no links.
    """
    ids = embeddings.select(F.col(id_col).alias("id"))
    kind = ids.schema["id"].dataType.simpleString()
    vectors = comparable_vectors(embeddings, id_col, vector_col).where(F.exists("vector", lambda v: v != 0))
    vectors = vectors.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    fitted = vectors.orderBy(F.xxhash64("id"), "id").limit(FITTED_VECTORS).select("vector").toArrow()
    if not fitted.num_rows:
        found = ids.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    else:
        codebook = min(LARGEST_CODEBOOK, fitted.num_rows, int((vectors.count() / CELL_VECTORS) ** 0.5) + 1)
        index = MultiIndex.fit(unit_vectors(matrix(fitted.column("vector"))), threshold, recall, codebook)
        placed = vectors.mapInArrow(
            lambda b: _placed(b, index), f"id {kind}, vector binary, home long, dense long, visits array<long>"
        ).checkpoint()
        blocks = _in_blocks(placed).repartition("cell").sortWithinPartitions("cell")
        compared = blocks.mapInArrow(lambda b: _links(b, threshold), f"id {kind}, links long, root {kind}").checkpoint()
        dense = placed.where("dense > 0").select("id", "dense")
        groups = dense.groupBy("dense").agg(F.count("*").alias("size"), F.min("id").alias("root"))
        counted = dense.join(F.broadcast(groups), "dense").select("id", (F.col("size") - 1).alias("links"), "root")
        links = compared.unionByName(counted)
        classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        found = (
            ids.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.coalesce("component", "id").alias("component"))
        )
    return found.select(
        F.col("id").alias(id_col),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
