"""Finding all similar texts: candidates from MinHash keys, then exact Jaccard similarity.

Neither step lists all pairs. Texts that share a key, or that candidates connect, are compared in cells
of bounded size inside a task, which returns how many similar texts each one has and just enough edges
to keep similar texts connected. A group too large for a cell is cut into blocks, and each two blocks
meet in one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import minhash
from cohortlens.llm.components import connected_components

# Texts of a group that are compared in one cell: by signature, and by their shingles.
SIGNATURE_BLOCK = 1000
TEXT_BLOCK = 250

# The least number of MinHash values kept, to tell which texts with a common key are worth an exact comparison.
COMPARED = 64

# Whether Spark deletes the shuffle files of a query when it ends, or when their owner is garbage collected.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Shingler = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


@contextmanager
def early_cleanup(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete shuffle files as soon as the query that wrote them ends.

    For steps that are checkpointed inside; build what is returned to callers outside, as they may run it twice.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def sketch_batches(batches: Iterator[pa.RecordBatch], shingles: Shingler, values: int) -> Iterator[pa.RecordBatch]:
    """Replaces ``text`` by ``signature``: a byte of each MinHash value, or null for a text without shingles."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        others = [name for name in batch.schema.names if name != "text"]
        for first, last in _slices(texts):
            hashes, sizes = shingles(texts[first:last])
            short = minhash.signatures(hashes, sizes, max(values, COMPARED)).astype(np.uint8)
            row = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name).slice(first, last - first) for name in others),
                    pa.array([s.tobytes() for s in short], pa.binary()).take(row),
                ],
                [*others, "signature"],
            )


def _slices(texts: list[str], characters: int = 200_000) -> Iterator[tuple[int, int]]:
    """Index ranges of about ``characters`` characters, at least one text each."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > characters:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def in_cells(members: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Adds ``cell``, ``part`` and ``crossed`` so that each two members of a group meet in exactly one cell.

    ``size`` is the number of the group's members. Groups of at most ``block`` members are one cell.
    Crossed cells hold two blocks (``part`` tells them apart), and only pairs between them count there.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    placed = members.withColumn("part", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        placed.select("*", other.alias("_other"))
        .withColumn("cell", F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other")))
        .withColumn("crossed", F.col("part") != F.col("_other"))
        .drop("_other")
    )


def _by_cell(cells: DataFrame) -> DataFrame:
    """Cells side by side, each by id, so that the first member of a class has its smallest id."""
    return cells.repartition("cell").sortWithinPartitions("cell", "id")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins batches sorted by ``cell`` so that no cell is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        start = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
        if start or (held and held[-1].column("cell")[-1].as_py() != cell[0]):
            if start:
                held.append(batch.slice(0, start))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _candidate_edges(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Edges that connect texts of a cell whose signatures agree about as often as those at ``threshold``."""
    for table in whole_cells(batches):
        table = table.combine_chunks()
        ids = table.column("id").combine_chunks()
        cell, part = table.column("cell").to_numpy(), table.column("part").to_numpy()
        crossed = table.column("crossed").to_numpy()
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(cell), -1)
        least = least_agreement(threshold, signature.shape[1])
        ends = np.searchsorted(cell, cell, side="right")
        root = np.arange(len(cell))
        rows, step = root, 1
        while True:
            rows = rows[rows + step < ends[rows]]
            if not len(rows):
                break
            # Texts that others already connect need no comparison, which keeps groups of near copies cheap.
            apart = root[rows] != root[rows + step]
            meet = rows[apart & (~crossed[rows] | (part[rows] != part[rows + step]))]
            alike = [
                chunk[(signature[chunk] == signature[chunk + step]).sum(axis=1) >= least]
                for chunk in np.array_split(meet, len(meet) // 20_000 + 1)
            ]
            linked = np.concatenate(alike)
            if len(linked):
                every = np.arange(len(cell))
                root = minhash.spanning_roots(
                    len(cell), np.concatenate([every, linked]), np.concatenate([root, linked + step])
                )
            step += 1
        yield _root_edges(ids, root)


def _root_edges(ids: pa.Array, roots: np.ndarray) -> pa.RecordBatch:
    others = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(others)), ids.take(pa.array(roots[others]))], ["a", "b"])


def _exact_links(batches: Iterator[pa.RecordBatch], shingles: Shingler, threshold: float) -> Iterator[pa.RecordBatch]:
    """For texts with similar ones in their cell: how many, how many copies those have, and the smallest."""
    for table in whole_cells(batches):
        table = table.combine_chunks()
        cell = table.column("cell").to_numpy()
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        for first, last in zip(starts, np.append(starts[1:], len(cell))):
            rows = table.slice(first, last - first)
            similar = minhash.similar_pairs(*shingles(rows.column("text").to_pylist()), threshold)
            if rows.column("crossed")[0].as_py():
                part = rows.column("part").to_numpy()
                similar &= part[:, None] != part[None, :]
            linked = np.flatnonzero(similar.any(axis=1))
            if not len(linked):
                continue
            roots = minhash.spanning_roots(len(similar), *np.nonzero(similar))
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(linked)),
                    pa.array(similar[linked].sum(axis=1).astype(np.int64)),
                    pa.array((similar[linked] @ rows.column("copies").to_numpy()).astype(np.int64)),
                    ids.take(pa.array(roots[linked])),
                ],
                ["id", "texts", "documents", "root"],
            )


def _cell_ranges(cell: np.ndarray, lengths: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of whole cells with about ``most`` characters, at least one cell each."""
    bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    held = np.append(0, np.cumsum(lengths))[bounds]
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(held, held[first] + most, side="right")) - 1)
        yield int(bounds[first]), int(bounds[last])
        first = last


def _exact_classes(batches: Iterator[pa.RecordBatch], shingles: Shingler, threshold: float) -> Iterator[pa.RecordBatch]:
    """As :func:`_exact_links`, with the first similar text only: no comparison of texts that others connect."""
    for table in whole_cells(batches):
        table = table.combine_chunks()
        cells, texts = table.column("cell").to_numpy(), table.column("text").to_pylist()
        ids = table.column("id").combine_chunks()
        for first, last in _cell_ranges(cells, np.fromiter(map(len, texts), np.int64, len(texts))):
            roots = minhash.classes_in_groups(*shingles(texts[first:last]), cells[first:last], threshold)
            linked = np.flatnonzero(np.bincount(roots, minlength=len(roots))[roots] > 1)
            pair = [ids.take(pa.array(rows + first)) for rows in (linked, roots[linked])]
            yield pa.RecordBatch.from_arrays(pair, ["id", "root"])


def least_agreement(threshold: float, compared: int, deviations: float = 5.5) -> int:
    """Signature values in which two texts at ``threshold`` agree, less that many standard deviations."""
    return int(compared * threshold - deviations * (compared * threshold * (1 - threshold)) ** 0.5)


def similar_texts(
    sketches: DataFrame, texts: DataFrame, shingles: Shingler, threshold: float, trees: int, depth: int, counted: bool = True
) -> tuple[DataFrame | None, DataFrame]:
    """Links and classes of different texts.

    ``sketches`` has ``id``, ``signature`` and, if links are ``counted``, number of ``copies`` of each text,
    ``texts`` its ``id`` and ``text``; rows may repeat. Each of ``trees`` parts of a signature, ``depth`` values long, is a key; texts
    with a common key are candidates. Two texts are linked if their shingles have a Jaccard similarity of at
    least ``threshold``; texts are in one class if links connect them. Returns ``id``, ``texts`` and
    ``documents`` (the linked texts, and the copies that these have) for texts with links, if counted, and ``node`` and ``component`` (the smallest id of the class) for the same texts.
    """
    kind = texts.schema["id"].dataType.simpleString()
    # Candidates go by a hash of their id. Texts with the same hash are at worst compared in vain.
    number = F.xxhash64("id")
    signed = sketches.select(number.alias("id"), "signature")
    parts = [F.xxhash64(F.lit(t), F.substring("signature", t * depth + 1, depth)) for t in range(trees)]
    keyed = signed.select("id", F.explode(F.array(*parts)).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    members = keyed.join(crowded, "key").join(signed, "id")
    cells = _by_cell(in_cells(members, "key", "size", SIGNATURE_BLOCK).drop("key", "size"))
    edges = cells.mapInArrow(lambda b: _candidate_edges(b, threshold), "a long, b long")
    candidates = connected_components(edges).checkpoint()
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    # Everything else is known of the candidates before the texts move, which they do once, whatever their number.
    known = candidates.join(sizes, "component")
    wanted = sketches.drop("signature", "content").withColumn("node", number).join(known, "node").drop("node")
    groups = texts.join(wanted.hint("merge"), "id").dropDuplicates(["id"])
    cells = _by_cell(in_cells(groups, "component", "size", TEXT_BLOCK).drop("component", "size"))
    if not counted:
        found = cells.mapInArrow(lambda b: _exact_classes(b, shingles, threshold), f"id {kind}, root {kind}").checkpoint()
        return None, connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = cells.mapInArrow(
        lambda b: _exact_links(b, shingles, threshold), f"id {kind}, texts long, documents long, root {kind}"
    ).checkpoint()
    links = found.groupBy("id").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    return links, connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
