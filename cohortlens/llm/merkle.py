"""Document fingerprints from a Merkle tree over sections, paragraphs and short passages.

Hashes of passages are hashed into their paragraph's, those into their section's, and those into the
root. Equal roots mean equal texts; where roots differ, the branches that differ hold the edit.
Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A passage is up to five words with the white space around them.
PASSAGE = r"\s*+(?:\S++\s*+){1,5}+|\s++"

# Characters of each passage's hash that the fingerprint shows.
LABEL = 8


def merkle_tree(text: Column) -> Column:
    """The tree of a text column: an array of sections, each an array of paragraphs of passage hashes.

    Sections end at blank lines and paragraphs at line ends. Null counts as empty.
    """

    def paragraph(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(f"({PASSAGE})"), F.lit(1)), lambda p: F.sha2(p, 256))

    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.transform(F.split(section, "\n"), paragraph),
    )


def merkle_root(tree: Column) -> Column:
    """The root hash of a :func:`merkle_tree`."""

    def join(hashes: Column) -> Column:
        return F.sha2(F.concat_ws("", hashes), 256)

    return join(F.transform(tree, lambda section: join(F.transform(section, join))))


def _fingerprint(tree: Column) -> Column:
    labels = F.transform(F.flatten(F.flatten(tree)), lambda h: F.substring(h, 1, LABEL))
    return F.concat_ws(":", merkle_root(tree), F.concat_ws(",", labels))


def _labels(fingerprint: Column) -> Column:
    return F.split(F.substring_index(fingerprint, ":", -1), ",")


def _in_common(a: Column, b: Column) -> Column:
    """How many labels two arrays share; one that repeats counts as often as both have it."""

    def marked(labels: Column, second: bool) -> Column:
        return F.transform(labels, lambda x: F.struct(x.alias("label"), F.lit(second).alias("second")))

    def state(label: Column, unmatched: Column, shared: Column) -> Column:
        return F.struct(label.alias("label"), unmatched.alias("unmatched"), shared.alias("shared"))

    def step(so_far: Column, x: Column) -> Column:
        unmatched = F.when(so_far["label"] == x["label"], so_far["unmatched"]).otherwise(0)
        found = (x["second"] & (unmatched > 0)).cast("int")
        return state(x["label"], F.when(x["second"], unmatched - found).otherwise(unmatched + 1), so_far["shared"] + found)

    # Sorted together, the first array's copies of a label come right before the second's.
    both = F.sort_array(F.concat(marked(a, False), marked(b, True)))
    return F.aggregate(both, state(F.lit(""), F.lit(0), F.lit(0)), step, lambda end: end["shared"])


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints share: 1 for equal roots, else the part of passages in common.

    Repeated passages count each time. Texts that differ only in the order of their passages, or in how
    these form paragraphs, stay half a passage below 1.
    """
    a, b = _labels(one), _labels(other)
    passages = F.size(a) + F.size(b)
    shared = F.least(2 * _in_common(a, b), passages - 1) / passages
    return F.when(one == other, F.lit(1.0)).otherwise(shared.cast("double"))


def with_fingerprint(documents: DataFrame, name: str = "fingerprint", text_col: str = "text") -> DataFrame:
    """Adds the column ``name``: the Merkle root, a colon, and the passages' short hashes in order."""
    others = [c for c in documents.columns if c not in (name, "_tree")]
    return documents.withColumn("_tree", merkle_tree(F.col(text_col))).select(
        *others, _fingerprint(F.col("_tree")).alias(name)
    )


def changed_passages(fingerprint: Column, edited: Column) -> Column:
    """Positions, from 0, of the edited text's passages that the first text does not have."""
    known = _labels(fingerprint)
    return F.filter(
        F.transform(
            F.split(F.substring_index(edited, ":", -1), ","),
            lambda label, i: F.when(~F.array_contains(known, label), i),
        ),
        lambda i: i.isNotNull(),
    )


def _range_of(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found in two steps of a square root each."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds) - 1) + 1
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda x: x <= value))
    in_block = F.get(F.array(*(F.lit(b) for b in blocks)), block - 1)
    return F.when(value.isNull() | (block == 0), 0).otherwise(
        (block - 1) * step + F.size(F.filter(in_block, lambda x: x <= value))
    )


def with_next(documents: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Adds ``next_<column>`` from the document that follows in id order; the first follows the last.

    Ids are cut into ranges of about equal numbers of rows. Each range also gets a copy of the row
    that follows it, so one shuffle serves all rows and no task sees more than a range. Rows without
    an id come before the others, and rows that repeat an id follow each other in no set order.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = documents.select(F.percentile_approx(id_col, steps, 50 * ranges)).first()[0] if steps else None
    in_range = documents.withColumn("_range", _range_of(F.col(id_col), sorted(set(bounds or []))))
    # At most one row per range, whatever the number of documents.
    firsts = in_range.groupBy("_range").agg(F.min(id_col).alias("_id")).orderBy("_range").collect()
    firsts = [(r["_range"], r["_id"]) for r in firsts]
    follows = [(f[1], before[0]) for before, f in zip(firsts, firsts[1:] + firsts[:1]) if f[1] is not None]
    followers = spark.createDataFrame(follows, f"_id {documents.schema[id_col].dataType.simpleString()}, _copy int")
    places = F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("is_copy")),
        F.struct(F.col("_copy").alias("range"), F.lit(True).alias("is_copy")),
    )
    placed = in_range.join(F.broadcast(followers), F.col(id_col) == F.col("_id"), "left").select(
        *documents.columns, F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("_place")
    )
    order = Window.partitionBy("_place.range").orderBy("_place.is_copy", id_col)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("*", *following).where(~F.col("_place.is_copy")).drop("_place")
