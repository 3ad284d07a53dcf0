"""Removing lines that nearly repeat other lines of the corpus.

Lines are compared by their runs of characters: MinHash signatures cut into bands find almost all
similar lines, their exact Jaccard similarity confirms them, and a distributed union-find keeps one line
of every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import minhash, similarity

# With these, two lines at a similarity of 0.8 share a band with a probability above 0.999.
BANDS = 18
BAND_VALUES = 5


def _different_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches without rows that repeat an id of their batch."""
    for batch in batches:
        _, first = np.unique(batch.column("id").dictionary_encode().indices.to_numpy(), return_index=True)
        yield batch.take(pa.array(first))


def find_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, characters: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per line: the document's id, ``line`` (from 0), ``keep_<id>``, ``keep_line`` and ``kept``.

    Lines are alike if the sets of their runs of ``characters`` characters have a Jaccard similarity of at
    least ``threshold``, and in one group if alike lines connect them. The first line of a group, by
    document id and position, is kept. Blank lines, null and empty texts have no rows. An id names one
    document: where rows repeat an id, their lines at one position stay or go together.
    """

    def shingles(texts):
        return minhash.character_shingles(texts, characters)

    lines = (
        documents.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
        .where(r"text rlike '\\S'")
        .withColumn("id", F.unhex(F.md5("text")))
    )
    with similarity.early_cleanup(documents.sparkSession):
        # Signatures are shorter than lines, so copies from different batches are dropped after sketching.
        sketches = (
            lines.select("id", "text")
            .mapInArrow(
                lambda b: similarity.sketch_batches(_different_lines(b), shingles, BANDS * BAND_VALUES),
                "id binary, signature binary",
            )
            .distinct()
            .checkpoint()
        )
        # Grouped by id alone, the texts lie where the join with their candidates needs them.
        texts = lines.groupBy("id").agg(F.first("text").alias("text"))
        _, classes = similarity.similar_texts(sketches, texts, shingles, threshold, BANDS, BAND_VALUES, counted=False)
        grouped = (
            lines.select("doc", "line", "id")
            .join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select("doc", "line", F.coalesce("component", "id").alias("group"))
            .checkpoint()
        )
    first = grouped.groupBy("group").agg(F.min(F.struct("doc", "line")).alias("first"))
    return grouped.join(first, "group").select(
        F.col("doc").alias(id_col),
        "line",
        F.col("first.doc").alias(f"keep_{id_col}"),
        F.col("first.line").alias("keep_line"),
        F.struct("doc", "line").eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents`` without the lines that :func:`find_repeated_lines` does not keep; all rows stay."""
    found = find_repeated_lines(documents, id_col=id_col, text_col=text_col, **options)
    dropped = found.where("not kept").groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line").alias("_dropped"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = documents.join(dropped, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, text).select(documents.columns)
