"""Embedding vectors that can be compared: whole, finite and of one length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector holds finite numbers only.

    Vectors have the length that most of these rows have, the greater one on a tie; others are left out, as
    are null and empty ones. Rows that repeat stay.
    """
    vectors = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = vectors.where(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size("vector") > 0)
    )
    lengths = finite.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"))
    commonest = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    return finite.where(F.size("vector") == (commonest["length"] if commonest else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
