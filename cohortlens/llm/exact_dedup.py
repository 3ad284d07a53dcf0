"""Exact de-duplication of documents whose copies may be a large part of the corpus.

Copies are combined in three steps, each of which compares whole texts and not only digests: within
every input partition, then within salted digest groups, then between the salts' winners. A text
copied a billion times therefore reaches the last step as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space that are not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

SALTS = 16


def with_even_spaces(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are copies when their texts are equal after :func:`with_even_spaces`; null counts as
    empty, so all null and empty texts are copies of each other. Of each group the smallest id is
    kept. An id names one document: rows that repeat the kept id are all marked as kept, though each
    counts in ``group_size``. Rows without an id are kept only if no row of their group has one.
    Should two different texts ever share a SHA-256 digest, the job fails rather than merge them.
    """
    content = with_even_spaces(F.col(text_col))
    texts = documents.select(
        F.col(id_col).alias("id"),
        content.alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    # The salt is the same throughout a partition, so Spark's map-side aggregation leaves one row per
    # partition and text, and no reducer gets more than its salt's share of them.
    salted = texts.groupBy("digest", "salt", "content").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"))
        .groupBy("digest")
        .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts"))
        .withColumn(
            "group_size",
            F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two different texts have the same SHA-256 digest"))
            ),
        )
        .drop("texts")
        .checkpoint()
    )
    return (
        documents.select(F.col(id_col).alias("id"), F.unhex(F.sha2(content, 256)).alias("digest"))
        .join(winners, "digest")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
