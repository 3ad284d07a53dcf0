"""Joining documents that share most of their word n-grams, with a forest of MinHash prefix tries.

Each tree of the forest orders texts by its own part of their MinHash signatures. Texts under the same
trie node, that is with the same signature prefix, are candidates. Prefixes start long and are shortened
until two texts at the threshold meet in some tree with the wanted probability. All candidates are then
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import minhash, similarity

LONGEST_PREFIX = 8
TREES = 20


def prefix_length(threshold: float, trees: int = TREES, recall: float = 0.999, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix with which two texts at ``threshold`` share a trie node with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in the form in which they are compared, with a digest of it."""
    for batch in batches:
        texts = [minhash.even_words(t or "") for t in batch.column("text").to_pylist()]
        digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(digests, pa.binary()), pa.array(texts, pa.string())], ["id", "content", "text"]
        )


def join_similar(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    trees: int = TREES,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links``, ``n_text_links`` and ``n_copies``.

    Texts are compared in lower case with single spaces. Two documents are linked if the sets of their
    runs of ``words`` words have a Jaccard similarity of at least ``threshold``; a shorter text is one
    run. ``n_links`` counts the linked documents, ``n_text_links`` the different texts among them, and
    ``n_copies`` the documents with the same text, this one included. Documents that links connect have
    one ``class_id``, the smallest of their ids. Null texts and texts without words have no links and
    are classes of their own. An id names one document: repeated rows stay, and count as copies.
    """
    depth = prefix_length(threshold, trees, recall)

    def shingles(texts):
        return minhash.word_shingles([minhash.even_words(t) for t in texts], words)

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    with similarity.early_cleanup(documents.sparkSession):
        sketched = source.mapInArrow(
            lambda b: similarity.sketch_batches(_with_content(b), shingles, trees * depth),
            f"id {kind}, content binary, signature binary",
        ).checkpoint()
        worded = sketched.where("signature is not null")
        contents = (
            worded.groupBy("content")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.min_by("signature", "id").alias("signature"),
            )
            .checkpoint()
        )
        links, classes = similarity.similar_texts(contents, source, shingles, threshold, trees, depth)
    by_text = (
        contents.drop("signature")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("content", "copies", "texts", "documents", F.coalesce("component", "id").alias("class_id"))
    )
    content = F.when(F.col("signature").isNotNull(), F.col("content"))  # no words, no class
    none = F.lit(0).cast("long")
    return (
        sketched.select("id", content.alias("content"))
        .join(by_text, "content", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            (F.coalesce("documents", none) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("texts", none).alias("n_text_links"),
            F.coalesce("copies", F.lit(1).cast("long")).alias("n_copies"),
        )
    )
