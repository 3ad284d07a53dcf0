"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    periodic_runs,
    secret_scan,
    token_counts,
    vector_links,
    whitening,
)
from cohortlens.llm.vocabulary import tokenizer_file
from cohortlens.sources.tables import read_table

BPE_JSON = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_50k.tiktoken"


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file(BPE_JSON))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"), tokenizer_file(BPE_RANKS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        number(secret_scan.ASSIGN).alias("n_assign"),
        number(secret_scan.ACCESS).alias("n_access"),
        number(secret_scan.HEX).alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document as a digest, and a digest of the bytes decoded from them."""
    both = byte_bpe.encode_and_decode(read_table(spark, root, "documents"), tokenizer_file(BPE_RANKS))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_dedup.find_copies(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(BPE_JSON))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least four fifths of their runs of five words, in classes, with link counts."""
    return ngram_join.join_similar(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents, and the line that stays in its place if others nearly repeat it."""
    return line_dedup.find_repeated_lines(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that never saw the fifth of them held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(documents.where(~held_out))
    language = language_id.identified(F.col("text"), model).alias("language")
    return documents.select("doc_id", held_out.alias("held_out"), language).select("doc_id", "held_out", "language.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document its words, its repeating stretches as a digest, the most repeated one, and what is left.

    The most repeated stretch has the greatest length in periods, the first one on a tie. ``collapsed_sha256``
    is the digest of the text with each stretch cut to one period.
    """
    found = periodic_runs.scan_runs(documents)

    def more_often(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    kind = found.schema["runs"].dataType.elementType.simpleString()
    top = F.reduce("runs", F.lit(None).cast(kind), more_often).alias("top")
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        top,
        F.sha2(F.concat_ws("", written), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_words",
        "n_runs",
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings that are nearly equal, with their number of links, in components."""
    return vector_links.link_vectors(read_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    whitened = whitening.whiten(read_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
