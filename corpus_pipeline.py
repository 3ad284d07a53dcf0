"""Prepares the documents of a data folder for training: five stages, each on what the last one kept.

Documents in no known language are rejected, exact copies and near copies removed, secrets blanked out,
and the remaining texts packed into token sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, language_id, ngram_join, packing, secret_scan
from cohortlens.llm.vocabulary import tokenizer_file
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import read_table

# Even a mixed-language text has a language with this share; less means no language was recognised.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops null texts, texts without letters, and texts that look like none of the labelled languages.

    The model learns from the labelled rows of ``docs``. Without any label, every text with a letter stays.
    Repeated rows and rows without an id are judged like others.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = language_id.identified(F.col("text"), model)
    judged = docs.select(F.struct("*").alias("document"), language.alias("language"))
    known = (F.col("language.lang_pred") != language_id.UNKNOWN) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, up to white space, keeps the one with the smallest id.

    Null and empty texts are equal. Rows without an id stay, and rows that repeat a kept id stay with it.
    """
    copies = exact_dedup.find_copies(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their runs of five words, keeps the one with the smallest id.

    Texts without words have no near copies and stay, as do rows without an id; rows that repeat a kept
    id stay with it.
    """
    near = ngram_join.join_similar(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(near, "doc_id", "left_anti").select(docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts; all rows stay, and texts without secrets are unchanged.

    ``n_chars`` follows the new text. Null texts stay null.
    """
    clean = secret_scan.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into sequences of 2,048 tokens; one row per piece of a document.

    Null and empty texts take one token, the end mark. Repeated rows are packed each on their own.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", blank_out_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table of ``sf_dir`` and returns the last one's result.

    Every stage is written as Parquet in a new folder below the session's checkpoint folder, and the next
    one reads that.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
