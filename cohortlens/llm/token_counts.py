"""Token counts by merging many pre-tokens at once.

The pre-tokens of a batch are held as one ragged array of symbols. Each round looks up the rank of
every adjacent pair, finds each pre-token's lowest, and merges that pair wherever it occurs in the
pre-token. Symbols that survive when no pair can merge are the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vocabulary import Vocabulary, read_json_vocabulary
from cohortlens.llm.words import WordTable, pieces, pretokens

NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Applies a vocabulary's merges to ragged arrays of symbols."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_RANK).astype(np.int32)
        self._merged = np.append(pairs[order, 2], -1)
        self._byte_ids = np.zeros(256, dtype=np.int64)
        for token, content in vocabulary.tokens.items():
            if len(content) == 1:
                self._byte_ids[content[0]] = token

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        owner = np.repeat(np.arange(len(data)), np.fromiter(map(len, data), np.int64, len(data)))
        symbols = self._byte_ids[np.frombuffer(b"".join(data), dtype=np.uint8)]
        counts = np.zeros(len(data), dtype=np.int64)
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            found = np.searchsorted(self._keys, keys)
            usable = (self._keys[found] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(usable, self._ranks[found], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = lengths[done]
            at = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            at = _without_overlaps(at)
            symbols[at] = self._merged[found[at]]
            keep = np.repeat(~done, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """In runs of neighbouring positions (a pair of equal symbols, repeated), every second one."""
    if len(at) < 2:
        return at
    run_starts = np.append(True, np.diff(at) != 1)
    first = np.maximum.accumulate(np.where(run_starts, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - first) % 2 == 0]


class TokenCounter:
    """Counts the tokens of whole texts, special strings included."""

    def __init__(self, vocabulary: Vocabulary):
        self._table = WordTable(lambda words: merger.count(words).tolist())
        self._special = vocabulary.special_pattern()
        merger = PairMerger(vocabulary)

    def count(self, texts: list[str | None]) -> list[int]:
        self._table.trim()
        totals = [0] * len(texts)
        waiting, held = [], 0
        for i, text in enumerate(texts):
            parts = self._special.split(text or "") if self._special else [text or ""]
            totals[i] += len(parts) // 2  # every second part is a special string, one token each
            for part in parts[::2]:
                for piece in pieces(part):
                    waiting.append((i, pretokens(piece)))
                    held += len(piece)
                    if held > 1_000_000:
                        self._add(waiting, totals)
                        waiting, held = [], 0
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        self._table.learn(set().union(*(words for _, words in waiting)))
        for i, words in waiting:
            totals[i] += sum(map(self._table.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(read_json_vocabulary(path))


def count_tokens(
    documents: DataFrame, tokenizer: str, max_tokens: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Tokens are those that the byte-level BPE vocabulary in the JSON file ``tokenizer`` gives for the
    whole text, without added begin or end tokens; its special strings count as one token where a
    text holds them. Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted each
    on its own; other columns are ignored.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer).count(texts.to_pylist()), pa.int64())

    counted = documents.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text_col)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
