"""Byte-level BPE encoding with character offsets, and decoding back to bytes or text.

The vocabulary is a rank file. The ``tiktoken`` library splits and merges: each match of the split
pattern is encoded on its own. Nothing is remembered between texts, so a worker's memory does not grow
with the number of different words.
"""

from __future__ import annotations

import codecs
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vocabulary import read_ranks
from cohortlens.llm.words import pieces, pretokens

ID_TYPE = np.dtype("<u4")

# A contraction, a word or a number with its leading space, a run of other signs, or white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteCodec:
    """Encodes and decodes with one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    @cached_property
    def _tokenizer(self) -> tiktoken.Encoding:
        """Made when a text is first encoded: workers that only decode do without it."""
        return self._encoding(SPLIT)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """For texts that are split already."""
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in self._bytes.items()}
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(ids.astype(ID_TYPE, copy=False).tobytes() for piece in pieces(text) for ids in self._encode(piece))

    def _encode(self, piece: str) -> list[np.ndarray]:
        try:
            return [self._tokenizer.encode_to_numpy(piece, disallowed_special=())]
        except ValueError:  # the library's pattern cannot take in white space of a million characters
            return [self._unsplit.encode_to_numpy(word, disallowed_special=()) for word in pretokens(piece)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))

    def decode_parts(self, ids: bytes) -> list[str]:
        """The text each token adds. A character split between tokens appears with its last one."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return [decoder.decode(self._bytes[i]) for i in np.frombuffer(ids, ID_TYPE).tolist()]

    def offsets(self, text: str, ids: bytes) -> np.ndarray:
        """First and end character of each token; tokens that share a character both cover it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.append(np.cumsum((data & 0xC0) != 0x80) - 1, len(text))
        ends = np.cumsum(self._lengths[np.frombuffer(ids, ID_TYPE)])
        starts = np.append(0, ends[:-1]).astype(np.int64)[: len(ends)]
        return np.stack([character[starts], character[ends - 1] + 1], axis=1) if len(ends) else np.zeros((0, 2), int)


@lru_cache(maxsize=2)
def codec(path: str) -> ByteCodec:
    """The codec of a rank file, built once per process."""
    return ByteCodec(read_ranks(path))


def encoded(text: Column, ranks: str) -> Column:
    """The ids of a text column as binary: little-endian unsigned 32-bit integers. Null is empty."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((codec(ranks).encode(t.as_py() or "") for t in texts), pa.binary())

    return encode.asNondeterministic()(text)  # so that several uses of the column encode once


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that a column of packed ids stands for."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array((codec(ranks).decode(i.as_py()) if i.is_valid else None for i in packed), pa.binary())

    return decode(ids)


def token_offsets(text: Column, ids: Column, ranks: str) -> Column:
    """Character spans ``[start, end)`` of each token of ``text``, as an array of structs."""

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def spans(texts: pa.Array, packed: pa.Array) -> pa.Array:
        each = [codec(ranks).offsets(t or "", i) for t, i in zip(texts.to_pylist(), packed.to_pylist())]
        flat = np.concatenate([*each, np.zeros((0, 2), int)]).astype(np.int64)
        values = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(e) for e in each])), pa.int32()), values)

    return spans(text, ids)


def encode_and_decode(documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, packed ``ids`` and the bytes ``decoded`` from them.

    Null and empty texts have no ids. Other columns are ignored; repeated rows stay apart.
    """
    with_ids = documents.select(F.col(id_col), encoded(F.col(text_col), ranks).alias("ids"))
    return with_ids.withColumn("decoded", decoded(F.col("ids"), ranks))
