"""Byte-level BPE vocabularies read from the files of public tokenizers."""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def characters_to_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for: the byte table in reverse."""
    reverse = _reverse_table()
    return bytes(reverse[c] for c in token)


@lru_cache(maxsize=1)
def _reverse_table() -> dict[str, int]:
    return {c: b for b, c in byte_characters().items()}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges in rank order, and special strings that texts may hold."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]  # left id, right id, merged id; the list order is the rank
    special: dict[str, int] = field(default_factory=dict)

    def special_pattern(self) -> re.Pattern | None:
        """Matches the special strings, longest first, or None if there are none."""
        names = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None


@lru_cache(maxsize=4)
def read_json_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` JSON file holding a byte-level BPE model.

    Raises ValueError for files that ask for anything else: normalizers, prefix spaces, or special
    strings that swallow their surroundings.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if spec["model"]["type"] != "BPE" or not plain or spec.get("normalizer") or spec["model"].get("ignore_merges"):
        raise ValueError(f"{path} does not hold a plain byte-level BPE vocabulary")
    if any(entry[flag] for entry in spec["added_tokens"] for flag in flags):
        raise ValueError(f"{path} has special strings with options that are not supported")
    special = {entry["content"]: entry["id"] for entry in spec["added_tokens"]}
    ids = spec["model"]["vocab"]
    merges = []
    for pair in spec["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((ids[left], ids[right], ids[left + right]))
    return Vocabulary({i: characters_to_bytes(t) for t, i in ids.items() if t not in special}, merges, special)


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
