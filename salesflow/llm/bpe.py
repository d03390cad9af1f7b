"""Byte-level BPE encoding and decoding with a published vocabulary of ranked tokens.

A text is split into pre-tokens, and most of them are in the vocabulary whole: a minimal perfect
hash finds those in one probe.  The bytes of any other are linked into a list, and a heap yields
the next pair to merge, lowest rank first, so even very long pre-tokens take O(n log n) steps.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import bound_batches

#: Pre-tokens of the vocabulary files that ship ranks for text with English contractions.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers before it starts afresh; about 200 bytes each, in every worker of an executor.
REMEMBERED = 1 << 17
#: Texts are split into pre-tokens in portions of about so many characters.
PORTION_CHARS = 1 << 20
_SPREAD, _PRIME = 0x9E3779B97F4A7C15, (1 << 61) - 1
_PORTION_END = regex.compile(r"(?<=\S) (?=\S)")


class PerfectHash:
    """Minimal perfect hash over distinct byte strings: n keys in n slots, one probe each.

    Keys fall into small buckets; the largest buckets first choose a displacement that puts all
    their keys into free slots.  Buckets of one key name the slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), len(keys) // 3 + 1
        self.keys, self.displacement = [b""] * self.size, [0] * self.buckets
        members: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in keys:
            code = xxhash.xxh64_intdigest(key)
            members[code % self.buckets].append((code, key))
        free = bytearray(b"\x01") * self.size
        singles = []
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            codes = [code for code, _ in members[bucket]]
            if len(codes) <= 1:
                singles += [bucket] * len(codes)
                continue
            moved = 0
            while len({s for s in (self._slot(c, moved) for c in codes) if free[s]}) < len(codes):
                moved += 1
            self.displacement[bucket] = moved
            for code, key in members[bucket]:
                free[self._slot(code, moved)] = 0
                self.keys[self._slot(code, moved)] = key
        for bucket, slot in zip(singles, (s for s in range(self.size) if free[s])):
            self.displacement[bucket], self.keys[slot] = -slot - 1, members[bucket][0][1]

    def _slot(self, code: int, moved: int) -> int:
        return (code ^ moved * _SPREAD) % _PRIME % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for a string that is not among the keys."""
        code = xxhash.xxh64_intdigest(key)
        moved = self.displacement[code % self.buckets]
        slot = -moved - 1 if moved < 0 else (code ^ moved * _SPREAD) % _PRIME % self.size
        return slot if self.keys[slot] == key else -1


class PieceIds(dict):
    """Token ids of pre-tokens as packed 32-bit integers, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece.encode("utf-8"))
        return ids


class BytePairEncoder:
    """Encodes and decodes text with ranked tokens; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(split_pattern)
        self.whole = PerfectHash(list(ranks))
        self.whole_ids = [ranks[key].to_bytes(4, sys.byteorder) for key in self.whole.keys]
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: What two neighbouring tokens merge into, by left << 32 | right.
        self.merged = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.piece_ids = PieceIds(self.piece)

    def piece(self, data: bytes) -> bytes:
        """Packed ids of one pre-token."""
        slot = self.whole.find(data)
        return self.whole_ids[slot] if slot >= 0 else array("i", self.merge(data)).tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Ids of bytes that are not a token as a whole."""
        merge, n = self.merged.get, len(data)
        bits = n.bit_length()
        places = (1 << bits) - 1
        ids = [self.byte_ids[b] for b in data]
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # The merge that is open at each place, as rank << bits | place; outdated ones stay in the heap.
        open_at = [
            -1 if (rank := merge(left << 32 | right)) is None else rank << bits | i
            for i, (left, right) in enumerate(zip(ids, ids[1:]))
        ]
        open_at.append(-1)
        heap = [entry for entry in open_at if entry >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & places
            if open_at[i] != top:
                continue
            gone = after[i]
            ids[i] = rank = top >> bits
            ids[gone] = open_at[gone] = open_at[i] = -1
            after[i] = follow = after[gone]
            before[follow] = i
            if follow < n and (new := merge(rank << 32 | ids[follow])) is not None:
                open_at[i] = new = new << bits | i
                heappush(heap, new)
            left = before[i]
            if left >= 0:
                if (new := merge(ids[left] << 32 | rank)) is None:
                    open_at[left] = -1
                else:
                    open_at[left] = new = new << bits | left
                    heappush(heap, new)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = [b"".join(map(self.piece_ids.__getitem__, self.split.findall(part))) for part in _portions(text)]
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for; KeyError for an unknown id."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _portions(text: str) -> Iterator[str]:
    """Parts of a text cut where a pre-token begins in any case: at a single space between words."""
    start = 0
    while len(text) - start > PORTION_CHARS and (end := _PORTION_END.search(text, start + PORTION_CHARS)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """The encoder for the contents of a rank file: a token in base64 and its rank on each line."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(path: str) -> bytes:
    """Contents of a rank file, read once on the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def with_token_ids(docs: DataFrame, rank_file: bytes, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` with a struct ``name``: ``ids`` (array<int>) and the bytes that they decode to, ``decoded``.

    Special tokens' strings are ordinary text.  Null and empty texts have no id.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("ids array<int>, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = encoder(rank_file)
        ids = [own.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]}, columns=["ids", "decoded"], dtype=object)

    return docs.withColumn(name, both(F.col(text_col)))


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """binary: the UTF-8 bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        own = encoder(rank_file)
        return pd.Series([own.decode(np.asarray(a)) for a in arrays], dtype=object)

    return decode(ids)
