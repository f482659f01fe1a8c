"""Byte-level byte-pair encoding of texts, and its inverse.

A text is cut into pre-tokens by a split pattern, and each is encoded on its
own. Most pre-tokens are in the vocabulary as they stand: a minimal perfect
hash finds these, many at once. For the others, the pre-token's bytes form a
linked list, and a heap gives the neighbours to join next: those whose union
has the lowest rank, the leftmost first.

Token ids are held as binary columns of little-endian unsigned 32-bit
integers, which is how training jobs read them from flat files.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from twinscan.session import ship_package

#: Contractions, then letters, digits or other signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pre-tokens that a worker remembers before it starts afresh.
MEMORY_PIECES = 1 << 19
#: Characters of texts whose new pre-tokens are looked up together.
TOGETHER_CHARS = 1 << 20


class PerfectHash:
    """Numbers n distinct byte strings from 0 to n - 1 without gaps.

    Each level is a bit table. A key takes the place its hash names there if
    no other key does; the rest go on to the next level. A key's number is the
    count of places taken before its own.
    """

    def __init__(self, keys: list[bytes]):
        rest = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        if len(np.unique(rest)) < len(keys):
            raise ValueError("two keys are equal or have the same hash")
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken = 0
        while len(rest):
            bits = len(rest).bit_length()
            place = (rest >> np.uint64(64 - bits)).astype(np.int64)
            alone = np.bincount(place, minlength=1 << bits) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            rest = self._next(rest[~alone[place]])

    @staticmethod
    def _next(hashes: np.ndarray) -> np.ndarray:
        """The keys' hashes for the next level."""
        mixed = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """Each key's number. A string that is no key gets -1 or any number."""
        hashes = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        found = np.full(len(keys), -1)
        open_keys = np.arange(len(keys))
        for alone, number in self.levels:
            place = (hashes >> np.uint64(65 - len(alone).bit_length())).astype(np.int64)
            here = alone[place]
            found[open_keys[here]] = number[place[here]]
            open_keys, hashes = open_keys[~here], self._next(hashes[~here])
        return found


class BytePairs:
    """A vocabulary of byte strings, each with its rank, which is also its id.

    All 256 single bytes must be in it, so every text can be encoded.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"single bytes are missing from the vocabulary: {missing[:5]}")
        self.pattern = pattern
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.hash = PerfectHash(list(ranks))
        order = np.argsort(self.hash.numbers(list(ranks)))
        self.keys = np.array([*ranks, None], object)[:-1][order]
        self.ids = np.array(list(ranks.values()))[order]
        # every way to join two pieces into a third
        halves = [(p[:i], p[i:], r) for p, r in ranks.items() for i in range(1, len(p))]
        left, right = (self.find([h[side] for h in halves]) for side in (0, 1))
        self.none = max(self.pieces) + 1   # an id that has no union with any other
        self.unions: list[dict[int, int]] = [{} for _ in range(self.none + 1)]
        for a, b, (_, _, rank) in zip(left.tolist(), right.tolist(), halves, strict=True):
            if a >= 0 and b >= 0:
                self.unions[a][b] = rank
        self.memory: dict[str, bytes] = {}

    def find(self, pieces: list[bytes]) -> np.ndarray:
        """The ids of whole pieces, -1 for those not in the vocabulary."""
        numbers = self.hash.numbers(pieces)
        same = self.keys[numbers] == np.array([*pieces, None], object)[:-1]
        return np.where((numbers >= 0) & same.astype(bool), self.ids[numbers], -1)

    def join_bytes(self, piece: bytes) -> list[int]:
        """Encode a piece by joining neighbours, the lowest rank first."""
        unions, none, end = self.unions, self.none, len(piece)
        ids = [self.byte_ids[b] for b in piece]
        # a heap entry is the rank of a union and, in the low half, where its left part begins
        heap = [u << 32 | i for i, (a, b) in enumerate(pairwise(ids)) if (u := unions[a].get(b)) is not None]
        heapify(heap)
        ids.append(none)      # stands after the last byte and, as number -1, before the first
        before, after = list(range(-1, end)), list(range(1, end + 2))
        while heap:
            entry = heappop(heap)
            joined, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if unions[ids[i]].get(ids[j]) != joined:
                continue      # one of the two has been joined to another since
            h, k = before[i], after[j]
            ids[i], ids[j], after[i], before[k] = joined, none, k, i
            if (u := unions[joined].get(ids[k])) is not None:
                heappush(heap, u << 32 | i)
            if (u := unions[ids[h]].get(joined)) is not None:
                heappush(heap, u << 32 | h)
        return [t for t in ids if t != none]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split, waiting, chars = regex.compile(self.pattern).findall, [], 0
        for text in texts:
            waiting.append(split(text or ""))
            chars += len(text or "")
            if chars >= TOGETHER_CHARS:
                yield from self._encode_split(waiting)
                waiting, chars = [], 0
        yield from self._encode_split(waiting)

    def _encode_split(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.memory) > MEMORY_PIECES:
            self.memory = {}
        memory = self.memory
        new = [p for p in set(chain.from_iterable(texts)) if p not in memory]
        data = [p.encode() for p in new]
        for piece, own, rank in zip(new, data, self.find(data).tolist(), strict=True):
            ids = [rank] if rank >= 0 else self.join_bytes(own)
            memory[piece] = pack(f"<{len(ids)}I", *ids)
        for pieces in texts:
            yield b"".join(map(memory.__getitem__, pieces))


def decode_ids(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    """The bytes that the ids stand for; an id outside the vocabulary is an error."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def byte_pair_functions(spark: SparkSession, vocabulary: BytePairs):
    """``encode(text)`` and ``decode(ids)`` as functions on columns.

    Encoding a text and decoding its ids gives the text's UTF-8 bytes. A null
    text counts as an empty one, which has no ids; null ids decode to no bytes.
    No string in a text is treated as a special token.
    """
    ship_package(spark)
    # both are as large as the vocabulary file, whatever the texts
    shared, pieces = map(spark.sparkContext.broadcast, (vocabulary, vocabulary.pieces))

    # "non-deterministic" keeps Spark from encoding again for every use of the result
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.encode(texts)), dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(i or b"", pieces.value) for i in ids], dtype=object)

    return encode.asNondeterministic(), decode.asNondeterministic()


def round_trip_function(spark: SparkSession, vocabulary: BytePairs):
    """``round_trip(text)``: a struct of the text's ``ids`` and the bytes that
    these decode to, ``decoded``.

    Where both are wanted, one Python worker a task makes them. ``encode`` and
    ``decode`` one after the other keep two, each with its own vocabulary.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        ids = pd.Series(list(shared.value.encode(texts)), dtype=object)
        decoded = pd.Series([decode_ids(i, shared.value.pieces) for i in ids], dtype=object)
        return pd.DataFrame({"ids": ids, "decoded": decoded})

    return round_trip.asNondeterministic()


def token_number(ids: Column) -> Column:
    """How many tokens binary ``ids`` hold."""
    return (F.length(ids) / 4).cast("long")
