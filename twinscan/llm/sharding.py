"""Reproducible shuffling of a table into shards.

Rows get global numbers in id order, and a keyed Feistel permutation of those
numbers is the shuffle. A Feistel network permutes a power of four; numbers
that leave the table's range are sent through it again until they fall inside
(cycle walking), which leaves a permutation of exactly the table's row
numbers. Shard and slot follow from arithmetic alone, in both directions:
``locate`` says where a row number lies and ``row_at`` which row number lies at
a place, without looking anything up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.llm.ordering import number_rows
from twinscan.session import ship_package

ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    # the finalizer of the splitmix64 generator
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(x: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**63))
    left, right = x >> bits, x & mask
    for key in keys[::-1] if inverse else keys:
        if inverse:
            left, right = right ^ (_mix(left + key) & mask), left
        else:
            left, right = right, left ^ (_mix(right + key) & mask)
    return (left << bits) | right


def permute(numbers: np.ndarray, n_rows: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The permutation of 0..n_rows-1 that ``seed`` names, or its inverse."""
    half = max(1, (max(n_rows - 1, 1).bit_length() + 1) // 2)
    with np.errstate(over="ignore"):
        out = _feistel(np.asarray(numbers).astype(np.uint64), half, seed, inverse)
        while (outside := out >= np.uint64(n_rows)).any():
            out[outside] = _feistel(out[outside], half, seed, inverse)
    return out.astype(np.int64)


def locate(numbers: np.ndarray, n_rows: int, n_shards: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(shard, slot) of each row number."""
    place = permute(numbers, n_rows, seed)
    return place % n_shards, place // n_shards


def row_at(shard: np.ndarray, slot: np.ndarray, n_rows: int, n_shards: int, seed: int = 0) -> np.ndarray:
    """The row number that lies at each (shard, slot)."""
    return permute(np.asarray(slot) * n_shards + np.asarray(shard), n_rows, seed, inverse=True)


def shard_rows(df: DataFrame, n_shards: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """``df`` with row_number, shard (0 to n_shards - 1) and slot (from 0,
    without gaps, within the shard); shards differ by at most one row.

    Rows are numbered by ``id_col``, nulls first. Rows that share an id keep a
    place each; which of them takes which is arbitrary. An empty table stays
    empty. Columns of ``df`` that are named like the new ones are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    ship_package(df.sparkSession)
    numbered = number_rows(df, F.col(id_col))
    n_rows = numbered.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n_rows, seed))

    kept = [c for c in df.columns if c.lower() not in ("row_number", "shard", "slot")]
    place = F.col("place")
    return (numbered.withColumn("place", shuffled("number"))
            .select(*[F.col("row")[c].alias(c) for c in kept], F.col("number").alias("row_number"),
                    (place % n_shards).cast("int").alias("shard"),
                    F.expr(f"place div {n_shards}").alias("slot")))
