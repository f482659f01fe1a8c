"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it, so texts that share most shingles differ in few
bits. Pairs within ``max_distance`` bits are found by pigeonhole: with the 64
bits cut into ``max_distance + SHARED_BLOCKS`` blocks, such a pair agrees on at
least ``SHARED_BLOCKS`` whole blocks, so it meets under one of the keys made of
that many blocks. Pairs that meet are compared bit by bit. Equal fingerprints
are one node from the start, so exact copies cost one row however many they
are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.operators.components import connected_components
from twinscan.session import materialize, ship_package

HASH_SEED = 42
#: Whole blocks that a close pair shares and that make up one key: more blocks
#: give more keys for each fingerprint, but fewer chance meetings.
SHARED_BLOCKS = 2
#: Fingerprints that meet in one cell at most; larger groups are split.
CELL_SIZE = 4096
#: Runs up to this length are compared side by side with all others.
SHORT_RUN = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is hashed as one; null or no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts, stops, strict=True)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        block = hashes[i:i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: F.Column, shingle_words: int = 4) -> F.Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    def batch(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return F.pandas_udf(batch, "long").asNondeterministic()(text)


def _spanning_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all members of one cell which chains of close pairs
    join: each member is reached once, so there are fewer links than members."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            if near.any():
                yield at, left[near]
                reached.extend(left[near])
                left = left[~near]


def _links(keys: list[np.ndarray], prints: np.ndarray, ids: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links within the runs of equal keys of sorted rows."""
    prints = prints.view(np.uint64)   # bits are counted of absolute values
    new = np.ones(len(prints), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(prints)))
    src, dst = [], []
    left = np.repeat(starts + lengths, lengths) - np.arange(len(prints)) - 1   # rows of the run behind this one
    left[np.repeat(lengths > SHORT_RUN, lengths)] = 0
    for step in range(1, SHORT_RUN):
        at = np.flatnonzero(left >= step)
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        src.append(ids[at])
        dst.append(ids[at + step])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        own = ids[start:start + length]
        for at, near in _spanning_links(prints[start:start + length], max_distance):
            src.append(np.full(len(near), own[at]))
            dst.append(own[near])
    none = np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(src or [none])), pa.array(np.concatenate(dst or [none]))],
                                      ["src", "dst"])


def close_links(prints: DataFrame, max_distance: int = 4, cell_size: int = CELL_SIZE) -> DataFrame:
    """(src, dst) links between the ids of distinct fingerprints (id, print).

    Two fingerprints within ``max_distance`` bits are always joined by a chain
    of links, and every link joins such a pair. A key held by more than
    ``cell_size`` fingerprints is split into parts, and each pair of parts
    meets in a cell of its own.
    """
    blocks = max_distance + SHARED_BLOCKS
    if blocks > 64:
        raise ValueError("max_distance is too large to split 64 bits")
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in chosen)
             for chosen in combinations(range(blocks), SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("id", "print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"))
    large = (keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > cell_size)
             .select("mask", "key", F.ceil(2 * F.col("n") / cell_size).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = (keyed.join(large, ["mask", "key"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
             .select("mask", "key", "id", "print", "part",
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("mask", "key", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), "print", "id"))
    names = ["mask", "key", "low", "high"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None   # the last run of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            columns = [table[c].to_numpy() for c in table.column_names]
            last = np.logical_and.reduce([c == c[-1] for c in columns[:4]])
            whole = int(np.argmax(last))
            yield _links([c[:whole] for c in columns[:4]], columns[4][:whole], columns[5][:whole], max_distance)
            rest = table.slice(whole).to_batches()[0]
        if rest is not None:
            columns = [rest.column(i).to_numpy() for i in range(6)]
            yield _links(columns[:4], columns[4], columns[5], max_distance)

    return (cells.repartition(*names).sortWithinPartitions(*names)
            .mapInArrow(runs, "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is
    the smallest id that chains of fingerprints at most ``max_distance`` bits
    apart reach. Null and empty texts have fingerprint zero and are linked
    like any other. Rows with a null id link nothing and get the component of
    their fingerprint, or null if no other row has it. Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    signed = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    nodes = materialize(signed.where(F.col("id").isNotNull()).groupBy("print").agg(F.min("id").alias("id")), "nodes")
    joined = connected_components(close_links(nodes, max_distance))
    components = (nodes.join(joined, nodes["id"] == joined["node"], "left")
                  .select("print", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(components, "print", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
