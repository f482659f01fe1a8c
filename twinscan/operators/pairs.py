"""Candidate pairs and their exact verification.

A bucket of n documents expands into n(n-1)/2 pairs. To keep a very large
bucket from landing in one task, its members are split into blocks of at most
``block_size`` by a hash of the id, and each pair of blocks is joined as its
own key; every unordered pair is produced exactly once, in the cell of its two
blocks. The exact Jaccard similarity of a pair is computed from the two
documents' sorted arrays of distinct shingles.

Most candidate pairs are not similar, and a set takes many times the room of a
pair. Where only pairs above a threshold are wanted, each set is summed up in a
short bit table that bounds how much two sets differ. The members of a bucket
are compared in one place by these tables, and only pairs that may reach the
threshold leave it. Documents with equal sets share all buckets, so just the
first of them is compared with others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscan.functions.text import char_shingles
from twinscan.session import materialize, python_parallelism, ship_package

BLOCK_SIZE = 512
#: Members of a bucket that one task compares with each other by their bit tables.
COMPARED_TOGETHER = 1 << 14
#: 64-bit words of a set's parity table.
PARITY_WORDS = 32


def bucket_pairs(keys: DataFrame, id_col: str = "doc_id", block_size: int = BLOCK_SIZE,
                 key_cols: tuple[str, ...] = ("band_id", "signature")) -> DataFrame:
    """(a, b, *key_cols) for every pair of ids a < b sharing a key.

    Each key's members are split into ceil(n / block_size) blocks by a hash
    of the id, and every pair of blocks is joined as its own key, so the
    pairs of a very large group are spread over many tasks."""
    keys_ = list(key_cols)
    # the keys are read twice (sizes, members); a written copy is not recomputed
    k = materialize(keys.select(*keys_, F.col(id_col).alias("id")), "pair_keys")
    sizes = (k.groupBy(*keys_).agg(F.count("*").alias("n"))
             .where(F.col("n") >= 2)
             .withColumn("nb", F.ceil(F.col("n") / F.lit(block_size)).cast("int")))
    members = (k.join(sizes, keys_)
               .withColumn("blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("nb") - 1))
    # a member of block i meets every block j in cell (min(i, j), max(i, j))
    # and stands on the left where its own block is the higher one
    left = (members.select(*keys_, "id", "blk", other.alias("o"))
            .where(F.col("o") <= F.col("blk"))
            .select(*keys_, F.col("id").alias("a"), F.col("o").alias("c1"), F.col("blk").alias("c2")))
    # on the right a member appears only in cells where its block is the lower one
    right = (members.select(*keys_, "id", "blk", other.alias("o"))
             .where(F.col("o") >= F.col("blk"))
             .select(*keys_, F.col("id").alias("b"), F.col("blk").alias("c1"), F.col("o").alias("c2")))
    joined = left.join(right, keys_ + ["c1", "c2"])
    # a pair in blocks i < j is kept once, with a from j and b from i;
    # within one block, once with a < b
    own = (F.col("c1") != F.col("c2")) | (F.col("a") < F.col("b"))
    return (joined.where(own)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *keys_))


def candidate_pairs(signatures: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(doc_a, doc_b, n_bands): distinct pairs sharing at least one bucket,
    with the number of bands in which they do (a document sits in one bucket
    per band, so each band adds at most one row per pair)."""
    pairs = bucket_pairs(signatures.select("band_id", "signature", "doc_id"), "doc_id", block_size)
    return (pairs.groupBy("a", "b").agg(F.count("*").cast("int").alias("n_bands"))
            .select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), "n_bands"))


def shingle_codes(shingle: F.Column, k: int) -> F.Column:
    """Exact 64-bit code of a shingle of at most 3 code points: the code
    points (21 bits each) side by side. Distinct shingles get distinct codes,
    and integer arrays are smaller and faster to intersect than strings."""
    hexed = F.hex(F.encode(shingle, "UTF-32"))   # 8 hex digits per code point, big-endian
    code = F.lit(0).cast("long")
    for i in range(k):
        cp = F.conv(F.substring(hexed, 8 * i + 1, 8), 16, 10).cast("long")
        code = code + F.shiftleft(cp, 21 * (k - 1 - i))
    return code


def text_codes(text: str, k: int, include_last: bool = False) -> np.ndarray:
    """The distinct ``shingle_codes`` of a text, for k <= 3."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    n = max(len(points) - k + include_last, 0)
    codes = np.zeros(n, np.int64)
    for i in range(k):
        codes = codes << 21 | points[i:i + n]
    return np.unique(codes)


def shingle_sets(docs: DataFrame, k: int, include_last: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, shingles, n): each document's distinct shingles, sorted, over
    all rows sharing its id; documents without a shingle are left out.

    For k <= 3 the elements are exact 64-bit codes of the shingles
    (``shingle_codes``), otherwise the shingle strings."""
    if k <= 3:
        ship_package(docs.sparkSession)

        @F.pandas_udf(T.ArrayType(T.LongType()))
        def distinct(texts: pd.Series) -> pd.Series:
            return pd.Series([None if t is None else text_codes(t, k, include_last) for t in texts], dtype=object)
        held = distinct(F.col(text_col))
    else:
        held = F.array_distinct(char_shingles(F.col(text_col), k, include_last))
    ex = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.explode(held).alias("s"))
    return token_sets(ex, "doc_id", "s")


def token_sets(tokens: DataFrame, id_col: str, token_col: str) -> DataFrame:
    """(doc_id, shingles, n) from (id, token) rows: distinct tokens per id."""
    return (tokens.select(F.col(id_col).alias("doc_id"), F.col(token_col).alias("s"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("s")).alias("shingles"))
            .withColumn("n", F.size("shingles").cast("long"))
            .where(F.col("n") > 0))


def equal_sets(sets: DataFrame) -> DataFrame:
    """(doc_id, first_id): the smallest id of the documents whose sets equal
    that of ``doc_id``."""
    # 128 bits of two differently seeded hashes
    keyed = sets.select("doc_id", F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles")).alias("key"))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    return keyed.join(first, "key").select("doc_id", "first_id")


def ratio_test(shared: F.Column, union: F.Column, threshold: float) -> F.Column:
    """shared / union >= threshold, tested exactly in integers."""
    frac = Fraction(str(threshold))
    return shared * F.lit(frac.denominator) >= union * F.lit(frac.numerator)


def with_overlap(pairs: DataFrame, sets: DataFrame, min_size_ratio: float | None = None,
                 a: str = "doc_a", b: str = "doc_b") -> DataFrame:
    """Pairs with n_a, n_b, n_shared and n_union of their shingle sets.

    With ``min_size_ratio`` t, pairs whose smaller set is below t times the
    larger are dropped before the arrays are joined, since their Jaccard
    similarity cannot reach t. Pairs with a document without shingles drop.
    """
    sizes = sets.select("doc_id", "n")
    p = (pairs.join(sizes.select(F.col("doc_id").alias(a), F.col("n").alias("n_a")), a)
         .join(sizes.select(F.col("doc_id").alias(b), F.col("n").alias("n_b")), b))
    if min_size_ratio is not None:
        p = p.where(ratio_test(F.least("n_a", "n_b"), F.greatest("n_a", "n_b"), min_size_ratio))
    arrays = sets.select("doc_id", "shingles")
    p = (p.join(arrays.select(F.col("doc_id").alias(a), F.col("shingles").alias("s_a")), a)
         .join(arrays.select(F.col("doc_id").alias(b), F.col("shingles").alias("s_b")), b))
    shared = F.size(F.array_intersect("s_a", "s_b")).cast("long")
    return (p.withColumn("n_shared", shared).drop("s_a", "s_b")
            .withColumn("n_union", F.col("n_a") + F.col("n_b") - F.col("n_shared")))


def jaccard(shared: F.Column, union: F.Column) -> F.Column:
    return shared.cast("double") / union.cast("double")


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_a, doc_b, n_shared, n_union, jaccard) for pairs whose exact
    Jaccard similarity reaches ``threshold``."""
    ov = with_overlap(pairs.select("doc_a", "doc_b"), sets, threshold)
    return (ov.where(ratio_test(F.col("n_shared"), F.col("n_union"), threshold))
            .select("doc_a", "doc_b", "n_shared", "n_union",
                    jaccard(F.col("n_shared"), F.col("n_union")).alias("jaccard")))


def parity_table(hashes: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words with a bit for each residue of the hashes: whether
    an odd number of them has it."""
    odd = np.bincount(hashes.view(np.uint64) % np.uint64(64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


@F.pandas_udf(T.BinaryType())
def parity_tables(hashes: pd.Series) -> pd.Series:
    return pd.Series([parity_table(np.asarray(h, np.int64)).tobytes() for h in hashes], dtype=object)


def may_reach(threshold: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """In how many bits the parity tables of two sets may differ if their
    Jaccard similarity is ``threshold`` or more, from the sizes of the smaller
    and the larger sets; negative where the sizes rule it out.

    Elements that both sets hold cancel out in the parities, so the tables
    differ in at most as many bits as there are elements in just one set. At
    similarity t these are at most (1 - t) / (1 + t) of the summed sizes."""
    t = Fraction(str(threshold))

    def most(small: np.ndarray, large: np.ndarray) -> np.ndarray:
        bits = (small + large) * (t.denominator - t.numerator) // (t.denominator + t.numerator)
        return np.where(small * t.denominator >= large * t.numerator, bits, -1)

    return most


def may_contain(share: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The same for sets of which one holds ``share`` of the other. Then the
    smaller one has that much in common with the larger, and the rest of both
    bounds the differing bits."""
    part = Fraction(str(share))

    def most(small: np.ndarray, large: np.ndarray) -> np.ndarray:
        return small + large - -(-2 * part.numerator * small // part.denominator)

    return most


def _near_members(most: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Arrow task for rows (cell, side, id, n, bits) sorted by cell and n: the
    ids of members of one cell whose tables differ in at most ``most`` bits.
    In a cell of two blocks, sides 1 and 2, only members of different ones meet."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cell, side, n = (rows.column(i).to_numpy() for i in (0, 1, 3))
        bits = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint64).reshape(len(n), -1)
        ids = rows.column(2).combine_chunks()
        ends = np.searchsorted(cell, cell, "right")
        one, step = np.arange(len(n)), 1
        while len(one := one[one + step < ends[one]]):
            limit = most(n[one], n[one + step])
            # the next members are larger still
            one, limit = one[limit >= 0], limit[limit >= 0]
            other = one + step
            near = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1, dtype=np.int64) <= limit
            near &= (side[one] == 0) | (side[one] != side[other])
            if near.any():
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x[near])) for x in (one, other)], names=["a", "b"])
            step += 1

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column(0).to_numpy()
            # the last cell may go on in the next batch
            done = int(np.searchsorted(cells, cells[-1]))
            if done or (waiting and waiting[-1].column(0)[-1].as_py() != cells[0]):
                yield from compare(pa.Table.from_batches([*waiting, batch.slice(0, done)]))
                waiting = []
            waiting.append(batch.slice(done))
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    return task


def shared_buckets(keys: DataFrame) -> DataFrame:
    """(key, ids) from (key, doc_id): the documents of each key that two or more
    have. Similar documents meet under many keys; such a list comes only once."""
    return (keys.groupBy("key").agg(F.array_sort(F.collect_list("doc_id")).alias("ids")).where(F.size("ids") > 1)
            .groupBy("ids").agg(F.min("key").alias("key")).select("key", "ids"))


def near_pairs(signatures: DataFrame, sets: DataFrame,
               most: Callable[[np.ndarray, np.ndarray], np.ndarray], among: DataFrame | None = None) -> DataFrame:
    """(doc_a, doc_b): the candidate pairs of ``signatures`` whose sets' parity
    tables differ in at most ``most`` bits, of documents ``among`` (doc_id) if given.

    Other pairs never leave the buckets, so what is stored grows with the
    members of buckets and the pairs that pass, not with all candidates."""
    spark = sets.sparkSession
    ship_package(spark)
    bits = parity_tables(F.transform("shingles", lambda s: F.xxhash64(s)))
    facts = materialize(sets.select(F.col("doc_id").alias("id"), F.col("n").cast("long").alias("n"), bits.alias("bits")), "set_facts")
    # 64 bits stand for a band and its signature: were two alike, they would only add pairs to verify
    keys = signatures.select(F.xxhash64("band_id", "signature").alias("key"), "doc_id")
    if among is not None:
        keys = keys.join(among, "doc_id")
    buckets = shared_buckets(keys)
    blocks = F.ceil(F.size("ids") / COMPARED_TOGETHER).cast("int")
    members = (buckets.select("key", blocks.alias("nb"), F.explode("ids").alias("id"))
               .withColumn("own", F.pmod(F.xxhash64("id"), "nb").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nb") - 1))))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    cell = F.when(F.col("nb") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    id_type = signatures.schema["doc_id"].dataType.simpleString()
    near = (members.select(cell.alias("cell"), side.alias("side"), "id").join(facts, "id").select("cell", "side", "id", "n", "bits")
            .repartition(python_parallelism(spark), "cell").sortWithinPartitions("cell", "n")
            .mapInArrow(_near_members(most), f"a {id_type}, b {id_type}"))
    return materialize(near.select(F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"))
                       .where("doc_a < doc_b").distinct(), "near_pairs")


def similar_distinct_pairs(signatures: DataFrame, sets: DataFrame, first: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``similar_pairs`` of those documents alone that are the first of their
    equals in ``first``, the ``equal_sets`` of ``sets``."""
    distinct = first.where(F.col("doc_id") == F.col("first_id")).select("doc_id")
    near = near_pairs(signatures, sets, may_reach(threshold), distinct)
    paired = near.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    return verify_pairs(near, sets.join(paired, "doc_id", "left_semi"), threshold)


def with_equals(similar: DataFrame, sets: DataFrame, first: DataFrame) -> DataFrame:
    """All ``similar_pairs``, from those of the distinct sets: each document
    stands for its equals, and these are pairs of their own."""
    a, b = (first.select(F.col("first_id").alias(f"doc_{x}"), F.col("doc_id").alias(x)) for x in "ab")
    between = similar.join(a, "doc_a").join(b, "doc_b").select(
        F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"), "n_shared", "n_union", "jaccard")
    sizes = sets.select(F.col("doc_id").alias("first_id"), "n")
    equal = bucket_pairs(first, key_cols=("first_id",)).join(sizes, "first_id").select(
        F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), F.col("n").alias("n_shared"), F.col("n").alias("n_union"),
        F.lit(1.0).alias("jaccard"))
    return between.unionByName(equal)


def similar_pairs(signatures: DataFrame, sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The candidate pairs of the sets' ``signatures`` whose exact Jaccard
    similarity reaches ``threshold``, with the columns of ``verify_pairs``."""
    first = materialize(equal_sets(sets), "equal_sets")
    return with_equals(similar_distinct_pairs(signatures, sets, first, threshold), sets, first)


def exact_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with their exact Jaccard similarity and the integer counts."""
    ov = with_overlap(pairs, sets)
    return ov.withColumn("jaccard", jaccard(F.col("n_shared"), F.col("n_union")))
