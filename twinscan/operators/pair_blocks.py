"""What the documents of very many pairs have in common.

Joining the data of both documents to every pair stores it once a pair, and a
document may have thousands of partners. Here the documents are dealt into
groups by a hash of their id, and the pairs between two groups are compared
together, beside one copy of the groups' data. A document's data is so stored
once a group. Where pairs never leave a part of the documents, such as an
assignment, it only meets the groups of its own part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscan.session import python_parallelism, ship_package

#: Data of one group of documents; a task holds two groups.
GROUP_BYTES = 1 << 26
#: Groups that all documents are dealt into at least, so that several tasks compare them.
MIN_GROUPS = 5
#: Partners that a document is compared with at once.
PARTNERS = 256


class SharedElements:
    """Counts the elements that sets have in common."""

    def __init__(self, sets: pa.Array):
        elements = sets.flatten().dictionary_encode()
        self.codes = elements.indices.to_numpy(zero_copy_only=False)
        self.sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.held = np.zeros(len(elements.dictionary), np.uint8)

    def _codes(self, i: int) -> np.ndarray:
        return self.codes[self.ends[i] - self.sizes[i]:self.ends[i]]

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        self.held[self._codes(one)] = 1
        sizes = self.sizes[others]
        found = self.held[np.concatenate([self._codes(i) for i in others])]
        self.held[self._codes(one)] = 0
        return np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)


class EqualBytes:
    """Counts the places in which byte strings of one length agree."""

    def __init__(self, strings: pa.Array):
        self.bytes = np.frombuffer(b"".join(strings.to_pylist()), np.uint8).reshape(len(strings), -1)
        self.sizes = np.full(len(strings), self.bytes.shape[1], np.int64)

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        return np.count_nonzero(self.bytes[others] == self.bytes[one], axis=1)


def _compare(counter: Callable):
    """Arrow task for rows (part, cell, doc_a, doc_b, item) sorted by cell. Each
    cell's documents, whose doc_b is null, come first, then its pairs by doc_a."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, items, count = None, [], [], None
        for batch in batches:
            cells = batch.column(1).to_numpy()
            is_pair = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
            change = np.flatnonzero((cells[1:] != cells[:-1]) | (is_pair[1:] != is_pair[:-1])) + 1
            for start, end in zip([0, *change], [*change, len(cells)]):
                if start == end:
                    continue
                if cells[start] != cell:
                    cell, ids, items, count = cells[start], [], [], None
                rows = batch.slice(start, end - start)
                if not is_pair[start]:
                    ids.append(rows.column(2).to_numpy())
                    items.append(rows.column(4))
                    continue
                if not ids:
                    continue      # no document of these pairs has data
                if count is None:
                    known = np.concatenate(ids)
                    order = np.argsort(known)
                    known, count, items = known[order], counter(pa.concat_arrays(items)), []
                docs = [rows.column(i).to_numpy() for i in (2, 3)]
                at = [np.minimum(np.searchsorted(known, d), len(known) - 1) for d in docs]
                both = np.flatnonzero((known[at[0]] == docs[0]) & (known[at[1]] == docs[1]))
                if not len(both):
                    continue
                a, b = (order[x[both]] for x in at)
                firsts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
                common = [count(a[i], b[i:min(i + PARTNERS, j)]) for first, j in zip(firsts, [*firsts[1:], len(a)])
                          for i in range(first, j, PARTNERS)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(both)), *[pa.array(d[both]) for d in docs],
                     *[pa.array(n) for n in (count.sizes[a], count.sizes[b], np.concatenate(common))]],
                    names=["part", "doc_a", "doc_b", "n_a", "n_b", "n_common"])

    return compare


def in_common(pairs: DataFrame, items: DataFrame, counter: Callable, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(part, doc_a, doc_b, n_a, n_b, n_common) for pairs (part, doc_a, doc_b)
    of documents (part, doc_id, item): the sizes of both items, which are never
    null, and what ``counter`` counts. Pairs with a document that has no item drop.

    ``part`` is a number; both documents of a pair are in its part. The items
    are read twice."""
    spark = items.sparkSession
    ship_package(spark)
    pairs, items = (df.withColumn("part", F.col("part").cast("long")) for df in (pairs, items))
    binary = isinstance(items.schema["item"].dataType, T.BinaryType)
    size = F.length("item") if binary else 8 * F.size("item")
    parts = items.groupBy("part").agg(F.sum(size.cast("long")).alias("bytes"))
    limit = min(group_bytes, (parts.agg(F.sum("bytes")).first()[0] or 0) // MIN_GROUPS + 1)
    # one row for each part
    groups = F.broadcast(parts.select("part", F.ceil(F.col("bytes") / limit).cast("int").alias("n_groups")))

    def cell(x: F.Column, y: F.Column) -> F.Column:
        return F.xxhash64("part", F.least(x, y), F.greatest(x, y)).alias("cell")

    def group(doc: str) -> F.Column:
        return F.pmod(F.xxhash64(doc), F.col("n_groups")).cast("int")

    copies = (items.join(groups, "part")
              .select("part", "doc_id", "item", group("doc_id").alias("own"), F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1)).alias("other"))
              .select("part", cell(F.col("own"), F.col("other")), F.col("doc_id").alias("doc_a"),
                      F.lit(None).cast("long").alias("doc_b"), "item"))
    placed = pairs.join(groups, "part").select("part", cell(group("doc_a"), group("doc_b")), "doc_a", "doc_b",
                                               F.lit(None).cast(items.schema["item"].dataType).alias("item"))
    return (copies.unionByName(placed).repartition(python_parallelism(spark), "cell")
            .sortWithinPartitions("cell", F.col("doc_b").isNotNull(), "doc_a")
            .mapInArrow(_compare(counter), "part long, doc_a long, doc_b long, n_a long, n_b long, n_common long"))


def exact_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(part, doc_a, doc_b, n_a, n_b, n_shared, n_union, jaccard) for pairs
    (part, doc_a, doc_b) of sets (part, doc_id, shingles)."""
    found = in_common(pairs, sets.select("part", "doc_id", F.col("shingles").alias("item")), SharedElements)
    return (found.withColumnRenamed("n_common", "n_shared")
            .withColumn("n_union", F.col("n_a") + F.col("n_b") - F.col("n_shared"))
            .withColumn("jaccard", F.col("n_shared") / F.col("n_union")))
