"""Finding benchmark items inside training documents.

An item counts as leaked into a document when the document holds at least 0.8
of the item's distinct word shingles, in any order and at any distance.
Candidates come from MinHash signatures. A short item hardly shows in the
signature of a long document, so both sides are partitioned by size: items go
to classes by their number of shingles, and for each class a document is cut
into windows of that many shingles, each with a signature of its own. The
shingles of a leaked item then make up a good part of one window, or a smaller
part of several, and either way the chance that no signature value agrees is
below one in ten million. Every candidate is verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.session import materialize, ship_package

SIGNATURE = 64
#: Items of at most this many shingles are looked up by the shingles themselves.
SMALLEST = 8
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000
#: Words of documents that are hashed together.
BATCH_WORDS = 200_000
# ASCII characters other than letters and digits separate words
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation counts as white space."""
    return (text or "").lower().encode().translate(_SEPARATORS).split()


def shingles_of(words: list[bytes], size: int) -> set[bytes]:
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(documents: list[list[bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of several documents, and where each begins."""
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    words = np.fromiter((xxhash.xxh64_intdigest(w) for own in documents for w in own), np.uint64, int(lengths.sum()))
    own = np.maximum(lengths - size + 1, 0)
    begin = np.append(0, np.cumsum(own))
    at = np.arange(begin[-1]) + np.repeat(np.cumsum(lengths) - lengths - begin[:-1], own)
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = _mix(out + words[at + i])
    return out, begin


class ItemIndex:
    """Signatures of one block of benchmark items, by size class."""

    def __init__(self, items: list[tuple[object, str | None]], shingle_words: int, threshold: float):
        self.size, self.threshold = shingle_words, Fraction(str(threshold))
        self.salts = _mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        self.ids, self.shingles, self.hashes = [], [], []
        for item, text in items:
            words = words_of(text)
            if len(words) >= shingle_words:
                self.ids.append(item)
                self.shingles.append(shingles_of(words, shingle_words))
                self.hashes.append(np.unique(shingle_hashes([words], shingle_words)[0]))
        classes: dict[int, list[int]] = {}
        for i, own in enumerate(self.hashes):
            classes.setdefault(max(SMALLEST, 1 << (len(own) - 1).bit_length()), []).append(i)
        small = classes.pop(SMALLEST, [])
        self.small = self._table(np.concatenate([self.hashes[i] for i in small]), np.repeat(
            small, [len(self.hashes[i]) for i in small])) if small else None
        self.classes = {width: [self._table(np.array([(self.hashes[i] * salt).min() for i in own]), np.array(own))
                                for salt in self.salts] for width, own in sorted(classes.items())}

    @staticmethod
    def _table(values: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted values with their items, and a bit table that rules most other values out."""
        order = np.argsort(values, kind="stable")
        known = np.zeros(1 << 16, bool)
        known[values & np.uint64(0xFFFF)] = True
        return known, values[order], items[order]

    @staticmethod
    def _look_up(table: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in values, item) of every equal value."""
        known, sorted_values, items = table
        at = np.flatnonzero(known[values & np.uint64(0xFFFF)])
        low, high = (np.searchsorted(sorted_values, values[at], side) for side in ("left", "right"))
        n = high - low
        first = np.repeat(low - (np.cumsum(n) - n), n)
        return np.repeat(at, n), items[np.arange(n.sum()) + first]

    def candidates(self, hashes: np.ndarray, begin: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs of which some signature value agrees."""
        found: set[tuple[int, int]] = set()
        sizes = np.diff(begin)

        def add(documents: np.ndarray, items: np.ndarray) -> None:
            found.update(zip(documents.tolist(), items.tolist(), strict=True))

        if self.small is not None and len(hashes):
            at, items = self._look_up(self.small, hashes)
            add(np.searchsorted(begin, at, "right") - 1, items)
        if not self.classes or not len(hashes):
            return found
        # minima of the narrowest windows; those of wider ones are minima of these
        narrow = next(iter(self.classes))
        n_windows = -(-sizes // narrow)
        inner = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        owner = np.repeat(np.arange(len(sizes)), n_windows)
        starts = begin[owner] + inner * narrow
        groups = {width: np.flatnonzero(inner % (width // narrow) == 0) for width in self.classes}
        for k, salt in enumerate(self.salts):
            minima = np.minimum.reduceat(hashes * salt, starts)
            for width, tables in self.classes.items():
                at, items = self._look_up(tables[k], np.minimum.reduceat(minima, groups[width]))
                if len(at):
                    add(owner[groups[width][at]], items)
        return found

    def leaks(self, documents: list[list[bytes]]) -> Iterator[tuple[int, object, int, int]]:
        """(document, item id, shingles shared, shingles of the item)."""
        hashes, begin = shingle_hashes(documents, self.size)
        last, held = -1, set()
        for document, item in sorted(self.candidates(hashes, begin)):
            own, n = self.hashes[item], len(self.shingles[item])
            # equal shingles have equal hashes, so this count is never too low
            most = n - len(own) + int(np.isin(own, hashes[begin[document]:begin[document + 1]]).sum())
            if most < self.threshold * n:
                continue
            if document != last:
                last, held = document, shingles_of(documents[document], self.size)
            shared = len(self.shingles[item] & held)
            if shared >= self.threshold * n:
                yield document, self.ids[item], shared, n


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    block, chars = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, item_id, shared, item_shingles, containment): the items of
    ``items`` (item_id, text) that documents contain.

    The items are the query set: they are searched for in blocks of
    ``BLOCK_CHARS`` characters, each in one pass over the documents. Items with
    fewer words than a shingle, null texts and empty tables match nothing;
    repeated rows on either side each give their own rows.
    """
    ship_package(docs.sparkSession)
    # ids travel as strings, since pandas turns integers beside a null into floating-point numbers
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` string, item_id string, shared long, item_shingles long, containment double"
    types = {id_col: docs.schema[id_col].dataType, "item_id": items.schema["item_id"].dataType}

    def search(block: list[tuple[object, str | None]]) -> DataFrame:
        shared_items = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared_items.value, shingle_words, threshold)
            names = [id_col, "item_id", "shared", "item_shingles", "containment"]
            for batch in batches:
                ids, documents, n_words = [], [], 0
                rows = []
                for i, (own, text) in enumerate(zip(batch["id"], batch["text"], strict=True), 1):
                    ids.append(own)
                    documents.append(words_of(text))
                    n_words += len(documents[-1])
                    if n_words >= BATCH_WORDS or i == len(batch):
                        rows += [(ids[d], item, shared, n, shared / n)
                                 for d, item, shared, n in index.leaks(documents)]
                        ids, documents, n_words = [], [], 0
                yield pd.DataFrame(rows, columns=names)

        found = source.mapInPandas(scan, schema)
        return found.withColumns({name: found[name].cast(own) for name, own in types.items()})

    blocks = _blocks(items.select(F.col("item_id").cast("string").alias("item_id"), "text"))
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return search(first)
    # with several blocks, each one's result is written before the next is read
    found = materialize(search(first), "leaks").unionByName(materialize(search(second), "leaks"))
    for block in blocks:
        found = found.unionByName(materialize(search(block), "leaks"))
    return found
