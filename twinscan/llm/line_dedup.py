"""Removing passages of several lines that are repeated across a corpus.

Chunks are cut by content, so a passage holds the same ones wherever it stands.
A rolling hash over the hashes of neighbouring lines marks where chunks may
end. From every line that is not blank one chunk goes on to the first such mark,
and one ends as soon as it is long enough, which also catches passages too short
to hold a mark. The first is left out where chunks of the second kind hold all its lines. A chunk has two lines or more and a least number of words:
without that, lines like ``else:`` and ``return None`` would be cut out of code
that has nothing else in common. Chunks that occur more than once in the corpus
are kept at their first occurrence, and their lines are removed elsewhere. Of
each removed line an earlier copy remains.

Only hashes are compared for all chunks. The texts of chunks whose hash occurs
more than once are then compared byte by byte, so a chance collision removes
nothing. Which hashes these are is kept in a bit table of fixed size; a table
that fills up sends more texts to the comparison but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.session import materialize, ship_package

#: Bits of the table of repeated hashes, as a power of two.
TABLE_BITS = 25
#: Words that a chunk has at least.
MIN_WORDS = 20
#: Lines that the rolling hash covers.
ROLLED_LINES = 3
#: One line in so many ends chunks.
MARK_EVERY = 4
#: Lines after which a chunk that is long enough ends without a mark.
MOST_LINES_ON = 16

#: Odd, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2^64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def chunks(text: str | None, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start line, end line, hash) of each chunk, by start and end line."""
    if not text or "\n" not in text:
        return []
    numbers, hashes, words = [], [], [0]
    for i, line in enumerate(text.split("\n")):
        if n := len(line.split()):
            numbers.append(i)
            hashes.append(xxhash.xxh64_intdigest(line))
            words.append(words[-1] + n)
    n_lines = len(numbers)
    # sums of hash * BASE^line; a difference of two, moved back to power 0, is the hash of the lines between
    sums = np.zeros(n_lines + 1, np.uint64)
    np.cumsum(np.array(hashes, np.uint64) * _powers(BASE, n_lines)[:n_lines], out=sums[1:])
    back = _powers(pow(BASE, -1, 2**64), n_lines)

    ends = np.arange(1, n_lines + 1)
    first = np.maximum(ends - ROLLED_LINES, 0)
    rolled = (sums[ends] - sums[first]) * back[first]
    marks = ends[(rolled >> np.uint64(33)) % np.uint64(MARK_EVERY) == 0]

    starts = np.arange(n_lines)
    shortest = np.maximum(np.searchsorted(words, np.array(words[:-1]) + min_words), starts + 2)
    starts, shortest = starts[shortest <= n_lines], shortest[shortest <= n_lines]
    marked = np.minimum(np.append(marks, n_lines)[np.searchsorted(marks, shortest)], shortest + MOST_LINES_ON)
    # where a shortest chunk ends at the mark, those from the start on hold all lines up to it
    further = ~np.isin(marked, shortest)
    places = np.concatenate([np.stack([starts, shortest], axis=1), np.stack([starts[further], marked[further]], axis=1)])
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    found = (sums[places[:, 1]] - sums[places[:, 0]]) * back[places[:, 0]]
    return [(numbers[start], numbers[end - 1] + 1, own) for (start, end), own in zip(places.tolist(), found.tolist(), strict=True)]


def repeated_lines(found: list[tuple[int, tuple[int, int, int]]], kept: set[int]) -> set[int]:
    """The lines of those numbered chunks ``found`` whose number is not in ``kept``."""
    return {line for number, (start, end, _) in found if number not in kept for line in range(start, end)}


def _slot(chunk_hash: int) -> int:
    return chunk_hash & ((1 << TABLE_BITS) - 1)


def _is_set(table: np.ndarray, slot: int) -> bool:
    return bool(table[slot >> 3] >> (slot & 7) & 1)


def _repeated_table(found: DataFrame) -> np.ndarray:
    """Bit table of the hashes that occur more than once."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    repeated = found.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    # Spark builds bitmaps of 2^15 bits
    parts = (repeated.groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[part << 12:(part + 1) << 12] = np.frombuffer(bytes(bits), np.uint8)
    return table


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated chunks cut out of ``text_col``, and the column
    ``removed_lines`` (long). Chunks have several lines and ``min_words`` words.

    A chunk's first occurrence is the one in the document with the smallest
    id, and there the earliest. Null texts stay null and empty ones empty.
    Texts of one line are never changed. Rows that share an id count as one
    document, and rows with a null id stay as they are. A column of ``docs``
    that is named removed_lines is replaced.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.array([c[2] for t in batch["text"] for c in chunks(t, min_words)], np.uint64)
            yield pd.DataFrame({"hash": own.view(np.int64)})

    table = _repeated_table(texts.mapInPandas(hashes, "hash long"))
    repeated = docs.sparkSession.sparkContext.broadcast(table)

    def suspected(text: str | None) -> list[tuple[int, tuple[int, int, int]]]:
        """The chunks whose hash may be repeated, each with its number in the text."""
        return [(number, c) for number, c in enumerate(chunks(text, min_words)) if _is_set(repeated.value, _slot(c[2]))]

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, text in zip(batch["id"], batch["text"], strict=True):
                found = suspected(text)
                lines = text.split("\n") if found else []
                rows += [(own, number, "\n".join(lines[start:end])) for number, (start, end, _) in found]
            yield pd.DataFrame(rows, columns=["id", "number", "chunk"])

    id_type = docs.schema[id_col].dataType.simpleString()
    first = (texts.mapInPandas(suspects, f"id {id_type}, number long, chunk string")
             .groupBy("chunk").agg(F.min(F.struct("id", "number")).alias("first")))
    kept = materialize(first.select("first.*").groupBy("id").agg(F.collect_set("number").alias("kept")), "kept_chunks")

    def cut(text: pd.Series, kept_chunks: pd.Series) -> pd.DataFrame:
        out, removed = [], []
        for own, keep in zip(text, kept_chunks, strict=True):
            gone = repeated_lines(suspected(own), set() if keep is None else set(keep))
            if gone:
                own = "\n".join(line for i, line in enumerate(own.split("\n")) if i not in gone)
            out.append(own)
            removed.append(len(gone))
        return pd.DataFrame({"text": out, "removed": removed})

    cleaned = F.pandas_udf(cut, "text string, removed long").asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(kept, "id", "left")
    shown = rows.withColumn("own", F.when(F.col("id").isNotNull(), F.col("row")[text_col])).withColumn(
        "cut", cleaned("own", "kept"))
    columns = [F.when(F.col("id").isNull(), F.col("row")[c]).otherwise(F.col("cut.text")).alias(c)
               if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "removed_lines"]
    return shown.select(*columns, F.col("cut.removed").alias("removed_lines"))
