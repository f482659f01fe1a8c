"""Periodic runs of words: stretches that repeat the same words over and over.

Scraped pages and failed generations hold passages such as menus or phrases
written dozens of times on end. A run with period q is a stretch in which
words q apart are equal; it is reported if it is long enough and holds at
least three periods.

Runs are found scale by scale. At scale L the words are cut into blocks of L,
and each block is compared with the words L to 2 L after it at every distance
at once: the sums of squared differences between word numbers come from one
convolution, and a sum of zero means that the block occurs there again. Any
run with such a period contains a block whose copy also lies in the run, so
none is missed. Each match is then checked and extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from twinscan.session import ship_package

#: The convolution is exact modulo this prime; 3 generates its residues, so it has roots of every order up to 2^16.
PRIME = 65537
#: A run holds at least this many words.
MIN_WORDS = 24
#: A run holds at least this many periods.
MIN_PERIODS = 3
#: Blocks have 8 to 2^15 words, so that a block and the window after it fit the longest transform.
SHORTEST_BLOCK, LONGEST_BLOCK = 8, 1 << 15
#: Words of short texts that are searched together.
TOGETHER_WORDS = 1 << 17
#: Matrix elements held at once.
CHUNK = 1 << 20


def _residue(values: np.ndarray) -> np.ndarray:
    """``values`` modulo PRIME, between minus and plus half of it; zero stays exact."""
    return values - np.rint(values * (1 / PRIME)) * PRIME


@cache
def _powers(rows: int, columns: int, order: int, inverse: bool) -> np.ndarray:
    """The powers i * j of a root of unity of the given order."""
    root = pow(3, (PRIME - 1) // order * (-1 if inverse else 1), PRIME)
    table = np.array([pow(root, i, PRIME) for i in range(order)], float)
    return _residue(table[np.outer(np.arange(rows), np.arange(columns)) % order])


def number_transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, without the factor 1 / n of
    the inverse. Rows are as long as a power of two. All sums stay below 2^53,
    so floating-point products are exact."""
    n = values.shape[-1]
    if n <= 32:
        return _residue(values @ _powers(n, n, n, inverse))
    inner = 1 << (n.bit_length() // 2)
    outer = n // inner
    columns = np.ascontiguousarray(values.reshape(-1, outer, inner).swapaxes(1, 2))
    twisted = _residue(number_transform(columns, inverse) * _powers(inner, outer, n, inverse))
    rows = number_transform(np.ascontiguousarray(twisted.swapaxes(1, 2)), inverse)
    return rows.swapaxes(1, 2).reshape(values.shape)


def block_matches(words: np.ndarray, starts: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again ``nearest`` to ``nearest`` +
    ``size`` - 1 words later: their starts and distances. A sum that is a
    multiple of PRIME by chance gives a false match."""
    found = [np.empty((0, 2), np.int64)]
    scale = _residue(np.array(-2.0 * pow(2 * size, -1, PRIME)))
    for some in np.array_split(starts, len(starts) * 2 * size // CHUNK + 1):
        block = _residue(words[some[:, None] + np.arange(size)].astype(float))
        window = _residue(words[some[:, None] + nearest + np.arange(2 * size)].astype(float))
        spectrum = _residue(number_transform(np.pad(block, ((0, 0), (0, size))), inverse=True) * number_transform(window))
        products = _residue(number_transform(spectrum, inverse=True)[:, :size] * scale)
        squares = np.cumsum(np.pad(window * window, ((0, 0), (1, 0))), axis=1)
        sums = (block * block).sum(axis=1)[:, None] + squares[:, size:2 * size] - squares[:, :size] + products
        row, distance = np.nonzero(_residue(sums) == 0)
        found.append(np.stack([some[row], distance + nearest], axis=1))
    start, distance = np.concatenate(found).T
    return start[distance > 0], distance[distance > 0]


def _equal_words(words: np.ndarray, first: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many of up to ``size`` words, from ``first`` on in direction
    ``step``, equal the word ``distance`` later, until one does not."""
    counts = [np.empty(0, np.int64)]
    for some in np.array_split(np.arange(len(first)), len(first) * size // CHUNK + 1):
        place = first[some, None] + step * np.arange(size)
        same = (words[place] == words[place + distance[some, None]]) & (place >= 0)
        counts.append(np.where(same.all(axis=1), size, same.argmin(axis=1)))
    return np.concatenate(counts)


def _inside(start: np.ndarray, end: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether a stretch lies within one of the ``runs`` (start, end, period)."""
    if not len(runs):
        return np.zeros(len(start), bool)
    runs = runs[np.argsort(runs[:, 0])]
    before = np.searchsorted(runs[:, 0], start, side="right")
    return (before > 0) & (np.maximum.accumulate(runs[:, 1])[before - 1] >= end)


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) in texts laid end to end, by start, then period.

    ``words`` numbers equal words alike; text i stops before position
    ``ends[i]``, where a number stands that occurs nowhere else.
    """
    lengths = np.diff(ends, prepend=-1) - 1
    longest = int(lengths.max(initial=0))
    runs = np.empty((0, 3), np.int64)
    size, nearest = SHORTEST_BLOCK, 0
    # numbers of their own after the last text, for windows that reach beyond it
    words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(3 * min(longest + 8, LONGEST_BLOCK))])
    while MIN_PERIODS * nearest <= longest and longest >= MIN_WORDS:
        starts = np.arange(0, ends[-1], size)
        text = np.searchsorted(ends, starts, side="right")
        room = (starts + size + nearest <= ends[text]) & (lengths[text] >= max(MIN_WORDS, MIN_PERIODS * nearest))
        start, distance = block_matches(words, starts[room], size, nearest)
        # within a run, all other periods are multiples of its own
        new = ~_inside(start, start + size + distance, runs[runs[:, 2] <= size])
        start, distance = start[new], distance[new]
        true = _equal_words(words, start, distance, size, 1) == size
        order = np.lexsort((start[true], distance[true]))
        start, distance = start[true][order], distance[true][order]
        # neighbouring blocks that match at one distance belong together
        opens = np.ones(len(start), bool)
        opens[1:] = (np.diff(distance) != 0) | (np.diff(start) != size)
        closes = np.roll(opens, -1)
        left, right, period = start[opens], start[closes] + size, distance[opens]
        left = left - _equal_words(words, left - 1, period, size, -1)
        right = right + _equal_words(words, right, period, size, 1) + period
        long_enough = right - left >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs = np.concatenate([runs, np.stack([left, right, period], axis=1)[long_enough]])
        # a stretch that also has a multiple of its period keeps the smallest
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
        if nearest:
            size = min(2 * size, LONGEST_BLOCK)
        nearest = nearest + LONGEST_BLOCK if nearest >= LONGEST_BLOCK else size
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
    """Each text's runs, as starts, lengths and periods, and its words without their repeats."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    flat = np.empty(int(lengths.sum()), object)
    flat[:] = [w for t in texts for w in t]
    numbers, distinct = pd.factorize(flat)
    words = np.empty(len(flat) + len(texts), np.int64)
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside], words[ends] = numbers, len(distinct) + np.arange(len(texts))
    runs = find_runs(words, ends)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    bounds = np.searchsorted(runs[:, 0], [0, *(ends + 1)])
    for i, text in enumerate(texts):
        own, first = runs[bounds[i]:bounds[i + 1]], ends[i] - lengths[i]
        if len(own):
            text = [w for w, keep in zip(text, kept[first:ends[i]], strict=True) if keep]
        yield own[:, 0] - first, own[:, 1] - own[:, 0], own[:, 2], b" ".join(text).decode()


def search_texts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
    """``_search`` for any number of texts, short ones together."""
    waiting, n_words = [], 0
    for text in texts:
        waiting.append((text or "").encode().split())   # bytes are split at ASCII white space only
        n_words += len(waiting[-1])
        if n_words >= TOGETHER_WORDS:
            yield from _search(waiting)
            waiting, n_words = [], 0
    if waiting:
        yield from _search(waiting)


def periodic_runs(spark: SparkSession, text: Column) -> Column:
    """struct(runs, collapsed): the periodic runs of a text, and its words
    without those that only repeat a run's first period.

    Words are separated by ASCII white space and numbered from 0. ``runs``
    lists (start, length, period) by start, then period; ``collapsed`` joins
    the remaining words by single spaces. A null or empty text has no runs and
    collapses to an empty string. Texts are searched whole; beyond about
    200,000 words the time for a text grows with the square of its length.
    """
    ship_package(spark)

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(search_texts(texts)), columns=["starts", "lengths", "periods", "collapsed"], dtype=object)

    # "non-deterministic" keeps Spark from searching again for every use of the result
    return search.asNondeterministic()(text)


def run_list(found: Column) -> Column:
    """The runs of a ``periodic_runs`` result as array<struct<start, length, period>>."""
    return F.arrays_zip(found["starts"].alias("start"), found["lengths"].alias("length"), found["periods"].alias("period"))
