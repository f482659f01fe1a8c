"""Text expressions: character shingles, words and word n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that separates words: space, tab, LF, CR, form feed, vertical tab
WORD_SEPARATORS = " \t\n\r\f\v"
WORD_PATTERN = r"[^ \t\n\r\f\u000B]+"


def shingle_pattern(k: int, include_last: bool = False) -> str:
    """Regex whose group 1 is every window of ``k`` code points.

    The final consuming ``.`` steps one code point at a time, so surrogate
    pairs are never split. In reference mode one more code point must follow
    the window, which leaves out the last window of the text.
    """
    if include_last:
        return "(?s)(?=(.{%d}))." % k
    return "(?s)(?=(.{%d}).)." % k


def char_shingles(text: Column, k: int, include_last: bool = False) -> Column:
    """Array of the ``k``-character windows of ``text`` at stride 1, repeats kept."""
    return F.regexp_extract_all(text, F.lit(shingle_pattern(k, include_last)), 1)


def words(text: Column) -> Column:
    """Array of maximal runs of non-white-space characters, case kept."""
    return F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), 1)


def word_ngrams(text: Column, n: int) -> Column:
    """Array of all windows of ``n`` consecutive words, each joined by one space.

    One regex pass: at every word start a lookahead captures that word and
    the next ``n - 1``; white-space runs inside a window become one space."""
    # in Java regexes \s is exactly the ASCII white space above
    pattern = r"(?<!\S)(?=(\S+(?:\s+\S+){%d}))\S+" % (n - 1)
    raw = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.transform(raw, lambda g: F.regexp_replace(g, r"\s+", " "))
