"""Passages of lines that two texts have in common."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinscan.functions.common_runs import longest_common_runs

LINE_END = "\r\n|\n|\r"
BLANKS = " \t"
#: Shorter runs of common lines are no passage.
MIN_LINES = 3


def distinct_lines(text: Column) -> Column:
    """The distinct lines of ``text`` without spaces and tabs at their ends;
    lines then empty are left out."""
    lines = F.transform(F.split(text, LINE_END), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.array_distinct(F.filter(lines, lambda line: line != ""))


def _numbered(text: str) -> tuple[list[int], list[str]]:
    """Numbers (from 1) and contents of the lines that are not blank."""
    lines = [(i, line.strip(BLANKS)) for i, line in enumerate(re.split(LINE_END, text), 1)]
    return [i for i, line in lines if line], [line for _, line in lines if line]


def common_passages(text_a: str, text_b: str) -> list[tuple[int, int, int]]:
    """(first line in a, first line in b, number of lines) of the passages that
    two texts share, the longest first; no line is in two of them."""
    numbers_a, a = _numbered(text_a)
    numbers_b, b = _numbered(text_b)
    number: dict[str, int] = {}
    codes = [np.array([number.setdefault(line, len(number)) for line in lines], np.int64) for lines in (a, b)]
    return [(numbers_a[i], numbers_b[j], n) for i, j, n in longest_common_runs(*codes, MIN_LINES)]
