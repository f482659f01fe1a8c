"""Finding secrets in text: known formats, and passwords by their guess cost.

Three kinds are found by their format alone: values assigned to names such as
``password`` (assign), access key ids (access) and long hexadecimal strings
(hex). Passwords have no format. They are looked for where people write them
down, after words such as ``password`` or ``login``, and kept if they are hard
to guess: a dynamic programme finds the cheapest way to build the value from
words of a ranked vocabulary, dates, repeats, keyboard walks and brute force,
and the product of the parts' guesses is the value's cost. ``changeme`` is
cheap, ``vT9$kq2!`` is not.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.session import ship_package

KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Places where a password may be written: a telling word, then the value. The
#: word may end a longer name (DB_PASSWORD, clientSecret), but not compass or spin.
CONTEXT = re.compile(r"""(?:(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?|login|auth)"""
                     r"""|(?<![A-Za-z])(?ai:pass|pin)|(?<=[a-z])(?:Pass|Pin))\b["']?"""
                     r"""(?:\x20*[:=]\x20*|\x20+(?ai:is|was|=>|->)\x20+)["']?([^\s"'<>]{6,})""")
#: Decimal logarithm of the guesses from which a value counts as a secret.
MIN_GUESSES = 8.0
#: Characters that the programme looks back over for one part of a value.
LONGEST_PART = 32
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?a:(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d)")
# guesses, as decimal logarithms
DATE_COST = math.log10(365 * 100)
WALK_COST = math.log10(sum(map(len, KEY_ROWS)) * 4)   # a key to start from and a way to go
PLACES = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}


def read_words(path: str) -> dict[str, float]:
    """Words of three letters or more of a rank file (a base64 piece and its
    rank on each line), each with the logarithm of its guesses."""
    words: dict[str, float] = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                piece, rank = line.split()
                word = base64.b64decode(piece).decode(errors="ignore").strip().lower()
                if len(word) >= 3 and word.isalpha():
                    words.setdefault(word, math.log10(int(rank) + 1))
    return words


def _character_cost(c: str) -> float:
    # the size of the alphabet that a guesser has to try for this character
    return math.log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def guess_cost(value: str, words: dict[str, float]) -> float:
    """Decimal logarithm of the guesses of the cheapest segmentation."""
    n = len(value)
    lower = value.lower() if len(value.lower()) == n else value
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if value[i].isdigit() and (found := DATE.match(value, i)):
            dates.setdefault(found.end(), []).append(i)
    best = [0.0] * (n + 1)
    repeat = walk = 0   # where the run that ends here began
    step = None
    for end in range(1, n + 1):
        here = best[end - 1] + _character_cost(value[end - 1])
        for start in range(max(0, end - LONGEST_PART), end - 2):
            cost = words.get(lower[start:end])
            if cost is not None:
                capitals = sum(c.isupper() for c in value[start:end])
                variants = 0 if not capitals else 0.3 if capitals in (1, end - start) else capitals * 0.3
                here = min(here, best[start] + cost + variants)
        for start in dates.get(end, ()):
            here = min(here, best[start] + DATE_COST)
        if end > 1:
            if value[end - 1] != value[end - 2]:
                repeat = end - 1
            a, b = PLACES.get(lower[end - 2]), PLACES.get(lower[end - 1])
            move = (b[0] - a[0], b[1] - a[1]) if a and b else None
            if move is None or max(map(abs, move)) != 1 or move != step:
                walk = end - 2 if move and max(map(abs, move)) == 1 else end - 1
            step = move
        if end - repeat >= 3:
            here = min(here, best[repeat] + _character_cost(value[repeat]) + math.log10(end - repeat))
        if end - walk >= 3:
            here = min(here, best[walk] + WALK_COST + math.log10(end - walk))
        best[end] = here
    return best[n]


def find_spans(text: str, words: dict[str, float]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and then by kind as in KINDS.

    A password is listed beside secrets found by format that cover only a part of it.
    """
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    known = list(found)
    at = 0
    while m := CONTEXT.search(text, at):
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)"))
        listed = any(a <= start and end <= b for a, b, _ in known)
        secret = listed or end - start >= 6 and guess_cost(text[start:end], words) >= MIN_GUESSES
        if secret and not listed:
            found.append((start, end, 3))
        at = end if secret else start   # what is no secret may be a telling word, as in "login: password = ..."
    return [(a, b, KINDS[kind]) for a, b, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, spans) for every row: an array of (start, end, kind) in code
    points, end exclusive, and ``format_sha256``, the SHA-256 of the written
    list of those found by format.

    Null and empty texts have no spans. Rows with null or repeated ids each
    give their own row. ``vocabulary`` is the path of a rank file, read where
    this function is called.
    """
    ship_package(docs.sparkSession)
    words = docs.sparkSession.sparkContext.broadcast(read_words(vocabulary))

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [find_spans(t, words.value) if t else [] for t in texts]
            yield pd.DataFrame({
                "spans": [[{"start": a, "end": b, "kind": kind} for a, b, kind in own] for own in spans],
                "format_sha256": [hashlib.sha256(written([s for s in own if s[2] != "password"]).encode()).hexdigest()
                                  for own in spans]})

    scanned = F.pandas_udf(scan, "spans array<struct<start: long, end: long, kind: string>>, format_sha256 string")
    return docs.select(F.col(id_col), scanned.asNondeterministic()(F.col(text_col)).alias("found")).select(
        id_col, "found.*")
