"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities, which a forward pass computes; that of a
text is the product over its words. The piece probabilities are fitted by
expectation maximisation, whose expected counts come from the same pass run
forward and backward.

Words are runs of letters, in lower case, with a space ahead. They are handled
as UTF-8 bytes; every single byte is a piece, so each word has a segmentation.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscan.session import ship_package

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}+")
#: Bytes of a word that are segmented together; longer runs of letters are cut.
MAX_BYTES = 48
#: Scales each byte's probability, so that products stay within floating point.
BYTE_SCALE = 16.0
#: Words kept with their scores by each worker before it starts anew.
CACHE_WORDS = 300_000
#: Characters of text scored together.
BLOCK_CHARS = 2_000_000
# ASCII characters that are no letters separate words; white space is what split() cuts at
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def read_pieces(path: str) -> list[bytes]:
    """Lower-case pieces of a rank file with lines of a base64 piece and its
    rank, and all single bytes."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    fit = re.compile(rb" ?[a-z\x80-\xff]*")
    return [bytes([b]) for b in range(256)] + sorted({p for p in pieces if len(p) > 1 and fit.fullmatch(p)})


class Segmenter:
    """Forward and backward passes over all segmentations of many words."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        used = sorted({b for c in children for b in c})
        self.column = np.zeros(256, np.int64)
        self.column[used] = np.arange(len(used))
        self.next = np.full((len(children), len(used)), -1, np.int32)
        for node, own in enumerate(children):
            for byte, child in own.items():
                self.next[node, self.column[byte]] = child
        self.ends = np.array(ends)
        self.lengths = np.array([len(p) for p in pieces])

    def edges(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Every piece in every word: (word, end within it, piece), by end and
        word; and the words' lengths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = self.column[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        local = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, node, length, found = np.arange(len(text)), np.zeros(len(text), np.int64), 0, []
        while len(at):
            node = self.next[node, text[at + length]]
            length += 1
            alive = node >= 0
            at, node = at[alive], node[alive]
            piece = self.ends[node]
            full = piece >= 0
            found.append((owner[at[full]], local[at[full]] + length, piece[full]))
            more = local[at] + length < sizes[owner[at]]
            at, node = at[more], node[more]
        word, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((word, end))
        return word[order], end[order], piece[order], sizes

    def forward(self, edges: tuple[np.ndarray, ...], weight: np.ndarray) -> np.ndarray:
        """Scaled probability of each word's first 0, 1, ... bytes, summed
        over all segmentations; ``weight`` has a row for each piece."""
        word, end, piece, sizes = edges
        sums = np.zeros((len(sizes), int(sizes.max()) + 1, weight.shape[1]))
        sums[:, 0] = 1
        bounds = np.searchsorted(end, np.arange(1, sums.shape[1] + 1))
        for t, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
            terms = sums[word[a:b], t - self.lengths[piece[a:b]]] * weight[piece[a:b]]
            first = np.flatnonzero(np.diff(word[a:b], prepend=-1))
            sums[word[a:b][first], t] = np.add.reduceat(terms, first)
        return sums

    def expected_counts(self, edges: tuple[np.ndarray, ...], weight: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur ``times`` often."""
        word, end, piece, sizes = edges
        ahead = self.forward(edges, weight)
        behind = np.zeros_like(ahead)
        behind[np.arange(len(sizes)), sizes] = 1
        bounds = np.searchsorted(end, np.arange(1, ahead.shape[1] + 1))
        for t in range(ahead.shape[1] - 1, 0, -1):
            a, b = bounds[t - 1:t + 1]
            np.add.at(behind, (word[a:b], t - self.lengths[piece[a:b]]),
                      behind[word[a:b], t] * weight[piece[a:b]])
        uses = (ahead[word, end - self.lengths[piece]] * weight[piece] * behind[word, end])[:, 0]
        whole = ahead[np.arange(len(sizes)), sizes, 0]
        return np.bincount(piece, uses * (times / whole)[word], len(self.lengths))


@dataclass
class LanguageModel:
    """Piece probabilities (a row for each piece, a column for each language)."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray
    _state: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_state": {}}

    def _score_new(self, tokens: list[bytes]) -> np.ndarray:
        """Log probability of each token's words by language, and whether it has a letter."""
        state = self._state
        if "segmenter" not in state:
            state["segmenter"] = Segmenter(self.pieces)
            state["weight"] = self.probabilities * BYTE_SCALE ** state["segmenter"].lengths[:, None]
        parts, owner = [], []
        for i, token in enumerate(tokens):
            for word in WORD.findall(token.decode()):
                for part in cut_word(word):
                    parts.append(part)
                    owner.append(i)
        out = np.zeros((len(tokens), len(self.languages) + 1))
        for a in range(0, len(parts), 4096):
            block = parts[a:a + 4096]
            edges = state["segmenter"].edges(block)
            sizes = edges[3]
            sums = state["segmenter"].forward(edges, state["weight"])[np.arange(len(block)), sizes]
            logs = np.log(sums) - (sizes * np.log(BYTE_SCALE))[:, None]
            np.add.at(out, np.array(owner[a:a + 4096]), np.column_stack([logs, np.ones(len(block))]))
        return out

    def score(self, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
        """(languages, posterior probabilities of these) of whole texts. A model
        without languages gives null for texts with a letter."""
        state = self._state
        total = np.zeros((len(texts), len(self.languages) + 1))
        start = 0
        while start < len(texts):
            stop, chars, tokens = start, 0, []
            while stop < len(texts) and (stop == start or chars < BLOCK_CHARS):
                text = texts[stop] or ""
                tokens.append(text.lower().encode().translate(_SEPARATORS).split())
                chars, stop = chars + len(text), stop + 1
            if len(state.get("rows", ())) > CACHE_WORDS:
                state.pop("rows")
            rows = state.setdefault("rows", {})
            if not rows:
                state["logs"] = np.zeros((0, total.shape[1]))
            new = sorted({t for own in tokens for t in own}.difference(rows))
            if new:
                rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
                state["logs"] = np.concatenate([state["logs"], self._score_new(new)])
            for i, own in enumerate(tokens, start):
                if own:
                    total[i] = state["logs"][np.fromiter(map(rows.__getitem__, own), np.int64, len(own))].sum(axis=0)
            start = stop
        logs, has_letter = total[:, :-1], total[:, -1] > 0
        if not self.languages:
            return [None if ok else UNDETERMINED for ok in has_letter], np.zeros(len(texts))
        best = logs.argmax(axis=1)
        chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter, strict=True)],
                np.where(has_letter, chance, 0.0))


def cut_word(word: str) -> Iterator[bytes]:
    """A word as bytes with a space ahead, cut every MAX_BYTES."""
    data = b" " + word.encode()
    return (data[i:i + MAX_BYTES] for i in range(0, len(data), MAX_BYTES))


def fit_pieces(segmenter: Segmenter, words: dict[str, int], rounds: int = 4, smoothing: float = 0.02) -> np.ndarray:
    """Piece probabilities of one language from its words' counts."""
    counts: dict[bytes, int] = {}
    for word, n in words.items():
        for part in cut_word(word):
            counts[part] = counts.get(part, 0) + n
    parts = sorted(counts)
    blocks = [(segmenter.edges(parts[i:i + 4096]), np.array([counts[p] for p in parts[i:i + 4096]], float))
              for i in range(0, len(parts), 4096)]
    scale = BYTE_SCALE ** segmenter.lengths
    chance = np.full(len(scale), 1 / len(scale))
    for _ in range(rounds):
        uses = sum((segmenter.expected_counts(edges, (chance * scale)[:, None], times) for edges, times in blocks),
                   np.zeros(len(scale)))
        chance = (uses + smoothing) / (uses.sum() + smoothing * len(uses))
    return chance


def fit_languages(labelled: DataFrame, vocabulary: str, rows_per_language: int = 500,
                  words_per_language: int = 20_000) -> LanguageModel:
    """A model of every language in ``labelled`` (doc_id, text, lang).

    It is fitted on ``rows_per_language`` whole texts of each language, chosen
    by a hash of their id, and on their ``words_per_language`` most frequent
    words. Rows whose text or language is null are left out; if none remains
    with a word, the model knows no language. ``vocabulary``
    is the path of a rank file, read where this function is called.
    """
    chosen = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")).alias("n"))
              .where(F.col("n") <= rows_per_language).select("doc_id", "lang"))
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    words = (texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
             .where(F.col("rank") <= words_per_language))
    by_language: dict[str, dict[str, int]] = {}
    for lang, word, n, _ in words.toLocalIterator():
        by_language.setdefault(lang, {})[word] = n
    pieces = read_pieces(vocabulary)
    segmenter = Segmenter(pieces)
    languages = sorted(by_language)
    return LanguageModel(languages, pieces, np.column_stack(
        [np.empty((len(segmenter.lengths), 0)), *[fit_pieces(segmenter, by_language[lang]) for lang in languages]]))


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> F.Column:
    """(lang string, score double) of a text column of ``docs``.

    ``lang`` is 'und' with score 0 if the text is null or has no letter; else
    it is the likeliest language, with its probability among the languages. A
    model that knows no language gives null.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.score(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    return F.pandas_udf(predict, "lang string, score double").asNondeterministic()(F.col(text_col))
