import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from twinscan.llm.jobs import MULTILINGUAL_VOCABULARY, predicted_languages, vocabulary_path
from twinscan.llm.language_id import LanguageModel, Segmenter, fit_languages, fit_pieces, language_column

PIECES = [b" ", b"a", b"b", b"c", b" a", b"ab", b"bc", b"abc", b" abc", b"ca"]


def all_segmentations(word):
    if not word:
        yield []
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            for rest in all_segmentations(word[len(piece):]):
                yield [i, *rest]


def test_forward_pass_sums_all_segmentations():
    rng = random.Random(3)
    segmenter = Segmenter(PIECES)
    chance = np.array([[rng.random(), rng.random()] for _ in PIECES])
    words = [b" " + bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 7))) for _ in range(50)]
    edges = segmenter.edges(words)
    sums = segmenter.forward(edges, chance)
    for i, word in enumerate(words):
        for column in (0, 1):
            expected = sum(math.prod(chance[p, column] for p in own) for own in all_segmentations(word))
            assert sums[i, len(word), column] == pytest.approx(expected)


def test_expected_counts_weigh_all_segmentations():
    segmenter = Segmenter(PIECES)
    chance = np.linspace(0.1, 1, len(PIECES))
    words, times = [b" abcab", b" a", b" cab"], np.array([2.0, 1.0, 5.0])
    got = segmenter.expected_counts(segmenter.edges(words), chance[:, None], times)
    expected = np.zeros(len(PIECES))
    for word, n in zip(words, times, strict=True):
        ways = [(math.prod(chance[p] for p in own), own) for own in all_segmentations(word)]
        for weight, own in ways:
            for p in own:
                expected[p] += n * weight / sum(w for w, _ in ways)
    assert got == pytest.approx(expected)


def test_fitting_raises_the_likelihood():
    segmenter = Segmenter(PIECES)
    words = {"abc": 50, "ab": 10, "ca": 3, "b" * 100: 1}

    def likelihood(chance):
        own = [w for w in words if len(w) < 40]
        sums = segmenter.forward(segmenter.edges([b" " + w.encode() for w in own]), chance[:, None])
        return sum(words[w] * math.log(sums[i, len(w) + 1, 0]) for i, w in enumerate(own))

    fits = [fit_pieces(segmenter, words, rounds) for rounds in (1, 2, 4)]
    assert all(f.sum() == pytest.approx(1) for f in fits)
    assert likelihood(fits[0]) < likelihood(fits[1]) < likelihood(fits[2])


def test_texts_without_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "die Katze und der Hund", "de"), (3, None, "en"), (4, "text", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                          vocabulary_path(MULTILINGUAL_VOCABULARY))
    assert model.languages == ["de", "en"]
    texts = [None, "", " 12 %%%", "— «42» ½ ² ①", "The DOG", "und«Katze»", "x" * 5000, "the and " * 200_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.found for r in df.select("doc_id", language_column(df, model).alias("found")).orderBy("doc_id").collect()]
    assert [r.lang for r in got[:6]] == ["und"] * 4 + ["en", "de"] and got[7].lang == "en"
    assert [r.score for r in got[:4]] == [0.0] * 4 and all(0 < r.score <= 1 for r in got[4:])
    assert df.limit(0).select(language_column(df, model)).count() == 0
    # without labels no language is known, but texts without a letter still are
    empty = fit_languages(df.withColumn("lang", F.lit(None).cast("string")), vocabulary_path(MULTILINGUAL_VOCABULARY))
    got = [r.found for r in df.select("doc_id", language_column(df, empty).alias("found")).orderBy("doc_id").collect()]
    assert [tuple(r) for r in got] == [("und", 0.0)] * 4 + [(None, 0.0)] * 4


def test_scores_do_not_depend_on_what_was_scored_before():
    pieces = [bytes([b]) for b in range(256)] + [b" ab"]
    chance = np.full((257, 2), 1 / 257)
    chance[-1] = 0.5, 0.1
    texts = ["ab ba", "ba", "ab, ab!", None]
    one = LanguageModel(["x", "y"], pieces, chance)
    together = one.score(texts)
    again = [one.score([t]) for t in texts]
    assert together[0] == [a[0][0] for a in again]
    assert together[1] == pytest.approx(np.array([a[1][0] for a in again]))


def test_held_out_accuracy(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet").where("lang is not null and text is not null")
    right = predicted_languages(spark, data).where("held_out").join(docs, "doc_id")
    n, hits = right.agg(F.count("*"), F.count_if(F.col("lang_pred") == F.col("lang"))).first()
    assert n > 100 and hits / n > 0.98
