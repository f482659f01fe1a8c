import math
import random

import pytest
from pyspark.sql import functions as F

from twinscan.llm import top_k as module
from twinscan.llm.top_k import top_k


def plain_top_k(rows, step, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("limits", [(2048, 4096, 512), (16, 9, 8)])
def test_matches_all_products(spark, monkeypatch, limits):
    for name, value in zip(("HEAD_ROWS", "QUERY_ROWS", "BLOCK_ROWS"), limits, strict=True):
        monkeypatch.setattr(module, name, value)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) * rng.choice([0.1, 1, 3]) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, rows[20][1]) for i in range(60)]   # ties
    rows += [(500, None), (501, [None] * 12), (502, [float("nan")] * 12), (504, [float("inf")] + [0.0] * 11),
             (505, [0.0] * 12), (510, [1.0, 2.0]), (520, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(df.withColumn("score", F.lit("x")), F.col("vec_id") % 5 == 0, k=7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert set(map(tuple, got.collect())) == plain_top_k(rows, 5, 7)


def test_few_candidates_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    assert set(map(tuple, top_k(df, F.col("vec_id") == 0, k=5).collect())) == {(0, 1, 1, 64 * 128), (0, 2, 2, -64 * 64)}
    assert top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert top_k(df, F.lit(False)).count() == 0
