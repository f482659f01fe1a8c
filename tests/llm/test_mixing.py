from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from twinscan.llm.mixing import CURRICULUM, due, plan_mix, training_order


def expected_targets(sizes, weights=(5, 2, 1), budget=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = budget * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        shares = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / shares for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def corpus():
    rows = []
    for i in range(900):
        source = "hot" if i % 3 == 0 else [None, "a", "B", "é", "\U0001F600", "￮"][i % 6]
        rows.append((i, None if i % 50 == 0 else "w " * (i % 37), source))
    return [*rows, (1000, "long " * 5000, "B"), (1001, "", "empty")]


def test_words_taken_meet_the_targets(spark):
    rows = corpus()
    plan = plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    taken = defaultdict(int)
    assert len(plan) == len(rows)
    for r in plan:
        source = r.row.source
        words = [t["words"] for t in r.takes]
        assert sum(words) <= 2 * r["size"] and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert all(0 <= t["position"] <= 1 for t in r.takes)
        taken[source] += sum(words)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1


def test_reruns_agree(spark):
    df = spark.createDataFrame(corpus(), "doc_id long, text string, source string")
    a, b = (sorted((r.row.doc_id, str(r.takes)) for r in plan_mix(x).collect()) for x in (df, df.repartition(9)))
    assert a == b


def test_due_inverts_the_integrated_schedule(spark):
    for curve in CURRICULUM + (((0.0, 0.0), (0.3, 2.0), (1.0, 0.0)),):
        def delivered(t, curve=curve):
            out = 0.0
            for (x0, y0), (x1, y1) in zip(curve, curve[1:], strict=False):
                x = min(max(t, x0), x1)
                out += (x - x0) * (y0 + y0 + (y1 - y0) * (x - x0) / (x1 - x0)) / 2
            return out

        for share, t in spark.range(101).select(F.col("id") / 100, due(F.col("id") / 100, curve)).collect():
            assert delivered(t) / delivered(1.0) == pytest.approx(share, abs=1e-9)


def test_sources_follow_their_curves(spark):
    rows = [(i, "w w w", source) for i, source in enumerate(["a", "b", "c"] * 400)]
    order = [r.source for r in training_order(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    half = len(order) // 2
    assert order[:half].count("a") > 1.3 * order[half:].count("a")
    assert order[:half].count("c") < order[half:].count("c")


def test_rows_without_words_are_left_out(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "x", "a"), (3, "x", "a")],
                               "doc_id long, text string, source string")
    assert {r.doc_id for r in training_order(df).collect()} == {3}
    assert training_order(df.where("doc_id < 3")).count() == 0
    assert plan_mix(df.where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError):
        plan_mix(df, budget=3.0)
