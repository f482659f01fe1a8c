"""Shared passages, rare lines, copy chains and set changes on made-up rows."""
import random
import re

import pytest

from twinscan.functions.passages import common_passages
from twinscan.operators.minhash import sign_texts
from twinscan.params import ScanParams
from twinscan.plans.history_jobs import compare_sets, look_up, store_index


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def plain_passages(text_a, text_b):
    """Search all pairs of places again for every passage."""
    a, b = ([(i, s.strip(" \t")) for i, s in enumerate(re.split("\r\n|\r|\n", t), 1) if s.strip(" \t")]
            for t in (text_a, text_b))
    used_a, used_b, out = set(), set(), []
    while True:
        best = (-2,)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n][1] == b[j + n][1]
                       and i + n not in used_a and j + n not in used_b):
                    n += 1
                best = min(best, (-n, i, j))
        if best[0] > -3:
            return out
        n, i, j = -best[0], *best[1:]
        out.append((a[i][0], b[j][0], n))
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))


def test_passages_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ("".join(rng.choice(["x", "y ", "\tz", "", "w"][:rng.randint(2, 5)]) + rng.choice(["\n", "\r\n", "\r"])
                        for _ in range(rng.randint(0, 25))) for _ in range(2))
        assert common_passages(a, b) == plain_passages(a, b)


def test_changes_between_two_runs(spark):
    def sets(*members):
        return spark.createDataFrame([(min(m), d) for m in members for d in m], "set_id long, doc_id long")

    old = sets([1, 2], [3, 4, 5, 6], [7, 8], [9, 10], [11, 12], [20, 21, 22, 23], [24, 25])
    new = sets([1, 2], [3, 4], [5, 6], [7, 8, 9, 10], [13, 14], [20, 21], [22, 23, 24, 25])
    assert rows(compare_sets(old, new)) == sorted([
        (1, 1, 2, 2, 2, "same"), (3, 3, 4, 2, 2, "split"), (3, 5, 4, 2, 2, "split"), (7, 7, 2, 4, 2, "merged"),
        (9, 7, 2, 4, 2, "merged"), (11, None, 2, 0, 0, "gone"), (None, 13, 0, 2, 0, "new"),
        (20, 20, 4, 2, 2, "split"), (20, 22, 4, 4, 2, "regrouped"), (24, 22, 2, 4, 2, "merged")], key=str)
    assert {r.change for r in compare_sets(old, old).collect()} == {"same"}
    assert rows(compare_sets(sets([1, 2]), sets([1, 2, 3])), "change") == [("changed",)]


def test_lookup_reads_the_stored_index_only(spark, tmp_dir):
    params = ScanParams(bands=20, rows=2)
    text = "for i in range(10): print(i * i)"
    stored = spark.createDataFrame([(1, text), (2, text), (3, text + " # squares"), (4, "QQQQWWWW")], "doc_id long, text string")
    store_index(sign_texts(stored, params), f"{tmp_dir}/index", params)
    index = spark.read.parquet(f"{tmp_dir}/index")
    files = spark.createDataFrame([(70, 2, text), (71, 9, text), (72, 9, "ab")], "upload_id long, doc_id long, text string")
    got = {(r.upload_id, r.match_doc_id): (r.n_bands, r.place) for r in look_up(files, index, params).collect()}
    assert set(got) == {(70, 1), (70, 3), (71, 1), (71, 2), (71, 3)}
    assert got[70, 1] == (20, 1) and got[71, 2] == (20, 2) and got[71, 3][1] == 3
    with pytest.raises(ValueError, match="made with"):
        look_up(files, index, ScanParams(bands=20, rows=3))
