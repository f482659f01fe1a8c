import random

from pyspark.sql import functions as F

from twinscan.operators.components import components_as_sets
from twinscan.operators.pairs import candidate_pairs, shingle_sets, verify_pairs
from twinscan.operators.minhash import sign_texts
from tests.test_minhash_lsh import SMALL


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    # a long path needs many rounds; random edges add branching
    edges = [(i, i + 1) for i in range(0, 40)] + [(rnd.randint(50, 120), rnd.randint(50, 120)) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.doc_id: r.set_id for r in components_as_sets(df).collect()}
    assert got == union_find(edges)


def test_suspect_sets_of_small_corpus(spark):
    docs = spark.createDataFrame(SMALL, "doc_id long, text string")
    sets = shingle_sets(docs, 3)
    pairs = candidate_pairs(sign_texts(docs))
    for t, want in ((0.8, {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}),
                    (0.6, {1: 1, 2: 1, 3: 1, 4: 1, 11: 1, 8: 8, 9: 8})):
        v = verify_pairs(pairs, sets, t)
        got = {r.doc_id: r.set_id for r in components_as_sets(
            v.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))).collect()}
        assert got == want
    v = {(r.doc_a, r.doc_b): (r.n_shared, r.n_union) for r in verify_pairs(pairs, sets, 0.6).collect()}
    assert v[(4, 11)] == (2, 3) and v[(1, 2)] == (2, 2)


def test_shingle_codes_are_exact(spark):
    from twinscan.operators.pairs import shingle_codes
    toks = ["abc", "ab\U0001F600", "\U0010FFFF\U0010FFFF\U0010FFFF", "\x00\x00\x01", "é a", "a😀b"]
    df = spark.createDataFrame([(t,) for t in toks], "s string")
    got = [r.c for r in df.select(shingle_codes(F.col("s"), 3).alias("c")).collect()]
    want = [(ord(t[0]) << 42) + (ord(t[1]) << 21) + ord(t[2]) for t in toks]
    assert got == want and len(set(got)) == len(toks)
