"""Similar sets against plain Python on small random sets."""
import os
import random
from itertools import combinations

import pytest

from twinscan.operators import pairs as pair_search
from twinscan.operators.minhash import sign_sets, sign_texts
from twinscan.operators.pairs import (equal_sets, may_contain, may_reach, near_pairs, shared_buckets, shingle_sets,
                                      similar_distinct_pairs, similar_pairs)
from twinscan.plans.pair_jobs import prefix_pairs


def similarity(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_no_similar_pair_is_missed(spark, threshold):
    rng = random.Random(5)
    common = set(range(20))   # tokens that every set holds
    sets = {}
    for i in range(120):
        base = sets[rng.randrange(i)] if i and rng.random() < 0.6 else common | set(rng.sample(range(20, 400), 15))
        sets[i] = {t for t in base if rng.random() > 0.05} | set(rng.sample(range(20, 400), rng.randint(0, 2)))
    docs = spark.createDataFrame([(i % 2, i, sorted(s), len(s)) for i, s in sets.items()],
                                 "assignment_id long, doc_id long, shingles array<long>, n long")
    got = {(r.doc_a, r.doc_b) for r in prefix_pairs(docs, threshold).collect()}
    pairs = [p for p in combinations(sets, 2) if p[0] % 2 == p[1] % 2]
    similar = {(a, b) for a, b in pairs if similarity(sets[a], sets[b]) >= threshold}
    assert similar and similar <= got
    if threshold >= 0.8:   # the first half of a set may well hold common tokens, the first fifth does not
        assert len(got) < len(pairs) / 2


def test_dissimilar_candidates_do_not_leave_the_buckets(spark):
    rng = random.Random(7)
    sets = {}
    for i in range(60):   # families of near copies, and parts of them
        base = sets[i - 1] if i % 4 else set(rng.sample(range(10**6), 400))
        sets[i] = set(rng.sample(sorted(base), 150 if i % 4 == 3 else len(base) - 15)) | set(rng.sample(range(10**6), 10))
    table = spark.createDataFrame([(i, sorted(s), len(s)) for i, s in sets.items()], "doc_id long, shingles array<long>, n long")
    # all are in one bucket
    signatures = spark.createDataFrame([(i, b, [b]) for i in sets for b in (1, 2)], "doc_id long, band_id int, signature array<long>")
    pairs = list(combinations(sets, 2))
    similar = {(a, b): similarity(sets[a], sets[b]) for a, b in pairs if similarity(sets[a], sets[b]) >= 0.8}
    near = {tuple(r) for r in near_pairs(signatures, table, may_reach(0.8)).collect()}
    assert similar and set(similar) <= near and len(near) < 2 * len(similar)
    assert {(r.doc_a, r.doc_b): r.jaccard for r in similar_pairs(signatures, table, 0.8).collect()} == similar
    held = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.9 * min(len(sets[a]), len(sets[b]))}
    near = {tuple(r) for r in near_pairs(signatures, table, may_contain(0.9)).collect()}
    assert held - set(similar) and held <= near and len(near) < len(pairs) / 4


def test_copies_have_one_link_each(spark):
    rows = [(i, ["ab,", "c"]) for i in range(3000)] + [(5000, ["ab", ",c"]), (5001, ["x"])]
    got = equal_sets(spark.createDataFrame(rows, "doc_id long, shingles array<string>"))
    assert {(r.doc_id, r.first_id) for r in got.collect()} == \
        {(i, 0) for i in range(3000)} | {(5000, 5000), (5001, 5001)}


@pytest.mark.parametrize("together", [4, 1000])
def test_copies_are_compared_once(spark, monkeypatch, together):
    monkeypatch.setattr(pair_search, "COMPARED_TOGETHER", together)   # with 4, the bucket is split among cells
    rng = random.Random(3)
    first = set(rng.sample(range(10**6), 300))
    near = set(sorted(first)[:290])
    sets = {i: first if i % 3 else near for i in range(20)} | {20: set(rng.sample(range(10**6), 300))}
    table = spark.createDataFrame([(i, sorted(s), len(s)) for i, s in sets.items()], "doc_id long, shingles array<long>, n long")
    signatures = spark.createDataFrame([(i, 1, [1]) for i in sets], "doc_id long, band_id int, signature array<long>")
    distinct = similar_distinct_pairs(signatures, table, equal_sets(table)).collect()
    assert [tuple(r) for r in distinct] == [(0, 1, 290, 300, 290 / 300)]
    got = sorted((r.doc_a, r.doc_b, r.n_shared, r.n_union, r.jaccard) for r in similar_pairs(signatures, table).collect())
    assert got == [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]), similarity(sets[a], sets[b]))
                   for a, b in combinations(range(20), 2)]


def test_sets_are_signed_as_their_texts(spark):
    rows = [(1, "print('h\u00e9llo \U0001f600\x00\x00')"), (1, "x = 1"), (2, "abc"), (3, "a\x00\x00\x00"), (4, None), (None, "some text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    by_text = {(r.doc_id, r.band_id): r.signature for r in sign_texts(docs).collect()}
    by_set = {(r.doc_id, r.band_id): r.signature for r in sign_sets(shingle_sets(docs, 3)).collect()}
    assert by_set == by_text and {doc_id for doc_id, _ in by_set} == {1, 3}


def test_documents_that_meet_in_many_buckets_are_listed_once(spark):
    rows = [(key, doc) for key in range(1, 51) for doc in (4, 9)] + [(60, 4), (60, 9), (60, 2), (70, 5)]
    buckets = shared_buckets(spark.createDataFrame(rows, "key long, doc_id long"))
    assert sorted(map(tuple, buckets.collect())) == [(1, [4, 9]), (60, [2, 4, 9])]
