import itertools
import random

import pytest
from pyspark.sql import functions as F

from twinscan.functions.hashing import hash_value
from twinscan.operators.lsh import candidate_report, group_signatures, lsh_buckets, near_duplicate_groups
from twinscan.operators.minhash import (checked_merge, compatibility, merge_signatures, sign_texts,
                                        sign_tokens, unmerged_text_signatures, with_parameters)
from twinscan.operators.pairs import bucket_pairs, candidate_pairs
from twinscan.params import ScanParams

SMALL = [(1, "abcde"), (2, "abcde"), (3, "abcdX"), (4, "abcdef"), (5, "uvwxyz"), (6, "abc"), (7, ""),
         (8, "aaaaaa"), (9, "aaaa"), (10, "ABCDE"), (11, "bcdef")]


def model_signature(text, params):
    sh = {text[i:i + params.k] for i in range(len(text) - params.k)}
    if not sh:
        return None
    return [[min(hash_value(s, params.salt(b, r)) for s in sh) for r in range(1, params.rows + 1)]
            for b in range(1, params.bands + 1)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "doc_id long, text string").repartition(3)


def test_signatures_match_model(spark, small):
    p = ScanParams(bands=2, rows=2)
    got = {(r.doc_id, r.band_id): list(r.signature) for r in sign_texts(small, p).collect()}
    for doc_id, text in SMALL:
        want = model_signature(text, p)
        if want is None:
            assert (doc_id, 1) not in got
            continue
        for b in (1, 2):
            assert got[(doc_id, b)] == want[b - 1]
    assert got[(1, 1)] == [-313892793576819933, -7271146925076019357]
    assert got[(1, 2)] == [-7271146925076019357, 895690031343514394]


def test_small_corpus_groups(spark, small):
    p = ScanParams(bands=2, rows=2)
    buckets = lsh_buckets(sign_texts(small, p))
    assert buckets.count() == 12
    lines = sorted(r.line for r in candidate_report(group_signatures(sign_texts(small, p))).collect())
    assert lines == ["[1, 2, 3]", "[1, 2, 3]", "[8, 9]", "[8, 9]"]


def test_default_layout_counts(spark, small):
    sig = sign_texts(small)
    assert lsh_buckets(sig).count() == 596
    lines = [r.line for r in candidate_report(group_signatures(sig)).collect()]
    assert len(lines) == 202
    assert lines.count("[8, 9]") == 100 and lines.count("[1, 2, 3]") == 98
    assert lines.count("[1, 2, 3, 4]") == 2 and lines.count("[4, 11]") == 2


def test_repeated_ids_merge_to_union(spark):
    # '7' split over two files signs like one file holding both shingle sets
    parts = spark.createDataFrame([(7, "abcde"), (7, "bcdef"), (70, "abcdef")], "doc_id long, text string")
    sig = {(r.doc_id, r.band_id): list(r.signature) for r in sign_texts(parts).collect()}
    assert all(sig[(7, b)] == sig[(70, b)] for b in range(1, 101))
    near = near_duplicate_groups(parts)
    assert near.where(F.size("doc_ids") == 2).count() == 100


def test_partitioning_and_merge_are_order_free(spark):
    rows = [(i % 5, "".join(random.Random(i).choice("abcdef ") for _ in range(40))) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    a = {(r.doc_id, r.band_id): list(r.signature) for r in sign_texts(df.repartition(7)).collect()}
    b = {(r.doc_id, r.band_id): list(r.signature) for r in sign_texts(df.coalesce(1)).collect()}
    assert a == b
    partial = unmerged_text_signatures(df)
    once = {(r.doc_id, r.band_id): list(r.signature) for r in merge_signatures(partial, 10).collect()}
    twice = {(r.doc_id, r.band_id): list(r.signature)
             for r in merge_signatures(partial.unionByName(partial), 10).collect()}
    assert once == a == twice


def test_token_signatures_match_text_path(spark):
    toks = spark.createDataFrame([(1, "a1"), (1, "b"), (2, "a"), (3, None)], "id long, token string")
    sig = {(r.doc_id, r.band_id): list(r.signature) for r in sign_tokens(toks, ScanParams(bands=3, rows=2)).collect()}
    assert set(d for d, _ in sig) == {1, 2}
    assert sig[(1, 1)][0] == min(hash_value("a1", 1), hash_value("b", 1))
    # token and salt are joined without a separator
    assert hash_value("a1", 1) == hash_value("a", 11)


def test_invalid_parameters_rejected():
    for bad in ({"k": 0}, {"bands": 0}, {"rows": -1}, {"salt_mode": "other"}):
        with pytest.raises(ValueError):
            ScanParams(**bad)


def test_compatibility_and_checked_merge(spark, small):
    p = ScanParams(bands=2, rows=2)
    a = with_parameters(sign_texts(small, p), p)
    q = ScanParams(k=4, bands=2, rows=2)
    b = with_parameters(sign_texts(small, q), q)
    ok = compatibility(a, a).first()
    assert ok.compatible and ok.mismatch == []
    bad = compatibility(a, b).first()
    assert not bad.compatible and bad.mismatch == ["k"]
    mixed = a.unionByName(b.withColumn("bands", F.lit(3)))
    assert compatibility(a, mixed).first().mismatch == ["bands", "k"]
    with pytest.raises(ValueError):
        checked_merge([a, b], 2)
    merged = checked_merge([a, a], 2)
    assert merged.count() == a.count()


def test_bucket_pairs_blocks_match_brute_force(spark):
    rnd = random.Random(3)
    keys = [(rnd.randint(1, 3), [rnd.randint(0, 2)], d) for d in range(60) for _ in range(1)]
    keys += [(1, [0], d) for d in range(60, 90)]   # one large bucket
    df = spark.createDataFrame(keys, "band_id int, signature array<bigint>, doc_id long")
    want = set()
    groups = {}
    for b, s, d in keys:
        groups.setdefault((b, tuple(s)), []).append(d)
    for (b, _), ids in groups.items():
        for x, y in itertools.combinations(sorted(ids), 2):
            want.add((x, y, b))
    for block in (4, 7, 1000):
        got = [(r.a, r.b, r.band_id) for r in bucket_pairs(df, block_size=block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_candidate_pairs_count_bands(spark, small):
    pairs = {(r.doc_a, r.doc_b): r.n_bands for r in candidate_pairs(sign_texts(small)).collect()}
    assert pairs[(8, 9)] == 100 and pairs[(1, 2)] == 100 and pairs[(4, 11)] == 2


def test_hash_cache_keeps_values_exact_under_eviction():
    from twinscan.functions.hashing import hash_rows_hashlib
    from twinscan.operators.minhash import _HashCache
    salts = [1, 2, 3, 5, 8]
    cache = _HashCache(salts, capacity=50)
    rnd = random.Random(0)
    for _ in range(300):
        toks = list({"".join(rnd.choice("abcdefg") for _ in range(3)) for _ in range(rnd.randint(1, 40))})
        rows = cache.rows_for(toks)
        assert (cache.matrix[rows] == hash_rows_hashlib(toks, salts)).all()
    assert len(cache.index) <= 50


def test_vocabulary_plan_equals_cache_plan(spark):
    from twinscan.operators.minhash import sign_by_vocabulary
    rnd = random.Random(11)
    rows = [(i % 7, "".join(rnd.choice("abcd efg\n") for _ in range(rnd.randint(0, 80)))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for k in (3, 5, 6):
        p = ScanParams(k=k, bands=7, rows=3)
        cache = {(r.doc_id, r.band_id): list(r.signature)
                 for r in merge_signatures(unmerged_text_signatures(docs, p), 3).collect()}
        via = {(r.doc_id, r.band_id): list(r.signature) for r in sign_texts(docs, p).collect()}
        assert via == cache
        exploded = docs.select("doc_id", F.explode(F.split("text", "")).alias("s"))
        for groups in (1, 3):
            a = {(r.doc_id, r.band_id): list(r.signature)
                 for r in sign_by_vocabulary(exploded, p, doc_groups=groups).collect()}
            b = {(r.doc_id, r.band_id): list(r.signature)
                 for r in sign_tokens(exploded, p, id_col="doc_id", token_col="s", plan="cache").collect()}
            assert a == b
    strs = spark.createDataFrame([("u1", "x"), ("u1", "y"), ("u2", "y")], "id string, token string")
    got = {(r.doc_id, r.band_id) for r in sign_tokens(strs, ScanParams(bands=2, rows=2), string_ids=True).collect()}
    assert got == {("u1", 1), ("u1", 2), ("u2", 1), ("u2", 2)}
