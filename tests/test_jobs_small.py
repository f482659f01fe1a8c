"""Jobs on the smallest tables, checked against each other and against
brute-force Python over the decoded documents."""
import itertools
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from twinscan.plans import pair_jobs, scan_jobs, shingle_stats
from twinscan.plans.corpus import Corpus


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def doc_sets(spark, small_dir):
    sets = {}
    for r in Corpus(spark, small_dir).documents.collect():
        t = r.text
        sets.setdefault(r.doc_id, set()).update(t[i:i + 3] for i in range(len(t) - 3))
    return {d: s for d, s in sets.items() if s}


def test_documents_and_quarantine_partition_the_files(spark, small_dir):
    files = {r.path for r in scan_jobs.corpus_snapshot(spark, small_dir).collect()}
    docs = [r.path for r in scan_jobs.read_documents(spark, small_dir).collect()]
    bad = [r.path for r in scan_jobs.quarantine_bad_files(spark, small_dir).collect()]
    assert len(docs) == len(set(docs)) and not set(docs) & set(bad)
    assert set(docs) | set(bad) == files


def test_stage_metrics_are_consistent(spark, small_dir):
    m = {r.stage: (r.n_rows, r.n_docs) for r in scan_jobs.stage_metrics(spark, small_dir).collect()}
    assert m["hashes"][0] == 100 * m["shingles"][0]
    assert m["signatures"][0] == 100 * m["signatures"][1] == 100 * m["shingles"][1]
    assert m["candidate_groups"][0] == scan_jobs.plagiarism_scan(spark, small_dir).count()
    assert m["files"][0] == scan_jobs.corpus_snapshot(spark, small_dir).count() and m["files"][1] is None
    sizes = shingle_stats.bucket_size_distribution(spark, small_dir).collect()
    assert sum(r.n_buckets for r in sizes) == m["buckets"][0]


def test_pairs_and_sets_match_brute_force(spark, small_dir, doc_sets):
    cand = {(r.doc_a, r.doc_b): r.n_bands for r in pair_jobs.candidate_pairs(spark, small_dir).collect()}
    groups = scan_jobs.near_duplicate_groups(spark, small_dir).collect()
    want = {}
    for g in groups:
        for a, b in itertools.combinations(g.doc_ids, 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert cand == want
    verified = {(r.doc_a, r.doc_b): r.jaccard for r in pair_jobs.verified_pairs(spark, small_dir).collect()}
    for (a, b) in cand:
        j = Fraction(len(doc_sets[a] & doc_sets[b]), len(doc_sets[a] | doc_sets[b]))
        assert ((a, b) in verified) == (j >= Fraction(4, 5))
        if (a, b) in verified:
            assert verified[(a, b)] == pytest.approx(float(j))
    # components of the verified pairs, by union-find
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in verified:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    sets = {r.doc_id: r.set_id for r in pair_jobs.suspect_sets(spark, small_dir).collect()}
    assert sets == {x: find(x) for x in parent}
    report = {r.set_id: list(r.doc_ids) for r in pair_jobs.copied_sets_report(spark, small_dir).collect()}
    assert report == {s: sorted(d for d, t in sets.items() if t == s) for s in set(sets.values())}


def test_exact_similar_pairs_brute_force(spark, small_dir, doc_sets):
    subs = {r.submission_id: r.assignment_id
            for r in spark.read.parquet(f"{small_dir}/submissions.parquet").collect()}
    want = set()
    docs = sorted(d for d in doc_sets if d in subs)
    for a, b in itertools.combinations(docs, 2):
        if subs[a] == subs[b]:
            sa, sb = doc_sets[a], doc_sets[b]
            if 5 * len(sa & sb) >= 4 * len(sa | sb):
                want.add((subs[a], a, b))
    got = {(r.assignment_id, r.doc_a, r.doc_b) for r in pair_jobs.exact_similar_pairs(spark, small_dir).collect()}
    assert got == want


def test_estimates_within_bound(spark, small_dir, doc_sets):
    for r in pair_jobs.minhash_jaccard_estimate(spark, small_dir).collect():
        sa, sb = doc_sets[r.doc_a], doc_sets[r.doc_b]
        exact = len(sa & sb) / len(sa | sb)
        assert abs(r.estimate - exact) <= 0.25 * exact


def test_shingle_statistics(spark, small_dir, doc_sets):
    freq = {r.shingle: r.n_docs for r in shingle_stats.shingle_document_frequency(spark, small_dir).collect()}
    want = {}
    for s in doc_sets.values():
        for x in s:
            want[x] = want.get(x, 0) + 1
    assert freq == want
    top = shingle_stats.frequent_shingles(spark, small_dir).orderBy("rank").collect()
    order = sorted(want.items(), key=lambda kv: (-kv[1], [ord(c) for c in kv[0]]))[:100]
    assert [(r.shingle, r.n_docs) for r in top] == order
    assert [r.rank for r in top] == list(range(1, len(order) + 1))


def test_candidates_of_one_assignment_are_formed_alone(spark, small_dir):
    c = Corpus(spark, small_dir, materialize_documents=True)
    expected = {(r.assignment_id, r.doc_a, r.doc_b) for r in c.in_one_assignment(c.pairs).collect()}
    got = [tuple(r) for r in c.pairs_in_assignments.collect()]
    assert expected and set(got) == expected and len(got) == len(expected)
