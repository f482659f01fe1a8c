import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from twinscan.operators.pair_blocks import EqualBytes, exact_overlaps, in_common


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(3)
    return {i: sorted(rng.sample(range(60), rng.randint(1, 40))) for i in range(40)}


@pytest.mark.parametrize("elements", ["long", "string"])
def test_overlaps_of_all_pairs_in_their_parts(spark, sets, elements):
    rows = spark.createDataFrame([(i % 2, i, s) for i, s in sets.items()], "part int, doc_id long, shingles array<long>")
    pairs = [(a % 2, a, b) for a, b in combinations(sets, 2) if a % 2 == b % 2]
    without_a_set = [(0, 0, 98), (7, 97, 99)]
    found = exact_overlaps(spark.createDataFrame(pairs + without_a_set, "part int, doc_a long, doc_b long"),
                           rows.withColumn("shingles", F.col("shingles").cast(f"array<{elements}>"))).collect()
    assert len(found) == len(pairs)
    for r in found:
        a, b = set(sets[r.doc_a]), set(sets[r.doc_b])
        assert (r.part, r.n_a, r.n_b, r.n_shared, r.n_union) == (r.doc_a % 2, len(a), len(b), len(a & b), len(a | b))
        assert r.jaccard == len(a & b) / len(a | b)


def test_one_document_with_very_many_partners(spark):
    docs = spark.range(200).select(F.lit(0).alias("part"), F.col("id").alias("doc_id"), F.lit(b"x" * 50).alias("item"))
    pairs = docs.select("part", F.col("doc_id").alias("doc_a")).join(docs.select(F.col("doc_id").alias("doc_b")), F.expr("doc_a < doc_b"))
    found = in_common(pairs, docs, EqualBytes)
    assert found.groupBy("n_common").count().collect() == [(50, 19900)]
