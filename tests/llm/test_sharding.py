import numpy as np
import pytest

from twinscan.llm.sharding import locate, permute, row_at, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    there = permute(np.arange(n), n, seed=3)
    assert sorted(there) == list(range(n))
    assert (permute(there, n, seed=3, inverse=True) == np.arange(n)).all()


def test_location_can_be_computed_in_both_directions():
    shard, slot = locate(np.arange(103), 103, 7, seed=1)
    assert (row_at(shard, slot, 103, 7, seed=1) == np.arange(103)).all()


def test_seeds_give_different_orders():
    assert (permute(np.arange(100), 100, 1) != permute(np.arange(100), 100, 2)).any()


def test_shards_are_gapless_and_even(spark):
    rows = [(i, f"t{i}", "old") for i in range(101)] + [(None, "x", "old"), (None, None, None), (5, "t5", "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Shard string")
    out = shard_rows(df, 8, seed=4)
    assert out.columns == ["doc_id", "text", "row_number", "shard", "slot"]
    got = out.toPandas()
    assert len(got) == len(rows) and sorted(got.row_number) == list(range(len(rows)))
    counts = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    assert (counts["nunique"] == counts["count"]).all()
    known = got[got.doc_id.notna()].sort_values("row_number").doc_id
    assert known.is_monotonic_increasing
    shard, slot = locate(got.row_number.to_numpy(), len(rows), 8, seed=4)
    assert (got.shard == shard).all() and (got.slot == slot).all()


def test_places_do_not_depend_on_the_partitions(spark):
    df = spark.range(500).withColumnRenamed("id", "doc_id")
    a, b = (set(map(tuple, shard_rows(x, 5).collect())) for x in (df.repartition(7), df.coalesce(1)))
    assert a == b


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long"), 4).count() == 0
    with pytest.raises(ValueError):
        shard_rows(spark.range(1).withColumnRenamed("id", "doc_id"), 0)
