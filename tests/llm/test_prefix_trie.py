import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from twinscan.llm import prefix_trie as module
from twinscan.llm.jobs import shared_beginnings
from twinscan.llm.prefix_trie import RangeMinima


def plain_trie(conversations):
    """All nodes, by going through every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()

    def visit(node):
        below = [visit(c) for c in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves, saved,
                  hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return rows


def test_range_minima():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 100):
        values = rng.integers(0, 9, n)
        table = RangeMinima(values)
        a, b = np.sort(rng.integers(0, n, (2, 200)), axis=0)
        assert table.minima(a, b).tolist() == [values[i:j + 1].min() for i, j in zip(a, b, strict=True)]
        bound = rng.integers(0, 9, 200)
        for i, low, left, right in zip(a, bound, table.left(a, bound), table.right(a, bound), strict=True):
            assert left <= i <= right
            assert (values[left + 1:i + 1] >= low).all() and (left == 0 or values[left] < low)
            assert (values[i + 1:right + 1] >= low).all() and (right == n - 1 or values[right + 1] < low)


@pytest.mark.parametrize("block_rows", [1, 4, 7, 1 << 14])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    # made-up turns
    turns = [("user", ""), ("user", "hé"), ("", "user"), ("assistant", "well"), ("assistant", "no, never")]
    conversations = {i * 3: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(60)}
    conversations |= {1000 + i: [turns[1]] * 4 for i in range(30)} | {5000: [turns[1]] * 40}
    # an empty role or text may also be null, and the first turn has no number
    rows = [(c, t or None, role or None, text or None, "x") for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    rows.append((None, 0, "user", "belongs nowhere", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = shared_beginnings(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"), ids)
    rows = found.collect()
    assert set(map(tuple, rows)) == plain_trie(conversations)
    assert len(rows) == len(set(rows))


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert shared_beginnings(turns).count() == 0
    # conversations without a turn end at the root
    assert [r[:7] for r in shared_beginnings(turns, spark.range(3).toDF("conv_id")).collect()] == [(0, 0, None, 3, 0, 1, 0)]
