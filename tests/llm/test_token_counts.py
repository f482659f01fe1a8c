import random

import numpy as np
import pytest

from twinscan.llm import token_counts
from twinscan.llm.token_counts import document_lengths


@pytest.mark.parametrize("group", [2, 1024])
def test_round_trip(spark, monkeypatch, group):
    monkeypatch.setattr(token_counts, "GROUP_BLOCKS", group)
    rng = random.Random(group)
    blocks, expected = [], set()
    for file in range(6):
        lengths = [rng.choice([0, 1, 3, 15, 16, 17, 200]) for _ in range(rng.randint(1, 40))]
        tokens, start = [], 0
        for number, n in enumerate(lengths):
            open_end = file % 2 and number == len(lengths) - 1
            tokens += [1] * n + [7] * (not open_end)
            if n or not open_end:
                expected.add((f"f{file}", number, start, n, not open_end))
            start = len(tokens)
        blocks += [(f"f{file}", i // 16, bytearray(np.array(tokens[i:i + 16], "<u2").tobytes()), 0)
                   for i in range(0, len(tokens), 16)]
    blocks += [("none", 0, None, 0), ("empty", 0, bytearray(), 0)]
    rng.shuffle(blocks)
    df = spark.createDataFrame(blocks, "file string, block int, tokens binary, stop int").repartition(5)
    assert set(map(tuple, document_lengths(df, 7, 16).collect())) == expected
    assert document_lengths(df.limit(0), 7, 16).count() == 0
