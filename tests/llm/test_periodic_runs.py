import hashlib
import random

import numpy as np
import pytest

from twinscan.llm import periodic_runs as module
from twinscan.llm.jobs import repetition_report
from twinscan.llm.periodic_runs import number_transform, search_texts


def plain_runs(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q) and j > i:
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        letters = "ab" if rng.random() < .4 else "abcdefghijklmnopqrstuvwxyz"
        period = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70]))]
        words += (period * rng.randint(1, 9))[:rng.randint(0, 400)]
    return words


@pytest.mark.parametrize("n", [16, 32, 64, 512, 2048])
def test_transform_and_its_inverse(n):
    values = np.random.default_rng(n).integers(-30000, 30000, (3, n)).astype(float)
    back = number_transform(number_transform(values), inverse=True)
    assert (np.mod(back - n * values, module.PRIME) == 0).all()


@pytest.mark.parametrize("longest_block, together", [(1 << 15, 1 << 17), (16, 100)])
def test_runs_equal_those_of_plain_comparison(monkeypatch, longest_block, together):
    monkeypatch.setattr(module, "LONGEST_BLOCK", longest_block)
    monkeypatch.setattr(module, "TOGETHER_WORDS", together)
    rng = random.Random(longest_block)
    texts = [made_up_text(rng) for _ in range(400)] + [[], ["a"] * 23, ["a"] * 24, list("ab") * 300]
    expected = [plain_runs(t) for t in texts]
    assert sum(map(len, expected)) > 300
    found = list(search_texts([" ".join(t) for t in texts]))
    assert [list(zip(*map(np.ndarray.tolist, f[:3]), strict=True)) for f in found] == expected
    assert [f[3] for f in found] == [plain_collapse(t, r) for t, r in zip(texts, expected, strict=True)]


def test_a_long_run_and_a_long_period():
    assert [list(map(int, map(np.ndarray.item, f[:3]))) for f in search_texts(["x " * 50_000, "0 " + " ".join(map(
        str, [*range(9000)] * 3))])] == [[0, 50_000, 1], [1, 27_000, 9000]]


def test_report(spark):
    texts = {1: None, 2: "", 3: " one two\n", 4: "go " * 30 + "on", 5: "a b c " * 10 + "x " * 40, 6: "go " * 30 + "on",
             7: "a b " * 13 + "c d " * 13}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in repetition_report(docs).collect()}
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        worst = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        best = (*worst, 1000 * worst[1] // worst[2]) if worst else (None,) * 4
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(rows[i]) == (i, len(runs), *best, hashlib.sha256(lines.encode()).hexdigest(),
                                  hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest())
    assert len(rows) == len(texts) and rows[5].n_runs == 2
    assert repetition_report(docs.limit(0)).count() == 0
