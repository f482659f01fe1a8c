import random

import pytest

from twinscan.llm import decontamination
from twinscan.llm.decontamination import find_leaks, shingles_of, words_of


def plain_leaks(docs, items, n=5):
    out = []
    for doc, text, *_ in docs:
        held = shingles_of(words_of(text), n)
        for item, question in items:
            own = shingles_of(words_of(question), n)
            if own and 5 * len(own & held) >= 4 * len(own):
                out.append((doc, item, len(own & held), len(own)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(words(rng.choice([5, 6, 9, 12, 13, 20, 40, 70, 150])))) for i in range(60)]
    items += [(60, None), (61, "too short"), (62, ""), (None, " ".join(words(30))), (0, items[0][1])]
    docs = [(0, None, 1), (1, "", 1), (2, "one two", 1), (2, "one two", 1)]
    for i in range(3, 160):
        text = words(rng.choice([3, 50, 400, 6000]))
        if i % 2:   # a whole item, a part around the threshold, or one in scattered pieces
            own = rng.choice(items[:60])[1].upper().split()
            if i % 3 == 0:
                own = own[:max(1, int(len(own) * rng.choice([0.7, 0.82, 0.9])))]
            at = rng.randrange(len(text))
            text[at:at] = [w + "," for w in own]
            if i % 5 == 0:
                text += words(2000) + own[:len(own) // 2] + words(2000) + own[len(own) // 2:]
        docs.append((i, " ".join(text), 1))
    docs.append((999, " ".join(q or "" for _, q in items) + " x" * 30000, 1))
    return docs, items


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 4000])
def test_matches_every_pair_compared(spark, tables, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs, items = tables
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id long").repartition(6),
                     spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "item_id", "shared", "item_shingles", "containment"]
    found = sorted(((r.doc_id, None if r.item_id != r.item_id else r.item_id, r.shared, r.item_shingles)
                    for r in got.collect()), key=str)
    assert found == plain_leaks(docs, items) and len(found) > 60


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0][:9], "doc_id long, text string, n long")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0


def test_large_ids_stay_exact_beside_nulls(spark):
    text, large = "one two three four five six seven eight nine ten", 2**53 + 1
    docs = spark.createDataFrame([(large, text), (None, text)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(large, text), (None, text)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {
        (a, b) for a in (large, None) for b in (large, None)}
