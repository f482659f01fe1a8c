import random
import re

import pytest
import xxhash

from twinscan.llm.simhash import close_links, fingerprint, near_duplicates


def plain_fingerprint(text, n=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable over links between fingerprints, pair by pair."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "É É é TWO words x\x0by z \x1c q",
                                  "w " * 9000, " ".join(str(i % 7919) for i in range(20000))])
def test_fingerprint_matches_a_plain_version(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "One two", "one TWO"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        texts += [" ".join(base)] * 2
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(1, 6)):
                edited[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(edited))
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)
    expected = components(prints, 4)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(set(prints.values()))


@pytest.mark.parametrize("cell_size", [16, 4096])
def test_large_group_needs_few_links(spark, cell_size):
    # fingerprints around one centre: nearly all share blocks, and chains join them
    rng = random.Random(1)
    prints = {}
    for i in range(600):
        p = 0x0123456789ABCDEF
        for _ in range(rng.randint(0, 3)):
            p ^= 1 << rng.randrange(64)
        prints.setdefault(p, i)
    ids = {i: p for p, i in prints.items()}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in ids.items()]
    links = close_links(spark.createDataFrame(rows, "id long, print long"), cell_size=cell_size).collect()
    assert all((ids[a] ^ ids[b]).bit_count() <= 4 for a, b in links)
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        group[max(root(a), root(b))] = min(root(a), root(b))
    assert {i: root(i) for i in ids} == components(ids, 4)
    if cell_size == 4096:
        assert len(links) < 16 * len(ids)


def test_null_ids_and_repeated_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "other words in this text here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
