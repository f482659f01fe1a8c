import random

import xxhash

from twinscan.llm import line_dedup
from twinscan.llm.line_dedup import BASE, MARK_EVERY, MOST_LINES_ON, ROLLED_LINES, chunks, remove_repeated_chunks


def plain_chunks(text, min_words):
    """(start, end) of the chunks, by looking on from every line."""
    lines = [(i, len(x.split()), xxhash.xxh64_intdigest(x)) for i, x in enumerate((text or "").split("\n")) if x.strip()]
    shortest, marked = set(), set()
    for s in range(len(lines)):
        long_enough = None
        for e in range(s + 2, len(lines) + 1):
            if long_enough is None and sum(n for _, n, _ in lines[s:e]) >= min_words:
                long_enough = e
                shortest.add((lines[s][0], lines[e - 1][0] + 1))
            if long_enough is not None:
                rolled = sum(h * BASE**k for k, (*_, h) in enumerate(lines[max(e - ROLLED_LINES, 0):e])) % 2**64
                if (rolled >> 33) % MARK_EVERY == 0 or e == min(len(lines), long_enough + MOST_LINES_ON):
                    marked.add((lines[s][0], lines[e - 1][0] + 1))
                    break
    ends = {e for _, e in shortest}
    return sorted(shortest | {(s, e) for s, e in marked if e not in ends})


def plain(rows, min_words=20):
    """Keep each chunk's text only where it occurs first."""
    first = {}
    for doc, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        for a, b in plain_chunks(text, min_words):
            first.setdefault("\n".join(lines[a:b]), (doc, a))
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = {i for a, b in plain_chunks(text, min_words) for i in range(a, b)
                if doc is not None and first["\n".join(lines[a:b])] != (doc, a)}
        out.append((doc, "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, len(gone)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(4)
    passage = [f"shared line {i}" for i in range(30)]
    rows = [(None, "\n".join(passage), "x"), (0, None, "x"), (1, "", "x"), (2, "one line", "x"), (3, "\n\n\n\n\n\n", "x")]
    for i in range(4, 60):
        lines = [f"own {i} {rng.random()}" for _ in range(rng.randint(1, 40))]
        if i % 3:
            at = rng.randrange(len(lines))
            lines[at:at] = passage
        rows.append((i, "\n".join(lines), "x"))
    return [*rows, rows[10], (100, "\n".join(map(str, range(50_000))), "x"), (101, "\n".join(passage * 3), "x")]


def test_matches_a_plain_version(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(7)
    got = remove_repeated_chunks(df)
    assert got.columns == ["doc_id", "text", "chunk", "removed_lines"]
    found = sorted(((r.doc_id, r.text, r.removed_lines) for r in got.collect()), key=str)
    assert found == plain(rows)
    assert sum(r[2] for r in found) > 500


def test_colliding_hashes_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_slot", lambda h: 0)
    monkeypatch.setattr(line_dedup, "_is_set", lambda table, slot: True)
    rows = corpus()
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, chunk string"))
    assert sorted(((r.doc_id, r.text, r.removed_lines) for r in got.collect()), key=str) == plain(rows)


def test_boundaries_resist_shifts():
    passage = [f"line {i}" for i in range(60)]

    def found(lead):
        lines = [f"lead {i}" for i in range(lead)] + passage
        return {tuple(lines[a:b]) for a, b, _ in chunks("\n".join(lines)) if a >= lead}

    for lead in range(1, 8):
        assert len(found(0) & found(lead)) >= len(found(0)) - 2


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_passages_are_caught_whole(spark):
    # made-up texts: two shared lines, each time between other lines
    rows = [(i, f"before {i}\nfirst of {i // 2}\n\nsecond of {i // 2}\nafter {i}") for i in range(200)]
    removed = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"), min_words=2).collect()
    assert all(r.removed_lines == (3 if r.doc_id % 2 else 0) for r in removed)
    assert all(f"before {r.doc_id}" in r.text and f"after {r.doc_id}" in r.text for r in removed)


def test_long_passages_are_removed_to_their_last_line(spark):
    # made-up texts: passages of two to nine lines, each in two documents
    rows = [(i, "\n".join([f"before {i}", *(f"line {k} of {i // 2}" for k in range(2 + i // 2 % 8)), f"after {i}"]))
            for i in range(400)]
    for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"), min_words=2).collect():
        assert r.text == (f"before {r.doc_id}\nafter {r.doc_id}" if r.doc_id % 2 else rows[r.doc_id][1])


def test_every_line_remains_somewhere(spark):
    rows = corpus()
    left = {line for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, chunk string")
                                                 ).collect() for line in (r.text or "").split("\n")}
    assert {line for _, text, _ in rows for line in (text or "").split("\n")} <= left


def test_unrelated_functions_stay_whole(spark):
    # made-up functions that only end alike
    rows = [(1, "def first(a):\n    if a > 1:\n        return a\n    else:\n        return None"),
            (2, "def second(rows, key):\n    if key in rows:\n        return rows[key]\n    else:\n        return None")]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == rows


def test_short_lines_go_where_their_chunk_is_long_enough(spark):
    # made-up code: thirty short lines in two otherwise different files
    shared = "\n".join(f"x{i} = {i}" for i in range(30))
    rows = [(i, f"own {i}\n{shared}\nend {i}") for i in range(2)]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == 0 and got[1] >= 24
