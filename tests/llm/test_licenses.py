import math
import re
import textwrap
from collections import Counter

from twinscan.llm.licenses import HEADERS, TEXTS, scan_licenses, standard_templates

FILES = [
    (1, "a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy"),
    (2, "a/b/c/main.py", "print(1)"),
    (3, "a/b/COPYING.txt", "Licensed under the GNU General Public License, version 3."),
    (4, "a/b/x.py", "# Licensed under the Apache License, Version 2.0.\n" + "code\n" * 20_000),
    (5, "ab/x.py", "nothing here"),
    (6, "a/y.py", None),
    (7, "a/y.py", ""),
    (8, None, "Licensed under CC BY-NC 4.0."),
    (9, None, "nothing"),
    (10, "a/z.py", "You need a driving license to read this"),
    (10, "a/z.py", "You need a driving license to read this"),
    (11, "root.py", "x"),
]


def test_own_notices_and_nearest_folder(spark):
    rows = [(*f, "old") for f in FILES]
    df = spark.createDataFrame(rows, "doc_id long, path string, text string, License string")
    out = scan_licenses(df)
    assert out.columns == ["doc_id", "path", "license", "similarity", "found", "license_path"]
    got = sorted((r.doc_id, r.license, r.found, r.license_path) for r in out.collect())
    assert got == [
        (1, "MIT", "own", None), (2, "GPL-3.0", "inherited", "a/b/COPYING.txt"), (3, "GPL-3.0", "own", None),
        (4, "Apache-2.0", "own", None), (5, None, "none", None), (6, "MIT", "inherited", "a/LICENSE"),
        (7, "MIT", "inherited", "a/LICENSE"), (8, "CC-BY-NC-4.0", "own", None), (9, None, "none", None),
        (10, "MIT", "inherited", "a/LICENSE"), (10, "MIT", "inherited", "a/LICENSE"), (11, None, "none", None)]


def test_file_at_the_top_covers_all_folders(spark):
    df = spark.createDataFrame([(1, "LICENSE", "Released under the MIT License."), (2, "a/b/c", "x"), (3, "d", "x")],
                               "doc_id long, path string, text string")
    assert {r.license for r in scan_licenses(df).collect()} == {"MIT"}


def test_whole_licence_texts_are_known_at_any_line_width(spark):
    rows = []
    for path in TEXTS.glob("*.txt"):
        # the holder is made up for the test
        text = path.read_text(encoding="utf-8").replace("[year]", "2019").replace("[fullname]", "Jane Doe of Example Ltd.")
        paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
        for width in (60, 79, 100_000):
            lines = "\n\n".join(textwrap.fill(p, width) for p in paragraphs).split("\n")
            rows += [(path.stem, f"{path.stem}/{width}/LICENSE", "\n".join(lines)),
                     (path.stem, f"{path.stem}/{width}/main.py", "\n".join(f"# {line}" for line in lines) + "\nrun()"),
                     (path.stem, f"{path.stem}/{width}/src/other.py", "run()")]
    got = scan_licenses(spark.createDataFrame(rows, "expected string, path string, text string")).collect()
    assert len({r.expected for r in got}) == 22
    assert [(r.path, r.license) for r in got if r.license != r.expected] == []


def test_main_path_runs_no_python(spark):
    df = spark.createDataFrame([(1, "a", "b")], "doc_id long, path string, text string")
    plan = scan_licenses(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert scan_licenses(df.limit(0)).count() == 0


def test_a_licence_without_a_template_is_not_taken_for_another(spark):
    unknown = {"Apache-2.0", "Artistic-1.0", "MIT"}
    known = tuple(t for t in standard_templates() if t[0] not in unknown)
    rows = [(name, f"{name}/LICENSE", (TEXTS / f"{name}.txt").read_text(encoding="utf-8")) for name in (*unknown, "LGPL-2.1", "GPL-1.0")]
    got = scan_licenses(spark.createDataFrame(rows, "expected string, path string, text string"), known).collect()
    assert {r.expected: r.license for r in got} == dict.fromkeys(unknown) | {"LGPL-2.1": "LGPL-2.1", "GPL-1.0": "GPL-1.0"}


def test_a_notice_of_two_licences_tells_none(spark):
    both = (("A-1", "alpha beta license gamma"), ("B-1", "alpha beta license delta"))
    rows = [(1, "x/LICENSE", "alpha beta license"), (2, "y/LICENSE", "alpha beta license delta")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"), both).collect()
    assert {r.doc_id: r.license for r in got} == {1: None, 2: "B-1"}


def plain_cosine(text, template, templates):
    def vector(t):
        terms = Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", t.lower()))
        held = {w: sum(w in re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", x.lower()) for _, x in templates) for w in terms}
        return {w: n * (math.log((1 + len(templates)) / (1 + held[w])) + 1) for w, n in terms.items()}

    a, b = vector(text), vector(template)
    return sum(a[w] * b.get(w, 0) for w in a) / math.hypot(*a.values()) / math.hypot(*b.values())


def test_similarity_is_the_cosine(spark):
    text = "This License is like the MIT License, version 2.0 of nothing"
    (row,) = scan_licenses(spark.createDataFrame([("f", text)], "path string, text string"), HEADERS, 0.0, max_distance=1.0).collect()
    best = max((plain_cosine(text, t, HEADERS), name) for name, t in HEADERS)
    assert row.license == best[1] and abs(row.similarity - best[0]) < 1e-8
