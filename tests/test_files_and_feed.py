import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from twinscan.sources.feed import current_files, late_arrivals, path_history
from twinscan.sources.files import classify_files, decode_bytes, strict_document_ids

# made-up hand-in files for the test; some are deliberately corrupted
# (invalid UTF-8, bytes that are not gzip, bad names)
FILES = [
    ("in/a/1.py", b"abc\r\ndef"),
    ("in/a/2.tar.txt", b"x"),
    ("in/a/3", b"y"),
    ("in/a/+5.txt", b"z"),
    ("in/a/-3.txt", b"w"),
    ("in/a/7.py", b"abcde"),
    ("in/a/007.txt", b"bcdef"),
    ("in/a/4.txt", bytes([0x61, 0x62, 0xFF, 0x63, 0x64])),
    ("in/a/9.txt.gz", gzip.compress("unpacked é".encode())),
    ("in/a/8.py.gz", b"not gzip at all"),
    ("in/a/notes.txt", b"q"),
    ("in/a/1e3.txt", b"q"),
    ("in/a/9223372036854775808.txt", b"q"),
    ("in/a/-9223372036854775808.txt", b"q"),
    ("in/a/ 12.py", b"q"),
    ("in/a/12_v2.py", b"q"),
    ("in/a/empty.py", b""),
    ("in/a/13.py", b""),
    ("in/a/_5.txt", b"q"),
    ("in/a/.6", b"q"),
    ("in/a/14.txt", "﻿bom kept".encode()),
    ("in/a/15.txt", "valid � kept".encode() + b"\xe2\x82"),
]

EXPECTED = {
    "in/a/1.py": (1, "abc\r\ndef", None), "in/a/2.tar.txt": (2, "x", None), "in/a/3": (3, "y", None),
    "in/a/+5.txt": (5, "z", None), "in/a/-3.txt": (-3, "w", None), "in/a/7.py": (7, "abcde", None),
    "in/a/007.txt": (7, "bcdef", None), "in/a/4.txt": (4, "ab�cd", None),
    "in/a/9.txt.gz": (9, "unpacked é", None), "in/a/8.py.gz": (None, None, "bad_gzip"),
    "in/a/notes.txt": (None, None, "bad_id"), "in/a/1e3.txt": (None, None, "bad_id"),
    "in/a/9223372036854775808.txt": (None, None, "id_overflow"),
    "in/a/-9223372036854775808.txt": (-9223372036854775808, "q", None),
    "in/a/ 12.py": (None, None, "bad_id"), "in/a/12_v2.py": (None, None, "bad_id"),
    "in/a/empty.py": (None, None, "empty"), "in/a/13.py": (None, None, "empty"),
    "in/a/_5.txt": (None, None, "skipped_name"), "in/a/.6": (None, None, "skipped_name"),
    "in/a/14.txt": (14, "﻿bom kept", None), "in/a/15.txt": (15, "valid � kept�", None),
}


def test_decode_bytes_replaces_maximal_subparts():
    text, n, bad_gz, invalid, bom, crlf = decode_bytes(b"a\xe0\x80b\xe2\x82c\r\n", False)
    assert text == "a��b�c\r\n" and n == 3 and invalid and crlf and not bom and not bad_gz
    assert decode_bytes("�".encode(), False)[1] == 0


def test_classify_files(spark):
    df = spark.createDataFrame(FILES, "path string, content binary")
    got = {r.path: (r.doc_id, r.text, r.reason) for r in classify_files(df).collect()}
    assert got == EXPECTED
    repl = {r.path: r.n_replaced for r in classify_files(df).where(F.col("n_replaced") > 0).collect()}
    assert repl == {"in/a/4.txt": 1, "in/a/15.txt": 1}


def test_strict_ids_fail_naming_the_file(spark):
    df = spark.createDataFrame(FILES, "path string, content binary")
    with pytest.raises(Exception) as err:
        strict_document_ids(df).collect()
    assert "in/a/" in str(err.value)
    good = spark.createDataFrame([("in/1.py", b"x"), ("in/_skip", b"y"), ("in/2.py", b"")], "path string, content binary")
    assert sorted(r.doc_id for r in strict_document_ids(good).collect()) == [1]


T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def ev(uid, action, path, mod_s, rec_s, content=b"x", asg=1):
    return (uid, action, path, asg, T0 + dt.timedelta(seconds=mod_s), T0 + dt.timedelta(seconds=rec_s),
            None if action == "delete" else len(content), None if action == "delete" else content)


# a made-up feed for the test: redeliveries, late and clock-skewed events
FEED = [
    ev(1, "put", "p/1.py", 0, 1, b"v1"),
    ev(2, "put", "p/1.py", 10, 11, b"v2"),
    ev(2, "put", "p/1.py", 10, 11, b"v2"),                  # redelivered
    ev(3, "put", "p/1.py", 5, 20000, b"late old"),          # late, older modification
    ev(4, "put", "p/2.py", 0, 1, b"a"),
    ev(5, "delete", "p/2.py", 50, 51),
    ev(6, "put", "p/3.py", 0, 1, b"a"),
    ev(7, "delete", "p/3.py", 10, 11),
    ev(8, "put", "p/3.py", 20, 5, b"back"),                 # put back, clock skew
    ev(9, "put", "p/4.py", 30, 40, b"tie low"),
    ev(10, "put", "p/4.py", 30, 40, b"tie high"),           # same times: larger upload_id wins
]
SCHEMA = ("upload_id bigint, action string, path string, assignment_id bigint, modified_at timestamp, "
          "received_at timestamp, length bigint, content binary")


def test_current_files(spark):
    df = spark.createDataFrame(FEED, SCHEMA)
    got = {r.path: (r.upload_id, bytes(r.content)) for r in current_files(df).collect()}
    assert got == {"p/1.py": (2, b"v2"), "p/3.py": (8, b"back"), "p/4.py": (10, b"tie high")}
    again = {r.path: r.upload_id for r in current_files(df.unionByName(df)).collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_late_arrivals_and_history(spark):
    df = spark.createDataFrame(FEED, SCHEMA)
    late = {r.upload_id: (r.kind, r.lag_seconds) for r in late_arrivals(df).collect()}
    assert late == {3: ("late", 19995), 8: ("skew", -15)}
    hist = {r.path: (r.n_puts, r.n_deletes, r.current) for r in path_history(df).collect()}
    assert hist == {"p/1.py": (3, 0, True), "p/2.py": (1, 1, False), "p/3.py": (2, 1, True),
                    "p/4.py": (2, 0, True)}
