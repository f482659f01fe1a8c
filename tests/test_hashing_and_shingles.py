from pyspark.sql import functions as F

from twinscan.functions.hashing import hash_rows, hash_value, salted_hash
from twinscan.functions.text import char_shingles, word_ngrams, words
from twinscan.operators.minhash import text_shingle_set

KNOWN = [("abc", 1, -313892793576819933), ("abc", 2, -7271146925076019357),
         ("abc", 4, 895690031343514394), ("abc", 1000, -8186874689685879776),
         ("bcd", 1, 3336190101377066901), ("bcd", 2, 8141968906038576557),
         ("bcd", 4, 9033843566833138772), ("cde", 1, -7945766308932263058),
         ("cde", 2, 3001024930381042322), ("cde", 4, -8170428597431878097),
         ("é a", 6, -1896695503076284892)]


def test_python_hash_matches_known_values():
    for token, salt, want in KNOWN:
        assert hash_value(token, salt) == want
    m = hash_rows(["abc", "bcd"], [1, 2, 4])
    assert m.tolist() == [[KNOWN[0][2], KNOWN[1][2], KNOWN[2][2]], [KNOWN[4][2], KNOWN[5][2], KNOWN[6][2]]]


def test_column_hash_matches_python(spark):
    df = spark.createDataFrame([(t, s) for t, s, _ in KNOWN], "t string, s int")
    got = {(r.t, r.s): r.h for r in df.select("t", "s", salted_hash(F.col("t"), F.col("s")).alias("h")).collect()}
    assert got == {(t, s): h for t, s, h in KNOWN}


# made-up texts for the test
CORPUS = [(1, "abcde", ["abc", "bcd"]), (3, "abcdX", ["abc", "bcd"]), (4, "abcdef", ["abc", "bcd", "cde"]),
          (6, "abc", []), (7, "", []), (8, "aaaaaa", ["aaa", "aaa", "aaa"]), (10, "ABCDE", ["ABC", "BCD"]),
          (12, "a😀bcde", ["a😀b", "😀bc", "bcd"]), (13, "a\r\nb\tc", ["a\r\n", "\r\nb", "\nb\t"]),
          (14, None, [])]


def test_shingles_leave_out_last_window(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in CORPUS], "id long, text string")
    got = {r.id: list(r.s) if r.s is not None else [] for r in
           df.select("id", char_shingles(F.col("text"), 3).alias("s")).collect()}
    for i, t, want in CORPUS:
        assert got[i] == want, (i, t)
        assert text_shingle_set(t or "", 3, False) == set(want)


def test_textbook_shingles_keep_last_window(spark):
    df = spark.createDataFrame([("abcd",)], "text string")
    assert df.select(char_shingles(F.col("text"), 3, True)).first()[0] == ["abc", "bcd"]


def test_words_and_ngrams(spark):
    df = spark.createDataFrame([("a b\tc d\ne f",), ("one two",), ("",),
                                ("  x\u00a0y   z\r\n\x0bw  v u ",)], "text string")
    rows = df.select(words(F.col("text")).alias("w"), word_ngrams(F.col("text"), 3).alias("g")).collect()
    assert rows[0].w == ["a", "b", "c d", "e", "f"]
    assert rows[0].g == ["a b c d", "b c d e", "c d e f"]
    assert rows[1].g == [] and rows[2].w == [] and rows[2].g == []
    # U+00A0 is part of a word; runs of white space join as one space
    assert rows[3].w == ["x\u00a0y", "z", "w", "v", "u"]
    assert rows[3].g == ["x\u00a0y z w", "z w v", "w v u"]


def test_batched_md5_matches_hashlib():
    import random

    from twinscan.functions.hashing import hash_rows_hashlib
    from twinscan.params import ScanParams
    salts, _ = ScanParams().salt_grid()
    rnd = random.Random(5)
    toks = ["".join(rnd.choice("ab é😀\n\tΩ\x00") for _ in range(rnd.choice([0, 1, 3, 9, 30])))
            for _ in range(200)] + ["x" * 60, "y" * 51, "z" * 119, "w" * 200]
    assert (hash_rows(toks, salts) == hash_rows_hashlib(toks, salts)).all()
