import hashlib
import random

import numpy as np
import pytest
import tiktoken

from twinscan.llm import byte_pairs
from twinscan.llm.byte_pairs import SPLIT_PATTERN, BytePairs, PerfectHash, byte_pair_functions, read_ranks, token_number
from twinscan.llm.jobs import ENGLISH_VOCABULARY, encoded_documents, vocabulary_path

TEXTS = [None, "", " ", "\n\n  \t x", "Hello world, it's 12345 o'clock", "naïve Straße 北京 🙂‍", "a" * 5000, " " * 3000 + "end",
         "<|endoftext|>", "é\x00\x1c\x85\xa0z", "zq" * 2000 + "!?" * 99, "Hello world, it's 12345 o'clock"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(ENGLISH_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return BytePairs(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = [str(i).encode() for i in range(n)]
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(n))


def test_equal_keys_are_refused():
    with pytest.raises(ValueError):
        PerfectHash([b"a", b"a"])


def test_ids_equal_those_of_an_independent_encoder(vocabulary, plain, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MEMORY_PIECES", 50)
    monkeypatch.setattr(byte_pairs, "TOGETHER_CHARS", 200)
    rng = random.Random(5)
    letters = "aeinrst'  \n\t09.,-éßж中🙂" + chr(0x2028)
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(400)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in vocabulary.encode(texts)]
    assert found == [plain.encode_ordinary(t or "") for t in texts]


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        BytePairs({b"a": 0})


def test_columns_round_trip(spark, vocabulary, plain):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, ids string")
    encode, decode = byte_pair_functions(spark, vocabulary)
    rows = (docs.select("id", encode("text").alias("own")).select("id", token_number("own").alias("n"), decode("own").alias("back"))
            .collect())
    assert {r.id: (r.n, bytes(r.back)) for r in rows} == {
        i: (len(plain.encode_ordinary(t or "")), (t or "").encode()) for i, t in enumerate(TEXTS)}
    assert docs.limit(0).select(encode("text")).count() == 0


def test_checksums_of_documents(spark, plain, tmp_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        expected.add((i, len(ids), hashlib.sha256(b"".join(t.to_bytes(4, "little") for t in ids)).hexdigest(),
                      hashlib.sha256((text or "").encode()).hexdigest()))
    assert set(map(tuple, encoded_documents(spark, tmp_dir).collect())) == expected


def test_documents_take_one_python_step(spark, tmp_dir):
    spark.createDataFrame([(1, "Hello")], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    plan = encoded_documents(spark, tmp_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
