import pytest

import corpus_pipeline
from twinscan.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of these five small planets has the longest day of all in our system"


def sentence(i):
    return " ".join(f"word{(i * 37 + j * j) % 1009} and the" for j in range(60))


@pytest.fixture
def tables(spark, tmp_dir):
    texts = {i: sentence(i) for i in range(40)}
    texts |= {40: sentence(3), 41: None, 42: "12 %%", 43: f"{sentence(43)} {ITEM.upper()}! {sentence(44)}"}
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables), name)
        left.append({r.doc_id for r in docs.collect()})
        if name != "sharding":
            assert docs.columns == columns
    assert left[0] == set(range(44)) - {41, 42}
    assert left[1] == left[0] - {40}
    assert left[2] == left[1] - {43}
    assert left[3] <= left[2] and left[4] == left[3]
    counts = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert max(counts) - min(counts) <= 1


def test_rows_with_null_or_shared_ids_count_by_their_texts(spark, tables):
    leak = f"{sentence(50)} {ITEM} {sentence(51)}"
    rows = [(1, sentence(1)), (1, sentence(2)), (None, sentence(3)), (None, sentence(1)), (None, sentence(4)),
            (None, sentence(4)), (2, sentence(2)), (1, leak), (None, f"{sentence(52)} {ITEM} {sentence(53)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = [(1, sentence(1)), (1, sentence(2)), (None, sentence(3)), (None, sentence(4))]
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert sorted(map(tuple, unique.collect()), key=str) == sorted([*whole, *rows[-2:]], key=str)
    clean = corpus_pipeline.drop_leaked(spark, unique, tables)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(whole, key=str)


def test_run_applies_all_stages(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "row_number", "shard", "slot"]
    assert out.count() > 0


def test_languages_are_named_where_labels_are_missing(spark, tables):
    rows = [(1, sentence(1), "en"), (2, sentence(2), None), (3, "12", None), (4, None, "en")]
    found = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), tables)
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, "en"), (2, "en")]


def test_without_labels_all_texts_with_a_letter_stay(spark, tables):
    docs = spark.createDataFrame([(1, sentence(1), None), (2, "½ ² ①", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, tables).collect()] == [1]


def test_an_empty_table_gives_no_rows(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
