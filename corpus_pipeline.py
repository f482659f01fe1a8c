"""From raw documents to training shards, in stages.

Each stage takes the documents that the one before it kept and returns those
that go on, with the same columns; the last adds where each document lies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.llm.decontamination import find_leaks
from twinscan.llm.jobs import MULTILINGUAL_VOCABULARY, vocabulary_path
from twinscan.llm.language_id import UNDETERMINED, fit_languages, language_column
from twinscan.llm.mixing import training_order
from twinscan.llm.sharding import shard_rows
from twinscan.llm.simhash import near_duplicates
from twinscan.session import materialize, read_table

N_SHARDS = 16


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, which are null texts and those
    without a letter, and name the language of those that have no label."""
    model = fit_languages(docs, vocabulary_path(MULTILINGUAL_VOCABULARY))
    found = docs.select(F.struct("*").alias("row"), language_column(docs, model).alias("found"))
    return (found.where(~F.col("found.lang").eqNullSafe(UNDETERMINED))
            .select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*"))


def with_keys(docs: DataFrame) -> DataFrame:
    """(key, row): the rows of ``docs``, each with a number of its own.

    The number follows from the row's place in the files that ``docs`` is read
    from, so it stays the same however often it is computed, and no copy of
    the texts is needed. Rows that do not come straight from files are written first.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        docs.select(*place)
    except AnalysisException:
        docs = materialize(docs, "rows")
    files = (docs.select(place[0]).distinct()   # one row per file
             .select("file_path", F.row_number().over(Window.orderBy("file_path")).cast("long").alias("file")))
    return (docs.select(F.struct(*docs.columns).alias("row"), *place).join(F.broadcast(files), "file_path")
            .select((F.shiftleft("file", 40) + F.col("row_index")).alias("key"), "row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id.

    Rows are compared by their texts alone. So rows that share an id all stay
    if their texts differ, and so do rows with a null id that duplicate
    nothing; within a group, a null id comes last.
    """
    rows = with_keys(docs)
    groups = near_duplicates(rows.select("key", "row.text"), id_col="key").select("key", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    kept = (groups.join(rows.select("key", "row.doc_id"), "key")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first.key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, row by row: others that
    share their id stay."""
    rows = with_keys(docs)
    leaks = find_leaks(rows.select("key", "row.text"), read_table(spark, sf_dir, "benchmark"), id_col="key")
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks, in training order."""
    return training_order(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return shard_rows(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
