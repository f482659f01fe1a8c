"""How many students have used a word, followed month by month.

Students cannot be counted by adding up months, as one may use a word in
several. So each month's students are kept as a HyperLogLog sketch per word,
and sketches of several months can be merged without the hand-ins behind them.
Merging a sketch with itself changes nothing: hand-ins that come late, or a
month that is worked through again, are simply added to the store.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.functions.text import words
from twinscan.plans.corpus import Corpus
from twinscan.session import scratch_path

#: Binary logarithm of a sketch's registers: a standard error of 1.6%; small counts are exact.
REGISTERS_LOG2 = 12


def add_students(uses: DataFrame, store: str) -> None:
    """Add the students of ``uses`` (word, month, student) to the sketches under
    ``store``; rows with a null are left out."""
    (uses.dropna(subset=["word", "month", "student"]).groupBy("word", "month")
     .agg(F.hll_sketch_agg("student", REGISTERS_LOG2).alias("students"))
     .write.mode("append").parquet(store))


def students_to_date(sketches: DataFrame) -> DataFrame:
    """(word, month, n_authors, n_authors_to_date) from stored sketches (word,
    month, students), of which a word and month may have several."""
    months = sketches.groupBy("word", "month").agg(F.hll_union_agg("students").alias("students"))
    so_far = Window.partitionBy("word").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("word", "month", F.hll_sketch_estimate("students").cast("double").alias("n_authors"),
                         F.hll_sketch_estimate(F.hll_union_agg("students").over(so_far)).cast("double").alias("n_authors_to_date"))


def word_spread(spark: SparkSession, data_dir: str, store: str | None = None, months: Iterable[date] | None = None) -> DataFrame:
    """For each word and month, about how many students used it in that month's
    hand-ins, and how many up to then.

    ``months`` names the first days of the months to add to the sketches under
    ``store`` (by default all, in a new folder). Counts come from the store
    alone, so earlier months need not be read again."""
    store = store or scratch_path(spark, "word_sketches")
    c = Corpus(spark, data_dir)
    submitted = F.to_utc_timestamp("submitted_at", F.current_timezone())
    who = c.submissions.select(F.col("submission_id").alias("doc_id"), "student", F.trunc(submitted, "month").alias("month"))
    if months is not None:
        who = who.where(F.col("month").isin(list(months)))
    files = c.documents.join(who.where(F.col("student").isNotNull() & F.col("month").isNotNull()), "doc_id")
    add_students(files.select("student", "month", F.explode(words(F.col("text"))).alias("word")), store)
    return students_to_date(spark.read.parquet(store))
