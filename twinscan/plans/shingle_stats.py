"""Shingle and bucket statistics: boilerplate, document sizes, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.functions.text import char_shingles
from twinscan.plans.corpus import Corpus


def _doc_shingles(c: Corpus) -> DataFrame:
    """(doc_id, shingle) for every shingle occurrence."""
    return c.documents.select("doc_id", F.explode(char_shingles(F.col("text"), c.params.k)).alias("shingle"))


def _file_distinct_shingles(c: Corpus) -> DataFrame:
    """(doc_id, shingle) with repeats inside one file removed before the
    rows leave the task; repeats across files of a document remain."""
    return c.documents.select(
        "doc_id", F.explode(F.array_distinct(char_shingles(F.col("text"), c.params.k))).alias("shingle"))


def shingle_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct shingle: documents holding it and total occurrences.

    Occurrences are first counted per (document, shingle), combined map-side,
    so a shingle found everywhere is reduced before the shuffle by shingle."""
    c = Corpus(spark, data_dir)
    per_doc = _doc_shingles(c).groupBy("shingle", "doc_id").agg(F.count("*").alias("occ"))
    return per_doc.groupBy("shingle").agg(F.count("*").alias("n_docs"), F.sum("occ").alias("n_occurrences"))


def frequent_shingles(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` shingles held by the most documents.

    Each partition keeps its own best ``top`` rows before a single small
    merge, so no task sorts the whole vocabulary."""
    c = Corpus(spark, data_dir)
    df = (_file_distinct_shingles(c).select("shingle", "doc_id").distinct()
          .groupBy("shingle").agg(F.count("*").alias("n_docs")))
    ranked = df.orderBy(F.desc("n_docs"), "shingle").limit(top)
    w = Window.orderBy(F.desc("n_docs"), "shingle")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "shingle", "n_docs")


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: files, code points, shingle rows and distinct shingles."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    k = c.params.k
    sizes = c.documents.groupBy("doc_id").agg(
        F.count("*").alias("n_files"),
        F.sum(F.length("text")).cast("long").alias("n_chars"),
        F.sum(F.greatest(F.length("text") - F.lit(k), F.lit(0))).cast("long").alias("n_shingles"))
    distinct = (_file_distinct_shingles(c).distinct().groupBy("doc_id")
                .agg(F.count("*").alias("n_distinct_shingles")))
    return (sizes.join(distinct, "doc_id", "left")
            .select("doc_id", "n_files", "n_chars", "n_shingles",
                    F.coalesce("n_distinct_shingles", F.lit(0)).alias("n_distinct_shingles")))


def unshingled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents none of whose files is longer than k code points."""
    c = Corpus(spark, data_dir)
    return (c.documents.groupBy("doc_id").agg(F.max(F.length("text")).cast("long").alias("n_chars"))
            .where(F.col("n_chars") <= c.params.k))


def bucket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets per size and the pairs they would expand into."""
    c = Corpus(spark, data_dir)
    sizes = c.signatures.groupBy("band_id", "signature").agg(F.count("*").alias("n_docs"))
    return (sizes.groupBy("n_docs").agg(F.count("*").alias("n_buckets"))
            .withColumn("n_pairs", F.expr("n_buckets * (n_docs * (n_docs - 1) div 2)")))


def oversized_buckets(spark: SparkSession, data_dir: str, m: int = 100) -> DataFrame:
    """Buckets with more than ``m`` documents, with their smallest and largest member."""
    c = Corpus(spark, data_dir)
    return (c.signatures.groupBy("band_id", "signature")
            .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("min_doc_id"),
                 F.max("doc_id").alias("max_doc_id"))
            .where(F.col("n_docs") > m))


def approx_distinct_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct shingles per assignment (rsd 1%)."""
    c = Corpus(spark, data_dir)
    asg = c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id")
    # outer: a document without a shingle still counts for its assignment
    shingles = c.documents.select("doc_id", F.explode_outer(
        F.array_distinct(char_shingles(F.col("text"), c.params.k))).alias("shingle"))
    return (shingles.join(asg, "doc_id").groupBy("assignment_id")
            .agg(F.approx_count_distinct("shingle", 0.01).cast("double").alias("n_distinct")))


def approx_frequent_shingles(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Shingles held by at least ``support`` of the documents.

    Document frequencies are counted from distinct (document, shingle) rows,
    which are combined map-side, so memory per task stays bounded by the
    partition's vocabulary; counts are exact, within any allowed error."""
    c = Corpus(spark, data_dir)
    ds = _file_distinct_shingles(c).distinct()
    n = ds.agg(F.count_distinct("doc_id").alias("N"))
    df = ds.groupBy("shingle").agg(F.count("*").alias("n_docs"))
    return (df.join(n, how="inner").where(F.col("n_docs") >= F.col("N") * F.lit(support))
            .select("shingle", F.col("n_docs").cast("double")))


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of exact Jaccard among the
    candidate pairs of each assignment (percentile_approx, accuracy 10000)."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    p = c.similarity_in_assignments
    qs = F.percentile_approx("jaccard", [0.5, 0.9, 0.99], 10000)
    return (p.groupBy("assignment_id").agg(qs.alias("v"))
            .select("assignment_id", F.posexplode("v").alias("i", "value"))
            .select("assignment_id", F.element_at(F.array(*[F.lit(x) for x in (0.5, 0.9, 0.99)]),
                                                  F.col("i") + 1).alias("q"), "value"))
