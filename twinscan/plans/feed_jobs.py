"""Reports on the upload feed and the portal records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.functions.text import char_shingles
from twinscan.plans.corpus import Corpus
from twinscan.sources.feed import late_arrivals as lag_report
from twinscan.sources.feed import path_history, unique_events
from twinscan.sources.files import ID_PATTERN, decode_file, name_checks


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that arrived over an hour late, or before their modification."""
    return lag_report(Corpus(spark, data_dir).uploads)


def resubmission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: puts, deletes, first and last modification, still current."""
    return path_history(Corpus(spark, data_dir).uploads)


def version_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of each put of a path with the put before it."""
    c = Corpus(spark, data_dir)
    puts = unique_events(c.uploads.where(F.col("action") == "put"))
    checks = name_checks(F.col("path"), F.col("content"))
    staged = puts.select("path", "upload_id", "modified_at", "received_at", "content",
                         checks["name_reason"].alias("_r"), checks["gzipped"].alias("_gz"))
    # names that give no document are left out; empty files, whatever their
    # name ends in, stay as versions without shingles
    content = F.coalesce("content", F.lit(b""))
    kept = (staged.where(F.col("_r").isNull())
            .withColumn("_d", decode_file(content, F.col("_gz") & (F.octet_length(content) > 0))))
    kept = kept.where(~F.col("_d.bad_gzip"))
    sh = F.array_distinct(char_shingles(F.col("_d.text"), c.params.k))
    versions = kept.select("path", "upload_id", "modified_at", "received_at", sh.alias("s"))
    w = Window.partitionBy("path").orderBy("modified_at", "received_at", "upload_id")
    v = (versions.withColumn("version", F.row_number().over(w).cast("int"))
         .withColumn("prev_upload_id", F.lag("upload_id").over(w))
         .withColumn("prev_s", F.lag("s").over(w))
         .where(F.col("version") >= 2))
    inter = F.size(F.array_intersect("s", "prev_s"))
    union = F.size("s") + F.size("prev_s") - inter
    jac = F.when(union == 0, F.lit(None).cast("double")).otherwise(inter / union)
    return v.select("path", "version", "upload_id", "prev_upload_id", jac.alias("jaccard"))


def orphan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files whose hand-in id has no portal record."""
    c = Corpus(spark, data_dir)
    docs = c.classified.where(F.col("reason").isNull()).select("path", "doc_id", "assignment_id")
    subs = c.table("submissions").select(F.col("submission_id").alias("doc_id"))
    return docs.join(subs, "doc_id", "left_anti").select("path", "doc_id", "assignment_id")


def submissions_without_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal hand-ins that no current document carries."""
    c = Corpus(spark, data_dir)
    ids = c.documents.select(F.col("doc_id").alias("submission_id"))
    return (c.submissions.join(ids, "submission_id", "left_anti")
            .select("submission_id", "assignment_id", "student", "submitted_at"))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-ins made after their assignment's deadline, with the delay."""
    c = Corpus(spark, data_dir)
    due = c.assignments.select("assignment_id", "due_at")
    s = c.submissions.join(due, "assignment_id").where(F.col("submitted_at") > F.col("due_at"))
    delay = F.floor((F.unix_micros("submitted_at") - F.unix_micros("due_at")) / F.lit(1_000_000)).cast("long")
    return s.select("submission_id", "assignment_id", "student", delay.alias("delay_seconds"))


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the raw feed per assignment and issue, each event once.

    Every issue of an event counts, not only the first: 'delete', the
    quarantine reasons of a put's name and content, and 'invalid_utf8', 'bom'
    and 'crlf' for its bytes after unpacking."""
    c = Corpus(spark, data_dir)
    ev = unique_events(c.uploads)
    is_put = F.col("action") == "put"
    fname = F.substring_index(F.col("path"), "/", -1)
    id_text = F.substring_index(fname, ".", 1)
    well_formed = id_text.rlike(ID_PATTERN)
    staged = ev.select(
        "assignment_id", "action", "content",
        (fname.startswith("_") | fname.startswith(".")).alias("_skip"),
        (F.col("content").isNull() | (F.octet_length("content") == 0)).alias("_empty"),
        (~well_formed).alias("_bad_id"),
        (well_formed & id_text.try_cast("bigint").isNull()).alias("_overflow"),
        fname.endswith(".gz").alias("_gz"))
    dec = staged.withColumn("_d", decode_file(F.when(is_put, F.col("content")), F.col("_gz")))
    issues = F.array(
        F.when(~is_put, F.lit("delete")),
        F.when(is_put & F.col("_skip"), F.lit("skipped_name")),
        F.when(is_put & F.col("_empty"), F.lit("empty")),
        F.when(is_put & F.col("_bad_id"), F.lit("bad_id")),
        F.when(is_put & F.col("_overflow"), F.lit("id_overflow")),
        F.when(is_put & F.col("_d.bad_gzip"), F.lit("bad_gzip")),
        F.when(is_put & F.col("_d.invalid_utf8"), F.lit("invalid_utf8")),
        F.when(is_put & F.col("_d.bom"), F.lit("bom")),
        F.when(is_put & F.col("_d.crlf"), F.lit("crlf")),
    )
    return (dec.select("assignment_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
            .groupBy("assignment_id", "issue").agg(F.count("*").alias("n_events")))
