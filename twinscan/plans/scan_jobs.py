"""The scan: from the upload feed to candidate groups of likely copies.

This is the original batch job re-expressed on Spark: read the current
hand-in files, key them by the number in their names, cut character shingles,
compute banded MinHash signatures and report every bucket that two or more
hand-ins share. Each step is also available as its own job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from twinscan.functions.hashing import salted_hash
from twinscan.functions.text import char_shingles, words
from twinscan.operators.lsh import (candidate_report as report_lines, group_signatures,
                                    lsh_buckets as bucket_table, report_line, token_lsh as lsh_tokens)
from twinscan.operators.minhash import (checked_merge, compatibility, sign_texts,
                                        with_parameters)
from twinscan.operators.pair_counts import count_pairs
from twinscan.params import DEFAULT, ScanParams
from twinscan.plans.corpus import Corpus
from twinscan.session import materialize, python_parallelism, read_table, scratch_path
from twinscan.sources.files import strict_document_ids


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing what a previous run wrote
    there, and return the written table. Re-running on the same input gives
    the same table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def corpus_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current hand-in files, one row per existing path, from the upload feed,
    written as table ``out`` (by default a new one). Running again on the same
    feed gives the same table."""
    return write_table(Corpus(spark, data_dir).files, out or scratch_path(spark, "current_files"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files decoded into (path, doc_id, text) documents."""
    return Corpus(spark, data_dir).documents


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) keyed strictly by file name: fails on a bad name."""
    return strict_document_ids(Corpus(spark, data_dir).files)


def quarantine_bad_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current files that cannot become documents, with the first reason,
    written as table ``out`` (by default a new one)."""
    c = Corpus(spark, data_dir)
    bad = c.classified.where(F.col("reason").isNotNull()).select("path", "reason")
    return write_table(bad, out or scratch_path(spark, "quarantine"))


def decode_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept files that held invalid UTF-8, with the number of replacements."""
    c = Corpus(spark, data_dir)
    return (c.classified.where(F.col("reason").isNull() & (F.col("n_replaced") > 0))
            .select("path", "doc_id", "n_replaced"))


def shingle_rows(documents: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """(doc_id, path, shingle): every window of every file, repeats kept."""
    return documents.select(
        "doc_id", "path",
        F.explode(char_shingles(F.col("text"), params.k, params.shingle_mode == "textbook")).alias("shingle"))


def char_shingles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle rows of all current documents at k = 3."""
    return shingle_rows(Corpus(spark, data_dir).documents)


def hash_table(shingles: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """(shingle, band_id, row_id, hash) for distinct shingles.

    Each shingle is hashed once per distinct salt; the (band, row) grid, whose
    size is fixed by the parameters, is joined on the salt."""
    spark = shingles.sparkSession
    grid = spark.createDataFrame(
        [(b, r, params.salt(b, r)) for b in range(1, params.bands + 1) for r in range(1, params.rows + 1)],
        "band_id int, row_id int, salt int")
    salts = F.array(*[F.lit(s) for s in params.salt_grid()[0]])
    vocab = shingles.select("shingle").distinct()
    hashed = (vocab.select("shingle", F.explode(salts).alias("salt"))
              .select("shingle", "salt", salted_hash(F.col("shingle"), F.col("salt")).alias("hash")))
    # the grid has bands x rows rows, fixed by the parameters
    return hashed.join(F.broadcast(grid), "salt").select("shingle", "band_id", "row_id", "hash")


def shingle_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salted hash of every distinct shingle for each band and row."""
    return hash_table(shingle_rows(Corpus(spark, data_dir).documents))


#: Documents of one shingle that are joined to its hashes in one part.
FANOUT_DOCS = 4096


def band_fanout_rows(shingles: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """(doc_id, shingle, band_id, hashes): one row per shingle occurrence and
    band, as the unoptimised scan emits them.

    A document's repeats of a shingle are counted first. Each distinct shingle
    is hashed once and joined in as many parts as its documents fill, so those
    of a frequent one are spread; bands and repeats are expanded last."""
    salts, grid = params.salt_grid()
    counted = shingles.groupBy("doc_id", "shingle").agg(F.count("*").alias("n"))
    # few bytes become many rows here, so the number of tasks must not follow the bytes
    tasks = python_parallelism(shingles.sparkSession)
    parts = counted.groupBy("shingle").agg(F.ceil(F.count("*") / FANOUT_DOCS).cast("int").alias("parts"))
    hashed = (parts.repartition(tasks)
              .withColumn("h", F.transform(F.array(*map(F.lit, salts)), lambda s: salted_hash(F.col("shingle"), s)))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
              .repartition(tasks, "shingle", "part"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")
    hashed = (counted.join(parts.where("parts > 1"), "shingle", "left").withColumn("part", part).drop("parts")
              .repartition(tasks, "shingle", "part").join(hashed, ["shingle", "part"]))
    places = F.array(*[F.array(*map(F.lit, own)) for own in grid])
    bands = F.transform(places, lambda own: F.transform(own, lambda i: F.get("h", i)))
    return (hashed.select("doc_id", "shingle", "n", F.posexplode(bands).alias("band", "hashes"))
            .select("doc_id", "shingle", (F.col("band") + 1).alias("band_id"), "hashes",
                    F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
            .drop("i"))


def band_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shingle occurrence, one row per band with that band's row hashes."""
    return band_fanout_rows(shingle_rows(Corpus(spark, data_dir).documents))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, band_id, signature) of every document with a shingle."""
    return Corpus(spark, data_dir).signatures


def merge_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures made separately for '.py' files and all other files, then
    merged into the signatures of each document's union of files."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    is_py = c.documents.path.endswith(".py")
    # written, since the check of their parameters reads them too
    signed = [materialize(with_parameters(sign_texts(c.documents.where(kind), c.params), c.params), "signatures")
              for kind in (is_py, ~is_py)]
    return checked_merge(signed, c.params.rows)


def band_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures re-keyed as (band_id, signature, doc_id)."""
    return Corpus(spark, data_dir).signatures.select("band_id", "signature", "doc_id")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buckets, buckets of one included, with sorted member ids."""
    return bucket_table(Corpus(spark, data_dir).signatures)


def candidate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets with two or more documents, with n_docs."""
    g = Corpus(spark, data_dir).groups
    return g.select("band_id", "signature", "doc_ids", F.size("doc_ids").cast("long").alias("n_docs"))


def write_report(groups: DataFrame, out_dir: str) -> DataFrame:
    """Write the report lines as text files and as a parquet table under
    ``out_dir``; return the table."""
    spark = groups.sparkSession
    lines = report_lines(groups)
    table = os.path.join(out_dir, "report_table")
    lines.write.parquet(table)
    report = spark.read.parquet(table)
    report.write.text(os.path.join(out_dir, "report_text"))
    return report


def candidate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One '[id, id, ...]' line per candidate group, written as text and table
    under ``out_dir`` (by default a new folder)."""
    c = Corpus(spark, data_dir)
    return write_report(c.groups, out_dir or scratch_path(spark, "candidate_report"))


def near_duplicate_groups(spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT) -> DataFrame:
    """Candidate groups of the current documents: (band_id, signature, doc_ids)."""
    return Corpus(spark, data_dir, params).groups


def stage_counts(corpus: Corpus, documents: DataFrame, signatures: DataFrame,
                 buckets: DataFrame, observed: dict[str, int] | None = None) -> DataFrame:
    """(stage, n_rows, n_docs) for every stage of the scan.

    ``observed`` holds row counts already collected while the stages were
    written; other counts are aggregated from the written tables."""
    spark = corpus.spark
    observed = observed or {}
    p = corpus.params
    n_sh = F.greatest(F.length("text") - F.lit(p.k - (1 if p.shingle_mode == "textbook" else 0)), F.lit(0))
    n_files = observed.get("files")
    files = (spark.createDataFrame([("files", n_files, None)], "stage string, n_rows bigint, n_docs bigint")
             if n_files is not None else
             corpus.files.agg(F.count("*").alias("n_rows")).select(
                 F.lit("files").alias("stage"), "n_rows", F.lit(None).cast("long").alias("n_docs")))
    docs = documents.agg(F.lit("documents").alias("stage"), F.count("*").alias("n_rows"),
                         F.count_distinct("doc_id").alias("n_docs"))
    sh = documents.select("doc_id", n_sh.alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("doc_id"))).alias("n_docs"))
    shingles = sh.select(F.lit("shingles").alias("stage"), F.col("n").alias("n_rows"), "n_docs")
    hashes = sh.select(F.lit("hashes").alias("stage"), (F.col("n") * p.bands).alias("n_rows"), "n_docs")
    sigs = signatures.agg(F.lit("signatures").alias("stage"), F.count("*").alias("n_rows"),
                          F.count_distinct("doc_id").alias("n_docs"))

    def bucket_stage(name: str, df: DataFrame) -> DataFrame:
        rows = df.agg(F.count("*").alias("n_rows"))
        members = df.select(F.explode("doc_ids").alias("d")).agg(F.count_distinct("d").alias("n_docs"))
        return rows.join(members, how="inner").select(F.lit(name).alias("stage"), "n_rows", "n_docs")

    return (files.unionByName(docs).unionByName(shingles).unionByName(hashes).unionByName(sigs)
            .unionByName(bucket_stage("buckets", buckets))
            .unionByName(bucket_stage("candidate_groups", buckets.where(F.col("n_docs") >= 2))))


def run_scan(corpus: Corpus, out_dir: str) -> DataFrame:
    """The whole scan with its outputs written under ``out_dir``:
    ``quarantine`` (rejected files with reasons), ``buckets`` (candidate
    groups with report lines), ``report`` (text lines), ``stage_metrics``.
    Returns the bucket table. The number of current files is observed while
    the classified files are written, without a separate pass."""
    spark = corpus.spark
    seen = Observation("files")
    classified = corpus.classified.observe(seen, F.count(F.lit(1)).alias("n"))
    classified_path = os.path.join(out_dir, "_classified")
    classified.drop("content").write.parquet(classified_path)
    classified = spark.read.parquet(classified_path)
    classified.where(F.col("reason").isNotNull()).select("path", "reason") \
        .write.parquet(os.path.join(out_dir, "quarantine"))
    documents = classified.where(F.col("reason").isNull()).select("path", "doc_id", "text")
    sig_path = os.path.join(out_dir, "_signatures")
    sign_texts(documents, corpus.params).write.parquet(sig_path)
    signatures = spark.read.parquet(sig_path)
    # the groups and the counts both read the buckets
    bucket_path = os.path.join(out_dir, "_buckets")
    bucket_table(signatures).write.parquet(bucket_path)
    buckets = spark.read.parquet(bucket_path)
    groups = buckets.where(F.col("n_docs") >= 2).select(
        "band_id", "signature", "doc_ids", report_line(F.col("doc_ids")).alias("line"))
    groups.write.parquet(os.path.join(out_dir, "buckets"))
    table = spark.read.parquet(os.path.join(out_dir, "buckets"))
    table.select("line").write.text(os.path.join(out_dir, "report"))
    stage_counts(corpus, documents, signatures, buckets, {"files": seen.get["n"]}) \
        .write.parquet(os.path.join(out_dir, "stage_metrics"))
    return table


def plagiarism_scan(spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """The whole scan, from the hand-in feed to a report line for each shared
    bucket, written under ``out_dir`` (by default a new folder)."""
    return run_scan(Corpus(spark, data_dir, params), out_dir or scratch_path(spark, "plagiarism_scan"))


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and document counts at each stage of the scan."""
    out = scratch_path(spark, "plagiarism_scan")
    run_scan(Corpus(spark, data_dir), out)
    return spark.read.parquet(os.path.join(out, "stage_metrics"))


def store_signatures_table(corpus: Corpus, path: str) -> DataFrame:
    """Write the signatures with their parameters to ``path``; return them."""
    with_parameters(corpus.signatures, corpus.params).write.parquet(path)
    return corpus.spark.read.parquet(path)


def store_signatures(spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT,
                     out: str | None = None) -> DataFrame:
    """Signatures of all documents with the parameters that made them, stored
    as table ``out`` (by default a new one)."""
    return store_signatures_table(Corpus(spark, data_dir, params), out or scratch_path(spark, "signatures"))


def signature_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility of the default signature table with one made at k = 5."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    left = with_parameters(c.signatures, c.params)
    other_params = ScanParams(k=5)
    right = with_parameters(sign_texts(c.documents, other_params), other_params)
    return compatibility(left, right)


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate groups over the shared ``documents`` table (doc_id, text)."""
    # signing spreads the rows over tasks itself, even if the table is one
    # large row group
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_signatures(sign_texts(docs, DEFAULT))


def word_tokens(documents: DataFrame) -> DataFrame:
    """(id, token): the words of each document, repeats kept."""
    return documents.select(F.col("doc_id").alias("id"), F.explode(words(F.col("text"))).alias("token"))


def token_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded MinHash buckets of the word sets of the current documents."""
    return lsh_tokens(word_tokens(Corpus(spark, data_dir).documents))


SWEEP_SETTINGS = ((8, 4), (20, 5), (50, 10), (100, 10))


def band_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket, group and pair counts for several band and row settings.

    Row r of band b has salt b * r in every setting, so the signatures of the
    largest one hold those of all others."""
    bands, rows = (max(own) for own in zip(*SWEEP_SETTINGS, strict=True))
    c = Corpus(spark, data_dir, ScanParams(bands=bands, rows=rows), materialize_documents=True)
    out = None
    for bands, rows in SWEEP_SETTINGS:
        sigs = c.signatures.where(F.col("band_id") <= bands).select(
            "doc_id", "band_id", F.slice("signature", 1, rows).alias("signature"))
        buckets = sigs.groupBy("band_id", "signature").agg(F.count("*").alias("n"))
        stats = buckets.agg(F.count("*").alias("n_buckets"),
                            F.count(F.when(F.col("n") >= 2, 1)).alias("n_groups"),
                            F.max("n").alias("largest_bucket"))
        row = stats.join(count_pairs(sigs), how="inner").select(
            F.lit(bands).alias("bands"), F.lit(rows).alias("rows"), "n_buckets", "n_groups",
            "n_pairs", F.col("largest_bucket").cast("long").alias("largest_bucket"))
        out = row if out is None else out.unionByName(row)
    return out


def plagiarism_scan_resume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole scan in a run folder, which a restart with the same
    ``run_dir`` resumes from; without one the run gets a new folder."""
    from twinscan.plans.durable import resumable_scan
    c = Corpus(spark, data_dir)
    return resumable_scan(c.documents.select("doc_id", "text"), run_dir or scratch_path(spark, "scan_run"), c.params)
