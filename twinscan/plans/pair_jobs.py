"""Pairs, verification and suspect sets, and the reports built on them.

Candidate pairs come from shared LSH buckets; exact Jaccard similarity of the
distinct shingle sets verifies them; connected components of the verified
pairs are the suspect sets of copied hand-ins.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.operators.components import components_as_sets
from twinscan.operators.containment import contained_pairs
from twinscan.operators.pair_blocks import EqualBytes, in_common
from twinscan.operators.pairs import exact_pairs, may_contain, near_pairs, ratio_test, shingle_sets, verify_pairs
from twinscan.operators.sketches import estimate, sketch
from twinscan.params import DEFAULT, ScanParams
from twinscan.plans.corpus import Corpus
from twinscan.session import materialize, scratch_path


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_a, doc_b, n_bands) for pairs sharing at least one bucket."""
    return Corpus(spark, data_dir).pairs


def verified_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs with exact Jaccard >= 0.8."""
    return Corpus(spark, data_dir, materialize_documents=True).verified


def suspect_sets(spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT) -> DataFrame:
    """(set_id, doc_id): connected components of verified pairs."""
    return Corpus(spark, data_dir, params, materialize_documents=True).suspect_sets


def copied_sets_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per suspect set with all members, written as table ``sets``
    under ``out_dir`` (by default a new folder), beside the table
    ``quarantine`` of the files that are no documents."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    sets = (c.suspect_sets.groupBy("set_id")
            .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"), F.count("*").alias("n_docs")))
    folder = out_dir or scratch_path(spark, "copied_sets")
    c.classified.where(F.col("reason").isNotNull()).select("path", "reason").write.parquet(os.path.join(folder, "quarantine"))
    out = os.path.join(folder, "sets")
    sets.write.parquet(out)
    return spark.read.parquet(out)


def prefix_pairs(docs: DataFrame, threshold: float) -> DataFrame:
    """(assignment_id, doc_a, doc_b): all pairs of one assignment that may have
    Jaccard similarity ``threshold``, from (assignment_id, doc_id, shingles, n).

    With the shingles of an assignment in one common order, two sets A and B
    at the threshold t share one of the first |A| - ceil(t |A|) + 1 of A and of
    as many of B. The order is by the number of documents that hold a shingle,
    rarest first, so that few documents meet on each."""
    part = Fraction(str(threshold))
    prefix = F.col("n") - F.expr(f"(n * {part.numerator} + {part.denominator - 1}) div {part.denominator}") + 1
    held = docs.select("assignment_id", "doc_id", "n", F.explode("shingles").alias("s"))
    holders = held.groupBy("assignment_id", "s").agg(F.count("*").alias("n_holders"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n_holders", "s"))
    # a shingle of one document takes a place but pairs nothing
    first = materialize(held.join(holders, ["assignment_id", "s"]).withColumn("place", place)
                        .where((F.col("place") <= prefix) & (F.col("n_holders") > 1))
                        .select("assignment_id", "s", "doc_id", "n"), "prefixes")
    a = first.select("assignment_id", "s", F.col("doc_id").alias("doc_a"), F.col("n").alias("n_a"))
    b = first.select("assignment_id", "s", F.col("doc_id").alias("doc_b"), F.col("n").alias("n_b"))
    return (a.join(b, ["assignment_id", "s"])
            .where((F.col("doc_a") < F.col("doc_b"))
                   & ratio_test(F.least("n_a", "n_b"), F.greatest("n_a", "n_b"), threshold))
            .select("assignment_id", "doc_a", "doc_b").distinct())


def exact_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of one assignment with Jaccard >= 0.8, found without hashing:
    pairs that share a rare shingle are verified on their whole sets."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    docs = c.sets.join(c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id"), "doc_id")
    pairs = materialize(prefix_pairs(docs, c.threshold), "prefix_pairs")
    return (verify_pairs(pairs, c.sets, c.threshold).join(pairs, ["doc_a", "doc_b"])
            .select("assignment_id", "doc_a", "doc_b", "jaccard"))


def containment_matches(spark: SparkSession, data_dir: str, min_containment: float = 0.9) -> DataFrame:
    """Ordered candidate pairs where >= 90% of one set lies in the other."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    ov = materialize(exact_pairs(near_pairs(c.signatures, c.sets, may_contain(min_containment)), c.sets), "overlaps")
    ab = ov.select(F.col("doc_a").alias("doc_part"), F.col("doc_b").alias("doc_whole"),
                   "n_shared", F.col("n_a").alias("n_part"))
    ba = ov.select(F.col("doc_b").alias("doc_part"), F.col("doc_a").alias("doc_whole"),
                   "n_shared", F.col("n_b").alias("n_part"))
    both = ab.unionByName(ba)
    return (both.where(ratio_test(F.col("n_shared"), F.col("n_part"), min_containment))
            .select("doc_part", "doc_whole",
                    (F.col("n_shared") / F.col("n_part")).alias("containment")))


def contained_hand_ins(spark: SparkSession, data_dir: str, k: int = 9, min_containment: float = 0.9) -> DataFrame:
    """Hand-ins of which at least 90% of the shingles stand in another one,
    over all assignments and whether or not the two share a bucket.

    Long shingles are compared, as a large program holds most short ones by chance."""
    documents = Corpus(spark, data_dir).documents
    return contained_pairs(materialize(shingle_sets(documents, k), "long_shingle_sets"), min_containment)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held exactly by files of two or more hand-ins."""
    c = Corpus(spark, data_dir)
    d = c.documents.select("doc_id", F.md5(F.encode("text", "UTF-8")).alias("text_md5"))
    return (d.groupBy("text_md5")
            .agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"), F.count("*").alias("n_files"))
            .where(F.size("doc_ids") >= 2))


THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified pairs, sets and their documents at several thresholds."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    sim = c.pair_similarity.select("doc_a", "doc_b", "n_shared", "n_union")
    path = scratch_path(spark, "pair_similarity")
    sim.write.parquet(path)
    sim = spark.read.parquet(path)
    out = None
    for t in THRESHOLDS:
        kept = sim.where(ratio_test(F.col("n_shared"), F.col("n_union"), t))
        sets = components_as_sets(kept.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst")))
        n_pairs = kept.agg(F.count("*").alias("n_pairs"))
        n_sets = sets.agg(F.count_distinct("set_id").alias("n_sets"), F.count("*").alias("n_docs"))
        row = n_pairs.join(n_sets, how="inner").select(F.lit(t).alias("threshold"), "n_pairs", "n_sets", "n_docs")
        out = row if out is None else out.unionByName(row)
    return out


def find_similar_to(spark: SparkSession, data_dir: str, q: int | None = None) -> DataFrame:
    """Hand-ins colliding with hand-in ``q``: bands shared and exact Jaccard.

    Without ``q`` the document with the most candidate partners is used
    (smallest id on ties)."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    sigs = c.signatures
    if q is None:
        busiest = (c.pairs.select(F.col("doc_a").alias("d")).unionByName(c.pairs.select(F.col("doc_b").alias("d")))
                   .groupBy("d").count().orderBy(F.desc("count"), "d").first())
        q = busiest["d"] if busiest else 0
    mine = sigs.where(F.col("doc_id") == F.lit(q)).select("band_id", "signature")
    hits = (sigs.join(mine, ["band_id", "signature"], "left_semi")
            .where(F.col("doc_id") != F.lit(q))
            .groupBy("doc_id").agg(F.count("*").cast("int").alias("n_bands")))
    qset = c.sets.where(F.col("doc_id") == F.lit(q)).select(F.col("shingles").alias("qs"), F.col("n").alias("qn"))
    return (hits.join(c.sets, "doc_id").join(qset, how="inner")
            .select("doc_id", "n_bands",
                    (F.size(F.array_intersect("shingles", "qs"))
                     / (F.col("n") + F.col("qn") - F.size(F.array_intersect("shingles", "qs")))).alias("jaccard")))


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs per assignment by Jaccard tenth."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    p = c.similarity_in_assignments
    tenth = F.expr("(n_shared * 10) div n_union")
    return (p.select("assignment_id", (tenth / F.lit(10.0)).alias("bin"))
            .groupBy("assignment_id", "bin").agg(F.count("*").alias("n_pairs")))


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of truly similar pairs of each assignment found by the banding."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    truth = exact_similar_pairs(spark, data_dir)
    found = truth.join(c.pairs.select("doc_a", "doc_b", F.lit(1).alias("_f")), ["doc_a", "doc_b"], "left")
    per = found.groupBy("assignment_id").agg(F.count("*").alias("n_true"), F.count("_f").alias("n_found"))
    asg = (c.documents.select("doc_id").distinct()
           .join(c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id"), "doc_id")
           .select("assignment_id").distinct())
    return (asg.join(per, "assignment_id", "left")
            .select("assignment_id", F.coalesce("n_true", F.lit(0)).alias("n_true"),
                    F.coalesce("n_found", F.lit(0)).alias("n_found"))
            .withColumn("recall", F.when(F.col("n_true") > 0, F.col("n_found") / F.col("n_true"))))


def lsh_false_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each assignment's candidate pairs that fail verification."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    candidates = c.pairs_in_assignments.groupBy("assignment_id").agg(F.count("*").alias("n_candidates"))
    passed = c.in_one_assignment(c.verified).groupBy("assignment_id").agg(F.count("*").alias("n_passed"))
    return (candidates.join(passed, "assignment_id", "left")
            .select("assignment_id", "n_candidates",
                    (F.col("n_candidates") - F.coalesce("n_passed", F.lit(0))).alias("n_failed"))
            .withColumn("share", F.col("n_failed") / F.col("n_candidates")))


def top_similar_pairs(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most similar candidate pairs of each assignment."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    p = c.similarity_in_assignments
    # exact order by n_shared / n_union, compared as fractions
    w = Window.partitionBy("assignment_id").orderBy(
        F.desc(F.col("n_shared") / F.col("n_union")), "doc_a", "doc_b")
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("assignment_id", F.col("rank").cast("int"), "doc_a", "doc_b", "jaccard")


def assignment_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignment: documents, candidate and verified pairs, suspects and
    the largest set touching it."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    asg = c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id")
    docs = c.documents.select("doc_id").distinct().join(asg, "doc_id")
    n_docs = docs.groupBy("assignment_id").agg(F.count("*").alias("n_docs"))
    cand = c.pairs_in_assignments.groupBy("assignment_id").agg(F.count("*").alias("n_candidate_pairs"))
    ver = c.in_one_assignment(c.verified).groupBy("assignment_id").agg(F.count("*").alias("n_verified_pairs"))
    sets = c.suspect_sets
    sizes = sets.groupBy("set_id").agg(F.count("*").alias("size"))
    sus = (sets.join(sizes, "set_id").join(docs, "doc_id")
           .groupBy("assignment_id").agg(F.count("*").alias("n_suspect_docs"), F.max("size").alias("largest_set")))
    return (n_docs.join(cand, "assignment_id", "left").join(ver, "assignment_id", "left")
            .join(sus, "assignment_id", "left")
            .select("assignment_id", "n_docs",
                    F.coalesce("n_candidate_pairs", F.lit(0)).alias("n_candidate_pairs"),
                    F.coalesce("n_verified_pairs", F.lit(0)).alias("n_verified_pairs"),
                    F.coalesce("n_suspect_docs", F.lit(0)).alias("n_suspect_docs"),
                    F.coalesce("largest_set", F.lit(0)).alias("largest_set")))


def student_offense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: suspect sets and assignments their hand-ins appear in."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    m = c.suspect_sets.join(c.assignment_of_docs(), "doc_id").where(F.col("student").isNotNull())
    return m.groupBy("student").agg(F.count_distinct("set_id").alias("n_sets"),
                                    F.count_distinct("assignment_id").alias("n_assignments"))


def unexcused_pairs(c: Corpus) -> DataFrame:
    """Verified pairs that are neither one student's work nor that of partners
    registered for the same assignment."""
    s = c.assignment_of_docs()
    a = s.select(*[F.col(x).alias(f"{x}_a") for x in s.columns])
    b = s.select(*[F.col(x).alias(f"{x}_b") for x in s.columns])
    v = (c.verified.join(a, F.col("doc_a") == F.col("doc_id_a"), "left")
         .join(b, F.col("doc_b") == F.col("doc_id_b"), "left"))
    same_student = F.col("student_a").isNotNull() & (F.col("student_a") == F.col("student_b"))
    partners = (F.col("team_no_a").isNotNull() & (F.col("team_no_a") == F.col("team_no_b"))
                & (F.col("assignment_id_a") == F.col("assignment_id_b")))
    return v.where(~F.coalesce(same_student | partners, F.lit(False))).select("doc_a", "doc_b")


def team_exempt_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect sets after excusing own work and registered partners."""
    kept = unexcused_pairs(Corpus(spark, data_dir, materialize_documents=True))
    return components_as_sets(kept.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst")))


def self_reuse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified pairs that are one student's code reused across assignments."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    s = c.assignment_of_docs()
    a = s.select(F.col("doc_id").alias("doc_a"), F.col("student").alias("student"),
                 F.col("assignment_id").alias("asg_a"))
    b = s.select(F.col("doc_id").alias("doc_b"), F.col("student").alias("student_b"),
                 F.col("assignment_id").alias("asg_b"))
    v = c.verified.join(a, "doc_a").join(b, "doc_b")
    return (v.where(F.col("student").isNotNull() & (F.col("student") == F.col("student_b"))
                    & (F.col("asg_a") != F.col("asg_b")))
            .select("student", "doc_a", "doc_b", "jaccard"))


def likely_copy_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest handed-in member of each suspect set."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    m = c.suspect_sets.join(c.submissions.select(F.col("submission_id").alias("doc_id"), "submitted_at"),
                            "doc_id", "left")
    first = F.min(F.when(F.col("submitted_at").isNotNull(), F.struct("submitted_at", "doc_id")))
    return (m.groupBy("set_id").agg(first.alias("f"), F.count("*").alias("n_members"))
            .where(F.col("f").isNotNull())
            .select("set_id", F.col("f.doc_id").alias("source_doc_id"),
                    F.col("f.submitted_at").alias("source_submitted_at"), "n_members"))


def cross_year_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified pairs that reuse an earlier year's hand-in of the same task."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    task = c.assignments.select("assignment_id", "year", F.regexp_replace("title", r"^\s+|\s+$", "").alias("task"))
    s = c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id").join(task, "assignment_id")
    a = s.select(F.col("doc_id").alias("doc_a"), F.col("year").alias("year_a"), F.col("task").alias("task_a"))
    b = s.select(F.col("doc_id").alias("doc_b"), F.col("year").alias("year_b"), F.col("task").alias("task_b"))
    v = (c.verified.join(a, "doc_a").join(b, "doc_b")
         .where((F.col("task_a") == F.col("task_b")) & (F.col("year_a") != F.col("year_b"))))
    a_newer = F.col("year_a") > F.col("year_b")
    return v.select(F.when(a_newer, F.col("doc_a")).otherwise(F.col("doc_b")).alias("doc_new"),
                    F.when(a_newer, F.col("doc_b")).otherwise(F.col("doc_a")).alias("doc_old"),
                    F.greatest("year_a", "year_b").cast("int").alias("year_new"),
                    F.least("year_a", "year_b").cast("int").alias("year_old"),
                    "jaccard")


def minhash_jaccard_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard estimate of every candidate pair from MinHash sketches, without
    comparing shingle sets."""
    c = Corpus(spark, data_dir, materialize_documents=True)
    sketches = materialize(c.sets.select(F.lit(0).alias("part"), "doc_id", sketch(F.col("shingles")).alias("item")), "sketches")
    agreeing = in_common(c.pairs.select(F.lit(0).alias("part"), "doc_a", "doc_b"), sketches, EqualBytes)
    return agreeing.select("doc_a", "doc_b", estimate(F.col("n_common")).alias("estimate"))


def starter_code_filtered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate groups within each assignment after removing the shingles of
    the assignment's starter code from every document's set."""
    from twinscan.functions.text import char_shingles
    from twinscan.operators.minhash import sign_tokens
    c = Corpus(spark, data_dir)
    k = c.params.k
    asg = c.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id")
    doc_sh = (c.documents.join(asg, "doc_id")
              .select("doc_id", "assignment_id", F.explode(char_shingles(F.col("text"), k)).alias("s"))
              .distinct())
    starter = (c.assignments.where(F.col("starter_code").isNotNull())
               .select("assignment_id", F.explode(F.array_distinct(char_shingles(F.col("starter_code"), k))).alias("s")))
    kept = doc_sh.join(starter, ["assignment_id", "s"], "left_anti")
    sigs = sign_tokens(kept, c.params, id_col="doc_id", token_col="s")
    keyed = sigs.join(asg, "doc_id")
    return (keyed.groupBy("assignment_id", "band_id", "signature")
            .agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))
            .where(F.size("doc_ids") >= 2))
