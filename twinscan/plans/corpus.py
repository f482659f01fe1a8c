"""The hand-in corpus as a chain of lazily built DataFrames.

uploads -> current files -> classified files -> documents -> signatures ->
buckets -> candidate pairs -> verified pairs -> suspect sets.

Each stage is built once per ``Corpus`` and reused by later stages. With
``materialize_documents=True`` the decoded documents, signatures, shingle
sets and candidate pairs are written once to the shared checkpoint folder, so
jobs that read them several times neither decode the feed nor sign the
documents again.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscan.operators.components import components_as_sets
from twinscan.operators.lsh import group_signatures
from twinscan.operators.minhash import sign_sets, sign_texts
from twinscan.operators.pair_blocks import exact_overlaps
from twinscan.operators.pairs import bucket_pairs, candidate_pairs, equal_sets, shingle_sets, similar_distinct_pairs, with_equals
from twinscan.params import DEFAULT, ScanParams
from twinscan.session import materialize, read_table, ship_package
from twinscan.sources.feed import current_files
from twinscan.sources.files import classify_files

THRESHOLD = 0.8


class Corpus:
    def __init__(self, spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT,
                 threshold: float = THRESHOLD, materialize_documents: bool = False,
                 until: datetime | None = None):
        """``until`` leaves out feed rows received later."""
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        self.threshold = threshold
        self.materialize_documents = materialize_documents
        self.until = until
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def uploads(self) -> DataFrame:
        uploads = self.table("uploads")
        return uploads if self.until is None else uploads.where(F.col("received_at") <= F.lit(self.until))

    @cached_property
    def submissions(self) -> DataFrame:
        """Portal records, each submission_id once."""
        return self.table("submissions").dropDuplicates(["submission_id"])

    @cached_property
    def assignments(self) -> DataFrame:
        return self.table("assignments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def files(self) -> DataFrame:
        return current_files(self.uploads)

    @cached_property
    def classified(self) -> DataFrame:
        """Every current file with its id and text, or the reason to set it aside."""
        files = classify_files(self.files)
        return materialize(files.drop("content"), "files") if self.materialize_documents else files

    @cached_property
    def documents(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNull()).select("path", "doc_id", "text")

    @cached_property
    def signatures(self) -> DataFrame:
        if self.materialize_documents and self.params.k <= 3:
            # the sets are needed anyway, and each is signed where it is read
            sigs = sign_sets(self.sets, self.params)
        else:
            sigs = sign_texts(self.documents, self.params)
        return materialize(sigs, "signatures") if self.materialize_documents else sigs

    @cached_property
    def groups(self) -> DataFrame:
        return group_signatures(self.signatures)

    @cached_property
    def sets(self) -> DataFrame:
        sets = shingle_sets(self.documents, self.params.k, self.params.shingle_mode == "textbook")
        return materialize(sets, "shingle_sets") if self.materialize_documents else sets

    @cached_property
    def pairs(self) -> DataFrame:
        pairs = candidate_pairs(self.signatures)
        return materialize(pairs, "candidate_pairs") if self.materialize_documents else pairs

    @cached_property
    def pair_similarity(self) -> DataFrame:
        """Candidate pairs with exact n_shared, n_union and jaccard."""
        return self.similarity_of(self.pairs)

    def similarity_of(self, pairs: DataFrame) -> DataFrame:
        """Exact n_a, n_b, n_shared, n_union and jaccard of very many pairs (doc_a, doc_b)."""
        whole = F.lit(0).alias("part")
        return exact_overlaps(pairs.select(whole, "doc_a", "doc_b"), self.sets.select(whole, "doc_id", "shingles")).drop("part")

    @cached_property
    def similarity_in_assignments(self) -> DataFrame:
        """(assignment_id, doc_a, doc_b, n_a, n_b, n_shared, n_union, jaccard)
        of the candidate pairs whose two documents belong to one assignment."""
        sets = self.sets.join(self.submissions.select(F.col("submission_id").alias("doc_id"), F.col("assignment_id").alias("part")), "doc_id")
        pairs = self.pairs_in_assignments.withColumnRenamed("assignment_id", "part")
        return exact_overlaps(pairs, sets).withColumnRenamed("part", "assignment_id")

    @cached_property
    def pairs_in_assignments(self) -> DataFrame:
        """(assignment_id, doc_a, doc_b): the candidate pairs whose two
        documents belong to one assignment. Others are never formed."""
        own = self.submissions.where(F.col("assignment_id").isNotNull()).select(F.col("submission_id").alias("doc_id"), "assignment_id")
        keys = self.signatures.select("doc_id", F.xxhash64("band_id", "signature").alias("bucket")).join(own, "doc_id")
        pairs = bucket_pairs(keys, key_cols=("assignment_id", "bucket"))
        return pairs.select("assignment_id", F.col("a").alias("doc_a"), F.col("b").alias("doc_b")).distinct()

    def in_one_assignment(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose two documents have submissions rows of the same
        assignment, with that assignment_id."""
        a = self.submissions.select(F.col("submission_id").alias("doc_a"), F.col("assignment_id"))
        b = self.submissions.select(F.col("submission_id").alias("doc_b"), F.col("assignment_id").alias("_asg_b"))
        return (pairs.join(a, "doc_a").join(b, "doc_b")
                .where(F.col("assignment_id") == F.col("_asg_b")).drop("_asg_b"))

    @cached_property
    def first_equals(self) -> DataFrame:
        """(doc_id, first_id): the first document with the same shingle set."""
        first = equal_sets(self.sets)
        return materialize(first, "equal_sets") if self.materialize_documents else first

    @cached_property
    def similar(self) -> DataFrame:
        """The verified pairs of the documents with different shingle sets."""
        similar = similar_distinct_pairs(self.signatures, self.sets, self.first_equals, self.threshold)
        return materialize(similar, "similar_pairs") if self.materialize_documents else similar

    @cached_property
    def verified(self) -> DataFrame:
        verified = with_equals(self.similar, self.sets, self.first_equals)
        return materialize(verified, "verified_pairs") if self.materialize_documents else verified

    @cached_property
    def suspect_sets(self) -> DataFrame:
        """Components of the verified pairs. Documents with equal shingle sets
        are linked to the first of them, which alone is paired with others, so
        n copies give n links rather than a pair for every two of them."""
        links = self.first_equals.where(F.col("doc_id") != F.col("first_id")).select("first_id", "doc_id")
        return components_as_sets(self.similar.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))
                                  .unionByName(links.toDF("src", "dst")))

    def assignment_of_docs(self) -> DataFrame:
        """(doc_id, assignment_id, student, team_no, submitted_at) for
        documents with a submissions row."""
        return self.submissions.select(F.col("submission_id").alias("doc_id"), "assignment_id",
                                       "student", "team_no", "submitted_at")
