"""Jobs on what arrives after a scan: changed sets, lookups of new files in a
stored index, and the fate of every event of the feed."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscan.operators.lsh import lsh_buckets
from twinscan.operators.minhash import PARAMETER_COLUMNS, sign_texts
from twinscan.params import DEFAULT, ScanParams
from twinscan.plans.corpus import Corpus
from twinscan.session import materialize, scratch_path
from twinscan.sources.feed import latest_events, unique_events
from twinscan.sources.files import classify_files

#: End of the feed that the earlier scan saw, unless the caller names another.
EARLIER_SCAN = datetime(2019, 11, 10, tzinfo=timezone.utc)


def compare_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """How sets (set_id, doc_id) changed between two runs: one row per pair of
    an old and a new set with common members, and per set without such a
    partner: (old_set_id, new_set_id, n_old, n_new, n_shared, change)."""
    old, new = old.toDF("old_set_id", "doc_id"), new.toDF("new_set_id", "doc_id")
    shared = old.join(new, "doc_id").groupBy("old_set_id", "new_set_id").agg(F.count("*").alias("n_shared"))

    def sizes(sets: DataFrame, side: str) -> DataFrame:
        links = shared.groupBy(f"{side}_set_id").agg(F.count("*").alias(f"{side}_links"))
        return (sets.groupBy(f"{side}_set_id").agg(F.count("*").alias(f"n_{side}"))
                .join(links, f"{side}_set_id", "left"))

    both = shared.join(sizes(old, "old"), "old_set_id", "full").join(sizes(new, "new"), "new_set_id", "full")
    splits, merges = F.col("old_links") > 1, F.col("new_links") > 1
    equal = (F.col("n_old") == F.col("n_shared")) & (F.col("n_new") == F.col("n_shared"))
    change = (F.when(F.col("new_set_id").isNull(), "gone").when(F.col("old_set_id").isNull(), "new")
              .when(splits & merges, "regrouped").when(splits, "split").when(merges, "merged")
              .when(equal, "same").otherwise("changed"))
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_old", "n_new", "n_shared")]
    return both.select("old_set_id", "new_set_id", *counts, change.alias("change"))


def set_history(spark: SparkSession, data_dir: str, until: datetime = EARLIER_SCAN,
                out_dir: str | None = None) -> DataFrame:
    """Changes of the suspect sets between a scan of the feed received up to
    ``until`` and one of the whole feed. Each run's sets are stored under
    ``out_dir`` (by default a new folder), as ``old`` and ``new``."""
    out = out_dir or scratch_path(spark, "set_history")
    for name, end in (("old", until), ("new", None)):
        run = Corpus(spark, data_dir, materialize_documents=True, until=end)
        run.suspect_sets.select("set_id", "doc_id").write.parquet(os.path.join(out, name))
    return compare_sets(*(spark.read.parquet(os.path.join(out, name)) for name in ("old", "new")))


def store_index(signatures: DataFrame, path: str, params: ScanParams = DEFAULT) -> None:
    """Write the bucket table of ``signatures`` with the parameters that made them."""
    stamp = {name: F.lit(value) for name, value in params.as_dict().items()}
    lsh_buckets(signatures).withColumns(stamp).write.parquet(path)


def look_up(files: DataFrame, index: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """(upload_id, doc_id, match_doc_id, n_bands, place): the stored documents
    that share a bucket with each of ``files`` (upload_id, doc_id, text), those
    with the most common bands first.

    Only ``index``, as written by ``store_index``, is read. Raises ValueError
    if it was made with other parameters than ``params``."""
    made_with = index.select(*PARAMETER_COLUMNS).distinct().take(2)
    wanted = params.as_dict()
    if any(row.asDict() != wanted for row in made_with):
        raise ValueError(f"the stored index was made with {made_with}, not with {wanted}")
    signed = sign_texts(files, params, id_col="upload_id").withColumnRenamed("doc_id", "upload_id")
    hits = (signed.join(index.select("band_id", "signature", "doc_ids"), ["band_id", "signature"])
            .select("upload_id", F.explode("doc_ids").alias("match_doc_id"))
            .groupBy("upload_id", "match_doc_id").agg(F.count("*").cast("int").alias("n_bands")))
    nearest = Window.partitionBy("upload_id").orderBy(F.desc("n_bands"), "match_doc_id")
    return (hits.join(files.select("upload_id", "doc_id"), "upload_id").where(F.col("match_doc_id") != F.col("doc_id"))
            .select("upload_id", "doc_id", "match_doc_id", "n_bands", F.row_number().over(nearest).alias("place")))


def signature_index_lookup(spark: SparkSession, data_dir: str, until: datetime = EARLIER_SCAN,
                           params: ScanParams = DEFAULT) -> DataFrame:
    """Stored hand-ins nearest to each file that arrived after ``until``, from
    the bucket table of the feed before it."""
    path = scratch_path(spark, "signature_index")
    store_index(Corpus(spark, data_dir, params, until=until).signatures, path, params)
    uploads = Corpus(spark, data_dir, params).uploads
    arrived = unique_events(uploads.where((F.col("received_at") > F.lit(until)) & (F.col("action") == "put")))
    files = classify_files(arrived).where(F.col("reason").isNull()).select("upload_id", "doc_id", "text")
    return look_up(materialize(files, "new_files"), spark.read.parquet(path), params)


def upload_outcomes(spark: SparkSession, data_dir: str, params: ScanParams = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """What became of every event of the feed, written as table ``outcomes``
    under ``out_dir`` (by default a new folder): replaced by another event of
    its path, a removal, set aside for a reason, too short to compare, matched
    with other hand-ins or not."""
    c = Corpus(spark, data_dir, params, materialize_documents=True)
    matched = c.groups.select(F.explode("doc_ids").alias("doc_id")).distinct().withColumn("matched", F.lit(True))
    # windows of k characters, without the last one in the original mode
    shortest = params.k if params.shingle_mode == "textbook" else params.k + 1
    fate = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.length("text") < shortest, "too_short")
            .when(F.col("matched"), "matched").otherwise("unmatched"))
    fates = c.classified.join(matched, "doc_id", "left").select("upload_id", "doc_id", fate.alias("fate"))

    events = c.uploads.groupBy("upload_id", "path", "action").agg(F.count("*").alias("n_deliveries"))
    current = latest_events(c.uploads.select("path", "modified_at", "received_at", "upload_id")).select(
        "path", F.col("upload_id").alias("current_upload_id"))
    outcome = (F.when(F.col("upload_id") != F.col("current_upload_id"), "replaced")
               .when(F.col("action") == "delete", "removal").otherwise(F.col("fate")))
    out = os.path.join(out_dir or scratch_path(spark, "upload_outcomes"), "outcomes")
    (events.join(current, "path").join(fates, "upload_id", "left")
     .select("upload_id", "path", outcome.alias("outcome"), "current_upload_id", "doc_id", "n_deliveries")
     .write.parquet(out))
    return spark.read.parquet(out)
