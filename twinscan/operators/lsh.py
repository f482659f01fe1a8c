"""Locality-sensitive hashing over band signatures.

Documents whose signatures agree on a whole band (the band id and its full
vector) fall in the same bucket. Buckets of two or more are candidate groups
of likely copies; a group is reported once for each band it collides in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.operators.minhash import sign_texts, sign_tokens
from twinscan.params import DEFAULT, ScanParams


def band_keys(signatures: DataFrame) -> DataFrame:
    """(band_id, signature, doc_id): the band and vector become the key."""
    return signatures.select("band_id", "signature", "doc_id")


def lsh_buckets(keys: DataFrame, id_col: str = "doc_id", ids_name: str = "doc_ids") -> DataFrame:
    """One row per (band_id, signature) with its distinct member ids ascending
    and their number. Buckets of one are kept."""
    return (keys.groupBy("band_id", "signature")
            .agg(F.array_sort(F.collect_set(id_col)).alias(ids_name))
            .withColumn("n_docs", F.size(ids_name).cast("long")))


def candidate_groups(buckets: DataFrame) -> DataFrame:
    """Buckets holding two or more documents."""
    return buckets.where(F.col("n_docs") >= 2)


def report_line(ids: F.Column) -> F.Column:
    """'[1, 2, 3]': the ids in the given order, joined by a comma and a space."""
    return F.concat(F.lit("["), F.array_join(ids, ", "), F.lit("]"))


def candidate_report(groups: DataFrame, ids_name: str = "doc_ids") -> DataFrame:
    """One text line per candidate group."""
    return groups.select(report_line(F.col(ids_name)).alias("line"))


def group_signatures(signatures: DataFrame, id_col: str = "doc_id", ids_name: str = "doc_ids") -> DataFrame:
    """Buckets with two or more distinct ids: (band_id, signature, ids).

    One aggregate over (band_id, signature), combined map-side; buckets of
    one are dropped after it."""
    keys = signatures.select("band_id", "signature", F.col("doc_id").alias(id_col))
    return (keys.groupBy("band_id", "signature")
            .agg(F.array_sort(F.collect_set(id_col)).alias(ids_name))
            .where(F.size(ids_name) >= 2))


def near_duplicate_groups(docs: DataFrame, params: ScanParams = DEFAULT, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """From (doc_id, text) rows to candidate groups: shingle, sign, band and
    keep buckets of two or more. Rows sharing a doc_id form one document."""
    return group_signatures(sign_texts(docs, params, id_col, text_col))


def token_lsh(tokens: DataFrame, params: ScanParams = DEFAULT, id_col: str = "id",
              token_col: str = "token") -> DataFrame:
    """Bucket sets of string tokens keyed by id: (band_id, signature, ids)."""
    return group_signatures(sign_tokens(tokens, params, id_col, token_col), id_col="id", ids_name="ids")
