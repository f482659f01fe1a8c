"""Hand-in files to documents.

A file becomes a document row keyed by the number in its name: the part of
the file name before its first '.', an optional sign and ASCII digits that fit
a signed 64-bit integer (``7.py``, ``007.txt`` and ``7.utils.py`` all give 7).
Names starting with '_' or '.' and empty files are skipped; '.gz' files are
unpacked; bytes are decoded as UTF-8 with each maximal invalid subsequence
replaced by one U+FFFD. Files that cannot become documents are kept aside with
the first reason that applies.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscan.session import ship_package

REASONS = ("skipped_name", "empty", "bad_id", "id_overflow", "bad_gzip")
ID_PATTERN = r"^[+-]?[0-9]+\z"   # $ would allow a line end behind the digits

_DECODED = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("n_replaced", T.LongType()),
    T.StructField("bad_gzip", T.BooleanType()),
    T.StructField("invalid_utf8", T.BooleanType()),
    T.StructField("bom", T.BooleanType()),
    T.StructField("crlf", T.BooleanType()),
])

_REPLACEMENT_BYTES = "\ufffd".encode("utf-8")


def decode_bytes(content: bytes | None, gzipped: bool) -> tuple:
    """(text, n_replaced, bad_gzip, invalid_utf8, bom, crlf) for one file's
    bytes; the flags describe the bytes after unpacking."""
    if content is None:
        return None, None, False, False, False, False
    data = bytes(content)
    if gzipped:
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None, None, True, False, False, False
    text = data.decode("utf-8", "replace")
    # a U+FFFD written as valid bytes is text, not a replacement
    n_replaced = text.count("\ufffd") - data.count(_REPLACEMENT_BYTES)
    return text, n_replaced, False, n_replaced > 0, data.startswith(b"\xef\xbb\xbf"), b"\r\n" in data


def _decode_batch(content: pd.Series, gzipped: pd.Series) -> pd.DataFrame:
    rows = [decode_bytes(c, bool(g)) for c, g in zip(content, gzipped)]
    return pd.DataFrame(rows, columns=[f.name for f in _DECODED.fields])


# Arrow-batched decoding of file bytes (gzip, then UTF-8 with replacement).
# Marked non-deterministic so the optimizer neither copies it into filters
# nor evaluates it twice: the bytes are decoded exactly once.
decode_file = F.pandas_udf(_decode_batch, _DECODED).asNondeterministic()


def file_name(path: F.Column) -> F.Column:
    """The path after its last '/'."""
    return F.substring_index(path, "/", -1)


def name_checks(path: F.Column, content: F.Column) -> dict[str, F.Column]:
    """Columns derived from a file's name and size: parsed id, reason from the
    name and size alone, reason from the name alone (each null when none
    applies) and the gzip flag."""
    name = file_name(path)
    id_text = F.substring_index(name, ".", 1)
    doc_id = F.when(id_text.rlike(ID_PATTERN), id_text.try_cast("bigint"))
    skipped = F.when(name.startswith("_") | name.startswith("."), F.lit("skipped_name"))
    bad = F.when(~id_text.rlike(ID_PATTERN), F.lit("bad_id")).when(doc_id.isNull(), F.lit("id_overflow"))
    empty = F.when(content.isNull() | (F.octet_length(content) == 0), F.lit("empty"))
    return {"doc_id": doc_id, "reason": F.coalesce(skipped, empty, bad), "name_reason": F.coalesce(skipped, bad),
            "gzipped": name.endswith(".gz")}


def classify_files(files: DataFrame) -> DataFrame:
    """Every file with its parsed id, decoded text and rejection reason.

    Columns: the input columns, doc_id, text, n_replaced, reason (null for a
    file that becomes a document). One pass over the bytes in Arrow batches.
    """
    ship_package(files.sparkSession)
    checks = name_checks(F.col("path"), F.col("content"))
    staged = files.select("*", checks["doc_id"].alias("doc_id"),
                          checks["reason"].alias("_name_reason"),
                          checks["gzipped"].alias("_gz"))
    # only files that passed the name and size checks are decoded
    to_decode = F.when(F.col("_name_reason").isNull(), F.col("content"))
    decoded = staged.withColumn("_d", decode_file(to_decode, F.col("_gz")))
    reason = F.coalesce(F.col("_name_reason"),
                        F.when(F.col("_d.bad_gzip"), F.lit("bad_gzip")))
    return (decoded
            .withColumn("reason", reason)
            .withColumn("text", F.when(reason.isNull(), F.col("_d.text")))
            .withColumn("n_replaced", F.when(reason.isNull(), F.col("_d.n_replaced")))
            .withColumn("doc_id", F.when(reason.isNull(), F.col("doc_id")))
            .drop("_d", "_gz", "_name_reason"))


def strict_document_ids(files: DataFrame) -> DataFrame:
    """Key files by id as the original job does: fail on any bad file name.

    Skipped names and empty files are left out first. If any remaining name
    gives no valid id the job fails with an error naming such a file's path.
    """
    ship_package(files.sparkSession)
    checks = name_checks(F.col("path"), F.col("content"))
    staged = files.select("path", "content", checks["doc_id"].alias("doc_id"),
                          checks["reason"].alias("_reason"), checks["gzipped"].alias("_gz"))
    staged = staged.where(F.col("_reason").isNull() | F.col("_reason").isin("bad_id", "id_overflow"))
    guarded = F.when(F.col("_reason").isNotNull(),
                     F.raise_error(F.concat(F.lit("file name gives no numeric document id: "),
                                            F.col("path"))))
    checked = staged.withColumn("_guard", guarded)
    decoded = checked.withColumn("_d", decode_file(F.col("content"), F.col("_gz")))
    return (decoded.where(F.col("_guard").isNull() & ~F.col("_d.bad_gzip"))
            .select(F.col("doc_id"), F.col("_d.text").alias("text")))
