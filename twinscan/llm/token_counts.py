"""Document lengths of flat token files that have no index.

A token file is one long row of token ids in which an end-of-document id
follows each document. It is held as numbered blocks of equal size, which are
scanned independently: each yields where its separators lie. A document that
begins in one block and ends in a later one is put together by a prefix scan
over one row per block, which carries the last separator seen so far. The
scan runs in two levels, so a file may have any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscan.session import materialize, ship_package

#: Blocks whose carries are scanned together.
GROUP_BLOCKS = 1024


def document_lengths(blocks: DataFrame, separator: int, block_tokens: int, token_type: str = "<u2") -> DataFrame:
    """(file, number, start, n_tokens, complete) for each document of token
    files given as blocks (file, block, tokens).

    ``tokens`` holds ``block_tokens`` binary ids of ``token_type``; only a
    file's last block may be shorter. Blocks count from 0. ``number`` counts a
    file's documents from 0, ``start`` is the position of a document's first
    token, and ``n_tokens`` leaves its separator out, so two separators side
    by side enclose a document of 0 tokens. Tokens after the last separator
    form a document with ``complete`` false. Null or empty blocks hold nothing.
    """
    ship_package(blocks.sparkSession)
    file_type = blocks.schema["file"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [np.frombuffer(t or b"", token_type) for t in batch["tokens"]]
            starts = batch["block"].to_numpy(np.int64) * block_tokens
            yield pd.DataFrame({
                "file": batch["file"], "block": batch["block"],
                "ends": [np.flatnonzero(t == separator) + s for t, s in zip(tokens, starts, strict=True)],
                "stop": [s + len(t) for t, s in zip(tokens, starts, strict=True)]})

    scanned = materialize(
        blocks.where(F.length("tokens") > 0).select("file", F.col("block").cast("long").alias("block"), "tokens")
        .mapInPandas(scan, f"file {file_type}, block long, ends array<long>, stop long"), "separators")
    # the carry of a block: documents ended, and the position after the last separator, before it
    own = scanned.select("file", "block", F.floor(F.col("block") / GROUP_BLOCKS).alias("group"), "ends", "stop",
                         F.size("ends").cast("long").alias("n"),
                         F.when(F.size("ends") > 0, F.element_at("ends", -1) + 1).alias("last"))
    groups = own.groupBy("file", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last"), F.max("stop").alias("stop"))

    def before(*keys: str, order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    carried = groups.select("file", "group", F.sum("n").over(before("file", order="group")).alias("group_n"),
                            F.max("last").over(before("file", order="group")).alias("group_last"))
    inner = before("file", "group", order="block")
    placed = (own.withColumn("inner_n", F.sum("n").over(inner)).withColumn("inner_last", F.max("last").over(inner))
              .join(carried, ["file", "group"]))
    first = F.coalesce("group_n", F.lit(0)) + F.coalesce("inner_n", F.lit(0))
    start = F.coalesce("inner_last", "group_last", F.lit(0))
    ended = (placed.where(F.col("n") > 0)
             .select("file", first.alias("first"), F.posexplode(F.arrays_zip(
                 F.concat(F.array(start), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda e: e + 1)).alias("start"),
                 F.col("ends").alias("end"))).alias("i", "span"))
             .select("file", (F.col("first") + F.col("i")).alias("number"), "span.start", "span.end"))
    open_end = (groups.groupBy("file").agg(F.sum("n").alias("number"), F.coalesce(F.max("last"), F.lit(0)).alias("start"),
                                           F.max("stop").alias("end")).where(F.col("end") > F.col("start")))
    return (ended.withColumn("complete", F.lit(True)).unionByName(open_end.withColumn("complete", F.lit(False)))
            .select("file", "number", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "complete"))
