"""Global row numbers of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscan.session import materialize


def number_rows(df: DataFrame, *order: F.Column) -> DataFrame:
    """(row, number): every row of ``df`` as a struct with its number from 0
    in the given order.

    The rows are range-partitioned and sorted, and written with their place
    in their partition, so a repeated task cannot number them differently;
    the partitions' row counts then give each partition's first number. Rows
    that are equal in every order column may swap numbers among themselves.
    """
    packed = df.select(F.struct("*").alias("row"), *[c.alias(f"k{i}") for i, c in enumerate(order)],
                       # spreads rows with equal keys over several partitions
                       F.monotonically_increasing_id().alias("tie"))
    keys = [f"k{i}" for i in range(len(order))] + ["tie"]
    placed = materialize(
        packed.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("row", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")), "numbered")
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))   # one row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (placed.join(F.broadcast(first), "part")
            .select("row", (F.col("first") + F.col("place")).alias("number")))
