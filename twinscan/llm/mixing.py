"""Mixing the sources of a corpus to target weights over the course of training.

Every source gets a target of words from its weight. Its documents form an
endless stream in a fixed random order, of which training takes the first
``target`` words. A curriculum says how a source's share of the training
changes with progress: its weight schedule is integrated to the words that the
source has delivered by any moment, and inverting that sum gives the moment at
which each document of the stream is due. Sorting by that moment gives the
training order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscan.llm.ordering import number_rows
from twinscan.session import materialize

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: (progress, relative weight) points of each of those weights, with straight
#: lines between: heavy sources lead the training, light ones end it.
CURRICULUM = (((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
              ((0.0, 1.0), (1.0, 1.0)),
              ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
#: Documents of one source that are put in order together.
BUCKET_ROWS = 4096

SOURCE = ["no_source", "source_name"]


def word_count(text: F.Column) -> F.Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Targets of sources (no_source, source_name, source_size).

    The sources, by code point with null last, take ``weights`` in turn and
    share ``budget`` times all words by weight. No target exceeds
    ``max_repeats`` times its source; what is left over is shared again by
    weight among the others. ``place`` says which of the weights a source has.
    """
    if budget > max_repeats or min(weights) <= 0:
        raise ValueError("the budget must not exceed max_repeats, and weights must be positive")
    numbered = number_rows(sources, F.col("no_source"), F.col("source_name"))
    place = (F.col("number") % len(weights)).cast("int")
    table = materialize(numbered.select(
        "row.*", place.alias("place"),
        F.get(F.array(*map(F.lit, weights)), place).alias("weight"),
        (F.col("row.source_size") * F.lit(float(max_repeats))).alias("most")), "source_weights")
    full, level = -1, 0.0   # sources at their most; words for each unit of weight of the others
    while True:
        at_most = F.col("most") <= F.lit(level) * F.col("weight")
        now, taken, weight, size = table.agg(
            F.count_if(at_most), F.sum(F.when(at_most, F.col("most"))),
            F.sum(F.when(~at_most, F.col("weight"))), F.sum("source_size")).first()
        if now == full or not weight:
            break
        full, level = now, (budget * size - (taken or 0.0)) / weight
    return table.select(*SOURCE, "source_size", "place",
                        F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def due(share: F.Column, curve: tuple[tuple[float, float], ...]) -> F.Column:
    """Progress at which a source with this weight curve has delivered ``share``
    (0 to 1) of its words: the inverse of the curve's integral."""
    areas = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:], strict=False)]
    if curve[0][0] != 0 or curve[-1][0] != 1 or min(y for _, y in curve) < 0 or not all(x > 0 for x in areas):
        raise ValueError("a weight curve runs from progress 0 to 1 with positive weights")
    words, done, out = share * F.lit(sum(areas)), 0.0, None
    for (x0, y0), (x1, y1), area in zip(curve, curve[1:], areas, strict=False):
        rest = F.greatest(words - F.lit(done), F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(y0 * y0) + rest * F.lit(2 * (y1 - y0) / (x1 - x0)), F.lit(0.0)))
        at = F.least(F.lit(x0) + F.when(rest > 0, 2 * rest / (F.lit(y0) + root)).otherwise(0.0), F.lit(x1))
        out = at if out is None else F.when(words > done, at).otherwise(out)
        done += area
    return out


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5, max_repeats: float = 2.0,
             curriculum: tuple = CURRICULUM, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
             size: F.Column | None = None) -> DataFrame:
    """(row, size, source_size, target, takes) for each row of ``docs``.

    ``takes`` lists the times that training takes the document, as (pass,
    words, position): position is the progress (0 to 1) at which it is due. A
    source's words add up to its target, rounded; to meet it, the last
    document is taken in part. ``size`` gives a row's words (by default those
    of column text). Rows without words are never taken. A source with any
    share of the rows is ordered in buckets of about ``BUCKET_ROWS``.
    """
    if len(curriculum) != len(weights):
        raise ValueError("the curriculum needs a weight curve for each weight")
    n_buckets = max(1, math.ceil(docs.count() / BUCKET_ROWS))
    source = F.col(source_col).cast("string")
    rows = docs.select(source.isNull().alias("no_source"), F.coalesce(source, F.lit("")).alias("source_name"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffle"), F.col(id_col).alias("id"),
                       (word_count(F.col("text")) if size is None else size).alias("size"), F.struct("*").alias("row"))
    rows = rows.withColumn("bucket", F.pmod("shuffle", F.lit(n_buckets)))
    buckets = materialize(rows.groupBy(*SOURCE, "bucket").agg(F.sum("size").alias("words")), "source_buckets")
    targets = source_targets(buckets.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")),
                             weights, budget, max_repeats)
    before = Window.partitionBy(*SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(*SOURCE, "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    starts = starts.join(targets, SOURCE)
    within = (Window.partitionBy(*SOURCE, "bucket").orderBy("shuffle", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, [*SOURCE, "bucket"]))
    takes = []
    for turn in range(math.ceil(max_repeats)):
        start = F.col("first") + F.col("ahead") + F.lit(turn) * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.round("target").cast("long") - start), F.lit(0))
        share = F.try_divide(start, F.col("target"))
        position = F.get(F.array(*[due(share, curve) for curve in curriculum]), F.col("place"))
        takes.append(F.struct(F.lit(turn).alias("pass"), words.alias("words"), position.alias("position")))
    return placed.select("row", "size", "source_size", "target",
                         F.filter(F.array(*takes), lambda t: t["words"] > 0).alias("takes"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in training order.

    Takes the options of ``plan_mix``. A document that is taken in part is
    there whole. Rows that are due at the same moment are in no fixed order.
    """
    plan = plan_mix(docs, **options)
    return (plan.select("row", F.explode("takes").alias("take")).orderBy("take.position").select("row.*"))
