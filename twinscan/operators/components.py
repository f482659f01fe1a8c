"""Connected components of a graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
2014) turn every component into a star around its smallest node. Each round
is a few joins and min-aggregates over the edges, never a collection of a
component into one task. Each round's edges are written to keep plans short,
and the loop stops when a round changes nothing, however many that takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.session import discard, materialize


class NoConvergence(RuntimeError):
    """The grouping came back to edges it had before without settling."""


def _norm(edges: DataFrame) -> DataFrame:
    # orient each edge from the larger node (src) to the smaller (dst)
    return (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    # connect every strictly larger neighbour of u to the smallest of u's neighbourhood
    return (sym.where(F.col("dst") > F.col("src")).join(m, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = e.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select(F.col("src"), F.col("m").alias("dst"))
    return _norm(spokes.unionByName(hubs))


def _checksum(e: DataFrame) -> tuple:
    """Equal for equal edge tables, whatever their order."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")),
                       F.bit_xor(F.xxhash64("dst", F.lit(1), "src"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): one row per node touching an edge, labelled by the
    smallest node of its component. Raises NoConvergence if a round gives
    edges that an earlier round, but not the last, has given."""
    e = materialize(_norm(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))), "edges")
    seen = [_checksum(e)]
    while True:
        nxt = materialize(_small_star(_large_star(e)), "edges")
        discard(e)
        e, now = nxt, _checksum(nxt)
        if now == seen[-1]:
            roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            # every star's leaf has one edge, to its root
            return e.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
        if now in seen:
            raise NoConvergence("connected components came back to earlier edges")
        seen.append(now)


def components_as_sets(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(set_id, doc_id) rows: each node with the smallest id of its component."""
    cc = connected_components(edges, src, dst)
    return cc.select(F.col("component").alias("set_id"), F.col("node").alias("doc_id"))
