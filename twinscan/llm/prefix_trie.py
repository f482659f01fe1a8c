"""The trie of conversations that begin with the same turns.

Every distinct sequence of first turns is a node. Its members are the
conversations that begin with it, so a training job can process a shared
beginning once for all of them.

Conversations are sorted by their turns, and for neighbours the number of
turns in common is kept. The members of a prefix are then an interval of the
sorted list: it reaches as far as no smaller number lies between. A sparse
table of range minima answers that by binary search, to the left and to the
right, for each prefix on its own. Sorted conversations are worked through in
blocks of equal size; prefixes that reach across blocks are put together
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscan.llm.ordering import number_rows
from twinscan.session import materialize, ship_package

#: Distinct conversations in a block.
BLOCK_ROWS = 1 << 14
#: The node of no turns.
ROOT = b""

_BLOCK_NODES = ("block long, node binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved long, open boolean")


class RangeMinima:
    """A sparse table: level i holds the minima of all ranges of 2^i values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def minima(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        result = np.empty(len(first), self.levels[0].dtype)
        for i, table in enumerate(self.levels):
            here = level == i
            result[here] = np.minimum(table[first[here]], table[last[here] + 1 - (1 << i)])
        return result

    def right(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``start`` are at least ``bound``."""
        for i in range(len(self.levels) - 1, -1, -1):
            fits = start + (1 << i) < len(self.levels[0])
            fits[fits] = self.levels[i][start[fits] + 1] >= bound[fits]
            start = start + (fits << i)
        return start

    def left(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place after which all values up to ``start`` are at least ``bound``."""
        for i in range(len(self.levels) - 1, -1, -1):
            fits = start - (1 << i) >= 0
            fits[fits] = self.levels[i][start[fits] + 1 - (1 << i)] >= bound[fits]
            start = start - (fits << i)
        return start


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many first turns two conversations share. As each value also stands
    for all turns before it, a binary search finds the first difference."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
    return low


def block_nodes(rows: pd.DataFrame, block: int, inside: np.ndarray) -> pd.DataFrame:
    """The nodes of one block of sorted, distinct conversations.

    ``inside`` marks the block's own ``rows``; there may be one before them and
    one after them, the nearest of the blocks beside it. A node that reaches into another block is ``open``; its sums
    cover this block's share, and what it has once in all is counted in the
    block in which it begins.
    """
    paths = [list(p) for p in rows["path"]]
    shared = np.array([_shared(a, b) for a, b in pairwise(paths)], np.int64)
    skipped = int(not inside[0])
    before = shared[0] if skipped else -1
    after = -1 if inside[-1] else shared[-1]
    rows, paths = rows[inside], [p for p, i in zip(paths, inside, strict=True) if i]
    # a value for each conversation: the turns shared with the one before it, -1 for the block's first
    common = np.concatenate([[-1], shared[skipped:skipped + len(paths) - 1]])
    depths = np.array([len(p) for p in paths])
    minima = RangeMinima(common)

    # the prefixes of a conversation that the one before it does not have
    n_new = depths - common
    first_node = np.cumsum(n_new) - n_new
    start = np.repeat(np.arange(len(paths)), n_new)
    depth = np.arange(len(start)) - first_node[start] + common[start] + 1
    last = minima.right(start, depth)
    up = minima.left(start, depth - 1)                       # where the parent begins
    parent = first_node[up] + depth - 1 - common[up] - 1     # -1 or other nonsense for the root
    begins = (start > 0) | (depth > before)                  # not in an earlier block

    counts = np.concatenate([[0], np.cumsum(rows["n"].to_numpy())])
    n_convs = counts[last + 1] - counts[start]
    conv = RangeMinima(rows["conv_id"].to_numpy()).minima(start, last)
    size = np.array([s for sizes in rows["sizes"] for s in (0, *sizes)], np.int64)[
        (np.cumsum(depths + 1) - depths - 1)[start] + depth]
    next_common = np.append(common[1:], after)
    leaf = (depth == depths[start]) & (next_common[start] < depth)
    # nodes are in the order of a walk through the trie, so those below one follow it without a gap
    below = np.append(first_node, len(start))[last + 1]

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[below] - sums[:-1]

    has_parent = depth > 0
    names = [paths[s][d - 1] if d else ROOT for s, d in zip(start.tolist(), depth.tolist(), strict=True)]
    return pd.DataFrame({
        "block": block, "node": names, "depth": depth,
        "parent": [paths[s][d - 2] if d > 1 else ROOT if d else None for s, d in zip(start.tolist(), depth.tolist(), strict=True)],
        "conv_id": conv, "parent_conv_id": pd.array(np.where(has_parent, conv[parent], 0), "Int64"),
        "n_convs": n_convs, "n_children": np.bincount(parent[has_parent & begins], minlength=len(start)),
        "n_leaves": subtree(leaf), "saved": subtree(size * (n_convs - begins)),
        "open": ((start == 0) & (depth <= before)) | ((last == len(paths) - 1) & (depth <= after))})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, node, path, sizes): the node at which each conversation ends,
    with the nodes on the way to it and the code points of their turns' texts.

    ``turns`` has (conv_id, turn, role, text), in the order of ``turn``, a null
    one first; rows with equal ``turn`` come in an order that their contents
    decide, and repeated rows are turns of their own. A null role or text
    counts as empty. Rows without a conv_id belong to no conversation and are
    left out. ``conversations`` names conversations (conv_id) that may have no
    turn; these end at the root.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    # only checksums are shuffled, not the texts
    marked = (turns.where("conv_id is not null")
              .select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("t")))
    if conversations is not None:
        marked = marked.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)

    @F.pandas_udf("array<binary>")
    def path(digests: pd.Series) -> pd.Series:
        def follow(own: list[bytes]) -> list[bytes]:
            nodes = [ROOT]
            for turn in own:
                nodes.append(sha256(nodes[-1] + turn).digest())
            return nodes[1:]
        return digests.map(follow)

    return (marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))   # drops the nulls of the union
            .select("conv_id", path.asNondeterministic()("t.digest").alias("path"), F.col("t.size").alias("sizes"))
            .select("conv_id", F.coalesce(F.get("path", F.size("path") - 1), F.lit(bytearray(ROOT))).alias("node"), "path", "sizes"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversation_paths``.

    (node, depth, conv_id, parent, parent_conv_id, n_convs, n_children,
    n_leaves, saved): a node is named by a checksum and stands for the first
    ``depth`` turns of conversation ``conv_id``, its smallest member; so does
    ``parent``, null for the root. ``n_convs`` counts the members, ``n_leaves``
    the childless nodes at and below the node. ``saved`` is the number of code
    points that need no second processing there if each node is processed
    once instead of once for each member.
    """
    distinct = (paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                                          F.first("path").alias("path"), F.first("sizes").alias("sizes")))
    numbered = number_rows(distinct, F.col("path")).select("row.*", "number")
    block_rows = BLOCK_ROWS
    block, place = F.expr(f"number div {block_rows}"), F.col("number") % block_rows
    # a block also sees its neighbours' nearest conversations
    seen_from = F.array_compact(F.array(block, F.when((place == 0) & (block > 0), block - 1),
                                        F.when(place == block_rows - 1, block + 1)))

    def nodes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        inside = (rows["number"] // block_rows == key[0]).to_numpy()
        # nothing of its own follows a last block that is full
        return block_nodes(rows, key[0], inside) if inside.any() else pd.DataFrame()

    parts = materialize(numbered.withColumn("block", F.explode(seen_from)).groupBy("block").applyInPandas(nodes, _BLOCK_NODES),
                        "trie_blocks")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    across = (parts.where("open").groupBy("node").agg(F.min("block").alias("block"), F.first("depth").alias("depth"),
                                                      F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                                      F.lit(None).cast("long").alias("parent_conv_id"), *sums))
    # an open node's smallest member, for its children in each block
    known = (parts.where("open").select("block", F.col("node").alias("parent"))
             .join(across.select(F.col("node").alias("parent"), F.col("conv_id").alias("across_conv_id")), "parent"))
    return (parts.where("not open").drop("open").unionByName(across).join(known, ["block", "parent"], "left")
            .select("node", "depth", "conv_id", "parent",
                    F.when(F.col("depth") > 0, F.coalesce("across_conv_id", "parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved"))


def ending_checksums(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): the checksum of the ids of all conversations that
    end at a node, ascending and joined by commas. Ids are read as a sorted
    stream, so a node may have any number of them."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, sha256()
        for batch in batches:
            done = []
            for own, ids in batch.groupby("node", sort=False)["conv_id"]:
                joined = ",".join(map(str, ids.tolist())).encode()
                if own == node:
                    running.update(b"," + joined)
                    continue
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = own, sha256(joined)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return (paths.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(digest, "node binary, ends_sha256 string"))
