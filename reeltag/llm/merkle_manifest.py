"""Merkle manifests of datasets: one root digest, and for every row the proof that it belongs to it.

The leaves of a tree are ranked, and every node is labelled with the interval of
leaf ranks that it covers, so ancestors are found by containment and not by
walking pointers.  Levels are taken in buckets: a task gets the nodes under one
ancestor some levels up, hashes them together, and tells each node's siblings by
what is left of the parent's interval.  A join on the ancestor's interval then
hands its own siblings, found in the next bucket, down to the nodes below.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.session import saved

#: The most nodes that one task hashes together.
BUCKET_NODES = 256
_PLACE_BITS = 33  # a row's place in its partition takes the lower bits of its monotonic id
_NODES = "tree string, size long, level int, first long, last long, digest string, siblings array<string>, top boolean"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's ``values``, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def with_places(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add place, a leaf's rank in its ``tree`` from 0, and size, the number of leaves of that tree.

    Rows are ranked in ranges of tree and ``order``, so a large tree is spread over many tasks.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("tree"), *order]
    row = F.monotonically_increasing_id()
    dealt = (leaves.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
             .withColumn("_part", F.shiftright(row, _PLACE_BITS))
             .withColumn("_row", row.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))))
    dealt = saved(dealt, "ranked_leaves")
    parts_of_tree = Window.partitionBy("tree")
    before = parts_of_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
            .select("tree", "_part", F.sum("_n").over(parts_of_tree).alias("size"),
                    (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (dealt.join(runs, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))


def _levels(size: int, fanout: int) -> int:
    """Levels between the leaves and the root of a tree of ``size`` leaves."""
    levels = 0
    while fanout ** levels < size:
        levels += 1
    return levels


def _hash_bucket(fanout: int, start: int, levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Make the function that hashes the nodes under one ancestor, up to ``levels`` levels above level ``start``."""

    def run(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("first")
        tree, size = nodes["tree"].iloc[0], int(nodes["size"].iloc[0])
        rising = min(levels, max(0, _levels(size, fanout) - start))
        rows = [list(zip(nodes["first"], nodes["last"], nodes["digest"]))]
        for _ in range(rising):
            runs = [rows[-1][i:i + fanout] for i in range(0, len(rows[-1]), fanout)]
            rows.append([(r[0][0], r[-1][1], sha256("".join(d for *_, d in r).encode()).hexdigest()) for r in runs])
        found = [(start + rising, *rows[-1][0], [], True)]
        above = [[]]
        for up in range(rising - 1, -1, -1):
            inherited = []
            for i, (first, last, digest) in enumerate(rows[up]):
                run_start = i - i % fanout
                covered = rows[up][run_start:run_start + fanout]
                siblings = ["".join(d for _, end, d in covered if end < first),
                            "".join(d for begin, _, d in covered if begin > last)]
                inherited.append(siblings + above[i // fanout])
                found.append((start + up, first, last, digest, inherited[-1], False))
            above = inherited
        return pd.DataFrame([(tree, size, *node) for node in found],
                            columns=["tree", "size", "level", "first", "last", "digest", "siblings", "top"])

    return run


def grow(leaves: DataFrame, fanout: int = 2) -> list[DataFrame]:
    """Hash the trees over ``leaves(tree, place, size, digest)``; returns one table of nodes for each bucket of levels.

    Every run of ``fanout`` neighbours, and a shorter last one, gets the digest
    of its digests as parent, until one node is left.  A node has its tree,
    level, the first and last leaf it covers, its digest, and its siblings:
    for each level up to the bucket's top the digests left and right of the way.
    ``top`` marks what the next bucket starts from; in the last table, the roots.
    The root of a tree that is finished earlier is passed on from bucket to bucket.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = max(1, _levels(BUCKET_NODES + 1, fanout) - 1)
    span, tables = fanout ** levels, []
    nodes = leaves.select("tree", F.col("place").alias("first"), F.col("place").alias("last"), "digest", "size")
    for start in range(0, max(1, _levels(largest, fanout)), levels):
        width = fanout ** start * span
        grouped = nodes.withColumn("_ancestor", F.expr(f"first div {width}")).groupBy("tree", "_ancestor")
        table = saved(grouped.applyInPandas(_hash_bucket(fanout, start, levels), _NODES), "merkle_nodes")
        tables.append(table)
        nodes = table.where("top").select("tree", "first", "last", "digest", "size")
    return tables


def roots(tables: Sequence[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree that :func:`grow` hashed."""
    return tables[-1].where("top").select("tree", "digest")


def proofs(tables: Sequence[DataFrame], above: DataFrame | None = None, fanout: int = 2) -> DataFrame:
    """(tree, place, siblings) for every leaf, up to the root of its tree.

    ``above(tree, siblings)`` continues the way from there, if the roots are leaves of another tree.
    """
    levels = max(1, _levels(BUCKET_NODES + 1, fanout) - 1)
    none = F.array().cast("array<string>")
    tops = tables[-1].where("top").select("tree", F.col("first").alias("_from"), F.col("last").alias("_to"))
    if above is None:
        tops = tops.withColumn("_above", none)
    else:
        tops = tops.join(above.select("tree", F.col("siblings").alias("_above")), "tree")
    for i in range(len(tables) - 1, -1, -1):
        started = tables[i].where(F.col("level") == i * levels)
        width = fanout ** ((i + 1) * levels)
        bucket = tops.withColumn("_bucket", F.expr(f"_from div {width}"))
        tops = (started.withColumn("_bucket", F.expr(f"first div {width}")).join(bucket, ["tree", "_bucket"])
                .where("_from <= first AND last <= _to")
                .select("tree", F.col("first").alias("_from"), F.col("last").alias("_to"),
                        F.concat("siblings", "_above").alias("_above")))
    return tops.select("tree", F.col("_from").alias("place"), F.col("_above").alias("siblings"))


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    steps = F.sequence(F.lit(2), F.size(siblings), F.lit(2))
    return F.when(F.size(siblings) == 0, digest).otherwise(F.aggregate(
        steps, digest, lambda d, i: F.sha2(F.concat(siblings[i - 2], d, siblings[i - 1]), 256)))


def manifest(leaves: DataFrame, order: Sequence[Column], fanout: int = 2) -> DataFrame:
    """Build a tree over each group of ``leaves(group, digest, ...)`` and one over the groups' roots.

    Adds subroot, root and siblings to every row.  ``group`` is a string; groups
    are ordered by their bytes, null first, and rows within a group by
    ``order``, which should end in the digest if it can tie.  Equal rows are
    leaves of their own.  An empty table gives no rows.
    """
    # a mark before each name keeps null apart and first
    trees = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    placed = saved(with_places(saved(trees, "leaves"), order), "placed_leaves")
    tables = grow(placed, fanout)
    subroots = roots(tables).select(F.lit("").alias("tree"), F.col("tree").alias("_group"), "digest")
    top = with_places(subroots, [F.col("_group")])
    top_tables = grow(top, fanout)
    root = roots(top_tables).select("tree", F.col("digest").alias("root"))
    above = saved(top.join(proofs(top_tables, fanout=fanout), ["tree", "place"]).join(root, "tree")
                  .select(F.col("_group").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings"), "subroots")
    ways = proofs(tables, above, fanout)
    return (placed.join(ways, ["tree", "place"]).join(above.drop("siblings"), "tree").drop("tree", "place", "size"))
