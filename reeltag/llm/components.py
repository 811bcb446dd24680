"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links(a, b)``; root is the smallest node reachable.

    Each round looks at the neighbours' grandparents, hooks a node's root below
    the smallest one seen and shortens the path, so chains halve in length and
    the number of rounds is logarithmic.  All steps are joins and minimums; a
    root with very many members is only ever aggregated, never collected.
    An empty table gives an empty result.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    parents = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                    .select("node", F.least("node", "root").alias("root")), "roots")
    before = None
    while True:
        now = parents.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return parents
        before = now
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
        steps = parents.join(above, "root")
        near = (both.join(steps.select(F.col("node").alias("b"), "top"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near")))
        seen = steps.join(near, "node")
        parents = saved(
            seen.select("node", F.least("top", "near").alias("root"))
            .union(seen.select("root", F.least("top", "near")))
            .groupBy("node").agg(F.min("root").alias("root")), "roots")
