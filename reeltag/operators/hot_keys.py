"""Joins of a long table with a lookup table when a few keys hold much of the long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this share of all rows, so there are fewer than 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.001
#: Parts into which the rows of a hot key are split.
PARTS = 64


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row per ``key``, without one task for each hot key.

    The rows of a hot key are split by a hash of ``spread_by``, and its lookup
    row is repeated for every part.  The list of hot keys is broadcast; its
    length is bounded by their definition.  ``how`` is ``inner`` or ``left``.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    hot = F.broadcast(counts.where(F.col("_n") > HOT_SHARE * total).select(key, F.lit(PARTS).alias("_parts")))
    part = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_parts")), F.lit(0)).cast("int")
    split = rows.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    last = F.coalesce("_parts", F.lit(1)) - 1
    copies = lookup.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), last))).drop("_parts")
    return split.join(copies, [key, "_part"], how).drop("_part")
