"""Approximate aggregates for very large rating logs.

* Distinct raters per item: HyperLogLog sketches, exact for small counts.
* Rating quantiles per item: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy items: mergeable Misra-Gries summaries.  Each partition keeps at most
  ``k`` counters while it streams through its Arrow batches, so memory is
  bounded whatever the number of distinct items; the partition summaries are
  then summed with an ordinary aggregate.  Misra-Gries under-counts an item by
  at most ``(N - kept) / (k + 1)``, so adding that slack gives an estimate that
  never falls below the true count and exceeds it by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, col: str, out_col: str,
                            sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Distinct ``col`` values per ``key``, estimated by a sketch of 2**sketch_bits registers."""
    sketch = F.hll_sketch_agg(col, F.lit(sketch_bits))
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).alias(out_col))


def approx_quartiles_per_key(df: DataFrame, key: str, col: str,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate q1, median, q3 (values taken from the data)."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(key).agg(F.count(col).alias("n"), q.alias("q"))
            .select(key, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def _misra_gries(col: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[col]
            seen += len(values)
            counters = counters.add(values.value_counts(dropna=False), fill_value=0)
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and drop the
                # non-positive ones: the merge step of a mergeable summary.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        counters = counters.astype("int64")
        kept = int(counters.sum())
        # One row per kept counter, then one row carrying the partition's slack.
        ids = pd.array(list(counters.index) + [None], dtype="Int64")
        yield pd.DataFrame({col: ids, "count": list(counters.values) + [0],
                            "slack": [0] * len(counters) + [seen - kept]})
    return summarise


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01,
                  max_error: float = 0.001) -> DataFrame:
    """Values holding at least ``share`` of all rows, with upper-bound counts.

    ``approx_count`` is never below the true count and exceeds it by at most
    ``max_error * N``; every value with a true share of ``share`` or more is
    reported and none below ``share - max_error``.
    """
    k = int(1 / max_error)
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("bigint").alias(col))
    summaries = values.mapInPandas(_misra_gries(col, k),
                                   f"{col} BIGINT, count BIGINT, slack BIGINT")
    summaries = summaries.checkpoint()
    n_rows = summaries.select(F.sum("count") + F.sum("slack")).scalar()
    slack = summaries.select(F.sum("slack")).scalar()
    bound = F.floor(slack / (k + 1))
    return (summaries.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.sum("count").alias("kept"))
            .select(col, (F.col("kept") + bound).cast("bigint").alias("approx_count"))
            .where(F.col("approx_count") >= n_rows * share))
