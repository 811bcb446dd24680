"""Profiling operators: counts, distinct counts, rankings and histograms.

Each operator returns the table behind a chart or report rather than drawing
it.  Global figures (totals, minimum and maximum) are attached with scalar
subqueries, which Spark computes once with a partial/final aggregate and merges
when several read the same input, so no step ever pulls a column to the driver
or cross-joins two tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_counts(df: DataFrame, cols: Sequence[str],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct counts of several columns in one aggregate, plus the row count.

    Values compare exactly as stored; NULL is not counted as a value.
    """
    names = list(names) if names else [f"n_{c}" for c in cols]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_distinct(F.col(c)).alias(n) for c, n in zip(cols, names)]
    return df.agg(*aggs)


def value_counts(df: DataFrame, col: str, count_name: str = "n",
                 drop_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``col``; NULL forms its own group unless dropped."""
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def ranked_counts(df: DataFrame, col: str, count_name: str = "n",
                  rank_name: str = "rank") -> DataFrame:
    """Counts per non-NULL value ranked by count descending, then value ascending.

    The ranking window runs over the grouped counts, one row per distinct
    value, not over the raw rows.
    """
    counts = value_counts(df, col, count_name, drop_null=True)
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return counts.withColumn(rank_name, F.row_number().over(w).cast("int"))


def shares(df: DataFrame, col: str, count_name: str = "n",
           share_name: str = "share") -> DataFrame:
    """Rows per non-NULL value and each value's fraction of all non-NULL rows."""
    src = df.where(F.col(col).isNotNull())
    total = src.select(F.count(F.lit(1))).scalar()
    return (src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .withColumn(share_name, F.col(count_name) / total))


def _bin_table(spark: SparkSession, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Density histogram with ``bins`` equal-width bins from min to max.

    Bin b covers ``[lo + (b-1)w, lo + bw)`` and the last bin also holds the
    maximum.  When all values are equal the range is widened by 0.5 each way.
    Every bin is present; empty bins get ``n = 0``.  ``density = n / (N w)``.
    Values are binned as ``floor((x - lo) * bins / (hi - lo))``, which is exact
    for integer inputs.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"),
                     F.count(F.lit(1)).alias("cnt"))
    mn = stats.select("mn").scalar()
    mx = stats.select("mx").scalar()
    total = stats.select("cnt").scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    b = F.least(F.floor((F.col("x") - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / bins
    return (
        _bin_table(spark, bins).join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lo"),
            (lo + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.try_divide(F.coalesce(F.col("n"), F.lit(0)), total * width).alias("density"),
        )
    )


def histogram_by_edges(df: DataFrame, col: str, edges: Sequence[float],
                       band_name: str = "band") -> DataFrame:
    """Counts per explicit band ``[edges[b-1], edges[b])``, the last band closed.

    Values outside ``[edges[0], edges[-1]]`` are not counted; every band is present.
    """
    spark = df.sparkSession
    x = F.col(col)
    band: Column | None = None
    for i in range(1, len(edges)):
        upper_ok = (x <= edges[i]) if i == len(edges) - 1 else (x < edges[i])
        cond = (x >= edges[i - 1]) & upper_ok
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    counts = (df.select(band.alias(band_name)).where(F.col(band_name).isNotNull())
              .groupBy(band_name).agg(F.count(F.lit(1)).alias("n")))
    bands = spark.createDataFrame(
        [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))],
        f"{band_name} INT, lo DOUBLE, hi DOUBLE")
    return (bands.join(counts, band_name, "left")
            .select(band_name, "lo", "hi",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def profile_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL its own group) with two report totals.

    ``total_rows`` is the number of input rows and ``n_distinct`` the number of
    distinct non-NULL values; both repeat on every row.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    distinct = counts.select(F.count(col)).scalar()
    return counts.select(col, "n", total.alias("total_rows"), distinct.alias("n_distinct"))


def quantiles_by_group(values: DataFrame, group: str, col: str, shares: Sequence[float]) -> DataFrame:
    """(``group``, quantiles): exact quantiles of ``col`` per group, interpolated linearly between neighbours.

    Rows are first counted per value, and running totals of the counts say which
    value stands at a position.  So a task holds a row per different value of a
    group, not per row.  NULL values are left out; NULL is a group of its own.
    """
    counts = (values.where(F.col(col).isNotNull()).groupBy(group, F.col(col).cast("double").alias("_x"))
              .agg(F.count(F.lit(1)).alias("_n")))
    in_group = Window.partitionBy(group)
    upto = F.sum("_n").over(in_group.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(group, "_x", upto.alias("_upto"), F.sum("_n").over(in_group).alias("_m"))
    found = []
    for share in shares:
        position = share * (F.col("_m") - 1)
        below, above = (F.min(F.when(F.col("_upto") > f(position), F.col("_x"))) for f in (F.floor, F.ceil))
        found.append(below + (above - below) * F.max(position - F.floor(position)))
    return placed.groupBy(group).agg(F.array(*found).alias("quantiles"))
