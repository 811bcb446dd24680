"""Feature engineering: dense indexes, one-hot and multi-hot vectors, splits.

Sparse vectors are returned as ``size``/``indices``/``values`` columns so they
can be stored, joined and compared like any other column.  Indexes are built
with a range-partitioned numbering (no single-partition window over the data)
and attached with joins, so a vocabulary that grows with the data is never
collected to the driver or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.functions.columns import clean_title, title_terms
from reeltag.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _fixed(tagged: DataFrame) -> DataFrame:
    """Checkpoint range-partitioned rows, so that sizes and positions come from one partitioning.

    Range bounds come from a sample, and each execution of the plan may draw another.
    """
    checkpoint_root(tagged.sparkSession)
    return tagged.checkpoint()


def dense_index(df: DataFrame, col: str, index_name: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 0..n-1 in ascending order.

    The values are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and the partition's offset from a cumulative sum over per-partition counts,
    a table with one row per partition.  Strings compare by UTF-8 bytes, which
    is code-point order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    tagged = (values.repartitionByRange(n, col).sortWithinPartitions(col)
              .withColumn("_mid", F.monotonically_increasing_id())
              .select(col,
                      F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"),
                      F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos")))
    tagged = _fixed(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_name)))


def one_hot(df: DataFrame, col: str, index: DataFrame, index_col: str,
            keep: Sequence[str] = ()) -> DataFrame:
    """One-hot vector per row over an index table; no level is dropped.

    ``size`` is the number of indexed values; a NULL (or unindexed) value gives
    empty ``indices`` and ``values``.
    """
    k = index.select(F.count(F.lit(1))).scalar().cast("int")
    joined = df.join(index, col, "left")
    has = F.col(index_col).isNotNull()
    return joined.select(
        *keep, col, k.alias("size"),
        F.when(has, F.array(F.col(index_col))).otherwise(F.array().cast("array<int>"))
        .alias("indices"),
        F.when(has, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>"))
        .alias("values"))


def title_term_lists(items: DataFrame) -> DataFrame:
    """``item_id`` and the terms of the item's cleaned title (split at single spaces)."""
    return items.select("item_id", title_terms(clean_title("title")).alias("terms"))


def vocabulary(term_lists: DataFrame, key: str, terms_col: str = "terms") -> DataFrame:
    """Term index over all term lists plus the number of rows containing each term."""
    per_row = term_lists.select(key, F.explode(F.array_distinct(terms_col)).alias("term"))
    counts = per_row.groupBy("term").agg(F.count(F.lit(1)).alias("n_rows"))
    index = dense_index(counts, "term", "term_index")
    return counts.join(index, "term")


def multi_hot(term_lists: DataFrame, key: str, vocab: DataFrame,
              terms_col: str = "terms") -> DataFrame:
    """Binary sparse vector per row over ``vocab``; repeats count once.

    Unknown terms are ignored.  Rows without terms get empty arrays.
    """
    size = vocab.select(F.count(F.lit(1))).scalar().cast("int")
    per_row = term_lists.select(key, F.explode(F.array_distinct(terms_col)).alias("term"))
    hits = (per_row.join(vocab.select("term", "term_index"), "term")
            .groupBy(key).agg(F.array_sort(F.collect_list("term_index")).alias("indices")))
    rows = term_lists.select(key).join(hits, key, "left")
    indices = F.coalesce(F.col("indices"), F.array().cast("array<int>"))
    return rows.select(key, size.alias("size"), indices.alias("indices"),
                       F.transform(indices, lambda _: F.lit(1.0)).alias("values"))


def l2_normalize_sparse(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    """L2-normalise ``indices``/``values`` vectors; zero vectors keep norm 0."""
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v * v))
    return vectors.select(*keep, norm.alias("norm"), "indices", "values").select(
        *keep, "norm", "indices",
        F.when(F.col("norm") > 0, F.transform("values", lambda v: v / F.col("norm")))
        .otherwise(F.col("values")).alias("values"))


def split_fraction(keys: Sequence[str], seed: int = 42) -> Column:
    """A uniform number in [0, 1) that depends only on the key columns and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def train_test_split(df: DataFrame, keys: Sequence[str], train_share: float = 0.7,
                     seed: int = 42, part_col: str = "part") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key and the seed.

    The assignment is reproducible and independent of partitioning and of
    other rows, so added rows never move existing ones.
    """
    return df.withColumn(part_col, F.when(split_fraction(keys, seed) < train_share, "train")
                         .otherwise("test"))


def ranks_within(df: DataFrame, group: str, order: Sequence[Column], rank_name: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row among those with its ``group``, in a total ``order``.

    Rows are range-partitioned on group and order, so a group that is large is
    numbered by many tasks.  What lies before a task's part of a group comes from
    a table with a row for each group and partition that meet.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *order]
    mid = F.monotonically_increasing_id()
    tagged = _fixed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                    .withColumn("_part", F.shiftright(mid, _POS_BITS))
                    .withColumn("_pos", mid.bitwiseAND((1 << _POS_BITS) - 1)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (tagged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
            .select(F.col(group).alias("_group"), F.col("_part").alias("_in"),
                    (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    same = (F.col("_part") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group"))
    return (tagged.join(runs, same).withColumn(rank_name, F.col("_pos") + F.col("_shift"))
            .drop("_part", "_pos", "_in", "_group", "_shift"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total ``order``.

    Like :func:`dense_index`, the rows are range-partitioned on the order and
    numbered within partitions, and partition offsets come from a table with
    one row per partition, so no single task sorts the whole input.  The
    order must be total (break ties with a key) for the ranks to be stable.
    The result stays range-partitioned and sorted, ready for an ordered write.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)))
    tagged = _fixed(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_mid", "_part", "_pos", "_offset"))
