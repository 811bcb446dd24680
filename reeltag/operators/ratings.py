"""Rating-log hygiene: current ratings, row validation and incremental merges.

The raw log repeats rows, re-rates pairs, carries NULL and out-of-scale values
and names unknown users and items.  These operators reduce it with hash
aggregates (partial aggregation first, so a blockbuster item or a huge group
of copied rows is combined map-side before any shuffle) instead of windows
over hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ("user_id", "item_id")
RATING_COLS = ("user_id", "item_id", "rating", "ts")

# Rows of one group of identical log lines are regenerated in chunks of this
# many rows, so that a group holding a large share of the log is spread over
# many tasks instead of being exploded by one.
COPY_CHUNK = 1 << 20


def valid_rating(rating: Column | str = "rating", whole: bool = False) -> Column:
    """True for a rating within the 1-5 scale (optionally also a whole number)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    ok = r.isNotNull() & r.between(1.0, 5.0)
    if whole:
        ok = ok & (r == F.floor(r))
    return ok


def _latest_key() -> Column:
    # Ordering of competing rows for one pair: a known ts beats NULL, a later
    # ts beats an earlier one, and among equal ts the higher rating wins.
    return F.struct(F.col("ts").isNotNull().alias("has_ts"),
                    F.coalesce(F.col("ts"), F.lit(0)).cast("bigint").alias("ts_key"),
                    F.col("rating").alias("rating"))


def current_ratings(ratings: DataFrame, with_events: bool = True) -> DataFrame:
    """One current, valid rating per (user_id, item_id).

    Rows with NULL rating or a rating outside 1-5 are ignored.  The latest ts
    wins (NULL ts is oldest); among equal ts the highest rating wins.
    ``n_events`` counts the pair's valid rows, repeats included.
    """
    valid = ratings.where(valid_rating("rating"))
    aggs = [F.max(_latest_key()).alias("w")]
    if with_events:
        aggs.append(F.count(F.lit(1)).alias("n_events"))
    agg = valid.groupBy(*PAIR).agg(*aggs)
    cols = [
        "user_id", "item_id",
        F.col("w.rating").alias("rating"),
        F.when(F.col("w.has_ts"), F.col("w.ts_key")).alias("ts"),
    ]
    if with_events:
        cols.append(F.col("n_events"))
    return agg.select(*cols)


def merge_current(base: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert an increment of raw rating rows into a current-rating table.

    A valid increment row replaces the base row of its pair when its ts is
    later (or equal with a higher rating); new pairs are inserted and nothing
    is deleted.  Because the winner per pair is a maximum, merging the same
    increment again leaves the result unchanged.
    """
    cand = base.select(*RATING_COLS).unionByName(
        increment.select(*RATING_COLS).where(valid_rating("rating")))
    return current_ratings(cand, with_events=False)


def validate_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Label every log row with the first failing check, or NULL when clean.

    Checks in order: ``null_rating``, ``bad_rating`` (not a whole number 1-5),
    ``null_ts``, ``unknown_user``, ``unknown_item`` and ``duplicate`` (an
    identical row was already accepted; of identical rows exactly one passes).

    Identical rows are first collapsed with a partial/final aggregate, the
    membership checks run on distinct rows only, and the rows are then
    regenerated, chunked so that one huge group of copies is spread over many
    tasks.
    """
    distinct_rows = ratings.groupBy(*RATING_COLS).agg(F.count(F.lit(1)).alias("copies"))
    user_ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("_known_user", F.lit(True))
    item_ids = items.select("item_id").where(F.col("item_id").isNotNull()).distinct() \
        .withColumn("_known_item", F.lit(True))
    checked = (distinct_rows
               .join(user_ids, "user_id", "left")
               .join(item_ids, "item_id", "left"))
    r = F.col("rating")
    base_reason = (
        F.when(r.isNull(), "null_rating")
        .when(~valid_rating(r, whole=True), "bad_rating")
        .when(F.col("ts").isNull(), "null_ts")
        .when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("_known_item").isNull(), "unknown_item")
    )
    checked = checked.select(*RATING_COLS, "copies", base_reason.alias("base_reason"))
    chunks = checked.select(
        *RATING_COLS, "copies", "base_reason",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("copies") - 1) / COPY_CHUNK).cast("bigint")))
        .alias("chunk"))
    chunks = chunks.repartition("user_id", "item_id", "chunk")
    rows = chunks.select(
        *RATING_COLS, "base_reason",
        F.explode(F.sequence(F.col("chunk") * COPY_CHUNK + 1,
                             F.least(F.col("copies"), (F.col("chunk") + 1) * COPY_CHUNK)))
        .alias("copy_no"))
    reason = F.coalesce(F.col("base_reason"),
                        F.when(F.col("copy_no") > 1, F.lit("duplicate")))
    return rows.select(*RATING_COLS, reason.isNull().alias("valid"), reason.alias("reason"))
