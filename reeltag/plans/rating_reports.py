"""Reports over the rating log (``ratings``), alone or joined to users and movies.

"Current ratings" are those of :func:`reeltag.operators.ratings.current_ratings`:
one valid rating per (user, item), the latest one winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltag.functions.columns import DAY_PERIODS, clean_title, hour_of_day, time_of_day
from reeltag.operators import profile, sketches
from reeltag.operators import ratings as rops
from reeltag.sources.tables import read_table
from reeltag.session import work_dir
from reeltag.sources.snapshots import SnapshotTable


def _ratings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", cols)


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest stored rating with rated and NULL row counts."""
    r = _ratings(spark, data_dir, "rating")
    return r.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.count("rating").alias("n_rated"),
                 F.count_if(F.col("rating").isNull()).alias("n_null"))


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored rating value and its share of all rated rows."""
    return profile.shares(_ratings(spark, data_dir, "rating"), "rating")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log rows per user, whatever their rating."""
    return profile.value_counts(_ratings(spark, data_dir, "user_id"), "user_id")


def user_activity_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Density histogram of the number of ratings per user."""
    per_user = ratings_per_user(spark, data_dir)
    return profile.equal_width_histogram(per_user, "n", bins)


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Density histogram of stored rating values, invalid values included."""
    return profile.equal_width_histogram(_ratings(spark, data_dir, "rating"), "rating", bins)


def ratings_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per part of the day of their UTC rating time; all parts present."""
    r = _ratings(spark, data_dir, "ts").where(F.col("ts").isNotNull())
    counts = (r.select(time_of_day(hour_of_day("ts")).alias("period"))
              .groupBy("period").agg(F.count(F.lit(1)).alias("n")))
    periods = spark.createDataFrame([(p,) for p in DAY_PERIODS], "period STRING")
    return (periods.join(counts, "period", "left")
            .select("period", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid rating per pair with the pair's number of valid rows."""
    return rops.current_ratings(_ratings(spark, data_dir, *rops.RATING_COLS))


def label_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its validity and first failing check (not written)."""
    return rops.validate_ratings(
        _ratings(spark, data_dir, *rops.RATING_COLS),
        read_table(spark, data_dir, "viewers", ["user_id"]),
        read_table(spark, data_dir, "movies", ["item_id"]))


def validate_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into a clean table and a quarantine table with reasons.

    Both are written in one pass as the ``valid=true`` and ``valid=false``
    partitions of ``<out_dir>/checked_ratings``; the returned frame reads the
    written table back.
    """
    out = (out_dir or work_dir(spark, "validate_ratings")) + "/checked_ratings"
    labelled = label_ratings(spark, data_dir)
    labelled.write.mode("overwrite").partitionBy("valid").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*rops.RATING_COLS, F.col("valid").cast("boolean").alias("valid"),
                       "reason")


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row whose item is known, with the movie title."""
    r = _ratings(spark, data_dir, *rops.RATING_COLS)
    movies = read_table(spark, data_dir, "movies", ["item_id", "title"])
    return r.join(movies, "item_id").select(*rops.RATING_COLS, "title")


def user_favourites(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's current ratings of known movies, highest first."""
    r = _ratings(spark, data_dir, *rops.RATING_COLS).where(F.col("user_id") == user_id)
    current = rops.current_ratings(r, with_events=False)
    movies = read_table(spark, data_dir, "movies", ["item_id", "title"])
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id").asc())
    return (current.join(movies, "item_id")
            .select("user_id", "item_id", "title", "rating",
                    F.row_number().over(w).cast("int").alias("rank")))


def top_rated_movies(spark: SparkSession, data_dir: str, min_ratings: int = 20,
                     k: int = 10) -> DataFrame:
    """Top-k movies by mean current rating among those with enough ratings."""
    current = rops.current_ratings(_ratings(spark, data_dir, *rops.RATING_COLS),
                                   with_events=False)
    movies = read_table(spark, data_dir, "movies", ["item_id", "title"])
    stats = (current.groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
             .where(F.col("n") >= min_ratings)
             .join(movies, "item_id"))
    order = [F.col("mean_rating").desc(), F.col("n").desc(), F.col("item_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item_id", clean_title("title").alias("clean_title"), "n", "mean_rating")


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, current ratings and mean rating per occupation (NULL its own row)."""
    current = rops.current_ratings(_ratings(spark, data_dir, *rops.RATING_COLS),
                                   with_events=False)
    occupations = read_table(spark, data_dir, "viewers", ["user_id", "occupation"]).distinct()
    return (current.join(occupations, "user_id")
            .groupBy("occupation")
            .agg(F.count_distinct("user_id").alias("n_users"),
                 F.count(F.lit(1)).alias("n_ratings"),
                 F.avg("rating").alias("mean_rating")))


def item_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users currently rate each item 1, 2, 3, 4 and 5; other current ratings are left out."""
    current = rops.current_ratings(_ratings(spark, data_dir, *rops.RATING_COLS), with_events=False)
    whole = current.where(rops.valid_rating("rating", whole=True))
    return whole.groupBy("item_id").agg(
        *[F.count_if(F.col("rating") == value).alias(f"n_{value}") for value in range(1, 6)],
        F.count(F.lit(1)).alias("n"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings and their mean per user and genre, beside the mean of all the user's current ratings."""
    current = rops.current_ratings(_ratings(spark, data_dir, *rops.RATING_COLS), with_events=False)
    movies = read_table(spark, data_dir, "movies", ["item_id", "genre_flags"])
    flagged = F.filter(F.transform("genre_flags", lambda flag, i: F.when(flag == 1, i)), lambda i: i.isNotNull())
    rated = current.join(movies.select("item_id", flagged.alias("genres")), "item_id", "left")
    # position -1 stands for all of a user's ratings
    rows = rated.select("user_id", "rating", F.explode(F.concat(
        F.array(F.lit(-1)), F.coalesce("genres", F.array().cast("array<int>")))).alias("genre"))
    means = rows.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    of_user = Window.partitionBy("user_id")
    return (means.withColumn("user_mean", F.max(F.when(F.col("genre") == -1, F.col("mean_rating"))).over(of_user))
            .where("genre >= 0"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users with a valid rating, per item."""
    r = _ratings(spark, data_dir, "user_id", "item_id", "rating").where(
        rops.valid_rating("rating"))
    return sketches.approx_distinct_per_key(r, "item_id", "user_id", "approx_users")


def approx_item_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each item's valid ratings, with the exact count."""
    r = _ratings(spark, data_dir, "item_id", "rating").where(rops.valid_rating("rating"))
    return sketches.approx_quartiles_per_key(r, "item_id", "rating")


def approx_heavy_items(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all log rows, found in bounded memory."""
    return sketches.heavy_hitters(_ratings(spark, data_dir, "item_id"), "item_id", share)


def merge_rating_increment(spark: SparkSession, table_root: str,
                           increment: DataFrame) -> DataFrame:
    """Upsert raw increment rows into the current-rating snapshot table at ``table_root``.

    The merged table is committed as the next snapshot (atomically; a rerun
    after a stop rewrites the uncommitted snapshot) and returned.  Applying
    the same increment again yields the same rows.
    """
    table = SnapshotTable(spark, table_root)
    merged = rops.merge_current(table.read().select(*rops.RATING_COLS), increment)
    table.commit(merged)
    return table.read().select(*rops.RATING_COLS)


def start_rating_table(spark: SparkSession, table_root: str, ratings: DataFrame) -> DataFrame:
    """Commit the current ratings of a raw log as the first snapshot of a table."""
    table = SnapshotTable(spark, table_root)
    table.commit(rops.current_ratings(ratings.select(*rops.RATING_COLS), with_events=False))
    return table.read()
