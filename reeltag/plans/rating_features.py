"""Training table for rating models: one sparse feature vector per current rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.functions.columns import DAY_PERIODS, hour_of_day, time_of_day
from reeltag.operators import features
from reeltag.operators.hot_keys import join_lookup
from reeltag.operators.ratings import RATING_COLS, current_ratings
from reeltag.plans.movie_reports import AGE_AS_OF, impute_release_years
from reeltag.sources.tables import read_table

_ENTRIES = "array<struct<index:int,value:double>>"


def _entry(index: Column | int, value: Column) -> Column:
    index = index if isinstance(index, Column) else F.lit(index)
    return F.struct(index.cast("int").alias("index"), value.cast("double").alias("value"))


def _entries(column: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast(_ENTRIES))


def build_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current rating with its user, movie, time and title features in one sparse vector.

    Positions: the user's lowest age, the movie's age in 1998, the occupations,
    the parts of the day, then the normalised title terms.  A user with several
    occupations has all of them.  Whatever is unknown has no entry.
    """
    viewers = read_table(spark, data_dir, "viewers", ["user_id", "age", "occupation"])
    occupations = features.dense_index(viewers, "occupation", "occ_index")
    first_period = 2 + occupations.count()
    first_term = first_period + len(DAY_PERIODS)
    users = viewers.join(occupations, "occupation", "left").groupBy("user_id").agg(
        F.min("age").alias("age"), F.sort_array(F.collect_set("occ_index")).alias("jobs"))
    users = users.select("user_id", _entry(0, F.col("age")).alias("user_age"),
                         F.transform("jobs", lambda i: _entry(i + 2, F.lit(1.0))).alias("jobs"))

    terms = features.title_term_lists(read_table(spark, data_dir, "movies", ["item_id", "title"]))
    vocabulary = features.vocabulary(terms, "item_id")
    size = first_term + vocabulary.count()
    titles = features.l2_normalize_sparse(features.multi_hot(terms, "item_id", vocabulary), keep=["item_id"])
    movies = impute_release_years(spark, data_dir).join(titles, "item_id").select(
        "item_id", _entry(1, AGE_AS_OF - F.col("year_filled")).alias("movie_age"),
        F.zip_with("indices", "values", lambda i, v: _entry(i + first_term, v)).alias("title"))

    rows = current_ratings(read_table(spark, data_dir, "ratings", RATING_COLS), with_events=False).checkpoint()
    rows = join_lookup(join_lookup(rows, users, "user_id", "item_id", "left"), movies, "item_id", "user_id", "left")
    period = F.array_position(F.array(*[F.lit(p) for p in DAY_PERIODS]), time_of_day(hour_of_day("ts")))
    times = F.array(_entry(first_period - 1 + period, F.lit(1.0)))
    every = F.concat(F.array("user_age", "movie_age"), _entries("jobs"), times, _entries("title"))
    known = F.filter(every, lambda e: e["index"].isNotNull() & (e["value"] != 0))
    return (rows.select("user_id", "item_id", "rating", known.alias("known"))
            .select("user_id", "item_id", "rating", F.lit(size).alias("size"),
                    F.col("known.index").alias("indices"), F.col("known.value").alias("values")))
