"""Reports and features over the item file (``movies``).

The release year is read from the last four characters of the release date;
movies without a readable year are left out of age reports and can be imputed
with the exact median year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.functions.columns import clean_title, item_age, release_year
from reeltag.operators import features, profile
from reeltag.sources.tables import read_table

AGE_AS_OF = 1998
# Age bands (in years) of the movie age chart.
AGE_BAND_EDGES = (0, 5, 10, 20, 40, 80)


def _movies(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", cols)


def movie_ages(movies: DataFrame, as_of: int = AGE_AS_OF) -> DataFrame:
    """``item_id`` and age in years at ``as_of``, for movies with a readable year."""
    year = release_year("release_date")
    return (movies.select("item_id", year.alias("year")).where(F.col("year").isNotNull())
            .select("item_id", item_age("year", as_of).alias("age")))


def movie_age_counts(spark: SparkSession, data_dir: str, as_of: int = AGE_AS_OF) -> DataFrame:
    """Movies per age in years at ``as_of``."""
    ages = movie_ages(_movies(spark, data_dir, "item_id", "release_date"), as_of)
    return profile.value_counts(ages, "age")


def movie_age_histogram(spark: SparkSession, data_dir: str,
                        edges=AGE_BAND_EDGES, as_of: int = AGE_AS_OF) -> DataFrame:
    """Movies per explicit age band; ages outside the edges are not counted."""
    ages = movie_ages(_movies(spark, data_dir, "item_id", "release_date"), as_of)
    hist = profile.histogram_by_edges(ages, "age", edges)
    return hist.select("band", F.col("lo").cast("int").alias("lo"),
                       F.col("hi").cast("int").alias("hi"), "n")


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of readable and unreadable years, their mean and exact median."""
    years = _movies(spark, data_dir, "release_date").select(
        release_year("release_date").alias("year"))
    return years.agg(
        F.count("year").alias("n_valid"),
        F.count_if(F.col("year").isNull()).alias("n_missing"),
        F.avg("year").alias("mean_year"),
        F.median("year").cast("double").alias("median_year"))


def impute_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unreadable years and fill them with the exact median, truncated."""
    years = _movies(spark, data_dir, "item_id", "release_date").select(
        "item_id", release_year("release_date").alias("year"))
    median = years.select(F.median("year")).scalar().cast("int")
    return years.select("item_id", "year", F.col("year").isNull().alias("year_missing"),
                        F.coalesce(F.col("year"), median).alias("year_filled"))


def clean_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the year and other parenthesised single words removed."""
    movies = _movies(spark, data_dir, "item_id", "title")
    return movies.select("item_id", "title", clean_title("title").alias("clean_title"))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term index of cleaned titles with the number of movies using each term."""
    terms = features.title_term_lists(_movies(spark, data_dir, "item_id", "title"))
    vocab = features.vocabulary(terms, "item_id")
    return vocab.select("term", "term_index", F.col("n_rows").alias("n_movies"))


def title_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary sparse title vector per movie over the title vocabulary."""
    terms = features.title_term_lists(_movies(spark, data_dir, "item_id", "title"))
    vocab = features.vocabulary(terms, "item_id")
    return features.multi_hot(terms, "item_id", vocab)


def title_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised title vectors with their norms."""
    vectors = title_multi_hot(spark, data_dir)
    return features.l2_normalize_sparse(vectors, keep=["item_id"])
