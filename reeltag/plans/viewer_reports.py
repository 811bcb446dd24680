"""Reports over the user file (``viewers``).

Values are compared exactly as stored: case and white space are significant
and NULL forms its own group where a report groups by a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators import features, profile
from reeltag.sources.tables import read_table


def _viewers(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers", cols)


def occupation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index 0..k-1 of each distinct non-NULL occupation in code-point order."""
    users = _viewers(spark, data_dir, "occupation")
    return features.dense_index(users, "occupation", "occ_index")


def occupation_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot occupation vector for every user row (repeats stay repeated)."""
    users = _viewers(spark, data_dir, "user_id", "occupation")
    index = features.dense_index(users, "occupation", "occ_index")
    return features.one_hot(users, "occupation", index, "occ_index", keep=["user_id"])


def profile_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per occupation with the file's row count and occupation count."""
    users = _viewers(spark, data_dir, "occupation")
    return profile.profile_counts(users, "occupation").select(
        "occupation", F.col("n").alias("n_users"), "total_rows",
        F.col("n_distinct").alias("n_occupations"))


def distinct_viewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users, genders and occupations, in one aggregate."""
    users = _viewers(spark, data_dir, "user_id", "gender", "occupation")
    return profile.distinct_counts(users, ["user_id", "gender", "occupation"],
                                   ["n_users", "n_genders", "n_occupations"])


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per gender value as stored, NULL included."""
    return profile.value_counts(_viewers(spark, data_dir, "gender"), "gender")


def occupation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupations ranked by number of user rows, most common first."""
    return profile.ranked_counts(_viewers(spark, data_dir, "occupation"), "occupation")


def occupation_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and exact age quartiles per stored occupation; an age counts once per user and occupation."""
    users = _viewers(spark, data_dir, "user_id", "age", "occupation").distinct()
    sizes = users.groupBy("occupation").agg(F.count_distinct("user_id").alias("n_users"))
    quartiles = (profile.quantiles_by_group(users, "occupation", "age", [0.25, 0.5, 0.75])
                 .withColumnRenamed("occupation", "_occupation"))
    found = sizes.join(quartiles, F.col("occupation").eqNullSafe(F.col("_occupation")), "left")
    return found.select("occupation", "n_users", *[F.col("quantiles")[i].alias(name)
                                                   for i, name in enumerate(("q1", "median", "q3"))])


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width density histogram of stored ages (sentinel values included)."""
    return profile.equal_width_histogram(_viewers(spark, data_dir, "age"), "age", bins)
