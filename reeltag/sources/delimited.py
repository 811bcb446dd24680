"""Readers for delimited user, item and rating files with quarantine.

Files are read line by line in their declared encoding (the CSV reader is used
only as a line reader, with quoting, escaping and comments off), then split on
the delimiter without quoting and typed against a declared schema.  A line
whose id fields are empty or not integers is not returned: it goes to a
quarantine folder together with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

USER_FIELDS = ("user_id", "age", "gender", "occupation", "zip_code")
ITEM_FIELDS = ("item_id", "title", "release_date")
RATING_FIELDS = ("user_id", "item_id", "rating", "ts")


@dataclass
class Ingested:
    rows: DataFrame
    quarantined: DataFrame


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per line (``value``), decoded from ``encoding``; line endings removed."""
    lines = (spark.read.option("encoding", encoding).option("sep", "\u0000")
             .option("quote", "").option("escape", "").option("comment", "")
             .option("ignoreLeadingWhiteSpace", "false")
             .option("ignoreTrailingWhiteSpace", "false")
             .option("lineSep", "\n").option("mode", "PERMISSIVE")
             .schema("value STRING").csv(path))
    return lines.select(F.regexp_replace(F.coalesce("value", F.lit("")), "\r$", "")
                        .alias("value"))


def _field(parts: Column, i: int) -> Column:
    v = F.get(parts, i)
    return F.when(v != "", v)


def _typed(lines: DataFrame, sep: str, fields: Sequence[str], types: dict[str, str],
           required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    parts = F.split("value", "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    raw = {name: _field(parts, i) for i, name in enumerate(fields)}
    cols = []
    for name in fields:
        t = types.get(name)
        cols.append((raw[name].try_cast(t) if t else raw[name]).alias(name))
    bad = None
    for name in required:
        cond = raw[name].isNull() | raw[name].try_cast(types[name]).isNull()
        reason = F.when(raw[name].isNull(), F.lit(f"missing_{name}")) \
            .otherwise(F.lit(f"bad_{name}"))
        bad = F.when(cond, reason) if bad is None else bad.when(cond, reason)
    checked = lines.where(F.col("value") != "").select("value", bad.alias("_reason"), *cols)
    rows = checked.where(F.col("_reason").isNull()).select(*fields)
    quarantined = checked.where(F.col("_reason").isNotNull()) \
        .select(F.col("value").alias("line"), F.col("_reason").alias("reason"))
    return rows, quarantined


def _finish(result: tuple[DataFrame, DataFrame], quarantine_path: str | None) -> Ingested:
    rows, quarantined = result
    if quarantine_path:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    return Ingested(rows, quarantined)


def read_users(spark: SparkSession, path: str, quarantine_path: str | None = None,
               encoding: str = "UTF-8") -> Ingested:
    """``user_id|age|gender|occupation|zip_code`` lines; extra fields are ignored.

    Strings are kept exactly (white space included); empty fields are NULL.
    """
    lines = read_lines(spark, path, encoding)
    return _finish(_typed(lines, "|", USER_FIELDS, {"user_id": "bigint", "age": "int"},
                          ["user_id"]), quarantine_path)


def read_items(spark: SparkSession, path: str, quarantine_path: str | None = None,
               encoding: str = "ISO-8859-1") -> Ingested:
    """``item_id|title|release_date|...`` lines; only the first three fields are kept."""
    lines = read_lines(spark, path, encoding)
    return _finish(_typed(lines, "|", ITEM_FIELDS, {"item_id": "bigint"}, ["item_id"]),
                   quarantine_path)


def read_ratings(spark: SparkSession, path: str, quarantine_path: str | None = None,
                 encoding: str = "UTF-8") -> Ingested:
    """``user<TAB>item<TAB>rating<TAB>ts`` lines; bad ratings and times become NULL."""
    lines = read_lines(spark, path, encoding)
    types = {"user_id": "bigint", "item_id": "bigint", "rating": "double", "ts": "bigint"}
    return _finish(_typed(lines, "\t", RATING_FIELDS, types, ["user_id", "item_id"]),
                   quarantine_path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
