"""The raw news dump: whole files of ``<doc>`` records in UTF-8 markup.

A dump is a set of files, one row per file with its bytes.  Files that are not
valid UTF-8 (other encodings, stray bytes) are skipped whole and reported.  A
record is the text up to each closing ``</doc>``; fields are taken from the
first ``<url>``, ``<docno>``, ``<contenttitle>`` and ``<content>`` elements of
that record with regular expressions, so a bare ``&`` in a URL or a missing
element affects only its own record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "</doc>"

# Character references decoded in article content, in the order applied;
# '&amp;' comes last so that '&amp;lt;' becomes the text '&lt;'.
CONTENT_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&amp;", "&"))


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of dump files as ``file_name, body`` (the raw bytes)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("content").alias("body"))


def split_valid_utf8(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (decoded files ``file_name, text``, skipped files ``file_name, reason``)."""
    text = F.col("body").cast("string")
    ok = F.is_valid_utf8(text)
    decoded = files.where(ok).select("file_name", text.alias("text"))
    skipped = files.where(~ok).select("file_name", F.lit("invalid_utf8").alias("reason"))
    return decoded, skipped


def _first(text: Column, tag: str) -> Column:
    # Text of the first <tag>...</tag> element, NULL when the record has none.
    return F.get(F.regexp_extract_all(text, F.lit(f"(?s)<{tag}>(.*?)</{tag}>"), F.lit(1)),
                 F.lit(0))


def clean_content(raw: Column) -> Column:
    """Remove inner tags, then decode the five character references."""
    out = F.regexp_replace(raw, "<[^>]*>", "")
    for entity, char in CONTENT_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def extract_articles(decoded: DataFrame) -> DataFrame:
    """One row per record of each decoded file, numbered from 1 within the file.

    Trailing text without a closing ``</doc>`` is not a record.  Repeated
    records are kept.
    """
    parts = F.split(F.col("text"), RECORD_END, -1)
    records = F.slice(parts, 1, F.size(parts) - 1)
    exploded = decoded.select("file_name", F.posexplode(records).alias("pos", "rec"))
    rec = F.col("rec")
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        _first(rec, "url").alias("url"),
        _first(rec, "docno").alias("docno"),
        _first(rec, "contenttitle").alias("title"),
        clean_content(_first(rec, "content")).alias("content"),
    )
