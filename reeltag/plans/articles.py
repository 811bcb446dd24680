"""The content store: its tables, and crawled articles into the article table (``content``).

The article table requires url, title, body, publication time and site, and
caps several text columns at 255 characters.  Crawled rows are checked in the
DataFrame against those rules (Parquet does not enforce NOT NULL), accepted
rows get new dense ids above the table's largest id and are appended, and
every crawled row comes back with its outcome.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltag.operators.features import global_rank
from reeltag.operators.segment import remove_stopwords, segment
from reeltag.session import saved, work_dir
from reeltag.sources.tables import read_table

# Columns of the store's tables in order, with their Spark SQL types (VARCHAR(255)
# columns are the length-checked ones).
STORE_DDL = {
    "content": """
  neirong STRING, url VARCHAR(255), title VARCHAR(255), date TIMESTAMP_NTZ,
  author VARCHAR(255), editorer VARCHAR(255), laiyuan VARCHAR(255), collnum INT,
  commentnum INT, sitename INT, id BIGINT, cover VARCHAR(255)""",
    "wx": """
  id BIGINT, title VARCHAR(255), date TIMESTAMP_NTZ, user VARCHAR(255), neirong STRING,
  fileid VARCHAR(255), url VARCHAR(255), content_title VARCHAR(255), cover VARCHAR(255),
  author VARCHAR(255)""",
    "history": """
  username VARCHAR(255), website VARCHAR(255), date TIMESTAMP_NTZ, add_num INT,
  flag VARCHAR(255), websitename VARCHAR(255), end_time TIMESTAMP_NTZ, crawl_num INT,
  have_num INT""",
    "videocache": """
  source VARCHAR(255), url VARCHAR(255), id BIGINT, title VARCHAR(255), d_time TIMESTAMP_NTZ,
  downurl VARCHAR(255), create_time TIMESTAMP_NTZ, video_source VARCHAR(255),
  category VARCHAR(255)""",
}
# Crawled columns that the table requires, and those limited to 255 characters.
REQUIRED = ("url", "title", "body", "published", "site_id")
LIMITED = ("url", "title", "author", "editor", "origin", "cover")
VIDEO_REQUIRED = ("source", "url", "id", "title")
VIDEO_LIMITED = ("source", "url", "title", "downurl", "video_source", "category")
MAX_CHARS = 255


def create_store_table(spark: SparkSession, kind: str, name: str, location: str) -> None:
    """Create a table of the declared ``kind`` at ``location`` if ``name`` does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STORE_DDL[kind]}) USING parquet "
              f"LOCATION '{location}'")


def check_rows(rows: DataFrame, required: Sequence[str] = REQUIRED, limited: Sequence[str] = LIMITED) -> DataFrame:
    """Add ``reason`` (first failing rule, NULL when the row is acceptable)."""
    failing = [F.when(F.col(c).isNull(), f"missing_{c}") for c in required]
    failing += [F.when(F.char_length(c) > MAX_CHARS, f"too_long_{c}") for c in limited]
    return rows.withColumn("reason", F.coalesce(*failing))


def append_articles(spark: SparkSession, crawled: DataFrame, table: str, rejects_dir: str) -> DataFrame:
    """Append acceptable rows to ``table`` with new ids; return every row's outcome.

    Rejected rows are appended as they came, with their reason, to the Parquet folder ``rejects_dir``.
    """
    max_id = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    checked = check_rows(crawled)
    accepted = checked.where(F.col("reason").isNull())
    numbered = global_rank(accepted, [F.col("batch_id"), F.col("url"), F.col("title"),
                                      F.col("published")], "n")
    numbered = numbered.withColumn("id", (F.col("n") + F.lit(max_id)).cast("bigint")) \
        .drop("n").checkpoint()
    rows = numbered.select(
        F.col("body").alias("neirong"), "url", "title", F.col("published").alias("date"),
        "author", F.col("editor").alias("editorer"), F.col("origin").alias("laiyuan"),
        F.col("collect_count").alias("collnum"), F.col("comment_count").alias("commentnum"),
        F.col("site_id").alias("sitename"), "id", "cover")
    rows.write.insertInto(table)
    checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(rejects_dir)
    outcome_ok = numbered.select("batch_id", "url", F.lit("accepted").alias("status"),
                                 F.lit(None).cast("string").alias("reason"), "id")
    outcome_bad = checked.where(F.col("reason").isNotNull()).select(
        "batch_id", "url", F.lit("rejected").alias("status"), "reason",
        F.lit(None).cast("bigint").alias("id"))
    return outcome_ok.unionByName(outcome_bad)


def append_crawled_articles(spark: SparkSession, data_dir: str, location: str | None = None,
                            table: str = "content", rejects_dir: str | None = None) -> DataFrame:
    """Validate crawled rows, append the accepted ones, keep the rejected ones, report every row."""
    loc = location or work_dir(spark, "article_table")
    create_store_table(spark, "content", table, loc)
    crawled = read_table(spark, data_dir, "crawl_articles")
    return append_articles(spark, crawled, table, rejects_dir or loc.rstrip("/") + "-rejected")


def load_store_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill a new store with the crawled articles and videos that meet its rules, and count its tables' rows.

    The store is a schema of its own with four tables.  Rejected rows are kept
    with their reason in ``<out_dir>/rejected``.
    """
    out = (out_dir or work_dir(spark, "store")).rstrip("/")
    schema = f"store_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{out}/schema'")
    for kind in STORE_DDL:
        create_store_table(spark, kind, f"{schema}.{kind}", f"{out}/{kind}")
    append_articles(spark, read_table(spark, data_dir, "crawl_articles"), f"{schema}.content", f"{out}/rejected/content")
    videos = check_rows(read_table(spark, data_dir, "videocache"), VIDEO_REQUIRED, VIDEO_LIMITED)
    stored = spark.table(f"{schema}.videocache").columns
    videos.where(F.col("reason").isNull()).select(*stored).write.insertInto(f"{schema}.videocache")
    videos.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{out}/rejected/videocache")

    report = []
    for kind in STORE_DDL:
        table = spark.table(f"{schema}.{kind}")
        rejected = spark.read.parquet(f"{out}/rejected/{kind}").count() if kind in ("content", "videocache") else 0
        report.append((kind, len(table.columns), table.count(), rejected))
    return spark.createDataFrame(report, "table_name string, n_columns int, n_rows long, n_rejected long")


def trending_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k words of each month whose share of crawled articles grew most since the month before.

    A row crawled twice counts once.  Equal bodies are segmented once, however
    many articles carry them.  Months that follow one without articles have no rows.
    """
    crawled = read_table(spark, data_dir, "crawl_articles").where(F.col("published").isNotNull()).distinct()
    bodies = saved(crawled.groupBy(F.trunc("published", "month").alias("month"), F.sha2("body", 256).alias("digest"))
                   .agg(F.count(F.lit(1)).alias("n"), F.max("body").alias("body")), "monthly_bodies")
    texts = bodies.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.max("body").alias("body"))
    tokens = remove_stopwords(segment(texts, ["digest"], "body", read_table(spark, data_dir, "lexicon", ["word"])),
                              "tokens", read_table(spark, data_dir, "stopwords", ["word"]), ["digest"])
    words = tokens.select("digest", F.explode(F.array_distinct("tokens")).alias("word"))
    counts = saved(bodies.select("month", "digest", "n").join(words, "digest")
                   .groupBy("month", "word").agg(F.sum("n").alias("n_articles")), "monthly_words")

    totals = bodies.groupBy("month").agg(F.sum("n").alias("total"))
    next_month = F.add_months("month", 1).alias("month")
    months = totals.join(totals.select(next_month, F.col("total").alias("previous_total")), "month")
    previous = counts.select(next_month, "word", F.col("n_articles").alias("previous"))
    found = (counts.join(months, "month").join(previous, ["month", "word"], "left")
             .withColumn("previous", F.coalesce("previous", F.lit(0))))
    # both shares over their common denominator, which all words of a month have alike
    n, total, before, total_before = (F.col(c).cast("decimal(18,0)") for c in ("n_articles", "total", "previous", "previous_total"))
    found = found.withColumn("growth", n * total_before - before * total).where("growth > 0")
    best = Window.partitionBy("month").orderBy(F.desc("growth"), "word")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("month", "rank", "word", "n_articles", (F.col("n_articles") / F.col("total")).alias("share"),
                    (F.col("previous") / F.col("previous_total")).alias("previous_share")))
