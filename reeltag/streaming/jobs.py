"""Incremental versions of the rating, corpus and video jobs (Structured Streaming).

Every job reads its source as a file stream, keeps its progress (and, for
aggregations, its state) in a checkpoint folder, and publishes through
``foreachBatch`` into a table whose writes are idempotent for a given batch
id, so a batch replayed after a failure or restart changes nothing:

* aggregations run in ``update`` mode and their changed rows are upserted by
  key into a table of which only the touched parts are rewritten (full values,
  so a replay rewrites equal rows);
* per-file or per-row outputs are written into ``batch_id=<n>`` partitions
  with dynamic partition overwrite, so a replay replaces its own output.

``trigger(availableNow=True)`` processes everything present and stops; the
same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators import classify
from reeltag.operators.ratings import valid_rating
from reeltag.plans import news, videos
from reeltag.sources.corpus import parse_prediction_lines
from reeltag.sources.keyed_tables import KeyedTable


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet part files lie below ``path``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return not path.endswith("/".join(found.first()["path"].rsplit("/", 1)[1:]))


def file_stream(spark: SparkSession, folder: str, pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    Where ``pattern`` names a table that is itself a folder, its part files are streamed.
    """
    table = f"{folder.rstrip('/')}/{pattern}"
    if "*" not in pattern and _is_folder(spark, table):
        folder, pattern = table, "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a replay's output."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True) -> None:
    """Start ``stream`` with a ``foreachBatch`` handler; with ``available_now`` wait for it."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


# -- ratings ------------------------------------------------------------------

def item_rating_stats(spark: SparkSession, source: DataFrame, out_root: str,
                      checkpoint: str, available_now: bool = True) -> DataFrame:
    """Per-item count, mean rating and latest ts of valid rows, kept up to date."""
    valid = source.where(valid_rating("rating"))
    agg = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("rating").alias("rating_sum"),
                                       F.max("ts").alias("last_ts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("item_id", "n", (F.col("rating_sum") / F.col("n"))
                            .alias("mean_rating"), "last_ts")
        KeyedTable(batch.sparkSession, out_root, ["item_id"]).upsert(rows)

    run(agg, publish, checkpoint, "update", available_now)
    return KeyedTable(spark, out_root, ["item_id"]).read()


def hourly_ratings(spark: SparkSession, source: DataFrame, out_root: str,
                   checkpoint: str, available_now: bool = True) -> DataFrame:
    """Rows, valid rows and valid rating sum per UTC event hour; late rows update their hour."""
    timed = source.where(F.col("ts").isNotNull())
    hour = (F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))).alias("hour_start")
    ok = valid_rating("rating")
    agg = timed.groupBy(hour).agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(ok).alias("n_valid"),
                                  F.coalesce(F.sum(F.when(ok, F.col("rating"))), F.lit(0.0))
                                  .alias("rating_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, out_root, ["hour_start"]).upsert(batch)

    run(agg, publish, checkpoint, "update", available_now)
    return KeyedTable(spark, out_root, ["hour_start"]).read()


# -- news corpus --------------------------------------------------------------

def news_corpus(spark: SparkSession, files: DataFrame, rules: DataFrame, lexicon: DataFrame,
                stopwords: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = True) -> DataFrame:
    """Corpus rows of each arriving dump file, written once per file.

    Lines go to ``<out>/corpus/category_id=<c>/batch_id=<n>``, the rows with
    their file names to ``<out>/rows`` and skipped files to ``<out>/skipped``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        inputs = news.CorpusInputs(batch, rules, lexicon, stopwords)
        rows = news.corpus(inputs).checkpoint()
        write_batch_partition(rows.select("file_name", "category_id", "tokens"),
                              out_dir + "/rows", batch_id)
        lines = rows.select("category_id", F.concat_ws(",", F.col("category_id").cast("string"),
                                                       F.array_join("tokens", " "))
                            .alias("value"))
        (lines.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("category_id", "batch_id").text(out_dir + "/corpus"))
        _, skipped = news.articles_and_skipped(batch)
        write_batch_partition(skipped, out_dir + "/skipped", batch_id)

    run(files, publish, checkpoint, "append", available_now)
    return spark.read.parquet(out_dir + "/rows").select("file_name", "category_id", "tokens")


# -- videos -------------------------------------------------------------------

def prediction_updates(spark: SparkSession, lines: DataFrame, base_videos: DataFrame,
                       names: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> DataFrame:
    """Apply prediction lines as they arrive; the largest line_no per id wins.

    A batch that is replayed after a stop finds its own lines among the winners
    and applies them again, as the videos may not have been written yet.
    ``<out>/winners`` keeps the winning line per id across batches and
    restarts; ``<out>/videocache`` is the video table, upserted per batch for
    the ids whose winner changed, derived from ``base_videos``.
    """
    winners_root, videos_root = out_dir + "/winners", out_dir + "/videocache"

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = parse_prediction_lines(batch.select("line_no", "line"))
        best = (parsed.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.max_by(F.struct("line_no", "category_id"), "line_no").alias("w"))
                .select("id", F.col("w.line_no").alias("line_no"),
                        F.col("w.category_id").alias("category_id")))
        winners = KeyedTable(s, winners_root, ["id"])
        if winners.exists():
            best = best.checkpoint()
            old = winners.read_near(best)
            best = (best.join(old.select("id", F.col("line_no").alias("old_no")), "id", "left")
                    .where(F.col("old_no").isNull() | (F.col("line_no") >= F.col("old_no")))
                    .drop("old_no"))
        best = best.checkpoint()
        winners.upsert(best)
        changed = (best.join(F.broadcast(names.select("category_id", "name")), "category_id",
                             "left").select("id", "name"))
        rows = (base_videos.join(changed, "id")
                .withColumn("category", F.coalesce(F.col("name"), F.col("category")))
                .select(*videos.VIDEO_COLS))
        KeyedTable(s, videos_root, videos.VIDEO_KEY).upsert(rows)

    table = KeyedTable(spark, videos_root, videos.VIDEO_KEY)
    if not table.exists():
        table.upsert(base_videos.select(*videos.VIDEO_COLS))
    run(lines, publish, checkpoint, "append", available_now)
    return table.read().select(*videos.VIDEO_COLS)


def tag_new_videos(spark: SparkSession, video_rows: DataFrame,
                   model: classify.NaiveBayesTextModel, lexicon: DataFrame,
                   stopwords: DataFrame, names: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = True) -> DataFrame:
    """Tag arriving video rows with one fixed model; each row is written once."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = videos.tag_with_model(batch.select(*videos.VIDEO_COLS), model, lexicon,
                                       stopwords, names)
        write_batch_partition(tagged, out_dir + "/videocache", batch_id)

    run(video_rows, publish, checkpoint, "append", available_now)
    return spark.read.parquet(out_dir + "/videocache").select(*videos.VIDEO_COLS)
