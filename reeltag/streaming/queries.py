"""Streaming jobs over a data folder, run until the folder's current files are processed.

Each function streams one table of ``data_dir`` (its Parquet files are the
stream's source files), keeps its checkpoint and output under ``out_dir`` (a
fresh folder in the shared checkpoint location by default) and returns the
published result.  Running again with the same ``out_dir`` resumes from the
checkpoint: files already processed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltag.operators import classify
from reeltag.plans import news, videos
from reeltag.session import work_dir
from reeltag.sources.tables import read_table
from reeltag.streaming import jobs


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def stream_item_rating_stats(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per-item rating count, mean and latest time, maintained from the rating stream."""
    out = _out(spark, out_dir, "stream_item_rating_stats")
    src = jobs.file_stream(spark, data_dir, "ratings.parquet")
    return jobs.item_rating_stats(spark, src, out + "/item_stats", out + "/checkpoint")


def stream_hourly_ratings(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Ratings per UTC event hour, late rows counted in their own hour."""
    out = _out(spark, out_dir, "stream_hourly_ratings")
    src = jobs.file_stream(spark, data_dir, "ratings.parquet")
    return jobs.hourly_ratings(spark, src, out + "/hourly", out + "/checkpoint")


def stream_news_corpus(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The labelled corpus built file by file as dump files arrive."""
    out = _out(spark, out_dir, "stream_news_corpus")
    inputs = news.corpus_inputs(spark, data_dir)
    src = jobs.file_stream(spark, data_dir, "news_files.parquet").select("file_name", "body")
    return jobs.news_corpus(spark, src, inputs.rules, inputs.lexicon, inputs.stopwords,
                            out + "/output", out + "/checkpoint")


def stream_prediction_updates(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The video table with prediction lines applied as they arrive."""
    out = _out(spark, out_dir, "stream_prediction_updates")
    src = jobs.file_stream(spark, data_dir, "predictions.parquet").select("line_no", "line")
    return jobs.prediction_updates(
        spark, src, read_table(spark, data_dir, "videocache", videos.VIDEO_COLS),
        read_table(spark, data_dir, "news_categories", ["category_id", "name"]),
        out + "/output", out + "/checkpoint")


def stream_tag_new_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Video rows tagged as they arrive with one classifier loaded once."""
    out = _out(spark, out_dir, "stream_tag_new_videos")
    model_path = model_dir or out + "/model"
    model = videos.load_or_train(spark, data_dir, model_path)
    src = jobs.file_stream(spark, data_dir, "videocache.parquet").select(*videos.VIDEO_COLS)
    return jobs.tag_new_videos(
        spark, src, model, read_table(spark, data_dir, "lexicon", ["word"]),
        read_table(spark, data_dir, "stopwords", ["word"]),
        read_table(spark, data_dir, "news_categories", ["category_id", "name"]),
        out + "/output", out + "/checkpoint")
