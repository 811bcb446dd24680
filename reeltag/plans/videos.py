"""Video table jobs: title tokens, prediction write-back and tagging.

The video table (``videocache``) is keyed by ``(url, id)``; ``id`` alone may
name several rows.  Jobs that change it never update in place: they write the
whole table as a new snapshot folder and return that snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators import classify
from reeltag.operators.features import global_rank
from reeltag.operators.segment import remove_stopwords, segment
from reeltag.plans import news
from reeltag.session import saved, work_dir
from reeltag.sources.corpus import corpus_lines, parse_prediction_lines
from reeltag.sources.tables import read_table

VIDEO_KEY = ["url", "id"]
VIDEO_COLS = ["source", "url", "id", "title", "d_time", "downurl", "create_time",
              "video_source", "category"]


def _videos(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "videocache", cols or VIDEO_COLS)


def title_tokens(videos: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Segmented, stop-word-free Han tokens of every title (empty lists kept)."""
    seg = segment(videos, VIDEO_KEY, "title", lexicon)
    return remove_stopwords(seg, "tokens", stopwords, keys=VIDEO_KEY)


def classifier_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased titles split at every white-space character."""
    v = _videos(spark, data_dir, "url", "id", "title")
    return v.select("url", "id", classify.whitespace_tokens("title").alias("tokens"))


def export_title_tokens(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write ``id,tokens`` lines newest video first; return the ranked rows."""
    out = out_dir or work_dir(spark, "export_title_tokens")
    v = _videos(spark, data_dir, "url", "id", "title", "create_time")
    toks = title_tokens(v, read_table(spark, data_dir, "lexicon", ["word"]),
                        read_table(spark, data_dir, "stopwords", ["word"]))
    ranked = global_rank(
        toks.select("id", "url", "create_time", "tokens",
                    corpus_lines(toks, "id", "tokens").alias("line")),
        [F.col("create_time").desc_nulls_last(), F.col("id").asc(), F.col("url").asc()])
    ranked = ranked.checkpoint()
    ranked.sortWithinPartitions("rank").select(F.col("line").alias("value")) \
        .write.mode("overwrite").text(out + "/title_tokens")
    return ranked.select("id", "url", "tokens", "line", "rank")


def latest_predictions(predictions: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``id, name`` updates, report of ignored lines).

    Lines that do not parse are reported as ``unparsable``.  For each id the
    parsed line with the largest ``line_no`` counts; when its category has no
    name the id is left unchanged and reported as ``unknown_category``.
    """
    parsed = parse_prediction_lines(predictions.select("line_no", "line"))
    valid = parsed.where(F.col("id").isNotNull())
    latest = valid.groupBy("id").agg(F.max_by(F.struct("category_id", "line_no"), "line_no")
                                     .alias("w"))
    latest = latest.select("id", F.col("w.category_id").alias("category_id"),
                           F.col("w.line_no").alias("line_no"))
    named = latest.join(F.broadcast(names.select("category_id", "name")), "category_id", "left")
    updates = named.where(F.col("name").isNotNull()).select("id", "name")
    report = (parsed.where(F.col("id").isNull())
              .select("line_no", "line", F.lit("unparsable").alias("problem"))
              .unionByName(named.where(F.col("name").isNull())
                           .join(predictions.select("line_no", "line"), "line_no")
                           .select("line_no", "line", F.lit("unknown_category").alias("problem"))))
    return updates, report


def set_category(videos: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``category`` on every video whose id has an update; others unchanged."""
    return (videos.join(updates, "id", "left")
            .withColumn("category", F.coalesce(F.col("name"), F.col("category")))
            .select(*VIDEO_COLS))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write the video table as a new snapshot and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*VIDEO_COLS)


def apply_category_predictions(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Apply prediction lines to the video table as a new snapshot."""
    out = out_dir or work_dir(spark, "apply_category_predictions")
    updates, report = latest_predictions(
        read_table(spark, data_dir, "predictions", ["line_no", "line"]),
        read_table(spark, data_dir, "news_categories", ["category_id", "name"]))
    report.write.mode("overwrite").parquet(out + "/ignored_lines")
    return write_snapshot(set_category(_videos(spark, data_dir), updates), out + "/videocache")


def tag_with_model(videos: DataFrame, model: classify.NaiveBayesTextModel,
                   lexicon: DataFrame, stopwords: DataFrame, names: DataFrame) -> DataFrame:
    """Every video with ``category`` set to the name of its predicted category."""
    toks = title_tokens(videos.select(*VIDEO_KEY, "title"), lexicon, stopwords)
    predicted = model.predict(toks, VIDEO_KEY)
    named = predicted.join(F.broadcast(names.withColumnRenamed("category_id", "predicted")),
                           "predicted")
    return (videos.drop("category").join(named.select(*VIDEO_KEY, F.col("name").alias("category")),
                                          VIDEO_KEY, "left")
            .select(*VIDEO_COLS))


def tag_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               model_dir: str | None = None) -> DataFrame:
    """Classify every title with the news classifier; write the tagged snapshot.

    The classifier is loaded from ``model_dir`` when it holds one, otherwise it
    is trained on the corpus (as by the classifier training job) and saved
    there first.
    """
    out = out_dir or work_dir(spark, "tag_videos")
    model_path = model_dir or out + "/model"
    model = load_or_train(spark, data_dir, model_path)
    tagged = tag_with_model(_videos(spark, data_dir), model,
                            read_table(spark, data_dir, "lexicon", ["word"]),
                            read_table(spark, data_dir, "stopwords", ["word"]),
                            read_table(spark, data_dir, "news_categories",
                                       ["category_id", "name"]))
    return write_snapshot(tagged, out + "/videocache")


def load_or_train(spark: SparkSession, data_dir: str, model_path: str
                   ) -> classify.NaiveBayesTextModel:
    try:
        return classify.NaiveBayesTextModel.load(spark, model_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = saved(news.corpus(news.corpus_inputs(spark, data_dir)), "corpus")
        model, _ = news.train_classifier(rows, model_path)
        return model
