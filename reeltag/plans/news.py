"""News dump to labelled corpus, and the text classifier trained on it.

The corpus job decodes the dump, extracts records, labels them by URL rule
(before any segmentation, so unlabelled records cost nothing further),
segments the content against the lexicon, removes stop words and keeps
records with two or more tokens.  The result is written as one text folder
per category.  The classifier jobs featurise the corpus with hashed term
counts and TF-IDF and fit multinomial naive Bayes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators import classify
from reeltag.operators.features import ranks_within, train_test_split
from reeltag.operators.labels import category_by_url, label_by_url
from reeltag.operators.segment import remove_stopwords, segment, unknown_stretches
from reeltag.session import saved, work_dir
from reeltag.sources import corpus as corpus_io
from reeltag.sources.news import extract_articles, split_valid_utf8
from reeltag.sources.tables import read_table

log = logging.getLogger(__name__)

ARTICLE_KEY = ["file_name", "record_no"]
MIN_TOKENS = 2
TRAIN_SHARE = 0.7
SPLIT_SEED = 42


@dataclass
class CorpusInputs:
    files: DataFrame
    rules: DataFrame
    lexicon: DataFrame
    stopwords: DataFrame | None = None


def corpus_inputs(spark: SparkSession, data_dir: str) -> CorpusInputs:
    return CorpusInputs(
        files=read_table(spark, data_dir, "news_files", ["file_name", "body"]),
        rules=read_table(spark, data_dir, "url_rules", ["priority", "pattern", "category_id"]),
        lexicon=read_table(spark, data_dir, "lexicon", ["word"]),
        stopwords=read_table(spark, data_dir, "stopwords", ["word"]),
    )


def articles_and_skipped(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extracted records of the decodable files, and the skipped files."""
    decoded, skipped = split_valid_utf8(files)
    return extract_articles(decoded), skipped


def report_skipped(skipped: DataFrame, out_dir: str) -> int:
    """Write the skipped-file report to ``out_dir`` and return its row count."""
    skipped.write.mode("overwrite").parquet(out_dir)
    n = skipped.sparkSession.read.parquet(out_dir).count()
    log.info("skipped %d undecodable dump files (listed in %s)", n, out_dir)
    return n


def labelled_articles(inputs: CorpusInputs) -> DataFrame:
    """Records with a URL that matches a rule, with its ``category_id``."""
    articles, _ = articles_and_skipped(inputs.files)
    return label_by_url(articles, inputs.rules)


def corpus(inputs: CorpusInputs, clean: bool = True) -> DataFrame:
    """Labelled, segmented records keyed by ``file_name, record_no``.

    ``clean``: Han runs only, stop words removed, fewer than two tokens dropped.
    Otherwise every run of non-white-space, non-Han characters is a token too
    and nothing is filtered.
    """
    labelled = labelled_articles(inputs).select(*ARTICLE_KEY, "category_id", "content")
    seg = segment(labelled, ARTICLE_KEY, "content", inputs.lexicon, keep_other=not clean)
    seg = seg.select(*ARTICLE_KEY, "category_id", "tokens")
    if clean:
        seg = remove_stopwords(seg, "tokens", inputs.stopwords, keys=ARTICLE_KEY)
        seg = seg.where(F.size("tokens") >= MIN_TOKENS)
    return seg


# -- jobs -------------------------------------------------------------------

def extract_news_articles(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Every record of every decodable dump file; skipped files are reported."""
    files = read_table(spark, data_dir, "news_files", ["file_name", "body"])
    articles, skipped = articles_and_skipped(files)
    report_skipped(skipped, (out_dir or work_dir(spark, "extract_news_articles"))
                   + "/skipped_files")
    return articles


def label_articles_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with the category of the first matching URL rule."""
    inputs = corpus_inputs(spark, data_dir)
    return labelled_articles(inputs).select(*ARTICLE_KEY, "url", "category_id")


def segment_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon segmentation of every article's content, labelled or not."""
    inputs = corpus_inputs(spark, data_dir)
    articles, _ = articles_and_skipped(inputs.files)
    seg = segment(articles.select(*ARTICLE_KEY, "content"), ARTICLE_KEY, "content",
                  inputs.lexicon)
    return seg.select(*ARTICLE_KEY, "tokens")


def build_labeled_corpus(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write the cleaned corpus as one folder per category and read it back."""
    out = out_dir or work_dir(spark, "build_labeled_corpus")
    inputs = corpus_inputs(spark, data_dir)
    articles, skipped = articles_and_skipped(inputs.files)
    report_skipped(skipped, out + "/skipped_files")
    corpus_io.write_labeled_corpus(corpus(inputs), out + "/corpus")
    back = corpus_io.read_labeled_corpus(spark, out + "/corpus")
    return back.select("category_id", F.split("text", " ", -1).alias("tokens"))


def build_uncleaned_corpus(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Labelled, segmented records with every token kept, written per category."""
    out = out_dir or work_dir(spark, "build_uncleaned_corpus")
    inputs = corpus_inputs(spark, data_dir)
    rows = saved(corpus(inputs, clean=False), "uncleaned_corpus")
    corpus_io.write_labeled_corpus(rows, out + "/corpus")
    return rows.select("category_id", "tokens", F.array_join("tokens", " ").alias("text"))


def load_labeled_corpus(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Build the corpus folder, then read its lines back as labelled rows."""
    out = out_dir or work_dir(spark, "load_labeled_corpus")
    corpus_io.write_labeled_corpus(corpus(corpus_inputs(spark, data_dir)), out + "/corpus")
    return corpus_io.read_labeled_corpus(spark, out + "/corpus")


def corpus_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, tokens and distinct tokens per category, all categories listed."""
    rows = corpus(corpus_inputs(spark, data_dir))
    # every article has a first token, so one pass over the tokens counts the articles too
    per_token = (rows.select("category_id", F.posexplode("tokens").alias("pos", "tok")).groupBy("category_id", "tok")
                 .agg(F.count_if(F.col("pos") == 0).alias("n_first"), F.count(F.lit(1)).alias("n")))
    per_cat = per_token.groupBy("category_id").agg(F.sum("n_first").alias("n_articles"), F.sum("n").alias("n_tokens"),
                                                   F.count("tok").alias("n_distinct"))
    names = read_table(spark, data_dir, "news_categories", ["category_id", "name"])
    return (names.join(per_cat, "category_id", "left")
            .select("category_id", "name",
                    F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
                    F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def corpus_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of each category's corpus, ranked by how often it occurs, with the articles that use it."""
    rows = corpus(corpus_inputs(spark, data_dir))
    per_article = (rows.select(*ARTICLE_KEY, "category_id", F.explode("tokens").alias("token"))
                   .groupBy(*ARTICLE_KEY, "category_id", "token").agg(F.count(F.lit(1)).alias("n")))
    counts = per_article.groupBy("category_id", "token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_articles"))
    ranked = ranks_within(counts, "category_id", [F.desc("n"), F.col("token")])
    return ranked.select("category_id", "token", "n", "n_articles", F.col("rank").cast("int").alias("rank"))


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of characters in the news that the lexicon does not know, with how often and where they occur."""
    inputs = corpus_inputs(spark, data_dir)
    articles, _ = articles_and_skipped(inputs.files)
    found = unknown_stretches(articles, ARTICLE_KEY, "content", inputs.lexicon)
    per_article = found.groupBy(*ARTICLE_KEY, "word").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_articles"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (500,000 buckets) of every cleaned corpus article."""
    rows = corpus(corpus_inputs(spark, data_dir))
    return classify.hashed_term_counts(rows, "tokens", [*ARTICLE_KEY, "category_id"])


def _weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    # The counts feed several aggregates (document frequencies, class sums,
    # scores); saving them keeps segmentation and hashing from being repeated.
    rows = corpus(corpus_inputs(spark, data_dir))
    counts = saved(classify.hashed_term_counts(rows, "tokens", [*ARTICLE_KEY, "category_id"]), "term_counts")
    return classify.tf_idf(counts, [*ARTICLE_KEY, "category_id"]), counts.select(*ARTICLE_KEY, "category_id")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every (article, bucket) present."""
    weights, _ = _weights(spark, data_dir)
    return weights.drop("category_id")


def corpus_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 train/test assignment of every corpus article."""
    rows = corpus(corpus_inputs(spark, data_dir)).select(*ARTICLE_KEY, "category_id")
    return train_test_split(rows, ARTICLE_KEY, TRAIN_SHARE, SPLIT_SEED)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priors and conditional log-probabilities fitted on the whole corpus."""
    weights, labels = _weights(spark, data_dir)
    priors, sums = classify.naive_bayes_tables(weights, labels, ARTICLE_KEY)
    return classify.naive_bayes_theta(priors, sums, weights)


def predict_article_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every corpus article with the whole-corpus model; best category wins."""
    weights, labels = _weights(spark, data_dir)
    priors, sums = classify.naive_bayes_tables(weights, labels, ARTICLE_KEY)
    best = classify.naive_bayes_predict(weights, labels, priors, sums, ARTICLE_KEY)
    names = read_table(spark, data_dir, "news_categories", ["category_id", "name"])
    return (labels.join(best, ARTICLE_KEY)
            .join(F.broadcast(names.withColumnRenamed("category_id", "predicted")),
                  "predicted", "left")
            .select(*ARTICLE_KEY, F.col("category_id").alias("label"), "predicted",
                    "best_score", "name"))


# -- classifier training --------------------------------------------------------

def train_classifier(rows: DataFrame, model_dir: str
                     ) -> tuple[classify.NaiveBayesTextModel, DataFrame]:
    """Split, fit on the training part, save the model; return it and the split rows."""
    split = train_test_split(rows, ARTICLE_KEY, TRAIN_SHARE, SPLIT_SEED)
    model = classify.NaiveBayesTextModel.fit(split.where(F.col("part") == "train"),
                                             ARTICLE_KEY)
    model.save(model_dir)
    return classify.NaiveBayesTextModel.load(rows.sparkSession, model_dir), split


def classifier_report(model: classify.NaiveBayesTextModel, split: DataFrame) -> DataFrame:
    """Train/test sizes, held-out accuracy and the majority-class baseline."""
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    predicted = test.join(model.predict(test, ARTICLE_KEY), ARTICLE_KEY)
    majority = (train.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("category_id")).limit(1)
                .select("category_id").scalar())
    n_test = test.select(F.count(F.lit(1))).scalar()
    hits = predicted.select(F.count_if(F.col("predicted") == F.col("category_id"))).scalar()
    in_majority = test.select(F.count_if(F.col("category_id") == majority)).scalar()
    return split.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    ).select("n_train", "n_test",
             F.try_divide(hits, n_test).alias("accuracy"),
             F.try_divide(in_majority, n_test).alias("majority_accuracy"))


def train_text_classifier(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Fit and save the classifier; report held-out accuracy against the baseline.

    The corpus is saved in the shared checkpoint folder first, so the
    fit, the report and any retried task read it instead of re-segmenting.
    """
    out = out_dir or work_dir(spark, "train_text_classifier")
    rows = saved(corpus(corpus_inputs(spark, data_dir)), "corpus")
    model, split = train_classifier(rows, out + "/model")
    return classifier_report(model, split)


def category_confusion_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test articles by their own and their predicted category, for every pair of categories.

    The classifier has seen the training part only.
    """
    out = out_dir or work_dir(spark, "category_confusion_matrix")
    rows = saved(corpus(corpus_inputs(spark, data_dir)), "corpus")
    model, split = train_classifier(rows, out + "/model")
    test = split.where(F.col("part") == "test")
    counts = (test.join(model.predict(test, ARTICLE_KEY), ARTICLE_KEY)
              .groupBy(F.col("category_id").alias("label"), "predicted").agg(F.count(F.lit(1)).alias("n")))
    names = read_table(spark, data_dir, "news_categories", ["category_id"])
    every = names.agg(F.sort_array(F.collect_set("category_id"))).scalar()
    pairs = (names.select(F.col("category_id").alias("label"), F.explode(every).alias("predicted"))
             .join(counts, ["label", "predicted"], "left").withColumn("n", F.coalesce("n", F.lit(0))))
    per_label = counts.groupBy("label").agg(F.sum("n").alias("n_label"))
    return pairs.join(per_label, "label", "left").select("label", "predicted", "n", (F.col("n") / F.col("n_label")).alias("share"))


def categories_of_texts(spark: SparkSession, data_dir: str, texts: DataFrame, model_dir: str) -> DataFrame:
    """(digest, category_id) for every different ``text``, by a classifier of the whole labelled corpus.

    ``digest`` is the text's SHA-256, empty for NULL.  A text without tokens
    gets the commonest category.
    """
    inputs = corpus_inputs(spark, data_dir)
    model = classify.NaiveBayesTextModel.fit(saved(corpus(inputs), "corpus"), ARTICLE_KEY)
    model.save(model_dir)
    model = classify.NaiveBayesTextModel.load(spark, model_dir)
    distinct = texts.select(text_digest("text").alias("digest"), "text").groupBy("digest").agg(F.max("text").alias("text"))
    tokens = remove_stopwords(segment(distinct, ["digest"], "text", inputs.lexicon), "tokens", inputs.stopwords, ["digest"])
    return model.predict(saved(tokens, "text_tokens"), ["digest"], out_col="category_id").select("digest", "category_id")


def text_digest(text: str) -> Column:
    """SHA-256 of a text column, empty for NULL."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def categorize_crawled_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every crawled article with the category of its URL, or else the classifier's for its body."""
    out = out_dir or work_dir(spark, "categorize_crawled_articles")
    crawled = read_table(spark, data_dir, "crawl_articles", ["batch_id", "url", "body"])
    ruled = category_by_url(crawled, corpus_inputs(spark, data_dir).rules)
    ruled = ruled.withColumn("digest", F.when(F.col("category_id").isNull(), text_digest("body")))
    asked = ruled.where(F.col("category_id").isNull()).select(F.col("body").alias("text"))
    modelled = categories_of_texts(spark, data_dir, asked, out + "/model").withColumnRenamed("category_id", "_modelled")
    names = read_table(spark, data_dir, "news_categories", ["category_id", "name"])
    return (ruled.join(modelled, "digest", "left")
            .select("batch_id", "url", F.coalesce("category_id", "_modelled").alias("category_id"),
                    F.when(F.col("category_id").isNull(), "model").otherwise("rule").alias("method"))
            .join(names, "category_id", "left").select("batch_id", "url", "category_id", "name", "method"))


def suggest_url_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """News hosts that no URL rule covers, with the category that the classifier gives most of their articles."""
    out = out_dir or work_dir(spark, "suggest_url_rules")
    inputs = corpus_inputs(spark, data_dir)
    articles, _ = articles_and_skipped(inputs.files)
    open_ = (category_by_url(articles.where(F.col("url").isNotNull()), inputs.rules)
             .where(F.col("category_id").isNull())
             .select(F.regexp_extract("url", r"^(?:[\s\S]*?://)?([^/?#]*)", 1).alias("host"), "content"))
    open_ = saved(open_, "uncovered_articles")
    found = categories_of_texts(spark, data_dir, open_.select(F.col("content").alias("text")), out + "/model")
    counts = (open_.select("host", text_digest("content").alias("digest")).join(found, "digest")
              .groupBy("host", "category_id").agg(F.count(F.lit(1)).alias("n")))
    hosts = counts.groupBy("host").agg(F.sum("n").alias("n_articles"),
                                       F.max(F.struct("n", (-F.col("category_id")).alias("neg"))).alias("most"))
    names = read_table(spark, data_dir, "news_categories", ["category_id", "name"])
    return (hosts.select("host", "n_articles", (-F.col("most.neg")).cast("int").alias("category_id"),
                         (F.col("most.n") / F.col("n_articles")).alias("share"))
            .join(names, "category_id", "left").select("host", "n_articles", "category_id", "name", "share"))
