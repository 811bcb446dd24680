"""Text classification: tokenising, hashed term counts, TF-IDF and naive Bayes.

Two forms of the same model are provided.

* A Spark ML pipeline (``HashingTF`` -> ``IDF`` -> ``NaiveBayes``, wrapped in
  ``StringIndexer``/``IndexToString`` so that predictions come back as the
  original category ids) is what gets trained, saved and reloaded for tagging.
* A DataFrame form computes the same hashed counts, weights, priors and
  conditional log-probabilities as tables (one row per article and bucket, per
  category and bucket), which is how the model is inspected, exported and used
  to score a corpus without densifying vectors.

Sparse ML vectors are turned into ``indices``/``values`` arrays through their
JSON form, which stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.session import saved

NUM_FEATURES = 500_000
SMOOTHING = 1.0
_SPARSE_JSON = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def lowercase_tokens(tokens: Column | str) -> Column:
    """Lower-case every token (Unicode default case mapping)."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(t, lambda x: F.lower(x))


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Empty strings at the start and between separators are kept and trailing
    empty strings dropped, as Spark ML's ``Tokenizer`` does.
    """
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(t), r"\s", -1)
    # Drop the run of empty strings at the end.  A text without any separator
    # (the empty text included) stays a one-element list.
    last = F.aggregate(F.sequence(F.lit(1), F.size(parts)), F.lit(0),
                       lambda acc, i: F.when(F.element_at(parts, i) != "", i).otherwise(acc))
    return F.when(F.size(parts) <= 1, parts).otherwise(F.slice(parts, 1, last))


def sparse_arrays(vector: Column | str) -> tuple[Column, Column]:
    """(indices, values) of an ML vector column, without leaving the JVM."""
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.from_json(F.to_json(F.struct(v.alias("v"))), _SPARSE_JSON)
    return parsed["v"]["indices"], parsed["v"]["values"]


def hashed_term_counts(df: DataFrame, tokens_col: str, keep: Sequence[str],
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """Per row: distinct hashed buckets ascending and the token count in each.

    Tokens are lower-cased first; the bucket is MurmurHash3 (x86, 32-bit,
    seed 42) of the token's UTF-8 bytes modulo ``num_features``, exactly as
    Spark ML's ``HashingTF``.
    """
    lowered = df.select(*keep, lowercase_tokens(tokens_col).alias("_terms"))
    tf = HashingTF(numFeatures=num_features, inputCol="_terms", outputCol="_tf")
    hashed = tf.transform(lowered)
    idx, vals = sparse_arrays("_tf")
    return hashed.select(*keep, idx.alias("indices"), vals.alias("values"))


def bucket_rows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``indices``/``values`` into one row per (key, bucket, count)."""
    return counts.select(*keys, F.explode(F.arrays_zip(
        F.col("indices").alias("bucket"), F.col("values").alias("count"))).alias("e")) \
        .select(*keys, F.col("e.bucket").alias("bucket"), F.col("e.count").alias("count"))


def idf_table(counts: DataFrame) -> DataFrame:
    """``bucket, idf`` with idf = ln((N + 1) / (df + 1)) over the rows of ``counts``.

    The table has at most ``num_features`` rows.
    """
    rows = counts.select(F.explode("indices").alias("bucket"))
    n_docs = counts.select(F.count(F.lit(1))).scalar()
    return (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .select("bucket", F.ln((n_docs + 1) / (F.col("df") + 1)).alias("idf")))


def apply_idf(counts: DataFrame, keys: Sequence[str], idf: DataFrame,
              unseen_idf: Column) -> DataFrame:
    """One row per (row, bucket): count and ``count * idf``.

    Buckets absent from ``idf`` get ``unseen_idf`` (ln(N + 1) for a fitted
    table).  The idf table is bounded by the number of hash buckets and is
    broadcast to the article rows.
    """
    rows = bucket_rows(counts, keys)
    return (rows.join(F.broadcast(idf), "bucket", "left")
            .select(*keys, "bucket", "count",
                    (F.col("count") * F.coalesce(F.col("idf"), unseen_idf)).alias("weight")))


def tf_idf(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (article, bucket): count and ``count * ln((N + 1) / (df + 1))``."""
    n_docs = counts.select(F.count(F.lit(1))).scalar()
    return apply_idf(counts, keys, idf_table(counts), F.ln(n_docs + 1))


def naive_bayes_tables(weights: DataFrame, labels: DataFrame, keys: Sequence[str],
                       label_col: str = "category_id", num_features: int = NUM_FEATURES,
                       smoothing: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes fitted on TF-IDF rows, as (priors, term sums).

    ``priors``: one row per category present with ``n_docs``, ``prior`` =
    ln((n_c + a) / (N + C a)) and ``log_denom`` = ln(S(c) + V a).
    ``sums``: one row per category and bucket with x(c, b), the summed weight;
    theta(c, b) = ln(x + a) - log_denom.

    Weights that carry ``label_col`` are summed as they are; others are first
    joined with ``labels``.  Rows with a NULL key count in neither case.
    """
    keys = list(keys)
    n_docs = labels.select(F.count(F.lit(1))).scalar()
    n_classes = labels.select(F.count_distinct(label_col)).scalar()
    per_class = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_docs"))
    labelled = (weights.dropna(subset=keys) if label_col in weights.columns
                else weights.join(labels.select(*keys, label_col), keys))
    sums = labelled.groupBy(label_col, "bucket").agg(F.sum("weight").alias("x"))
    totals = sums.groupBy(label_col).agg(F.sum("x").alias("s"))
    priors = (per_class.join(totals, label_col, "left")
              .select(label_col, "n_docs",
                      F.ln((F.col("n_docs") + smoothing) / (n_docs + n_classes * smoothing))
                      .alias("prior"),
                      F.ln(F.coalesce(F.col("s"), F.lit(0.0)) + num_features * smoothing)
                      .alias("log_denom")))
    return priors, sums


def naive_bayes_theta(priors: DataFrame, sums: DataFrame, buckets: DataFrame,
                      label_col: str = "category_id", smoothing: float = SMOOTHING) -> DataFrame:
    """Full model table: one row per category present and bucket in ``buckets``.

    Each bucket row is expanded over the list of categories, a list bounded by
    the number of classes and computed once as a scalar subquery.
    """
    classes = priors.agg(F.sort_array(F.collect_list(label_col))).scalar()
    grid = buckets.select("bucket").distinct().select(
        F.explode(classes).alias(label_col), "bucket")
    return (grid.join(sums, [label_col, "bucket"], "left")
            .join(F.broadcast(priors.select(label_col, "prior", "log_denom")), label_col)
            .select(label_col, "bucket", "prior",
                    (F.ln(F.coalesce(F.col("x"), F.lit(0.0)) + smoothing) - F.col("log_denom"))
                    .alias("theta")))


def naive_bayes_predict(weights: DataFrame, docs: DataFrame, priors: DataFrame,
                        sums: DataFrame, keys: Sequence[str], label_col: str = "category_id",
                        smoothing: float = SMOOTHING) -> DataFrame:
    """Best category and its score for every row of ``docs``.

    score(c) = prior(c) + sum_b w_b theta(c, b)
             = prior(c) + (ln a - log_denom(c)) W + sum_b w_b (ln(x(c,b) + a) - ln a),
    where W is the row's total weight.  The last sum only involves buckets
    that category c has seen.  The model becomes one row per bucket with a number
    for each category.  It is bounded by the hash buckets and the categories, so
    it is broadcast, and a bucket that most rows have needs no shuffle; each row's
    sums start where the row is.  Ties go to the smallest id.
    """
    keys = list(keys)
    classes = priors.select(label_col, "prior", "log_denom").orderBy(label_col).collect()
    gain = F.ln(F.col("x") + smoothing) - F.log(F.lit(smoothing))
    by_bucket = sums.groupBy("bucket").agg(F.array(*[
        F.sum(F.when(F.col(label_col) == c[label_col], gain).otherwise(0.0)) for c in classes]).alias("gains"))
    totals = (weights.join(F.broadcast(by_bucket), "bucket", "left").groupBy(*keys)
              .agg(F.sum("weight").alias("w"), F.array(*[
                  F.sum(F.col("weight") * F.coalesce(F.col("gains")[i], F.lit(0.0))) for i in range(len(classes))]).alias("seen")))
    found = docs.select(*keys).join(totals, keys, "left")
    scores = [F.struct((F.lit(c["prior"]) + (F.log(F.lit(smoothing)) - c["log_denom"]) * F.coalesce("w", F.lit(0.0))
                        + F.coalesce(F.col("seen")[i], F.lit(0.0))).alias("score"), F.lit(-c[label_col]).alias("neg"))
              for i, c in enumerate(classes)]
    best = F.array_max(F.array(*scores)) if scores else F.lit(None).cast("struct<score:double,neg:int>")
    return found.withColumn("b", best).select(*keys, (-F.col("b.neg")).cast("int").alias("predicted"),
                                              F.col("b.score").alias("best_score"))


def text_classifier(num_features: int = NUM_FEATURES, smoothing: float = SMOOTHING,
                    tokens_col: str = "tokens", label_col: str = "category_id") -> Pipeline:
    """Unfitted pipeline: lower-case, hash, IDF, label index, naive Bayes.

    The label is indexed as a string; :func:`fit_text_classifier` appends the
    mapping back so that predictions are the original category ids, never
    class positions.
    """
    lower = SQLTransformer(statement=(
        f"SELECT *, transform({tokens_col}, t -> lower(t)) AS _terms FROM __THIS__"))
    return Pipeline(stages=[
        lower,
        HashingTF(numFeatures=num_features, inputCol="_terms", outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="_tfidf", labelCol="_label", predictionCol="_pred",
                   smoothing=smoothing, modelType="multinomial"),
    ])


def fit_text_classifier(train: DataFrame, **kwargs) -> PipelineModel:
    """Fit the text classifier; ``train`` needs ``tokens`` and ``category_id``.

    The fitted stages are followed by an ``IndexToString`` holding the label
    list of the fitted indexer, so the saved model maps class positions back
    to category ids by itself.
    """
    prepared = train.withColumn("category_id", F.col("category_id").cast("string"))
    fitted = text_classifier(**kwargs).fit(prepared)
    indexer = next(s for s in fitted.stages if hasattr(s, "labelsArray"))
    to_label = IndexToString(inputCol="_pred", outputCol="_pred_label",
                             labels=list(indexer.labelsArray[0]))
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict_categories(model: PipelineModel, df: DataFrame,
                       out_col: str = "predicted") -> DataFrame:
    """Apply a fitted classifier; adds ``out_col`` with the original category id."""
    needs_label = "category_id" not in df.columns
    src = df.withColumn("category_id", F.lit(None).cast("string")) if needs_label \
        else df.withColumn("category_id", F.col("category_id").cast("string"))
    out = model.transform(src).withColumn(out_col, F.col("_pred_label").cast("int"))
    drop = ["_terms", "_tf", "_tfidf", "_label", "rawPrediction", "probability", "_pred",
            "_pred_label"]
    out = out.drop(*[c for c in drop if c in out.columns])
    if needs_label:
        out = out.drop("category_id")
    else:
        out = out.withColumn("category_id", F.col("category_id").cast("int"))
    return out


class NaiveBayesTextModel:
    """Fitted TF-IDF + multinomial naive Bayes model kept as three small tables.

    ``idf`` (bucket, idf), ``priors`` (category_id, n_docs, prior, log_denom)
    and ``sums`` (category_id, bucket, x).  Saving writes them as Parquet under
    one folder; loading reads them back, so tagging jobs reuse a model without
    refitting it.  Nothing is densified: every table is sparse in the buckets.
    """

    def __init__(self, idf: DataFrame, priors: DataFrame, sums: DataFrame,
                 num_features: int = NUM_FEATURES, smoothing: float = SMOOTHING):
        self.idf, self.priors, self.sums = idf, priors, sums
        self.num_features, self.smoothing = num_features, smoothing

    @classmethod
    def fit(cls, train: DataFrame, keys: Sequence[str], tokens_col: str = "tokens",
            label_col: str = "category_id", num_features: int = NUM_FEATURES,
            smoothing: float = SMOOTHING) -> "NaiveBayesTextModel":
        keys = list(keys)
        # every table of the model is an aggregate of the counts, so they are made once
        counts = saved(hashed_term_counts(train, tokens_col, [*keys, label_col], num_features), "term_counts")
        idf = idf_table(counts)
        n_docs = counts.select(F.count(F.lit(1))).scalar()
        weights = apply_idf(counts, [*keys, label_col], idf, F.ln(n_docs + 1))
        priors, sums = naive_bayes_tables(weights, counts.select(*keys, label_col), keys,
                                          label_col, num_features, smoothing)
        return cls(idf, priors, sums, num_features, smoothing)

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(f"{path}/idf")
        self.priors.write.mode("overwrite").parquet(f"{path}/priors")
        self.sums.write.mode("overwrite").parquet(f"{path}/sums")

    @classmethod
    def load(cls, spark, path: str, num_features: int = NUM_FEATURES,
             smoothing: float = SMOOTHING) -> "NaiveBayesTextModel":
        return cls(spark.read.parquet(f"{path}/idf"), spark.read.parquet(f"{path}/priors"),
                   spark.read.parquet(f"{path}/sums"), num_features, smoothing)

    def predict(self, df: DataFrame, keys: Sequence[str], tokens_col: str = "tokens",
                out_col: str = "predicted") -> DataFrame:
        """Rows of ``df`` (by ``keys``) with ``out_col`` and ``best_score``.

        Rows without tokens get the class with the highest prior.
        """
        keys = list(keys)
        counts = hashed_term_counts(df, tokens_col, keys, self.num_features)
        n_train = self.priors.select(F.sum("n_docs")).scalar()
        weights = apply_idf(counts, keys, self.idf, F.ln(n_train + 1))
        best = naive_bayes_predict(weights, df.select(*keys), self.priors, self.sums, keys,
                                   smoothing=self.smoothing)
        return best.withColumnRenamed("predicted", out_col)
