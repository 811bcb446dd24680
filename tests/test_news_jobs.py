"""News, store and grouping jobs against small plain programs.  Texts are made up for the tests."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltag.operators import classify, features, profile
from reeltag.plans import articles, news


def test_ranks_within_groups_match_a_plain_sort(spark):
    r = random.Random(1)
    rows = [(r.choice(["a", "b", None, "rare"][:3 + (i % 100 == 0)]), r.randint(0, 20), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, id int")
    got = {x.id: x["rank"] for x in features.ranks_within(df, "g", [F.desc("n"), F.col("id")], num_partitions=13).collect()}
    for g in {g for g, *_ in rows}:
        order = sorted(((-n, i) for group, n, i in rows if group == g))
        assert [got[i] for _, i in order] == list(range(1, len(order) + 1))


def test_quantiles_by_group_match_interpolation(spark):
    r = random.Random(2)
    rows = [(g, r.choice([None, r.randint(0, 30), 999])) for g, n in (("a", 301), ("b", 4), (None, 50), ("c", 1)) for _ in range(n)]
    rows += [("single", 7), ("pair", 1), ("pair", 2)]
    df = spark.createDataFrame(rows, "g string, x int")
    got = {x.g: x.quantiles for x in profile.quantiles_by_group(df, "g", "x", [0.25, 0.5, 0.75]).collect()}
    assert got["single"] == [7, 7, 7]
    for g in {g for g, x in rows if x is not None} - {"single"}:
        own = [x for group, x in rows if group == g and x is not None]
        if len(own) > 1:
            assert got[g] == pytest.approx(statistics.quantiles(own, n=4, method="inclusive"))


def test_scores_follow_the_formulas(spark):
    r = random.Random(3)
    docs = [(i, r.choice([2, 5, 9]), r.choices(["甲", "乙", "丙", "丁"], k=r.randint(0, 9))) for i in range(60)]
    df = spark.createDataFrame(docs, "k int, category_id int, tokens array<string>")
    model = classify.NaiveBayesTextModel.fit(df, ["k"], num_features=1000)
    got = {x.k: (x.predicted, x.best_score) for x in model.predict(df, ["k"]).collect()}

    idf = {t: math.log((60 + 1) / (sum(t in d for *_, d in docs) + 1)) for t in "甲乙丙丁"}
    classes = Counter(c for _, c, _ in docs)
    sums = {c: {t: sum(d.count(t) * idf[t] for _, own, d in docs if own == c) for t in idf} for c in classes}
    for k, _, tokens in docs:
        scores = {c: math.log((n + 1) / (60 + len(classes))) + sum(
            idf[t] * (math.log(sums[c][t] + 1) - math.log(sum(sums[c].values()) + 1000)) for t in tokens) for c, n in classes.items()}
        best = min(scores, key=lambda c: (-scores[c], c))
        assert got[k][0] == best and got[k][1] == pytest.approx(scores[best])


def test_confusion_matrix_covers_the_test_part(spark, sf001):
    matrix = news.category_confusion_matrix(spark, sf001).collect()
    parts = Counter(r.category_id for r in news.corpus_split(spark, sf001).where("part = 'test'").collect())
    n_categories = spark.read.parquet(sf001 + "/news_categories.parquet").count()
    assert len({(r.label, r.predicted) for r in matrix}) == len(matrix) == n_categories ** 2
    for label in {r.label for r in matrix}:
        own = [r for r in matrix if r.label == label]
        assert sum(r.n for r in own) == parts[label]
        assert all(r.share == (r.n / parts[label] if parts[label] else None) for r in own)
    right = sum(r.n for r in matrix if r.label == r.predicted) / parts.total()
    assert right > max(parts.values()) / parts.total() + 0.3


def test_category_counts_match_a_plain_count_of_one_segmentation(spark, sf001):
    found = news.corpus_category_counts(spark, sf001)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    tokens = {r.category_id: [] for r in spark.read.parquet(sf001 + "/news_categories.parquet").collect()}
    for r in news.corpus(news.corpus_inputs(spark, sf001)).collect():
        tokens[r.category_id].append(r.tokens)
    want = {c: (len(texts), sum(map(len, texts)), len({t for text in texts for t in text})) for c, texts in tokens.items()}
    assert {r.category_id: (r.n_articles, r.n_tokens, r.n_distinct) for r in found.collect()} == want


def test_weights_come_from_term_counts_made_once(spark, sf0001):
    weights = news.tf_idf_weights(spark, sf0001)
    assert weights.columns == ["file_name", "record_no", "bucket", "count", "weight"]
    assert weights.inputFiles() and all("term_counts" in file for file in weights.inputFiles())


def test_term_frequencies_match_a_plain_count(spark, sf0001):
    rows = news.corpus(news.corpus_inputs(spark, sf0001)).collect()
    counts, uses = Counter(), Counter()
    for r in rows:
        counts.update((r.category_id, t) for t in r.tokens)
        uses.update((r.category_id, t) for t in set(r.tokens))
    got = news.corpus_term_frequencies(spark, sf0001).collect()
    assert {(r.category_id, r.token): (r.n, r.n_articles) for r in got} == {k: (n, uses[k]) for k, n in counts.items()}
    for c in {c for c, _ in counts}:
        order = sorted((t for own, t in counts if own == c), key=lambda t: (-counts[c, t], t))
        assert [r.token for r in sorted((r for r in got if r.category_id == c), key=lambda r: r["rank"])] == order


def test_crawled_articles_get_rule_or_model_categories(spark, sf001):
    crawled = spark.read.parquet(sf001 + "/crawl_articles.parquet")
    rules = sorted(spark.read.parquet(sf001 + "/url_rules.parquet").collect(), key=lambda r: r.priority)
    got = news.categorize_crawled_articles(spark, sf001).collect()

    def ruled(url):
        return next((r.category_id for r in rules if url and r.pattern in url), None)
    assert Counter((r.batch_id, r.url) for r in got) == Counter((r.batch_id, r.url) for r in crawled.collect())
    for r in got:
        assert r.method == ("model" if ruled(r.url) is None else "rule") and r.name
        assert r.method == "model" or r.category_id == ruled(r.url)


def test_store_keeps_every_row_once(spark, sf001, tmp_out):
    got = {r.table_name: r for r in articles.load_store_tables(spark, sf001, tmp_out + "/store").collect()}
    assert {k: r.n_columns for k, r in got.items()} == {"content": 12, "wx": 10, "history": 9, "videocache": 9}
    for kind, source in (("content", "crawl_articles"), ("videocache", "videocache")):
        assert got[kind].n_rows + got[kind].n_rejected == spark.read.parquet(f"{sf001}/{source}.parquet").count()
    rejected = spark.read.parquet(tmp_out + "/store/rejected/content")
    assert rejected.where("reason IS NULL").count() == 0 and rejected.count() == got["content"].n_rejected > 0
