"""Backtests, rating features and trending words against plain programs.  Crawled articles are made up for the tests."""

import datetime
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from reeltag.operators.hot_keys import join_lookup
from reeltag.plans import articles, movie_reports, rating_features, rating_reports, viewer_reports

PERIODS = ["morning"] * 5 + ["lunch"] * 2 + ["afternoon"] * 4 + ["evening"] * 5 + ["night"] * 8  # from 7 o'clock


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_join_like_others(spark, how):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL ELSE id END AS k")
    lookup = spark.range(2500).selectExpr("id AS k", "id * 2 AS x")
    got = sorted(map(str, join_lookup(rows, lookup, "k", "id", how).select("id", "k", "x").collect()))
    assert got == sorted(map(str, rows.join(lookup, "k", how).select("id", "k", "x").collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rating_features_match_a_plain_program(spark, request, folder):
    data = request.getfixturevalue(folder)
    jobs = {x.occupation: x.occ_index for x in viewer_reports.occupation_index(spark, data).collect()}
    years = {x.item_id: x.year_filled for x in movie_reports.impute_release_years(spark, data).collect()}
    titles = {x.item_id: x for x in movie_reports.title_vector_norms(spark, data).collect()}
    size = 2 + len(jobs) + 5 + movie_reports.title_vocabulary(spark, data).count()
    ages, occupations = defaultdict(list), defaultdict(set)
    for x in spark.read.parquet(data + "/viewers.parquet").collect():
        ages[x.user_id] += [x.age] if x.age is not None else []
        occupations[x.user_id] |= {x.occupation} - {None}
    current = {(x.user_id, x.item_id): x for x in rating_reports.dedupe_ratings(spark, data).collect()}
    result = rating_features.build_rating_features(spark, data).collect()
    assert len(result) == len(current)
    for x in result:
        row = current.pop((x.user_id, x.item_id))
        want = {0: min(ages[x.user_id], default=0), 1: 1998 - years.get(x.item_id, 1998)}
        want |= {2 + jobs[o]: 1 for o in occupations[x.user_id]}
        if row.ts is not None:
            period = PERIODS[(row.ts // 3600 - 7) % 24]
            want[2 + len(jobs) + ["morning", "lunch", "afternoon", "evening", "night"].index(period)] = 1
        if x.item_id in titles:
            want |= {7 + len(jobs) + i: v for i, v in zip(titles[x.item_id]["indices"], titles[x.item_id]["values"])}
        want = {i: v for i, v in sorted(want.items()) if v}
        assert x.size == size and x.rating == row.rating
        assert x["indices"] == list(want) and x["values"] == pytest.approx(list(want.values()))


def test_trending_words_match_exact_fractions(spark, tmp_out):
    r = np.random.default_rng(8)
    words = [chr(0x4E00 + i) + chr(0x5000 + i) for i in range(40)]
    rows = []
    for i in range(400):
        month = int(r.choice([1, 2, 3, 5, 6]))  # none in April
        body = None if i % 20 == 0 else "，".join(r.choice(words[month:month + 30], 6))
        rows.append((i, body, datetime.datetime(2024, month, 1 + i % 28, 23) if i % 11 else None))
    schema = "batch_id long, body string, published timestamp_ntz"
    spark.createDataFrame(rows + rows[:90], schema).write.parquet(tmp_out + "/crawl_articles.parquet")
    spark.createDataFrame([(w,) for w in words * 2], "word string").write.parquet(tmp_out + "/lexicon.parquet")
    spark.createDataFrame([(words[9],)] * 2, "word string").write.parquet(tmp_out + "/stopwords.parquet")
    got = {(x.month.month, x["rank"]): tuple(x)[2:] for x in articles.trending_words(spark, tmp_out).collect()}

    total, counts = Counter(), defaultdict(Counter)
    for _, body, published in rows:
        if published:
            total[published.month] += 1
            counts[published.month].update(set((body or "").split("，")) - {"", words[9]})
    want = {}
    for month in (2, 3, 6):
        share = {w: (Fraction(n, total[month]), Fraction(counts[month - 1][w], total[month - 1])) for w, n in counts[month].items()}
        grown = sorted((w for w, (now, before) in share.items() if now > before), key=lambda w: (share[w][1] - share[w][0], w))
        want |= {(month, k): (w, counts[month][w], *map(float, share[w])) for k, w in enumerate(grown[:20], 1)}
    assert got == want
