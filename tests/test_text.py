"""Segmentation, stop words, URL rules, dump extraction and classifier features.

All texts below are made up for the tests.
"""

import re

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from reeltag.operators import classify
from reeltag.operators.labels import category_by_url, label_by_url
from reeltag.operators.segment import remove_stopwords, segment, unknown_stretches
from reeltag.sources.news import extract_articles, split_valid_utf8

HAN = re.compile("[一-龥]+")
RUNS_ALL = re.compile(r"[一-龥]+|[^一-龥\s]+")


def fmm(text, words, keep_other=False):
    """Brute-force forward maximum matching, the definition the job must meet."""
    if text is None:
        return []
    max_len = max((len(w) for w in words), default=1)
    out = []
    for run in (RUNS_ALL if keep_other else HAN).findall(text):
        if not HAN.fullmatch(run):
            out.append(run)
            continue
        i = 0
        while i < len(run):
            for n in range(min(max_len, len(run) - i), 0, -1):
                if n == 1 or run[i:i + n] in words:
                    out.append(run[i:i + n])
                    i += n
                    break
    return out


LEXICON = ["汽车", "汽车市场", "市场", "体育", "体育比赛", "比赛", "的", "abc", "场的"]
TEXTS = [
    (1, "汽车市场的体育比赛"),
    (2, "汽车，市场。体育abc比赛"),
    (3, None),
    (4, ""),
    (5, "only latin 123"),
    (6, "汽车市场汽车市场汽车市场" * 30),
    (7, "场的场的 场的\t汽车\n市"),
    (8, "体育体育比赛比赛的的"),
]


@pytest.mark.parametrize("keep_other", [False, True])
def test_segment_matches_forward_maximum_matching(spark, keep_other):
    docs = spark.createDataFrame(TEXTS, "k INT, text STRING")
    lex = spark.createDataFrame([(w,) for w in LEXICON + ["汽车"]], "word STRING")
    got = {r.k: r.tokens for r in segment(docs, ["k"], "text", lex, keep_other=keep_other)
           .collect()}
    for k, text in TEXTS:
        assert got[k] == fmm(text, set(LEXICON), keep_other), k
        if not keep_other and text:
            assert "".join(got[k]) == "".join(HAN.findall(text))


def test_one_row_per_position_and_one_segmentation(spark):
    docs = spark.createDataFrame(TEXTS, "k INT, text STRING")
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word STRING")
    stops = spark.createDataFrame([("的",)], "word STRING")
    plan = remove_stopwords(segment(docs, ["k"], "text", lex), "tokens", stops, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1 and plan.count("Generate posexplode") == 1


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("keep_other", [False, True])
def test_segment_odd_rows(spark, keep_other):
    rows = [(None, 1, "汽车市场", 5), (None, 1, "汽车市场", 5), (None, None, None, 6), ("a", None, "x 汽 车市", 7), ("b", 2, "", None)]
    docs = spark.createDataFrame(rows, "file STRING, no INT, text STRING, other INT")
    lex = spark.createDataFrame([("汽车",), ("汽车",), (None,), ("市场",)], "word STRING")
    got = sorted(map(tuple, segment(docs, ["file", "no"], "text", lex, keep_other=keep_other).collect()), key=str)
    want = {(a, b, other, tuple(fmm(text, {"汽车", "市场"}, keep_other))) for a, b, text, other in rows}  # equal rows become one
    assert got == sorted(((a, b, other, list(tokens)) for a, b, other, tokens in want), key=str)


def test_positions_meet_only_words_that_the_text_goes_on_with(spark):
    docs = spark.createDataFrame(TEXTS, "k INT, text STRING")
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word STRING")
    joins = [line for line in plan_of(segment(docs, ["k"], "text", lex)).splitlines() if "Join " in line]
    assert len(joins) == 1 and "StartsWith" in joins[0]


def test_unknown_stretches_match_a_plain_program(spark):
    docs = spark.createDataFrame(TEXTS + [(9, "甲乙汽车丙的丁戊己，庚辛 壬"), (10, "甲乙x甲乙")], "k INT, text STRING")
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word STRING")
    want = []
    for k, text in docs.collect():
        for run in HAN.findall(text or ""):
            marked = "".join(" " if t in LEXICON else t for t in fmm(run, set(LEXICON)))
            want += [(k, w) for w in marked.split() if len(w) > 1]
    got = unknown_stretches(docs, ["k"], "text", lex).collect()
    assert sorted(map(tuple, got)) == sorted(want) and (9, "丁戊己") in want and want.count((10, "甲乙")) == 2
    assert not any(w in stretch for _, stretch in want for w in LEXICON)


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["的", "汽车", "的", "市场", "汽车"]), (2, [])],
                               "k INT, tokens ARRAY<STRING>")
    carried = df.withColumn("other", F.col("k") + 1)
    empty = spark.createDataFrame([], "word STRING")
    assert sorted(remove_stopwords(carried, "tokens", empty, ["k"]).collect()) == sorted(carried.collect())
    stops = spark.createDataFrame([("的\r",), ("的",), ("",), ("市场 ",)], "word STRING")
    got = {r.k: r.tokens for r in remove_stopwords(df, "tokens", stops, ["k"]).collect()}
    assert got == {1: ["汽车", "市场", "汽车"], 2: []}
    many = spark.range(20_000).selectExpr("concat('w', id) AS word").union(stops)
    got = {r.k: r.tokens for r in remove_stopwords(df, "tokens", many, ["k"]).collect()}
    assert got == {1: ["汽车", "市场", "汽车"], 2: []}


def test_first_matching_rule_wins(spark):
    rules = spark.createDataFrame([(0, "auto.x.com", 0), (1, "it.x.com", 1), (2, "x.com/fr", 10)],
                                  "priority INT, pattern STRING, category_id INT")
    arts = spark.createDataFrame(
        [(1, "http://credit.x.com/a"), (2, "http://women.x.com/"), (3, None),
         (4, "HTTP://AUTO.X.COM/"), (5, "http://auto.x.com/it.x.com")], "k INT, url STRING")
    got = {r.k: r.category_id for r in label_by_url(arts, rules).collect()}
    assert got == {1: 1, 5: 0}


def test_rules_with_null_fields(spark):
    rules = spark.createDataFrame([(0, None, 4), (1, "x.com", None), (2, "x.com", 3), (3, "y.com", 5)],
                                  "priority INT, pattern STRING, category_id INT")
    arts = spark.createDataFrame([(1, "http://x.com/"), (2, "http://y.com/"), (3, None), (4, "")], "k INT, url STRING")
    assert {r.k: r.category_id for r in category_by_url(arts, rules).collect()} == {1: None, 2: 5, 3: None, 4: None}
    assert [r.k for r in label_by_url(arts, rules.limit(0)).collect()] == []


def test_a_url_is_cut_from_its_record_once_for_all_rules(spark):
    rules = spark.createDataFrame([(0, "x.com", 1), (1, "y.com", 2)], "priority INT, pattern STRING, category_id INT")
    files = spark.createDataFrame([("a.txt", "<doc><url>http://y.com</url></doc>")], "file_name STRING, text STRING")
    labelled = label_by_url(extract_articles(files), rules).select("record_no", "category_id")
    assert [tuple(r) for r in labelled.collect()] == [(1, 2)]
    assert "Contains(lambda" in plan_of(labelled) and "Contains(regexp_extract_all" not in plan_of(labelled)


def test_extract_articles_per_record(spark):
    good = ("<doc>\n<url>http://a.x/1?a=1&b=2</url>\n<docno>d1</docno>\n"
            "<contenttitle>T1</contenttitle>\n<content>甲<p>乙</p>&lt;b&gt;&amp;lt;</content>\n</doc>\n"
            "<doc>\n<docno>d2</docno>\n<content></content>\n</doc>\ntrailing <doc><url>u</url>")
    files = spark.createDataFrame([("a.txt", bytearray(good.encode("utf-8"))),
                                   ("b.txt", bytearray(b"<doc>\xff\xfe</doc>")),
                                   ("c.txt", bytearray("<doc><url>汽</url></doc>".encode("gbk")))],
                                  "file_name STRING, body BINARY")
    decoded, skipped = split_valid_utf8(files)
    assert sorted(r.file_name for r in skipped.collect()) == ["b.txt", "c.txt"]
    rows = sorted(extract_articles(decoded).collect(), key=lambda r: r.record_no)
    assert [(r.record_no, r.url, r.docno, r.title, r.content) for r in rows] == [
        (1, "http://a.x/1?a=1&b=2", "d1", "T1", "甲乙<b>&lt;"),
        (2, None, "d2", None, ""),
    ]


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" A  b\tC ",), ("",), ("   ",), ("x",)], "t STRING")
    got = [r.tok for r in df.select(classify.whitespace_tokens("t").alias("tok")).collect()]
    assert got == [["", "a", "", "b", "c"], [""], [], ["x"]]


def test_hashed_counts_match_hashing_tf(spark):
    df = spark.createDataFrame([(1, ["汽车", "ABC", "abc", "汽车", "x"]), (2, [])],
                               "k INT, tokens ARRAY<STRING>")
    rows = {r.k: r for r in classify.hashed_term_counts(df, "tokens", ["k"]).collect()}
    tf = HashingTF(numFeatures=classify.NUM_FEATURES)
    expect = {}
    for t in ["汽车", "abc", "abc", "汽车", "x"]:
        expect[tf.indexOf(t)] = expect.get(tf.indexOf(t), 0) + 1.0
    assert list(rows[1].indices) == sorted(expect)
    assert list(rows[1].values) == [expect[i] for i in sorted(expect)]
    assert sum(rows[1].values) == 5 and list(rows[2].indices) == []


def test_dataframe_naive_bayes_agrees_with_mllib(spark):
    docs = [(i, c, toks) for i, (c, toks) in enumerate([
        (0, ["汽车", "市场", "汽车"]), (0, ["汽车", "价格"]), (3, ["比赛", "体育"]),
        (3, ["比赛", "球队", "比赛"]), (10, ["电影", "明星"]), (10, ["电影", "票房", "市场"]),
        (14, ["股票", "市场"]), (14, ["股票", "基金", "价格"])])]
    df = spark.createDataFrame(docs, "k INT, category_id INT, tokens ARRAY<STRING>")
    model = classify.NaiveBayesTextModel.fit(df, ["k"], num_features=1000)
    ours = {r.k: r.predicted for r in model.predict(df, ["k"]).collect()}
    ml = classify.fit_text_classifier(df, num_features=1000)
    theirs = {r.k: r.predicted for r in classify.predict_categories(ml, df).collect()}
    assert ours == theirs
    assert set(ours.values()) <= {0, 3, 10, 14}


def test_texts_are_dealt_out_before_they_become_many_rows(spark):
    docs = spark.createDataFrame([(1, "汽车市场")], "k INT, text STRING")
    lex = spark.createDataFrame([("汽车",)], "word STRING")
    plan = segment(docs, ["k"], "text", lex)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression")  # a plan lists what comes first last


def test_a_model_is_fitted_from_counts_made_once(spark):
    df = spark.createDataFrame([(1, 0, ["汽车", "价格"]), (2, 3, ["比赛"])], "k INT, category_id INT, tokens ARRAY<STRING>")
    model = classify.NaiveBayesTextModel.fit(df, ["k"], num_features=1000)
    for table in (model.idf, model.priors, model.sums):
        assert table.inputFiles() and all("term_counts" in file for file in table.inputFiles())


def test_class_sums_need_no_join_with_the_labels(spark):
    df = spark.createDataFrame([(1, 0, ["汽车", "价格"]), (2, 3, ["比赛"]), (None, 3, ["汽车"])], "k INT, category_id INT, tokens ARRAY<STRING>")
    model = classify.NaiveBayesTextModel.fit(df, ["k"], num_features=1000)
    assert plan_of(model.sums).count("Join ") == 1  # the one with the document frequencies
    counts = classify.hashed_term_counts(df, "tokens", ["k", "category_id"], 1000)
    _, joined = classify.naive_bayes_tables(classify.tf_idf(counts, ["k"]), df, ["k"], num_features=1000)
    assert sorted(model.sums.collect()) == sorted(joined.collect())
