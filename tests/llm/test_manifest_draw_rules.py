"""Manifests, weighted draws and quality rules against small plain programs.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltag.llm import importance_resampling, merkle_manifest, quality_rules


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root of ``leaves``, and for each the digests beside its way up."""
    ways, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, a in enumerate(at):
            start = a - a % fanout
            ways[i] += ["".join(leaves[start:a]), "".join(leaves[a + 1:start + fanout])]
            at[i] = a // fanout
        leaves = [digest(*leaves[i:i + fanout]) for i in range(0, len(leaves), fanout)]
    return leaves[0], ways


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_trees(spark, fanout):
    sizes = {"b": 700, "a": 1, None: 5, "": 2, "é": 257}
    rows = [(i, g, digest(str(g), str(i // 2))) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, group string, digest string")
    got = merkle_manifest.manifest(leaves, [F.col("id")], fanout).collect()
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([digest(str(g), str(i // 2)) for i in range(sizes[g])], fanout) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups], fanout)
    for r in got:
        subroot, ways = trees[r.group]
        assert (r.subroot, r.root) == (subroot, root)
        assert r.siblings == ways[r.id] + above[groups.index(r.group)]
    folded = spark.createDataFrame(got).select(
        merkle_manifest.fold(F.col("digest"), F.col("siblings")).alias("right"),
        merkle_manifest.fold(F.lit(digest("other")), F.col("siblings")).alias("wrong")).distinct().collect()
    assert {r.right for r in folded} == {root} and root not in {r.wrong for r in folded}


def test_manifest_of_odd_rows(spark):
    schema = "id long, group string, digest string"
    none = merkle_manifest.manifest(spark.createDataFrame([], schema), [F.col("id")])
    assert none.count() == 0
    one = merkle_manifest.manifest(spark.createDataFrame([(None, None, "d")], schema), [F.col("id")]).first()
    assert (one.subroot, one.root, one.siblings) == ("d", "d", [])
    values = spark.createDataFrame([(1, None, "é:")], "a int, b string, c string")
    found = values.select(merkle_manifest.record_digest([F.col(c) for c in "abc"]).alias("d")).first().d
    assert found == digest("1:1", "-", "3:é:")


WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [crc32(w.encode()) % 50 for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_draw_matches_a_plain_program(spark):
    r = random.Random(5)
    texts = [" ".join(r.choices("Sun moon sea, ÉTÉ x9 \x00 tree-top".split(" "), k=r.randint(1, 40))) for _ in range(60)]
    texts += [None, "", "?!", "word " * 30_000, texts[0], "中文 字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    target = spark.createDataFrame([("sun sea sun sea",), (None,)], "text string")
    got = {x.doc_id: x for x in importance_resampling.draw_like(docs, target, 25, 5, 7, 2, 50).collect()}

    found = [features(t) for t in texts]
    corpus, wanted = (Counter(b for t in group for b in t[1]) for group in (found, [features("sun sea sun sea")]))
    share = {b: (wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)) for b in range(50)}
    scores = {}
    for i, (words, buckets) in enumerate(found):
        weight = sum(math.floor(1000 * math.log(share[b])) for b in buckets) // max(1, len(buckets))
        h = int(digest(f"7:{i}")[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (len(words), len(buckets), weight, scores[i])
    able = sorted((i for i in scores if len(found[i][0]) >= 5), key=lambda i: (-scores[i], i))
    drawn = able[:len(able) // 4]
    assert {i: x.rank for i, x in got.items() if x.rank} == {i: n + 1 for n, i in enumerate(drawn)}


def test_draw_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    empty = docs.where("false")
    assert importance_resampling.draw_like(empty, docs).count() == 0
    assert sorted(r.rank for r in importance_resampling.draw_like(docs, empty, 100, 1).collect() if r.rank) == [1, 2, 3]


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_program(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices(["a", "b", "c#", "Dé", "\n", "\t|", "x\ny"], k=r.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n ", "a " * 50_000, "one two three four five six seven eight " * 2, "\xa0 \x85 中文"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {x.doc_id: x for x in quality_rules.with_counts(docs).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == plain_counts(text)


def test_estimates_ignore_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(3)
    true = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.concatenate([rng.multivariate_normal([5, -2], true, 2000), rng.normal([30, 30], .1, (500, 2))])
    rows = spark.createDataFrame([(k, [float(v) for v in p]) for k in ("a", None) for p in points], "k string, x array<double>")
    rows = rows.withColumn("k", F.coalesce("k", F.lit("none")))
    got = quality_rules.robust_estimates(rows, ["k"], 2).collect()
    assert {r.k for r in got} == {"a", "none"}
    for r in got:
        assert np.allclose(r.centre, [5, -2], atol=.15)
        shape = np.linalg.inv(np.array(r.precision))
        assert abs(shape[0, 1] / shape[0, 0] - .8) < .1


def test_odd_texts_are_rejected_and_others_kept(spark):
    r = random.Random(4)
    prose = lambda: " ".join("".join(r.choices("aeioulnrst", k=r.randint(2, 9))) for _ in range(r.randint(30, 200))).capitalize() + "."
    rows = [(i, prose(), lang, "s") for lang in ("aa", None) for i in range(300)]
    rows += [(1000 + i, prose(), "rare", "s") for i in range(5)] + [(2000, None, "aa", "s"), (2001, "", "aa", None)]
    rows += [(3000 + i, prose().upper(), "aa", "s") for i in range(20)] + [(4000 + i, prose().replace(" ", " ### "), None, "s") for i in range(20)]
    rows += [(5000, "Same text, copied often.", "aa", "s")] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(rows)
    assert all(x.outlier for x in got if 3000 <= x.doc_id < 5000)
    assert sum(x.outlier for x in got if x.doc_id < 3000) <= 3
    assert quality_rules.judge(docs.where("false")).count() == 0
