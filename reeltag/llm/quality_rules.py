"""Text quality rules whose limits follow from the corpus itself.

Plain counts of each text are turned into a vector of transformed shares.  For
every language and source, the minimum covariance determinant gives the centre
and spread of the bulk of the texts, however odd the others are, and a text far
from its group's centre by Mahalanobis distance is rejected.

The estimate starts from medians and quartiles and then repeats one step: take
the closest three quarters of the group, and estimate centre and covariance
from those.  Each step is one aggregation over a table of a few numbers a text,
so groups of any size are spread over all tasks.  All expressions run inside
Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.session import saved

WINDOW = 8
#: The statistics that make up a text's vector.
MEASURES = ("word_length", "symbols", "capitals", "marks", "repeated_words")
CORE_SHARE = 0.75
STEPS = 6
LEAST_TEXTS = 100
#: A spread that every measure is granted, as some hardly vary in clean text.
LEAST_SPREAD = 0.05
#: At this many words, chance alone spreads a text's measures about as much as texts differ.
NOISY_WORDS = 100
CONFIDENCE = 0.99999


def _neighbours(items: str, apart: int) -> Column:
    """Hash of each item together with the one ``apart`` places on."""
    n = F.greatest(F.size(items) - apart, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(1 + apart), n), lambda a, b: F.xxhash64(a, b))


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by plain counts of what it holds.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (in runs of eight words that occur twice or
    more), n_capitals and n_marks (neither letters nor blanks).  A null text
    counts as empty.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.withColumn("text", F.coalesce("text", F.lit("")))
               .withColumn("_words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
               .withColumn("_lines", lines))
    # the hash of eight words is built from two halves, and so on
    hashed = counted.withColumn("_runs", _neighbours("_words", 1))
    for apart in (2, 4):
        hashed = hashed.withColumn("_runs", _neighbours("_runs", apart))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    found = hashed.withColumn("_placed", F.when(repeats, placed))
    again = F.filter(F.transform("_placed", lambda x, i: F.when(
        (x["h"] == F.get("_placed", i - 1)["h"]) | (x["h"] == F.get("_placed", i + 1)["h"]), x["i"])), lambda i: i.isNotNull())
    found = found.withColumn("_again", F.sort_array(again))
    # a run adds its words up to where the next one starts
    covered = F.aggregate("_again", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
        (s["n"] + WINDOW - F.greatest(s["end"] - i, F.lit(0))).alias("n"), (i + WINDOW).alias("end")))["n"]
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]"))}
    kept = [c for c in docs.columns if c not in ("text", *counts)]
    return found.select(*kept, *[v.cast("long").alias(k) for k, v in counts.items()])


def measures() -> Column:
    """The vector of a text with words: log mean word length, shares of characters as angles, share of repeated words.

    The angle of a share, the arcsine of its root, varies about alike for small and large shares.
    """
    angles = [F.asin(F.sqrt(F.col(part) / F.col("word_chars"))) for part in ("n_symbols", "n_capitals", "n_marks")]
    return F.array(F.log(F.col("word_chars") / F.col("n_words")), *angles, F.col("n_repeat_words") / F.col("n_words"))


def _chi_square(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution, by Wilson and Hilferty's approximation."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(share) * a ** .5) ** 3


def _distance(precision: Column, centre: Column, size: int) -> Column:
    """Squared Mahalanobis distance of column ``x``."""
    off = [F.col("x")[i] - centre[i] for i in range(size)]
    return reduce(add, (off[i] * off[j] * precision[i][j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)))


def _inverted(covariance: str) -> Column:
    """(m, log_det): the negative inverse of a positive definite matrix, by sweeping each row, and its log determinant."""
    return F.expr(f"""aggregate(sequence(0, size({covariance}) - 1), named_struct('m', {covariance}, 'log_det', 0D), (s, k) -> named_struct(
        'm', transform(s.m, (r, i) -> transform(r, (v, j) -> CASE
            WHEN i = k AND j = k THEN -1 / s.m[k][k]
            WHEN i = k OR j = k THEN v / s.m[k][k]
            ELSE v - s.m[i][k] * s.m[k][j] / s.m[k][k] END)),
        'log_det', s.log_det + ln(s.m[k][k])))""")


def robust_estimates(vectors: DataFrame, keys: Sequence[str], size: int, core_share: float = CORE_SHARE,
                     steps: int = STEPS, least_spread: float = LEAST_SPREAD) -> DataFrame:
    """Centre and inverse covariance (precision) of the bulk of each group of ``vectors(*keys, x)``.

    Two starts are improved in parallel, the rows closest to the median by the
    sum of squares and by the largest difference, and the one with the smaller
    determinant is kept.  ``least_spread`` squared is added to each variance, so
    that statistics which hardly vary do not make the matrix singular.
    """
    keys = list(keys)
    quarters = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)]
    spread = [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 + least_spread for i in range(size)]
    first = saved(vectors.groupBy(*keys).agg(*quarters).select(
        *keys, F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("middle"), F.array(*spread).alias("spread")), "medians")

    scaled = F.transform("x", lambda v, i: F.abs(v - F.get("middle", i)) / F.get("spread", i))
    starts = F.array(F.aggregate("scaled", F.lit(0.0), lambda t, v: t + v * v), F.array_max("scaled"))
    rows = (vectors.join(first, keys).withColumn("scaled", scaled)
            .select(*keys, "x", F.posexplode(starts).alias("start", "distance")))
    for _ in range(steps):
        limits = rows.groupBy(*keys, "start").agg(F.percentile_approx("distance", core_share, 1000).alias("limit"))
        core = rows.join(limits, [*keys, "start"]).where("distance <= limit")
        mean = [F.avg(F.col("x")[i]) for i in range(size)]
        products = [F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i + 1)]
        moments = core.groupBy(*keys, "start").agg(F.array(*mean).alias("centre"), F.array(*products).alias("products"))
        covariance = [[F.col("products")[max(i, j) * (max(i, j) + 1) // 2 + min(i, j)] - F.col("centre")[i] * F.col("centre")[j]
                       + (least_spread ** 2 if i == j else 0) for j in range(size)] for i in range(size)]
        moments = moments.withColumn("covariance", F.array(*[F.array(*row) for row in covariance]))
        moments = moments.withColumn("inverse", _inverted("covariance"))
        precision = F.transform("inverse.m", lambda r: F.transform(r, lambda v: -v))
        found = saved(moments.select(*keys, "start", "centre", precision.alias("precision"), "inverse.log_det"), "estimates")
        rows = (vectors.join(found, keys)
                .select(*keys, "x", "start", _distance(F.col("precision"), F.col("centre"), size).alias("distance")))
    best = found.groupBy(*keys).agg(F.min_by(F.struct("centre", "precision"), F.struct("log_det", "start")).alias("best"))
    return best.select(*keys, "best.*")


def judge(docs: DataFrame, least_texts: int = LEAST_TEXTS, confidence: float = CONFIDENCE) -> DataFrame:
    """Add counts, distance and outlier to each row of ``docs(doc_id, text, lang, source)``.

    ``distance`` is the squared Mahalanobis distance from the bulk of the
    texts of the same language and source, scaled so that their
    median is no larger than for normal data, and reduced for short texts, whose shares vary by chance.
    ``outlier`` tells whether it is beyond the quantile ``confidence``.  Texts with equal vectors count once in the estimates,
    so a copied text does not set the norm.  Sources with fewer than
    ``least_texts`` different vectors share one group per language, and
    languages with fewer share one; in a smaller group yet, and for a text
    without words, distance is null and outlier false.  Null languages and
    sources are groups of their own, and repeated rows are kept.
    """
    size = len(MEASURES)
    counted = with_counts(docs.select("doc_id", "lang", "source", "text"))
    x = F.when(F.col("n_words") > 0, measures())
    name = F.to_json(F.struct("lang", "source"))
    counted = saved(counted.withColumn("x", x).withColumn("_full", name)
                    .withColumn("_lang", F.to_json(F.struct("lang"))), "text_counts")

    distinct = counted.where("x IS NOT NULL").select("_full", "_lang", "x").distinct()
    sizes = distinct.groupBy("_full", "_lang").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < least_texts
    by_lang = sizes.where(small).groupBy("_lang").agg(F.sum("n").alias("n_lang"))
    group = F.when(~small, F.col("_full")).when(F.col("n_lang") >= least_texts, F.col("_lang")).otherwise("")
    groups = saved(sizes.join(by_lang, "_lang", "left").select("_full", group.alias("group")), "groups")

    vectors = saved(distinct.join(groups, "_full").select("group", "x").distinct(), "vectors")
    estimates = robust_estimates(vectors, ["group"], size)
    distance = _distance(F.col("precision"), F.col("centre"), size)
    scale = (vectors.join(estimates, "group").groupBy("group")
             .agg(F.percentile_approx(distance, 0.5, 1000).alias("median"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= least_texts))
    expected = _chi_square(0.5, size)
    known = saved(estimates.join(scale, "group").join(groups, "group")
                  .select("_full", "centre", "precision", F.least(F.lit(1.0), expected / F.col("median")).alias("scale")), "norms")
    certainty = F.col("n_words") / (F.col("n_words") + NOISY_WORDS)
    judged = counted.join(known, "_full", "left").withColumn("distance", distance * F.col("scale") * certainty)
    outlier = F.coalesce(F.col("distance") > _chi_square(confidence, size), F.lit(False))
    return judged.withColumn("outlier", outlier).drop("_full", "_lang", "centre", "precision", "scale")
