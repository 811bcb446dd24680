"""Text quality as the perplexity under a language model of trusted text.

The model predicts each character from the four before it, with interpolated
modified Kneser-Ney smoothing.  Characters are taken as they are, and all counts
and probabilities are tables that grow with the trusted text and are never
gathered in one place.  Documents are dealt into shards of bounded size.  Each
shard lists its different n-grams, joins them with the model, and adds up the log
probabilities of its own documents.  A document is accepted if its perplexity
does not exceed a high quantile of the trusted documents in its language.  The
quantile is taken over a fifth of them that the model has not learned from, as
it would be too low for new texts otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.session import saved

ORDER = 5
_SHARD_CHARS = 4_000_000
_START = "\n" * (ORDER - 1)


def text_grams(texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different n-grams of ``texts``, the number of the one that ends at each character, and the texts' lengths.

    Each text is preceded by line breaks, so its first characters have a context too.
    """
    lengths = np.array([len(t or "") for t in texts], np.int64)
    points = np.frombuffer("".join([_START + (t or "") for t in texts]).encode("utf-32-le", "surrogatepass"), "<u4")
    # numpy drops zeros at the end of a string
    points = np.where(points == 0, np.uint32(0xFFFD), points)
    places = np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)) * (ORDER - 1), lengths)
    hashes = np.zeros(len(places), np.uint64)
    for i in range(ORDER):
        hashes = (hashes ^ points[places + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    _, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    letters = points[places[first][:, None] + np.arange(ORDER)]
    return np.ascontiguousarray(letters, "<u4").view(f"<U{ORDER}").ravel().tolist(), numbers, lengths


def shard_grams(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(gram, shard, count) of every n-gram in each shard of ``docs(shard, doc_id, text)``, and of its endings.

    ``count`` is how often a whole n-gram occurs in documents named by ``ids(shard, doc_id)``.
    """
    def run(part: pa.Table, trusted: pa.Table) -> pa.Table:
        grams, numbers, lengths = text_grams(part["text"].to_pylist())
        known = pc.is_in(part["doc_id"], value_set=trusted["doc_id"].combine_chunks()).to_numpy()
        counts = np.bincount(numbers[np.repeat(known, lengths)], minlength=len(grams))
        endings = {g[i:] for g in [*grams, "\n" + _START] for i in range(1, ORDER + 1)} if grams else set()
        shard = part["shard"][0].as_py() if len(part) else 0
        n = len(grams) + len(endings)
        return pa.table({"gram": pa.array([*grams, *endings], pa.string()), "shard": pa.array(np.full(n, shard), pa.int64()),
                         "count": pa.array(np.concatenate([counts, np.zeros(len(endings))]).astype(np.int64))})

    return (docs.select("shard", "doc_id", "text").groupBy("shard").cogroup(ids.groupBy("shard"))
            .applyInArrow(run, "gram string, shard long, count long"))


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, float]:
    """Weights (gram, ahead, weight) from ``counts(gram, count)``, and the log probability of an unseen character.

    The log probability of a character is that of an unseen one, plus the weights
    of all n-grams that end with it and the ``ahead`` weights of those that end
    before it, as far as they are in the table.

    The highest order uses the counts, each lower one the number of different
    characters seen before an n-gram.  Each order has three discounts, for counts of
    one, two and more, estimated from how many n-grams have counts one to four.
    """
    orders = [saved(counts, "gram_counts")]
    for size in range(ORDER - 1, 0, -1):
        shorter = orders[-1].groupBy(F.substring("gram", 2, size).alias("gram"))
        orders.append(saved(shorter.agg(F.count(F.lit(1)).alias("count")), "gram_counts"))
    unseen = 1.0 / (orders[-1].count() + 1)
    lower, weights = None, []
    for size, seen in enumerate(reversed(orders), 1):
        few = [max(1, n) for n in seen.agg(*[F.count_if(F.col("count") == k) for k in range(1, 5)]).first()]
        base = few[0] / (few[0] + 2 * few[1])
        one, two, more = [min(k, max(0.1, k - (k + 1) * base * few[k] / few[k - 1])) for k in (1, 2, 3)]
        cut = F.when(F.col("count") == 1, one).when(F.col("count") == 2, two).otherwise(more)
        rows = seen.select("gram", "count", cut.alias("cut"), F.substring("gram", 1, size - 1).alias("context"))
        contexts = saved(rows.groupBy("context").agg(F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("left")),
                         "gram_contexts")
        rows = rows.join(contexts.hint("merge"), "context").withColumn("ending", F.substring("gram", 2, size - 1))
        if lower is None:
            rows = rows.withColumn("backed", F.col("left") * unseen)
        else:
            shorter = lower.select(F.col("gram").alias("ending"), F.col("chance").alias("shorter"))
            rows = rows.join(shorter.hint("merge"), "ending").withColumn("backed", F.col("left") * F.col("shorter"))
        chance = (F.col("count") - F.col("cut")) / F.col("total") + F.col("backed")
        lower = saved(rows.select("gram", chance.alias("chance"), F.log(chance / F.col("backed")).alias("weight")), "gram_chances")
        weights += [lower.select("gram", F.lit(False).alias("ahead"), "weight"),
                    contexts.select(F.col("context").alias("gram"), F.lit(True).alias("ahead"), F.log("left").alias("weight"))]
    return reduce(DataFrame.union, weights), float(np.log(unseen))


def log_chance(gram: str, own: Mapping[str, float], ahead: Mapping[str, float]) -> float:
    """Sum of the weights that apply to the last character of ``gram``."""
    return (sum([own.get(gram[i:], 0.0) for i in range(ORDER)])
            + sum([ahead.get(gram[i:-1], 0.0) for i in range(ORDER)]))


def perplexities(docs: DataFrame, weights: DataFrame, unseen: float) -> DataFrame:
    """(doc_id, lang, perplexity per character) of ``docs(shard, doc_id, lang, text)``; null for texts without characters.

    ``weights(shard, gram, ahead, weight)`` has the part of the model that each shard needs.
    """
    def run(part: pa.Table, model: pa.Table) -> pa.Table:
        own, ahead = [dict(zip(rows["gram"].to_pylist(), rows["weight"].to_pylist()))
                      for rows in (model.filter(pc.invert(model["ahead"])), model.filter(model["ahead"]))]
        grams, numbers, lengths = text_grams(part["text"].to_pylist())
        scores = np.array([log_chance(g, own, ahead) for g in grams], float) + unseen
        total = np.concatenate([[0.0], np.cumsum(scores[numbers])])
        ends = np.cumsum(lengths)
        mean = (total[ends] - total[ends - lengths]) / np.maximum(lengths, 1)
        return part.select(["doc_id", "lang"]).append_column("perplexity", pa.array(np.exp(-mean), mask=lengths == 0))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.groupBy("shard").cogroup(weights.groupBy("shard"))
            .applyInArrow(run, f"doc_id {id_type}, lang string, perplexity double"))


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.98) -> DataFrame:
    """Return (doc_id, lang, perplexity, threshold, accepted) for ``docs(doc_id, text, lang)``.

    ``trusted(doc_id)`` names the documents to learn from; a fifth of them, chosen
    by a hash of the id, only sets the thresholds.  A language without any of that
    fifth, and a null one, uses the quantile over all of it.  If the fifth is
    empty, the thresholds come from the documents learned from.
    A text without characters has a null perplexity and is not accepted; with no
    trusted text at all, thresholds are null and nothing is accepted.  Extra
    columns are ignored and repeated rows kept.
    """
    # always merge joins, so that the plan and its cost are alike at every size
    id_column = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    ids = trusted.select(id_column).where(F.col("doc_id").isNotNull()).distinct().hint("merge")
    shards = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // _SHARD_CHARS + 1
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    source = docs.select(F.pmod(key, F.lit(shards)).alias("shard"), "doc_id", "lang", "text")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    named = ids.where(~held_out).select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id")
    grams = saved(shard_grams(source, named), "shard_grams")
    counts = grams.where(F.col("count") > 0).groupBy("gram").agg(F.sum("count").alias("count"))
    weights, unseen = kneser_ney(counts)
    needed = grams.select("gram", "shard").join(weights.hint("merge"), "gram").select("shard", "gram", "ahead", "weight")
    scored = saved(perplexities(source, needed, unseen), "perplexities")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    good = saved(scored.join(ids, "doc_id", "left_semi"), "trusted_perplexities")
    if not good.where(held_out).isEmpty():
        good = good.where(held_out)
    by_language = good.where(F.col("lang").isNotNull()).groupBy("lang").agg(limit.alias("_limit"))
    overall = good.agg(limit).first()[0]
    threshold = F.coalesce("_limit", F.lit(overall).cast("double"))
    return (scored.join(F.broadcast(by_language), "lang", "left").withColumn("threshold", threshold)
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("accepted")))
