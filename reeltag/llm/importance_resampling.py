"""Drawing documents so that the draw resembles a target text collection.

Runs of words are hashed to buckets, and each bucket's gain is the log ratio of
its share in the target and in the corpus.  A document's weight is the mean gain
of its word runs; with Gumbel noise added, the highest scores are a weighted draw
without replacement.

Texts are read in batches: a batch is joined to one string with a byte between
the texts that no text can hold, so one regular expression finds all words at
once.  The places of that byte tell which words belong to which text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.operators.features import global_rank
from reeltag.session import saved

BUCKETS = 10_000
LONGEST_RUN = 2
_BATCH_BYTES = 1_000_000
#: A byte that never occurs in UTF-8.
_BETWEEN = b"\xff"
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def word_runs(texts: Sequence[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of every run of 1 to ``longest`` words of lower-case ``texts``, and the words of each text."""
    found = _WORDS.findall(_BETWEEN.join(texts))
    is_end = np.fromiter(map(_BETWEEN.__eq__, found), bool, len(found))
    owner = np.searchsorted(np.flatnonzero(is_end), np.arange(len(found)))
    spaced = [b" " + w for w in found] if longest > 1 else []
    sums = list(map(crc32, found))
    broken = is_end
    owners, hashed = [], []
    for n in range(1, longest + 1):
        if n > 1:
            sums = list(map(crc32, spaced[n - 1:], sums))
            # a run that holds the byte between two texts would cross from one into the other
            broken = broken[:len(sums)] | is_end[n - 1:]
        whole = ~broken
        owners.append(owner[:len(whole)][whole])
        hashed.append(np.fromiter(sums, np.int64, len(sums))[whole] % buckets)
    return np.concatenate(owners), np.concatenate(hashed), np.bincount(owners[0], minlength=len(texts))


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about a million bytes; null counts as empty."""
    batch, size = [], 0
    for text in texts:
        batch.append((text.as_py() or "").encode().lower())
        size += len(batch[-1])
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of column ``text`` fall into each bucket; tasks add up their own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for b in batches:
            for part in _batches(b.column(0)):
                counts += np.bincount(word_runs(part, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas())  # one row for each bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` and ``corpus``, one added to every count."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs(doc_id, text)``; weight is the floored mean gain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, features, total = [], [], []
            for part in _batches(b.column(1)):
                owner, bucket, n_words = word_runs(part, longest, len(gains))
                words.append(n_words)
                features.append(np.bincount(owner, minlength=len(part)))
                # sums of whole numbers this small are exact in doubles
                total.append(np.bincount(owner, gains[bucket], len(part)).astype(np.int64))
            if words:
                n = np.concatenate(features)
                weight = np.concatenate(total) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), *map(pa.array, (np.concatenate(words), n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel number that depends on the id and ``seed`` alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
              longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, weighted towards the texts of ``target``.

    Takes ``docs(doc_id, text)`` and ``target(text)`` and returns, for every
    document, doc_id, n_words, n_features, weight, score and rank (from 1; null
    if not drawn).  Equal scores are drawn by smaller id.  A null text counts as
    empty and weighs 0; repeated rows compete one by one; a null id has one
    fixed noise and loses ties; extra columns are ignored.  With an empty target,
    words that are rare in the corpus gain.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = with_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    weighed = saved(weighed, "document_weights")
    able = weighed.where(F.col("n_words") >= least_words)
    size = able.count() * percent // 100
    ranked = global_rank(able, [F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    rest = weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest)
