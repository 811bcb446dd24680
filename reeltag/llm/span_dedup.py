"""Removal of passages that repeat across documents.

Texts are cut into clauses, at most WINDOW words apart, at places that depend on
the words nearby alone.  A passage therefore has the same clauses wherever it
stands, but for its first and last words.  Every run of at least three clauses
and ten words is hashed, the hashes meet in one global join, and each run but
the first of its kind marks its words as repeated.  Stretches of marked words
are removed if they are long enough.  Up to WINDOW words at either end of a
passage may stay, and seven more at its end if the last clauses are short, so
every repeated passage of 46 words or more holds a stretch of 24.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reeltag.llm.tokenization import release_memory
from reeltag.session import saved

RUN = 3
RUN_WORDS = 10
WINDOW = 8
_CLOSING = frozenset(".!?\u3002\uff01\uff1f\uff0e\uff61\u0964\u104b\u17d4")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: scripts that put no blanks between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}][\u3001\u3002\uff01\uff0c\uff0e\uff1f\uff61]*|[^\s{_UNSPACED}]+")
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def split_words(text: str) -> list[str]:
    """Words between blanks; in scripts without blanks, each letter with the marks after it."""
    return _WORD.findall(text) if _HAS_UNSPACED.search(text) else text.split()


def clause_ends(words: Sequence[str], hashes: np.ndarray) -> np.ndarray:
    """Word numbers at which clauses end.

    Of every WINDOW words in a row, the one with the smallest hash ends a clause;
    words that end a sentence go before all others.
    """
    closing = np.fromiter((w[-1] in _CLOSING for w in words), bool, len(words))
    ranks = hashes >> np.uint64(1) | (~closing).astype(np.uint64) << np.uint64(63)
    chosen = np.zeros(len(words), bool)
    chosen[-1:] = True
    if len(words) >= WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(ranks, WINDOW)
        chosen[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(chosen) + 1


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of the run that starts at each clause, as far as the text has enough words."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    ends = clause_ends(words, hashes)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    last = np.maximum(np.arange(len(ends)) + RUN - 1, np.searchsorted(ends, begins + RUN_WORDS))
    begins, last = begins[last < len(ends)], last[last < len(ends)]
    # a polynomial of the words' hashes, modulo 2^64, from which what stands before a run is subtracted
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_FACTOR, len(words)), dtype=np.uint64)])
    value = (total[ends[last]] - total[begins]) * _powers(_INVERSE, len(words) + 1)[begins]
    return begins, ends[last], value.view(np.int64)


def without_runs(text: str, positions: Sequence[int], hashes: Sequence[int], min_words: int) -> str:
    """``text`` without the stretches of at least ``min_words`` words that the given runs cover."""
    spots = [m.span() for m in _WORD.finditer(text)]
    begins, ends, found = run_hashes([text[a:b] for a, b in spots])
    marked = np.zeros(len(spots) + 2, bool)
    for at, value in zip(positions, hashes):
        if at < len(found) and found[at] == value:
            marked[begins[at] + 1:ends[at] + 1] = True
    edges = np.flatnonzero(np.diff(marked.astype(np.int8)))
    kept, done = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        if end - begin >= min_words:
            kept.append(text[done:spots[begin][0]])
            done = spots[end][0] if end < len(spots) else len(text)
    return "".join(kept) + text[done:]


def sentence_runs(docs: DataFrame) -> DataFrame:
    """(hash, doc_id, position) of every run of clauses in ``docs(doc_id, text)``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for begin in range(0, len(f), 500):
                part = f.iloc[begin:begin + 500]
                found = [run_hashes(split_words(t))[2] if t else np.zeros(0, np.int64) for t in part["text"]]
                sizes = [len(h) for h in found]
                yield pd.DataFrame({"hash": np.concatenate([np.zeros(0, np.int64), *found]),
                                    "doc_id": part["doc_id"].iloc[np.repeat(np.arange(len(part)), sizes)].array,
                                    "position": np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])})
        release_memory()

    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(run, f"hash long, doc_id {id_type}, position int")


def remove_repeated_passages(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Return ``docs`` with repeated passages cut from ``text``, and ``removed_chars``.

    Of each passage, the occurrence with the smallest doc_id, and there the first,
    stays.  All rows and other columns are kept; a text that consists of repeated
    passages becomes empty, a null text stays null.  Rows that repeat both id and
    text count as one document.  A column named removed_chars is replaced.
    """
    docs = docs.drop("removed_chars")
    runs = saved(sentence_runs(docs), "sentence_runs")
    firsts = saved(runs.groupBy("hash").agg(F.min(F.struct("doc_id", "position")).alias("first"),
                                            F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select("hash", "first"), "repeated_runs")
    marked = (runs.join(firsts, "hash")
              .where(~F.struct("doc_id", "position").eqNullSafe(F.col("first")))
              .groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_list(F.struct("position", "hash")).alias("_runs")))

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t if p is None or t is None else without_runs(t, p, h, min_words)
                             for t, p, h in zip(*batch)], dtype=object)
        release_memory()

    joined = docs.join(marked, docs["doc_id"].eqNullSafe(marked["_id"]), "left")
    kept = joined.withColumn("_kept", cut("text", F.col("_runs.position"), F.col("_runs.hash")))
    return kept.select(*[F.col("_kept").alias("text") if c == "text" else F.col(c) for c in docs.columns],
                       (F.length("text") - F.length("_kept")).alias("removed_chars"))
