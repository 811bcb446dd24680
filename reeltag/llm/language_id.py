"""Language identification, word by word, for texts that may switch languages.

A linear-chain conditional random field labels every word.  A word's features
are its letter n-grams, which at its ends are affixes, and the languages in
whose lexicon it stands; learned transitions say how likely a text is to go on in its language.
The forward-backward algorithm gives each word's probabilities, and a document
gets the language with the largest expected share of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.llm.tokenization import Numbering, release_memory

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 250
RUNS_PER_DOC = 6
RUN_WORDS = 16
LEXICON_WORDS = 1000
BUCKETS = 1 << 16
GRAM_SIZES = (2, 3, 4, 5)
_WORDS = re.compile(r"[^\W\d_]+")
_BATCH_CHARS = 1_000_000
_KNOWN_WORDS = 200_000


class Model(NamedTuple):
    """Labels; their scores for each n-gram bucket, lexicon and transition; and the lexicons."""

    labels: list[str]
    grams: np.ndarray
    lexicon_scores: np.ndarray
    transitions: np.ndarray
    lexicons: list[frozenset[str]]


def split_words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def gram_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each letter, and where each word's letters begin.

    Words are framed by ``^`` and ``$``, so n-grams at the frame are affixes.
    Grams that would run into the next word fall into the spare last bucket.
    """
    points = np.frombuffer("".join([f"^{w}$" for w in words]).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(w) + 2 for w in words])
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
    points = np.concatenate([points, np.zeros(GRAM_SIZES[-1], np.uint32)]).astype(np.uint64)
    value, columns = np.zeros(len(room), np.uint64), []
    for n in range(1, GRAM_SIZES[-1] + 1):
        value = value * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:n - 1 + len(room)] + np.uint64(1)
        if n in GRAM_SIZES:
            columns.append(np.where(room >= n, (value ^ value >> np.uint64(29)) % np.uint64(BUCKETS), BUCKETS))
    return np.stack(columns, axis=1).astype(np.int64), np.cumsum(sizes) - sizes


def lexicon_flags(words: Sequence[str], lexicons: Sequence[frozenset[str]]) -> np.ndarray:
    return np.array([[w in lexicon for lexicon in lexicons] for w in words], dtype=float).reshape(len(words), -1)


def emissions(words: Sequence[str], model: Model) -> np.ndarray:
    """Score of each label for each distinct word."""
    if not words:
        return np.zeros((0, len(model.labels)))
    buckets, starts = gram_buckets(words)
    letters = sum(model.grams[buckets[:, j]] for j in range(buckets.shape[1]))
    return np.add.reduceat(letters, starts, axis=0) + lexicon_flags(words, model.lexicons) @ model.lexicon_scores


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of each word in many texts at once.

    ``scores`` has the words' label scores, text after text.  All texts move one
    word forward, and then back, in each step.  With ``pairs``, the expected
    number of transitions between labels is returned as well.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead = np.empty_like(emit)
    state = np.full((len(sizes), emit.shape[1]), 1.0)
    for t, n in enumerate(alive):
        at = begins[:n] + t
        state = emit[at] * (state[:n] if t == 0 else state[:n] @ step)
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    expected = np.zeros_like(step) if pairs else None
    behind = np.ones((len(sizes), emit.shape[1]))
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = begins[:n] + t
        later = alive[t + 1] if t + 1 < len(alive) else 0
        if later:
            ahead_of = emit[at[:later] + 1] * behind[:later]
            ahead_of /= ahead_of.sum(axis=1, keepdims=True)
            if pairs:
                joint = ahead[at[:later]][:, :, None] * step * ahead_of[:, None, :]
                expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[:later] = ahead_of @ step.T
        both = ahead[at] * behind[:n]
        # this word's own probabilities are final; ahead[] is not read again for it
        ahead[at] = both / both.sum(axis=1, keepdims=True)
    return ahead, expected


def training_runs(docs: DataFrame) -> list[tuple[str, list[str]]]:
    """(lang, words) runs from a bounded sample of ``docs(doc_id, text, lang)``.

    At most DOCS_PER_LANGUAGE documents per language, chosen by a hash of their
    id, give RUNS_PER_DOC runs of RUN_WORDS words each, spread over the text.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang", "text").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= DOCS_PER_LANGUAGE).select("doc_id", "lang", "text"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for doc_id, lang, text in zip(f["doc_id"], f["lang"], f["text"]):
                words = split_words(text)
                starts = {len(words) * i // RUNS_PER_DOC for i in range(RUNS_PER_DOC)} if words else ()
                rows += [(doc_id, s, lang, [w[:40] for w in words[s:s + RUN_WORDS]]) for s in sorted(starts)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "lang", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = sample.mapInPandas(run, f"doc_id {id_type}, start long, lang string, words array<string>").collect()
    return [(r["lang"], list(r["words"])) for r in sorted(found, key=lambda r: (str(r["doc_id"]), r["start"]))]


def train(runs: Sequence[tuple[str, list[str]]], steps: int = 25, rate: float = 0.15, decay: float = 1e-4) -> Model:
    """Fit the field on ``runs``, joined at random into texts that switch languages now and then."""
    labels = sorted({lang for lang, _ in runs})
    if not labels:
        return Model([], np.zeros((BUCKETS + 1, 0)), np.zeros((0, 0)), np.zeros((0, 0)), [])
    counts = {lang: Counter() for lang in labels}
    for lang, words in runs:
        counts[lang].update(words)
    lexicons = [frozenset(w for w, n in counts[lang].most_common(LEXICON_WORDS) if n > 1) for lang in labels]
    random = np.random.default_rng(7)
    mixed = random.permutation(len(runs))
    # half of the texts go on in their language, the others switch to that of the next run
    by_label = {lang: [i for i in mixed if runs[i][0] == lang] for lang in labels}
    same = [i for lang in labels for i in by_label[lang]]
    joined = [list(g) for source in (mixed, same) for g in np.array_split(source, max(1, len(source) // 4))]
    texts = [[(w, labels.index(runs[i][0])) for i in g for w in runs[i][1]] for g in joined]
    texts = [t for t in texts if t]
    distinct = sorted({w for t in texts for w, _ in t})
    number = {w: i for i, w in enumerate(distinct)}
    codes = np.array([number[w] for t in texts for w, _ in t])
    truth = np.array([y for t in texts for _, y in t])
    lengths = np.array([len(t) for t in texts])
    buckets, starts = gram_buckets(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(starts, len(buckets))))
    flags = lexicon_flags(distinct, lexicons)

    k = len(labels)
    last = np.zeros(len(truth), bool)
    last[np.cumsum(lengths) - 1] = True
    moves = np.bincount((truth[:-1] * k + truth[1:])[~last[:-1]], minlength=k * k).reshape(k, k)
    grams, lexicon_scores, transitions = parts = [np.zeros((BUCKETS + 1, k)), np.zeros((k, k)), np.zeros((k, k))]
    memory = [np.full_like(p, 1e-8) for p in parts]
    for _ in range(steps):
        letters = sum(grams[buckets[:, j]] for j in range(buckets.shape[1]))
        words = np.add.reduceat(letters, starts, axis=0) + flags @ lexicon_scores
        chances, expected = forward_backward(words[codes], lengths, transitions, pairs=True)
        chances[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(codes, chances[:, j], len(distinct)) for j in range(k)], axis=1)
        spread = np.repeat(by_word[owner], buckets.shape[1], axis=0)
        by_gram = np.stack([np.bincount(buckets.ravel(), spread[:, j], BUCKETS + 1) for j in range(k)], axis=1)
        by_gram[BUCKETS] = 0
        for p, m, slope in zip(parts, memory, (by_gram, flags.T @ by_word, expected - moves)):
            slope = slope / len(truth) + decay * p
            m += slope * slope
            p -= rate * slope / np.sqrt(m)
    return Model(labels, grams.astype(np.float32), lexicon_scores, transitions, lexicons)


class _Labeller:
    """Labels texts in one Python process and remembers the scores of words seen before."""

    def __init__(self, model: Model):
        self.model = model
        self.known = Numbering()
        self.scores = np.zeros((0, len(model.labels)))
        self.letters = np.zeros(0, bool)

    def label(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        if len(self.known) > _KNOWN_WORDS:
            self.__init__(self.model)
        before = len(self.known)
        codes = []
        for text in texts:
            words = split_words(text)
            codes.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        new = list(islice(self.known, before, None))
        self.scores = np.concatenate([self.scores, emissions(new, self.model)])
        self.letters = np.concatenate([self.letters, np.array([any(map(str.isalpha, w)) for w in new], bool)])

        codes = [c[self.letters[c]] for c in codes]
        lengths = np.array([len(c) for c in codes])
        full = np.flatnonzero(lengths)
        result = [(UNKNOWN, 0.0)] * len(codes)
        if len(full) and self.model.labels:
            chances, _ = forward_backward(self.scores[np.concatenate(codes)], lengths[full], self.model.transitions)
            starts = np.cumsum(lengths[full]) - lengths[full]
            shares = np.add.reduceat(chances, starts, axis=0) / lengths[full][:, None]
            for i, share in zip(full, shares):
                result[i] = (self.model.labels[int(share.argmax())], float(min(1.0, share.max())))
        return result


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``; only ``text`` is looked at.

    A text that is null or has no letter gets the language ``und`` and score 0,
    and so does every text if the model was trained on nothing.  Rows are kept
    as they are; columns named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _Labeller(shared.value)
        for b in batches:
            texts = b.column("text")
            # only a million characters at a time become Python strings
            sizes = pc.cumulative_sum(pc.fill_null(pc.cast(pc.utf8_length(texts), pa.int64()), 0)).to_numpy() // _BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            found = [x for i, j in zip(cuts, cuts[1:]) for x in labeller.label(texts.slice(i, j - i).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*b.schema.names, "lang_pred", "score"])
        del labeller
        release_memory()

    kept = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in kept.schema)
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for a fixed third of the ids, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
