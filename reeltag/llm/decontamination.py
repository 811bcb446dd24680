"""Documents that contain items of a benchmark.

Windows as long as the benchmark items slide over every text, word by word, and
each window gets a SimHash of its words.  The fingerprints are cut into blocks
of 16 bits.  Two fingerprints within ``4 * (d + 1) - 1`` bits agree in at least
one block up to ``d`` bits, so looking up all values that close to an item's
block finds every fingerprint within the radius.  The windows found are then
compared with the item exactly, by their weighted five-word shingles.

The benchmark is a query set: it is read in blocks of bounded size, and each
block passes over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reeltag.llm.tokenization import Numbering, release_memory

ITEMS_PER_BLOCK = 20_000
BLOCK_BITS = 1
RADIUS = 4 * (BLOCK_BITS + 1) - 1
SHINGLE = 5
_SIZE_STEP = 1.2
_KNOWN_WORDS = 250_000
_CHUNK = 1 << 12
#: A-Z become a-z and ASCII punctuation becomes a blank.
_PLAIN = bytes(ord(" ") if c < 128 and not chr(c).isalnum() else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def shingle_weights(words: Sequence[bytes]) -> Counter:
    """How often each shingle of five words occurs; fewer words are one shingle."""
    n = min(SHINGLE, len(words))
    return Counter(zip(*(words[i:] for i in range(n)))) if n else Counter()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common) if common else 0.0


class ItemIndex:
    """Fingerprints of a block of benchmark items, by window size."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        self.items = [(item, words) for item, text in items if (words := split_words(text))]
        self.shingles = [shingle_weights(words) for _, words in self.items]
        sizes = np.array([window_size(len(words)) for _, words in self.items], np.int64)
        near = [0, *(1 << i for i in range(16))]
        self.by_size = []
        for size in np.unique(sizes):
            numbers = np.flatnonzero(sizes == size)
            prints = np.array([window_prints(running_bits(word_hashes(self.items[i][1][:size]), np.int64), size)[0] for i in numbers], np.uint64)
            tables = []
            for block in range(4):
                value = prints.view("<u2").reshape(-1, 4)[:, block].astype(np.int64)
                close, owner = np.concatenate([value ^ n for n in near]), np.tile(np.arange(len(value)), len(near))
                order = np.argsort(close, kind="stable")
                starts = np.searchsorted(close[order], np.arange((1 << 16) + 1))
                tables.append((np.diff(starts) > 0, starts, owner[order]))
            self.by_size.append((int(size), numbers, prints, tables))

    def near_windows(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(start, item number) of all windows over ``hashes`` whose fingerprint is within RADIUS of an item's."""
        narrow = running_bits(hashes, np.uint8)
        wide = running_bits(hashes, np.int64) if self.by_size and self.by_size[-1][0] > 255 else None
        for size, numbers, prints, tables in self.by_size:
            windows = window_prints(narrow if size < 256 else wide, size)
            values = windows.view("<u2").reshape(-1, 4)
            for block, (taken, starts, owners) in enumerate(tables):
                at = np.flatnonzero(taken[values[:, block]])
                value = values[at, block].astype(np.int64)
                many = starts[value + 1] - starts[value]
                place = np.repeat(starts[value] - np.cumsum(many) + many, many) + np.arange(many.sum())
                at, item = np.repeat(at, many), owners[place]
                close = np.bitwise_count(windows[at] ^ prints[item]) <= RADIUS
                if close.any():
                    yield at[close], numbers[item[close]]


def window_size(n_words: int) -> int:
    """Largest size on a grid of steps of a fifth that is no longer than an item."""
    size = 1
    while (larger := max(size + 1, int(size * _SIZE_STEP))) <= n_words:
        size = larger
    return size


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def running_bits(hashes: np.ndarray, kind: type) -> np.ndarray:
    """For each of the 64 bits, how many of the hashes before each place have it set.

    In a narrow type the counts wrap around, but differences below its range stay right.
    """
    total = np.zeros((len(hashes) + 1, 64), kind)
    np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=kind, out=total[1:])
    return total


def window_prints(total: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words, from the running bit counts."""
    return np.packbits(total[size:] - total[:-size] > size // 2, axis=1).view(np.uint64).ravel()


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Return (doc_id, item_id, similarity, word) for each benchmark item found in a document.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` and compares
    whole texts.  ``word`` is where the most similar window starts.  Items without
    words are skipped, null texts hold nothing, and extra columns are ignored.
    A repeated document or item gives a row for each repetition.
    """
    source = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = max(1, -(-items.count() // (ITEMS_PER_BLOCK // 2)))
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((source, "doc_id"), (items, "item_id"))]
    schema = "doc_id {}, item_id {}, similarity double, word long".format(*id_types)
    found = None
    for block in range(blocks):
        index = ItemIndex([(r["item_id"], r["text"]) for r in numbered.where(F.col("_block") == block).collect()])
        part = source.mapInPandas(_search(docs.sparkSession.sparkContext.broadcast(index), least), schema)
        found = part if found is None else found.union(part)
    return found


def _search(shared, least: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, known, hashes = shared.value, Numbering(), np.zeros(0, np.uint64)
        for f in frames:
            for begin in range(0, len(f), 500):
                part = f.iloc[begin:begin + 500]
                texts = [split_words(t) for t in part["text"]]
                if len(known) > _KNOWN_WORDS:
                    known, hashes = Numbering(), hashes[:0]
                before = len(known)
                codes = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64)
                hashes = np.concatenate([hashes, word_hashes(list(islice(known, before, None)))])
                ends = np.cumsum([len(t) for t in texts])
                best: dict[tuple[int, int], tuple[float, int]] = {}
                overlap = max((size for size, *_ in index.by_size), default=1) - 1
                for first in range(0, len(codes), _CHUNK):
                    for starts, numbers in index.near_windows(hashes[codes[first:first + _CHUNK + overlap]]):
                        for start, number in zip((starts + first).tolist(), numbers.tolist()):
                            doc = int(np.searchsorted(ends, start, side="right"))
                            word = start - int(ends[doc]) + len(texts[doc])
                            # at the end of a text, the window moves back to its full length
                            word = max(0, min(word, len(texts[doc]) - len(index.items[number][1])))
                            window = texts[doc][word:word + len(index.items[number][1])]
                            score = similarity(shingle_weights(window), index.shingles[number])
                            if score >= least and (score, -word) > best.get((doc, number), (0.0, 0)):
                                best[doc, number] = score, -word
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[[d for d, _ in best]].array,
                                    "item_id": [index.items[i][0] for _, i in best],
                                    "similarity": [s for s, _ in best.values()],
                                    "word": [-w for _, w in best.values()]})
        del known, hashes
        release_memory()
    return run
