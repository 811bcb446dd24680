"""Packing of tokenised documents into sequences of one length, with little padding.

Only the counts of piece lengths reach the driver: one number per length up to
the window.  Non-negative least squares finds how often each of many shallow
combinations of two or three lengths that fill a window exactly should occur.
The rounded counts are taken as far as pieces last, and what remains is packed
greedily, largest first.  The resulting plan says which ranks of each length go
where, and the pieces look up their places in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltag.llm.tokenization import WordEncoder, release_memory
from reeltag.session import saved

SWEEPS = 20
_THIRDS = 16


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``, end each text with ``end_id`` and cut it into pieces.

    Returns doc_id, start, length, ids (little-endian unsigned 32-bit numbers)
    and doc_tokens.  All pieces of a document but its last fill a window.
    A null text counts as empty and gives one piece with ``end_id`` alone.
    """
    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for b in (batch.slice(i, 500) for batch in batches for i in range(0, len(batch), 500)):
            owner, start, pieces, totals = [], [], [], []
            for n, ids in enumerate(encoder.encode(b.column("text").to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for i in range(0, len(ids), window):
                    owner.append(n)
                    start.append(i)
                    pieces.append(ids[i:i + window].tobytes())
                    totals.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                 pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])
        del encoder
        release_memory()

    return source.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long")


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths (0 for none) that fill ``window``: all pairs, and triples around common lengths."""
    lengths = np.flatnonzero(present)
    pairs = [(a, window - a, 0) for a in lengths if a <= window - a and present[window - a]]
    firsts = lengths[np.argsort(-present[lengths], kind="stable")[:_THIRDS]]
    triples = {tuple(sorted((int(a), int(b), int(window - a - b)), reverse=True))
               for a in firsts for b in lengths if window - a - b > 0 and present[window - a - b]}
    return np.array(pairs + sorted(triples), dtype=np.int64).reshape(-1, 3)


def repeat_counts(present: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """How often each combination should occur: non-negative least squares by coordinate descent."""
    left = present.astype(float).tolist()
    parts = [[int(x) for x in combo if x] for combo in combos]
    squares = [sum(c.count(x) for x in c) for c in parts]
    counts = [0.0] * len(parts)
    for _ in range(SWEEPS):
        for j, combo in enumerate(parts):
            old = counts[j]
            new = max(0.0, old + sum([left[x] for x in combo]) / squares[j])
            if new != old:
                counts[j] = new
                for x in combo:
                    left[x] -= new - old
    return np.array(counts)


def packing_plan(present: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences have each; every piece counted in ``present`` is used once."""
    left = present.astype(np.int64).copy()
    plan = []

    def take(pattern: list[int], wanted: int) -> None:
        lengths, uses = np.unique(pattern, return_counts=True)
        n = min(wanted, int((left[lengths] // uses).min()))
        if n > 0:
            left[lengths] -= n * uses
            plan.append((pattern, n))

    take([window], int(left[window]))
    combos = combinations(left[:window], window)
    counts = np.floor(repeat_counts(left[:window], combos)).astype(np.int64)
    for j in np.argsort(-counts, kind="stable"):
        if counts[j]:
            take([int(x) for x in combos[j] if x], int(counts[j]))
    while left.any():
        space, pattern, free = window, [], left.copy()
        while (fitting := np.flatnonzero(free[:space + 1])).size:
            length = int(fitting[-1])
            many = min(int(free[length]), space // length)
            pattern += [length] * many
            free[length] -= many
            space -= many * length
        take(pattern, int(left.max()))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces(length, ...)``; other columns pass through.

    Lengths lie between 1 and ``window``.  Offsets in a sequence leave no gap, and
    no sequence is longer than ``window``.  No rows give no rows.
    """
    dealt = saved(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    counts = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "piece_counts")
    present = np.zeros(window + 1, dtype=np.int64)
    for r in before.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        present[r["length"]] = r["n"]

    slots, sequence, used = [], 0, np.zeros(window + 1, dtype=np.int64)
    for pattern, n in packing_plan(present, window):
        offset = 0
        for length in pattern:
            slots.append((length, int(used[length]), sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    table = pd.DataFrame(slots, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])
    length, rank, first, offsets = (table[c].to_numpy(np.int64) for c in table)
    keys = length * (int(present.max()) + 1) + rank
    scale = int(present.max()) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, lengths.to_numpy() * scale + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first[at] + ranks.to_numpy() - rank[at], "offset": offsets[at]})

    within = Window.partitionBy("_part", "length").orderBy("doc_id", "start")
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before.select("length", "_part", "_before"), ["length", "_part"])
              .withColumn("_place", place("length", F.col("_before") + F.col("_rank"))))
    return ranked.select(*pieces.columns, "_place.*")
