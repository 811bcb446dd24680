"""New user factors between two trainings, with the item factors left as they are.

With the item vectors v fixed, a user's vector is the solution of a ridge
regression: (sum of v v' + reg * n) u = sum of rating * v.  The sums are built
from each user's ratings in parts of bounded size, so a user with very many
ratings is shared between tasks, and only the sums of such users meet again.
Users are dealt to groups, and a group receives every vector that it needs once,
followed by its ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.operators.pair_products import Vectors
from reeltag.session import saved

RATINGS_PER_PART = 20_000
#: A group holds the vectors of the different items in so many ratings, on average.
RATINGS_PER_GROUP = 4_000_000
_VECTOR, _RATING = range(2)
_ROWS_AT_ONCE = 1000


def _runs(batches: Iterator[pa.RecordBatch], sums) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, parts, totals) of the runs of rows with equal user and part; a run may span batches."""
    held = None
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            b = batch.slice(at, _ROWS_AT_ONCE)
            keys = np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()], axis=1)
            starts = np.flatnonzero(np.append(True, (np.diff(keys, axis=0) != 0).any(axis=1)))
            totals, keys, parts = np.add.reduceat(sums(b), starts, axis=0), keys[starts], b.column(2).to_numpy()[starts]
            if held is not None and (held[0][0] == keys[0]).all():
                totals[0] += held[2][0]
            elif held is not None:
                yield held
            if len(keys) > 1:
                yield keys[:-1], parts[:-1], totals[:-1]
            held = keys[-1:], parts[-1:], totals[-1:].copy()
    if held is not None:
        yield held


def _solutions(totals: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """The vectors that solve the equations in ``totals``: matrix, right-hand side and number of ratings."""
    matrix = totals[:, :rank * rank].reshape(-1, rank, rank) + reg * totals[:, -1, None, None] * np.eye(rank)
    return np.linalg.solve(matrix, totals[:, rank * rank:-1, None])[:, :, 0]


def dealt_ratings(ratings: DataFrame, item_factors: DataFrame) -> tuple[DataFrame, int]:
    """The ratings with their group, preceded by every vector that a group needs, once; and the number of groups."""
    ratings = ratings.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    parts = F.ceil(F.count(F.lit(1)) / RATINGS_PER_PART).cast("int")
    # one user for every RATINGS_PER_PART ratings at most
    large = F.broadcast(ratings.groupBy("user_id").agg(parts.alias("parts")).where("parts > 1"))
    groups = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // RATINGS_PER_GROUP))
    rows = (ratings.join(large, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int"))
            .withColumn("group", F.pmod(F.xxhash64("user_id", "part"), F.lit(groups)).cast("int")))
    needed = rows.select("group", F.col("item_id").alias("id")).distinct().join(item_factors.select("id", "features"), "id")
    met = (needed.select("group", F.lit(_VECTOR).alias("kind"), "id", "features")
           .unionByName(rows.select("group", F.lit(_RATING).alias("kind"), F.col("item_id").alias("id"), "user_id", "part", "parts", "rating"),
                        allowMissingColumns=True))
    return met, groups


def solve_users(ratings: DataFrame, item_factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """(id, features) for every user of ``ratings(user_id, item_id, rating)`` with a rating of an item that has factors.

    ``item_factors`` is (id, features).  The result minimises the sum of squared
    errors plus ``reg`` times the number of ratings times the squared length.
    """
    met, groups = dealt_ratings(ratings, item_factors)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ratings of items that have vectors, with those vectors."""
        held, vectors = [], None
        for b in batches:
            cut = int(np.searchsorted(b.column("kind").to_numpy(), _RATING))
            if cut:
                held.append(b.slice(0, cut))
            if cut < len(b) and held:
                vectors = vectors or Vectors(held)
                own = b.slice(cut)
                at, known = vectors.places(own.column("id").to_numpy(zero_copy_only=False))
                for first in range(0, len(own), _ROWS_AT_ONCE):
                    here = np.flatnonzero(known[first:first + _ROWS_AT_ONCE]) + first
                    if len(here):
                        columns = [own.column(c).take(pa.array(here)) for c in ("user_id", "part", "parts", "rating")]
                        found = pa.FixedSizeListArray.from_arrays(pa.array(vectors.vectors[at[here]].ravel()), rank)
                        yield pa.RecordBatch.from_arrays([*columns, found], ["user_id", "part", "parts", "rating", "features"])

    def products(b: pa.RecordBatch) -> np.ndarray:
        v = b.column(4).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(b), rank)
        r = b.column(3).to_numpy(zero_copy_only=False)
        return np.concatenate([(v[:, :, None] * v[:, None, :]).reshape(len(b), -1), v * r[:, None], np.ones((len(b), 1))], axis=1)

    def result(keys, features, totals) -> pa.RecordBatch:
        none = [None] * len(keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(none if features is None else list(features.astype(np.float32)), pa.list_(pa.float32())),
             pa.array(none if totals is None else [t.tobytes() for t in totals], pa.binary())], ["id", "features", "sums"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, parts, totals in _runs(rated(batches), products):
            whole = parts == 1
            if whole.any():
                yield result(keys[whole], _solutions(totals[whole], rank, reg), None)
            if not whole.all():
                yield result(keys[~whole], None, totals[~whole])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, totals in _runs(batches, lambda b: np.stack([np.frombuffer(x.as_py()) for x in b.column(3)])):
            yield result(keys, _solutions(totals, rank, reg), None)

    schema = "id long, features array<float>, sums binary"
    dealt = met.repartitionById(groups, F.col("group")).sortWithinPartitions("kind", "user_id", "part")
    solved = saved(dealt.mapInArrow(first, schema), "user_solutions")
    shared = (solved.where("sums IS NOT NULL").select("id", F.lit(0).alias("part"), F.lit(0).alias("parts"), "sums")
              .repartition("id").sortWithinPartitions("id"))
    return solved.where("sums IS NULL").unionByName(shared.mapInArrow(second, schema)).select("id", "features")
