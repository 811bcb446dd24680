"""Recommender properties on a planted low-rank rating matrix built by the test."""

import math
import random
import time

import numpy as np
import pytest

from reeltag.operators import refresh


def planted(spark, n_users=40, n_items=30, rank=3, seed=7):
    rnd = random.Random(seed)
    u = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(n_users)]
    v = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(n_items)]
    rows = [(3_000_000_000 + a, b, float(sum(x * y for x, y in zip(u[a], v[b]))))
            for a in range(n_users) for b in range(n_items) if rnd.random() < 0.7]
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE")


def vectors(spark, n, size, seed, first=0):
    """Made-up vectors of very different lengths; every fourth copies the one before, and one is zero."""
    r = np.random.default_rng(seed)
    v = (r.normal(size=(n, size)) * r.pareto(2, size=(n, 1))).astype(np.float32)
    v[3::4] = v[2::4][:len(v[3::4])]
    v[n // 2] = 0
    ids = first + np.arange(n) * 7
    return ids, v.astype(float), spark.createDataFrame([(int(i), [float(x) for x in f]) for i, f in zip(ids, v)], "id long, features array<float>")


def test_refreshed_users_solve_their_regression(spark, monkeypatch):
    monkeypatch.setattr(refresh, "RATINGS_PER_PART", 40)  # shares the users with many ratings between tasks
    items, v, table = vectors(spark, 200, 4, 4)
    r = random.Random(6)
    rows = [(user, int(items[i]), float(r.randint(1, 5))) for user in range(30) for i in r.sample(range(200), 1 + user * 6)]
    ratings = spark.createDataFrame(rows + [(99, 12345, 3.0)], "user_id long, item_id long, rating double")
    got = {x.id: np.array(x.features) for x in refresh.solve_users(ratings, table, 4, 0.01).collect()}
    assert sorted(got) == list(range(30))
    for user, u in got.items():
        own = [(v[i // 7], rating) for who, i, rating in rows if who == user]
        matrix = sum(np.outer(x, x) for x, _ in own) + 0.01 * len(own) * np.eye(4)
        assert np.allclose(u, np.linalg.solve(matrix, sum(x * rating for x, rating in own)), rtol=1e-4, atol=1e-4)


def test_refresh_sends_a_vector_once_to_each_group(spark):
    items, _, table = vectors(spark, 20, 4, 4)
    rows = [(user, int(i), 3.0) for user in range(200) for i in items]
    met, groups = refresh.dealt_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), table)
    assert met.where("features IS NOT NULL").count() <= groups * len(items) < len(rows)
    assert met.where("user_id IS NOT NULL").count() == len(rows)


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def left_after(spark, before, seconds=20):
    """Shuffle files made since ``before`` that stay; Spark removes them in the background."""
    end = time.time() + seconds
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.2)
    return left
