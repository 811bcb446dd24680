"""Rating hygiene, dense numbering, sketches and histograms on small built inputs."""

import collections
import math

from pyspark.sql import functions as F

from reeltag.operators import features, profile, ratings, sketches

ROWS = [  # user, item, rating, ts
    (1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 10, 5.0, 90),
    (1, 11, None, 5), (1, 11, 3.0, None), (1, 11, 2.0, None), (2, 10, 10.0, 50),
    (2, 12, 0.0, 60), (2, 12, 3.0, 60), (2, 12, 4.0, 60), (3, 99, 5.0, 1), (9, 10, 1.0, 7),
]


def test_current_ratings_brute_force(spark):
    df = spark.createDataFrame(ROWS, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    got = {(r.user_id, r.item_id): (r.rating, r.ts, r.n_events)
           for r in ratings.current_ratings(df).collect()}
    groups = collections.defaultdict(list)
    for u, i, r, t in ROWS:
        if r is not None and 1 <= r <= 5:
            groups[(u, i)].append((t is not None, t or 0, r, t))
    want = {k: (max(v)[2], max(v)[3], len(v)) for k, v in groups.items()}
    assert got == want


def test_merge_is_idempotent_and_equals_full_dedupe(spark):
    df = spark.createDataFrame(ROWS, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    base = ratings.current_ratings(df.where("ts < 60 OR ts IS NULL"), with_events=False)
    inc = df.where("ts >= 60")
    once = ratings.merge_current(base, inc)
    twice = ratings.merge_current(once, inc)
    full = ratings.current_ratings(df, with_events=False)
    assert sorted(once.collect()) == sorted(full.collect()) == sorted(twice.collect())


def test_validate_marks_one_copy_valid(spark, monkeypatch):
    monkeypatch.setattr(ratings, "COPY_CHUNK", 2)  # force several chunks per copy group
    df = spark.createDataFrame(ROWS, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    users = spark.createDataFrame([(1,), (2,), (9,)], "user_id BIGINT")
    items = spark.createDataFrame([(10,), (11,), (12,)], "item_id BIGINT")
    got = ratings.validate_ratings(df, users, items).collect()
    assert len(got) == len(ROWS)
    reasons = collections.Counter(r.reason for r in got)
    assert reasons == {None: 5, "duplicate": 2, "null_rating": 1, "null_ts": 2,
                       "bad_rating": 2, "unknown_user": 1}
    assert all(r.valid == (r.reason is None) for r in got)


def test_dense_index_and_global_rank_survive_repartitioning(spark):
    words = [f"w{i % 37:03d}" for i in range(500)] + [None]
    df = spark.createDataFrame([(w,) for w in words], "w STRING").repartition(7)
    idx = {r.w: r.i for r in features.dense_index(df, "w", "i", num_partitions=5).collect()}
    assert idx == {w: n for n, w in enumerate(sorted({w for w in words if w}))}
    ranked = features.global_rank(spark.range(0, 1000).repartition(9),
                                  [F.col("id").desc()], "rank", num_partitions=4).collect()
    assert sorted((r.rank, r.id) for r in ranked) == [(k + 1, 999 - k) for k in range(1000)]


def test_histogram_bins_and_density(spark):
    vals = [7, 8, 73, 73, 40, None, 7]
    df = spark.createDataFrame([(v,) for v in vals], "x INT")
    rows = profile.equal_width_histogram(df, "x", 20).orderBy("bin").collect()
    assert len(rows) == 20 and sum(r.n for r in rows) == 6
    assert rows[-1].n == 2 and rows[0].n == 3
    assert math.isclose(sum(r.density * (r.hi - r.lo) for r in rows), 1.0)
    one = profile.equal_width_histogram(spark.createDataFrame([(5,)], "x INT"), "x", 4).collect()
    assert sorted((r.lo, r.hi, r.n) for r in one)[0][0] == 4.5


def test_heavy_hitters_bounds(spark):
    # 40% item 1, 1.2% item 2, 0.85% item 3, the rest spread thin.
    n = 20000
    items = [1] * 8000 + [2] * 240 + [3] * 170 + [1000 + i % 3000 for i in range(n - 8410)]
    df = spark.createDataFrame([(i,) for i in items], "item_id BIGINT").repartition(4)
    got = {r.item_id: r.approx_count for r in sketches.heavy_hitters(df, "item_id").collect()}
    exact = collections.Counter(items)
    assert 1 in got and 2 in got and 3 not in got
    for k, c in got.items():
        assert exact[k] <= c <= exact[k] + 0.001 * n
