"""File round trips, snapshot commits and streaming restarts on small built inputs.

Every line and file written here is made up for the test.
"""

import os

from pyspark.sql import functions as F

from reeltag.sources import delimited
from reeltag.sources.keyed_tables import KeyedTable
from reeltag.sources.snapshots import SnapshotTable
from reeltag.streaming import jobs


def test_delimited_users_quarantine(spark, tmp_out):
    path = os.path.join(tmp_out, "users")
    os.makedirs(path)
    with open(os.path.join(path, "u.txt"), "w", encoding="utf-8") as f:
        f.write("1|31|F| doctor |02139\n2||M||\nx|20|F|a|b\n|30|M|c|d\n3|40|f|\tnurse|9|extra\r\n")
    got = delimited.read_users(spark, path, os.path.join(tmp_out, "q"))
    rows = sorted(got.rows.collect())
    assert [tuple(r) for r in rows] == [(1, 31, "F", " doctor ", "02139"),
                                        (2, None, "M", None, None),
                                        (3, 40, "f", "\tnurse", "9")]
    q = sorted(tuple(r) for r in spark.read.parquet(os.path.join(tmp_out, "q")).collect())
    assert q == [("x|20|F|a|b", "bad_user_id"), ("|30|M|c|d", "missing_user_id")]


def test_latin1_items_keep_titles(spark, tmp_out):
    path = os.path.join(tmp_out, "items")
    os.makedirs(path)
    with open(os.path.join(path, "i.txt"), "wb") as f:
        f.write("7|Café Noir (1994)|01-Jan-1994||http://x|0|1\n8|Ordinary||\n".encode("latin-1"))
    rows = sorted(tuple(r) for r in delimited.read_items(spark, path).rows.collect())
    assert rows == [(7, "Café Noir (1994)", "01-Jan-1994"), (8, "Ordinary", None)]


def test_snapshot_commits_ignore_unfinished_versions(spark, tmp_out):
    t = SnapshotTable(spark, tmp_out + "/t")
    assert t.commit(spark.range(3)) == 1
    os.makedirs(tmp_out + "/t/v=2")  # a write that stopped before committing
    assert t.current_version() == 1 and t.read().count() == 3
    assert t.commit(spark.range(5)) == 2 and t.read().count() == 5


def test_item_stats_stream_resumes_without_double_counting(spark, tmp_out):
    src = tmp_out + "/src"
    a = spark.createDataFrame([(1, 10, 4.0, 5), (1, 10, 4.0, 5), (2, 10, 9.0, 6), (3, 11, 2.0, None)],
                              "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    b = spark.createDataFrame([(4, 10, 1.0, 3), (5, 12, 5.0, 8)],
                              "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    a.coalesce(1).write.parquet(src + "/part_a")
    out, ckpt = tmp_out + "/stats", tmp_out + "/ckpt"

    def run_once():
        stream = jobs.file_stream(spark, src + "/*", "*.parquet")
        return {r.item_id: (r.n, r.mean_rating, r.last_ts)
                for r in jobs.item_rating_stats(spark, stream, out, ckpt).collect()}

    assert run_once() == {10: (2, 4.0, 5), 11: (1, 2.0, None)}
    b.coalesce(1).write.parquet(src + "/part_b")
    want = {10: (3, 3.0, 5), 11: (1, 2.0, None), 12: (1, 5.0, 8)}
    assert run_once() == want
    assert run_once() == want  # nothing new: nothing counted twice


def test_small_updates_leave_other_parts_alone(spark, tmp_out):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(tmp_out + "/t/rows") for f in names if f.startswith("part-")}

    table = KeyedTable(spark, tmp_out + "/t", ["k"], parts=16)
    assert not table.exists()
    table.upsert(spark.range(500).selectExpr("id AS k", "'old' AS x"))
    first = files()
    change = spark.createDataFrame([(7, "new"), (900, None)], "k long, x string")
    for _ in range(2):
        table.upsert(change)
        again = KeyedTable(spark, tmp_out + "/t", ["k"])  # a later run need not know the number of parts
        want = {**{k: "old" for k in range(500)}, 7: "new", 900: None}
        assert sorted(tuple(r) for r in again.read().collect()) == sorted(want.items())
    assert first <= files() and len(files() - first) <= 4
    os.makedirs(tmp_out + "/t/rows/v=4/_part=3")  # an update that stopped half way
    table.upsert(change.where("k = 7"))
    assert table.read().count() == 501 and {r.k for r in table.read_near(change).collect()} >= {7, 900}


def test_predictions_in_two_batches_set_the_latest_category(spark, sf0001, tmp_out):
    base = spark.read.parquet(sf0001 + "/videocache.parquet").dropDuplicates(["url", "id"]).limit(40).checkpoint()
    ids = [r.id for r in base.select("id").distinct().orderBy("id").limit(3).collect()]
    names = spark.createDataFrame([(1, "sport"), (2, "cars")], "category_id int, name string")
    batches = [[(5, f"(1.0,{ids[0]})"), (6, f"(1.0,{ids[1]})")], [(9, f"(2.0,{ids[0]})"), (3, f"(2.0,{ids[1]})")]]
    for i, lines in enumerate(batches):
        spark.createDataFrame(lines, "line_no long, line string").coalesce(1).write.parquet(f"{tmp_out}/src/b{i}")
        stream = jobs.file_stream(spark, tmp_out + "/src/*", "*.parquet")
        got = jobs.prediction_updates(spark, stream, base, names, tmp_out + "/out", tmp_out + "/ckpt").collect()
    want = {(r.url, r.id): {ids[0]: "cars", ids[1]: "sport"}.get(r.id, r.category) for r in base.collect()}
    assert {(r.url, r.id): r.category for r in got} == want and len(got) == len(want)
