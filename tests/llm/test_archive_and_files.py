"""Revisits of records without an address, the order of token files, and the memory of workers.  All rows are made up for the tests."""

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reeltag.llm import revisits, simhash_dedup, span_dedup, token_files
from reeltag.llm.tokenization import tokenizer_path
from tests.test_recommend import shuffle_files


def test_bodies_are_packed_on_their_way_to_revisits(spark):
    # made-up bodies: digits that repeat no run, one empty text and one that is missing
    r = random.Random(1)
    bodies = ["".join(r.choices("0123456789abcdef", k=20_000)) for _ in range(50)] + ["", "ähm 🎬", None]
    rows = [(2 * i + again, f"http://a/{i}", 10 * (1 + again), bool(again), None if again else b) for i, b in enumerate(bodies) for again in (0, 1)]
    records = spark.createDataFrame(rows, "record_id long, url string, at long, is_revisit boolean, body string").select(
        "*", F.timestamp_seconds("at").alias("ts"), F.lit(None).cast("string").alias("etag"),
        F.lit(None).cast("string").alias("last_modified"), F.create_map().cast("map<string,string>").alias("headers"))
    before, most = shuffle_files(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        resolved = revisits.resolve_revisits(records)
        got = {x.record_id: x.body for x in resolved.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert got == {2 * i + 1: b for i, b in enumerate(bodies)}
    sent = sum(os.path.getsize(f) for f in shuffle_files(spark) - before if os.path.exists(f))
    assert 0 < sent < 0.8 * sum(len(b or "") for b in bodies)


def test_revisits_without_address_stay_missing(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    rows = [(i, None if i % 3 else "http://a.example/x", day(i), i % 2 == 1, None, None, None, None if i % 2 else f"body {i}") for i in range(12)]
    records = spark.createDataFrame(rows, "record_id long, url string, ts timestamp, is_revisit boolean, etag string, "
                                          "last_modified string, headers map<string,string>, body string")
    got = {r.record_id: (r.outcome, r.response_id, r.body) for r in revisits.resolve_revisits(records).collect()}
    assert got == {i: ("resolved", i - 3, f"body {i - 3}") if i % 3 == 0 else ("missing", None, None) for i in range(1, 12, 2)}


def test_token_files_follow_the_ids(spark, tmp_out):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', int(id % 7) * int(id / 300))").alias("text"))
    token_files.write_token_files(docs.repartition(5), tmp_out + "/tokens", tokenizer_path())
    files = (spark.read.parquet(tmp_out + "/tokens/blocks").withColumn("file", F.input_file_name())
             .groupBy("file").agg(F.min(F.array_min("doc_ids")).alias("first"), F.max(F.array_max("doc_ids")).alias("last")))
    spans = [(r["first"], r["last"]) for r in files.orderBy("file").collect()]
    assert len(spans) > 1 and np.all(np.diff(np.ravel(spans)) > 0)


@pytest.mark.parametrize("module, step", [(simhash_dedup, simhash_dedup.near_duplicate_groups), (span_dedup, span_dedup.sentence_runs),
                                          (span_dedup, span_dedup.remove_repeated_passages)])
def test_workers_give_memory_back_after_each_task(spark, monkeypatch, tmp_path, module, step):
    stages = tmp_path / "stages"
    stages.mkdir()
    monkeypatch.setattr(module, "release_memory", lambda: (stages / str(TaskContext.get().stageId())).touch())
    docs = spark.createDataFrame([(i, "one two three four. " * 9) for i in range(4)], "doc_id long, text string")
    step(docs).collect()
    assert len(list(stages.iterdir())) >= (2 if step is span_dedup.remove_repeated_passages else 1)
