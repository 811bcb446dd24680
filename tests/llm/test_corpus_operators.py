"""Corpus operators on small invented texts, against brute force, exact round trips or held-out rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reeltag.llm import (decontamination, language_id, license_scan, quality_model, revisits, sequence_packing,
                         simhash_dedup, span_dedup, text_fingerprints, token_files)
from reeltag.llm.tokenization import WordEncoder, tokenizer_path

SYLLABLES = {"aa": "ka to ri mu se".split(), "bb": "zop wex quif".split()}


def invented(seed, words, lang="aa"):
    """Made-up prose: random words of made-up syllables, with a full stop after every tenth."""
    r = random.Random(seed)
    text = ["".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) + str(r.randint(0, 9)) * (r.random() < .1) for _ in range(words)]
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(text))


@pytest.fixture(scope="module")
def docs(spark):
    base = [invented(i, 80) for i in range(20)]
    texts = base + base[:3] + [base[4] + " extra", None, "", " \t", "one", "Größe, été! 12", "a b " * 3000, "...", base[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base[5], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_near_duplicates_match_all_pairs(docs, empty):
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    prints = [(r.doc_id, r.fingerprint) for r in got]
    root = list(range(len(got)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                root[top(i)] = top(j)
    for i, r in enumerate(got):
        ids = [d for j, (d, _) in enumerate(prints) if top(j) == top(i) and d is not None]
        assert r.component_id == min(ids, default=None)
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_links_are_complete_for_other_distances(spark):
    r = random.Random(3)
    centre = r.getrandbits(64)
    values = {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for _ in range(60)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (1, 3, 5):
        got = {(x.a, x.b) for x in simhash_dedup.fingerprint_links(table, most).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most}


def test_licence_notices(spark, empty):
    texts = ["Released under the MIT License. mit-license", "GNU General\nPublic License, version 3", None, "license mit"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, sorted((m.label, m.place, round(m.coverage, 2)) for m in r.matches))
             for r in license_scan.find_notices(rows).collect()}
    assert found[0] == (7, [("mit", 3, 1.0), ("mit", 5, 0.4)])
    assert found[1] == (6, [("gpl", 1, 0.57), ("gpl-3.0", 0, 0.67)])
    assert found[2] == (0, []) and found[3] == (2, [])
    assert license_scan.find_notices(empty).count() == 0


def test_tokens_survive_files_and_packing(spark, docs, empty, tmp_out):
    plain = Tokenizer.from_file(tokenizer_path())
    rows = docs.where("doc_id IS NOT NULL").orderBy("doc_id").collect()
    ids = [plain.encode(r.text or "", add_special_tokens=False).ids for r in rows]
    token_files.write_token_files(docs, tmp_out + "/tokens", tokenizer_path())
    read = {r.doc_id: r for r in token_files.read_token_files(spark, tmp_out + "/tokens").collect()}
    start = read[0].start
    for r, expected in zip(rows, ids):
        assert np.frombuffer(read[r.doc_id].ids, "<u4").tolist() == expected + [2]
        assert read[r.doc_id].start == start
        start += len(expected) + 1
    packed = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, tokenizer_path(), window=64), 64).toPandas()
    own = packed[packed.doc_id.notna()].sort_values(["doc_id", "start"]).groupby("doc_id").ids.sum()
    assert [np.frombuffer(own[r.doc_id], "<u4").tolist() for r in rows] == [e + [1] for e in ids]
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    token_files.write_token_files(empty, tmp_out + "/none", tokenizer_path())
    assert token_files.read_token_files(spark, tmp_out + "/none").count() == 0
    assert sequence_packing.pack_pieces(sequence_packing.token_pieces(empty, tokenizer_path())).count() == 0


def test_word_encoder_equals_whole_text_encoding():
    encoder = WordEncoder(tokenizer_path(), limit=5)
    texts = ["Don't 12,3 <|ENDOFTEXT|>", "a<|endoftext|>b", "é é İ ΣΑΣ ß", "x y　z \x1c", "中文 字", "l'été!?s"]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for t in texts for x in encoder.encode([t])] == expected


def test_blocks_decode_from_any_place():
    ids = np.random.default_rng(1).zipf(1.3, 300_000).clip(0, 40_000).astype(np.uint32)
    table = token_files.FrequencyTable(*np.unique(ids, return_counts=True))
    block = token_files.encode_block(ids, table) | {"n_tokens": len(ids)}
    for first, end in ((0, None), (7, 9), (140_000, 290_001), (299_999, 300_000), (5, 5)):
        assert (token_files.decode_block(block, table, first, end) == ids[first:end]).all()


def test_languages_are_learned_and_switches_found(spark, empty):
    rows = [(i, invented(i, 40, lang), lang) for i in range(60) for lang in ("aa", "bb")] + [(900, None, None), (901, "12 !", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(language_id.training_runs(table.where("doc_id < 30")))
    got = language_id.predict(table, model).collect()
    assert all(r.lang_pred == r.lang for r in got if 30 <= r.doc_id < 900)
    assert {r.lang_pred for r in got if r.doc_id >= 900} == {"und"} and all(0 <= r.score <= 1 for r in got)
    words = language_id.split_words(invented(1, 20, "aa")) + language_id.split_words(invented(2, 20, "bb"))
    chances, _ = language_id.forward_backward(language_id.emissions(words, model), np.array([len(words)]), model.transitions)
    assert (chances.argmax(axis=1) == np.arange(len(words)) // (len(words) / 2)).mean() > 0.9
    nothing = language_id.train(language_id.training_runs(empty))
    assert {r.lang_pred for r in language_id.predict(table, nothing).collect()} == {"und"}


def test_unlabelled_documents_are_kept_if_they_have_letters(spark):
    texts = [invented(1, 40), "中文", "12 !", "", None]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == {0, 1}


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(5)
    scores, step = r.normal(size=(5, 2)), r.normal(size=(2, 2))
    got, _ = language_id.forward_backward(scores, np.array([4, 1]), step)
    weights = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        w = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(step[a, b] for a, b in zip(path, path[1:])))
        weights[range(4), path] += w
    assert np.allclose(got[:4], weights / weights.sum(axis=1, keepdims=True))


def test_repeated_passages_stay_once(spark, empty):
    passage = invented(77, 60)
    texts = [invented(1, 50) + " " + passage, "intro words " + passage + " " + invented(2, 40), invented(3, 90), None, "", "a. b. c. " * 4]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed_chars int")
    got = {r.doc_id: r.text for r in span_dedup.remove_repeated_passages(rows).collect()}
    assert {i: got[i] for i in (0, 2, 3, 4, 5)} == {i: texts[i] for i in (0, 2, 3, 4, 5)}
    assert len(got[1].split()) <= 50 and got[1].endswith(invented(2, 40)[-100:])
    assert span_dedup.remove_repeated_passages(empty).count() == 0


def test_long_passages_are_cut_wherever_they_stand(spark):
    r = random.Random(4)

    def unpunctuated(n):
        return [str(r.randint(0, 9999)) for _ in range(n)]

    def unspaced(n):
        # random Chinese characters, made up for this test
        return [chr(r.randint(0x4e00, 0x9fa5)) + "。" * (r.random() < .05) for _ in range(n)]
    rows = []
    for make, gap in ((unpunctuated, " "), (unspaced, "")):
        for _ in range(100):
            passage = make(51)
            rows += [(len(rows) + i, gap.join(make(r.randint(0, 40)) + passage + make(r.randint(0, 40)))) for i in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {x.doc_id: x.removed_chars for x in span_dedup.remove_repeated_passages(table).collect()}
    assert all((cut[i] >= 24) == (i % 2 == 1) for i in cut) and len(cut) == 400


def test_fingerprints_add_up_and_follow_order(spark, docs):
    pair = spark.createDataFrame([("One two. Three four. Five", "Five. One two. Three four.", "Three four", "One two\nFive")],
                                 "a string, b string, part string, rest string")
    for c in ("a", "b", "part", "rest"):
        pair = text_fingerprints.with_fingerprint(pair, c, "f_" + c)
    same = pair.select(F.col("f_a") == F.col("f_b"), text_fingerprints.combine(F.col("f_rest"), F.col("f_part")) == F.col("f_a"),
                       text_fingerprints.combine(F.col("f_a"), F.col("f_part"), -1) == F.col("f_rest")).first()
    assert all(same)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id IS NOT NULL").collect()), reverse=True)
    got = {r.doc_id: r for r in text_fingerprints.edited_fingerprints(docs.where("doc_id IS NOT NULL")).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        assert got[i].edited == text[:len(text) - cut] + following[:cut]
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1


def test_likeness_of_texts_that_differ_by_many_paragraphs(spark):
    rows = [(2, "\n".join(f"line {i:06}" for i in range(60_000))), (1, "A short text.")]
    got = {r.doc_id: r for r in text_fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert abs(got[2].near_edited - 0.8) < 0.1 and got[2].near_next < 0.2


def test_revisits_take_the_latest_earlier_response(spark):
    def row(i, url, minute, revisit, etag, body=None):
        return i, url, f"2024-01-01 00:{minute:02}:00", revisit, etag, None, {"date": str(minute), "content-length": "9"}, body
    rows = [row(0, "http://www.A.org/x/", 1, False, "e1", "old"), row(1, "https://a.org/x#top", 5, False, "e2", "new"),
            row(2, "http://a.org/x", 5, True, 'W/e1'), row(3, "http://a.org/x", 6, True, "e2"),
            row(4, "http://a.org/x", 7, True, "e9"), row(5, "http://b.org/", 7, True, "e9"), row(6, None, 7, True, None)]
    table = spark.createDataFrame(rows, "record_id long, url string, ts string, is_revisit boolean, etag string, "
                                        "last_modified string, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("ts", F.to_timestamp("ts"))).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 0, "old"), 3: ("resolved", 1, "new"), 4: ("changed", 1, None), 5: ("missing", None, None), 6: ("missing", None, None)}
    assert got[3].headers == {"date": "6", "content-length": "9"}


def test_benchmark_items_are_found_exactly_and_nearly(spark, empty):
    item = invented(50, 45)
    changed = item.split()
    changed[0] = "other"
    texts = [invented(1, 70) + " " + item.upper() + " " + invented(2, 30), " ".join(changed), invented(3, 100), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.word) for r in decontamination.find_items(rows, benchmark).collect()}
    assert got == {(0, 9): (1.0, 70), (1, 9): (round(40 / 42, 3), 0)}
    assert decontamination.find_items(rows, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_quality_model_is_a_distribution_and_keeps_trusted_prose(spark, empty):
    grams, numbers, lengths = quality_model.text_grams(["abcab", None, "abd", "Größe"])
    counts = spark.createDataFrame(list(zip(grams, np.bincount(numbers).tolist())), "gram string, count long")
    table, unseen = quality_model.kneser_ney(counts)
    rows = table.collect()
    own, ahead = [{r.gram: r.weight for r in rows if r.ahead == which} for which in (False, True)]
    # the last letter stands for all that the model has not seen
    chances = [[np.exp(quality_model.log_chance(g[:-1] + c, own, ahead) + unseen) for c in "abcdGröße@"] for g in [*grams, "zzzzz", "zzzab"]]
    assert lengths.tolist() == [5, 0, 3, 5] and np.allclose(np.sum(chances, axis=1), 1, atol=1e-4)
    rows = [(i, invented(i, 60), "aa") for i in range(80)] + [(100, "@@## QQ!! " * 20, "aa"), (101, None, None), (102, "", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.accepted for r in quality_model.classify_quality(table, table.where("doc_id < 40")).collect()}
    assert sum(got[i] for i in range(40, 80)) >= 34 and not any(got[i] for i in (100, 101, 102))
    assert quality_model.classify_quality(empty, empty).count() == 0


def test_quality_model_tells_capitals_digits_and_letters_apart(spark):
    def swapped(text):
        return text.translate(str.maketrans("AE12", "EA21"))
    r = random.Random(6)
    texts = [" ".join(r.choices(["ABED", "E12A", "KA1", "2ET1"], k=60)) for _ in range(60)]
    rows = [(i, t, "aa") for i, t in enumerate(texts)] + [(100 + i, swapped(t), "aa") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {x.doc_id: x.accepted for x in quality_model.classify_quality(table, table.where("doc_id < 40")).collect()}
    assert sum(got[i] for i in range(40, 60)) >= 15 and not any(got[i] for i in got if i >= 100)


def test_checksum_guards_blocks():
    block = token_files.encode_block(np.arange(50, dtype=np.uint32), token_files.FrequencyTable(np.arange(50), np.ones(50)))
    damaged = block | {"words": block["words"][:-1] + bytes([block["words"][-1] ^ 1])} if block["words"] else block | {"states": b""}
    assert token_files.block_checksum(damaged) != token_files.block_checksum(block)
    assert zlib.crc32(b"") == 0 and os.path.exists(tokenizer_path())
