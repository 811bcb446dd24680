"""Licence notices by version, and fingerprints of texts without ASCII marks.  All texts are made up for the tests."""

import random
import re

import pytest

from reeltag.llm import license_scan, text_fingerprints

NOTICES = {
    "Subject to the Mozilla Public License Version 1.1 (the License)": {"mpl-1.1"},
    "the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
    "Creative Commons Attribution-NonCommercial 4.0 International": {"cc-by-nc"},
    "under a Creative Commons Attribution 4.0 International License": {"cc-by"},
    "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
    "of the License, or (at your option) any later version.": {"gpl", "gpl-3.0"},
    "the GNU General Public License as published by the Free Software Foundation; version 2.": {"gpl", "gpl-2.0"},
    "GNU Lesser General Public License version 2.1": {"gpl", "lgpl", "lgpl-2.1"},
    "Licensed under the Apache License, Version 2.0": {"apache", "apache-2.0"},
    "The Apache License. Version 1.1": {"apache"},
    "a general license for the public, version 3": set(),
}


def test_versions_are_told_apart(spark):
    rows = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in license_scan.find_notices(rows).collect()}
    assert found == dict(enumerate(NOTICES.values()))


def test_names_match_a_plain_search(spark):
    r = random.Random(4)
    vocabulary = ["MIT", "license", "License", "apache", "general", "public", "gnu", "2", "é", "version"]
    texts = [r.choice([" ", "-", ", "]).join(r.choices(vocabulary, k=r.randint(0, 60))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = {n.label: n.phrase.split() for n in license_scan.NAMES}
    for row in license_scan.find_notices(rows).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        want = [(label, i) for label, p in names.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        assert row.n_words == len(words)
        assert sorted((m.label, m.place) for m in row.matches if m.label in names) == sorted(want)


@pytest.mark.parametrize("gap", ["。", "！", "", " "])
def test_edited_texts_of_any_script_stay_alike(spark, gap):
    r = random.Random(5)
    letters = "天地人山水火木金土日月星的了是在" if gap != " " else "abcdefghijklmnopqrstuvwxyze"
    texts = [gap.join("".join(r.choices(letters, k=r.randint(5, 30))) for _ in range(200)) for _ in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = text_fingerprints.edited_fingerprints(rows).collect()
    assert all(x.near_edited > 0.4 and x.near_edited > x.near_next + 0.2 for x in got)
