"""Licence scans on small made-up texts, against a plain search for every phrase at every word."""

from __future__ import annotations

import random
import re

import pytest

from experiment_analytics.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Texts with licence notices, made up for the test.
TEXTS = [None, "", " \n", "CC BY cc-by CC\nBY", "ccc by", "cc byte", "CC BY-NC 4.0", "The GNU General Public License, version 3. All rights reserved.",
         "all all rights rights reserved all rights reserved", "cc bÿ", "É cc by É", "general public\x00license", "Released under the MIT License.",
         "x " * 200_000 + "all rights reserved", "cc1 by 3cc by", "SPDX-License-Identifier: MIT OR GPL-2.0-only\nmore"]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_scan(text):
    words = WORD.findall(lowered(text or ""))
    places = [(i, label) for phrase, label in license_scan.COUNTED.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_counted_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["cc", "by", "General", "PUBLIC", "license", "all", "rights", "reserved", "é", "-", ", ", "\n", "cc by"]
    texts = TEXTS + ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {row.doc_id: row for row in license_scan.scan_licenses(docs.unionByName(docs)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == plain_scan(text), text
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(",")) | {""} and 0 <= got[i].score <= 1
    assert got[6].labels == "cc-by,cc-by-nc" and got[12].labels == "mit" and got[15].labels == "gpl,mit" and got[15].score == 0.1
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels", "restriction"), [
    ("MIT", {"mit"}, 0.1), ("MIT or GPL-3.0 and CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1), ("(MIT OR GPL-3.0) AND CC-BY-4.0", {"mit", "gpl", "cc-by"}, 0.2),
    ("GPL-2.0-only WITH Classpath-exception-2.0 */", {"gpl"}, 0.35), ("GPL-2.0 WITH x OR Own-1.0 AND MIT.", {"gpl", "own-1.0", "mit"}, 0.35),
    ("((MIT", {"mit"}, 0.1), ("MIT OR", {"mit"}, 0.1), ("MIT AND (", {"mit"}, 0.1), ("GPL-3.0) text", {"gpl"}, 0.7), ("Apache-2.0 see file", {"apache"}, 0.1)])
def test_expressions_follow_precedence(text, labels, restriction):
    assert license_scan.evaluate_expression(text) == (labels, pytest.approx(restriction))


@pytest.mark.parametrize("text", ["", " ", "OR MIT", "()", "*/", "("])
def test_text_without_an_expression_has_no_value(text):
    assert license_scan.evaluate_expression(text) is None
