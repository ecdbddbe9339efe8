"""Divergence of sources against a plain count of every term of every pair, on made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from experiment_analytics.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, term string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_divergence(rows, top):
    """The same by trying every kept term on every pair of sources."""
    counts, docs, groups = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    for text, lang, source in rows:
        terms = [lowered(t) for t in TERM.findall(text or "")]
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = sum((counts[g] for g in groups if g[0] == lang), collections.Counter())

        def share(own, kept=kept):
            total = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // (total + len(kept)) for t in kept}
        everywhere = share(whole)
        for one in (g for g in groups if g[0] == lang):
            p = share(counts[one])
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), g[1].encode()) for g in groups if g[0] == lang and g != one
                     for q in [share(counts[g])]]
            terms = [(-((p[t] - everywhere[t]) ** 2 // everywhere[t]), t.encode()) for t in kept if counts[one][t] and p[t] > everywhere[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(*one, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def made_up_rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in ("", "Z", "é", "ß", "日")]
    rows = [(" ".join(rng.choice(words[:rng.randrange(1, 100)]) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr"]), f"s{rng.randrange(7)}")
            for _ in range(300)]
    rows += [("don't 3stop_it A b É é", "en", None), (None, None, "x"), ("", None, None), ("one two three", "de", "x"), (None, "de", "y")]
    return rows + [("same same text", "en", "s1")] * 5 + [("word " * 20_000, "fr", "s1")]


@pytest.mark.parametrize("bunch", [2, 32])
def test_divergence_matches_a_plain_count(spark, monkeypatch, bunch):
    monkeypatch.setattr(source_divergence, "BUNCH", bunch)  # a small one makes sources meet in several groups
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "own") for i, row in enumerate(rows)], DOCS).repartition(3)
    got = source_divergence.source_divergence(docs, top_terms=10).collect()
    assert {tuple(row) for row in got} == plain_divergence(rows, 10) and len(got) == len(set(got))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, totals = [0, 7, 10 ** 12, 3 * 10 ** 14], [1, 9, 10 ** 12 + 5, 10 ** 15]
    assert source_divergence.shares(np.array(counts), np.array(totals)).tolist() == [1 + 10 ** 9 * (c + 1) // t for c, t in zip(counts, totals, strict=True)]
