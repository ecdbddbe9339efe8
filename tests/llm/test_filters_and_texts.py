"""URL filters, exact copies, page texts and quality on small made-up rows, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest

from experiment_analytics.llm import exact_dedup, html_content, quality_crf, quality_rules, queries, url_filters

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, size string, keep_id string"


def test_longest_site_rule_decides(spark):
    urls = ["http://a.example.net/en/1", "https://X.EXAMPLE.net/EN/1", "http://example.com/de/", "http://notexample.com/de/x",
            "http://b.org/fr/x?y", "http://b.org?x", "http://foo.net", "http://foo.net/", "no address", "", None,
            "x://y://example.com/de/", "http://free-bets.example.com/x", "http://alphabets.example.com/x", "http://foo.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as rule")
    rules = [*queries.SITE_RULES, *url_filters.DEFAULT_RULES]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.example.net", "/EN/1", "net/", "block"),
        ("example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/x", None, "allow"),
        ("b.org", "/fr/x", "org/fr/", "allow"), ("b.org", "", None, "allow"), ("foo.net", "", None, "allow"),
        ("foo.net", "/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("y:", "//example.com/de/", None, "allow"), ("free-bets.example.com", "/x", "bets", "block"),
        ("alphabets.example.com", "/x", None, "allow"), ("foo.net", "/", "net/", "block")]
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filters.judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)


def test_url_verdicts_match_all_rules_tried_on_all_urls(spark):
    rng = random.Random(8)
    names, ends = ["news", "bets", "free-bets", "ads", "x", "shop1"], ["com", "net", "org"]
    paths = ["", "/", "/en/", "/en/a", "/end", "/de", "/de/bets", "/EN/"]

    def site():
        return ".".join(rng.choice(names) for _ in range(rng.choice([0, 1, 1, 2]))) + "." + rng.choice(ends)
    rules = [url_filters.site_rule(rng.choice(["allow", "block"]), site().strip(".") + rng.choice(paths)) for _ in range(120)]
    rules = list({rule.name: rule for rule in rules}.values()) + [url_filters.word_rule("block", words) for words in ("bets", "free bets", "ads")]
    rules.append(url_filters.UrlRule("long", "block", "^.{18,}", (), 0))  # has no token to be found by
    urls = [f"http://{site().strip('.')}{rng.choice(paths)}" for _ in range(400)] + [None, "", "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    expected = {}
    for i, url in enumerate(urls):
        address = (url or "").partition("://")[2]
        fitting = [rule for rule in rules if re.search(rule.pattern, address)]
        best = max(fitting, key=lambda r: (r.rank, len(r.name), r.name), default=None)
        expected[i] = (best.name, best.verdict) if best else (None, "allow")
    assert len({name for name, _ in expected.values()}) > 30
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules], url_filters.RULES_SCHEMA)
    for given in (rules, table):
        assert {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, given).collect()} == expected


def test_exact_copies_match_a_dictionary(spark):
    texts = ["a b", "ab", "a\tb ", None, "", " \n", "é\u00a0", "é", "ab" * 50_000, "a b" * 50_000, "A b"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(plain.encode()).hexdigest())
                for plain, g in groups.items() for _, i in g}
    docs = spark.createDataFrame(rows, DOCS)
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


# A made-up page with parts around its article.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div id="header"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies, as you know.</div><article><h1>Big &amp; small</h1><p>One  long line<br>of <b>text</b>, to read.
<p>Two &eacute;t&eacute;.<form><label>Name</label></form><div class=ad>Buy this now, please.</div></article>
<section id="comments"><p>Great post, thanks for writing it.</p></section><footer>(c) us</footer>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<p unclosed"), (5, "u", PAGE)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = {r.page_id: (r.text, r.n_chars) for r in html_content.extract_main_text(pages).collect()}
    text = "Big & small\nOne long line of text, to read.\nTwo été."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: (text, len(text))}
    assert html_content.extract_main_text(pages.limit(0)).count() == 0


def test_boilerplate_within_a_line_ends_at_its_end_tag():
    # A made-up article.
    share = '<span class="share"><span>Share</span> this</span>'
    page = (f"<article><h1>A title</h1>{share}<p>The first paragraph, long enough to read.</p>"
            f"<p>The second one starts here, {share} and it goes on after that.</p><a class=ad href=x>Buy</a><p>The last one, at the end.</p></article>")
    assert html_content.main_text(page).split("\n") == [
        "A title", "The first paragraph, long enough to read.", "The second one starts here,", "and it goes on after that.", "The last one, at the end."]


def test_names_of_a_whole_page_do_not_hide_its_text():
    # Made-up pages.
    text = "<h1>A title</h1><p>One paragraph, long enough to read.</p><p>And a second one, as long as that.</p>"
    around = '<div class="share-buttons"><p>Tell all of your friends, now.</p></div>'
    for page in (f'<body class="has-sidebar"><article class="post category-social">{text}</article>{around}</body>',
                 f'<body class="sidebar"><main id="comments"><div class="social-story no-comments">{text}</div></main>{around}</body>'):
        assert html_content.main_text(page).split("\n") == ["A title", "One paragraph, long enough to read.", "And a second one, as long as that."]


@pytest.mark.parametrize("start", [
    '<article title="The hidden cost of tea">', '<article data-style="display: none" data-x=\'hidden\'>', '<form action="/"><input type="hidden" name="state"><article>'])
def test_values_and_frames_do_not_hide_an_article(start):
    # A made-up article.
    text = "<h1>A title</h1><p>One paragraph, long enough to read.</p><p>And a second one, as long as that.</p>"
    page = f'<body>{start}{text}<p hidden>Not shown, whatever it says.</p><p class="note hidden">Nor this, to be sure.</p><p style="display:none">Nor that, of course.</p>'
    assert html_content.main_text(page).split("\n") == ["A title", "One paragraph, long enough to read.", "And a second one, as long as that."]


def test_time_grows_with_the_number_of_blocks():
    cells = "".join(f"<tr><td>{i}</td><td>Cell {i} has some text, to read.</td></tr>" for i in range(20_000))
    start = time.process_time()
    assert "Cell 7 has some text" in html_content.main_text(f"<article><h1>Rows</h1><table>{cells}</table></article>")
    assert html_content.main_text(f"<div><table>{cells}</table></div>") is not None
    assert time.process_time() - start < 60


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(3)
    for _ in range(40):
        n = int(rng.integers(1, 8))
        costs = rng.uniform(0, 3, (2, n))
        edges = {(i, j): float(rng.uniform(0, 2)) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(labels):
            own = sum(costs[0 if on else 1][i] for i, on in enumerate(labels))
            return own + sum(c for (i, j), c in edges.items() if labels[i] != labels[j])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_content.minimum_cut(costs[0], costs[1], edges)) == pytest.approx(best)


def test_statistics_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab#|\n") + rng.choice("xy!\n") for _ in range(n)) for n in (0, 1, 4, 5, 6, 30, 200, 3000)]
    texts += [None, "\n\n", "a b c d e\n" * 3, "one two three four five six"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    for row in quality_rules.judge_documents(docs, []).collect():
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeats) > 20 * len(words)) and row.kept != row.base_failed


def test_rules_find_what_makes_rows_bad():
    rng = random.Random(1)
    rows = [{"a": rng.random(), "b": rng.random()} for _ in range(600)]
    rows = [row | {"bad": int(row["a"] > 0.7 and row["b"] < 0.5)} for row in rows]
    rules = quality_rules.learn_rules(rows)
    wrong = sum(any(all(c.holds(row) for c in rule) for rule in rules) != row["bad"] for row in rows)
    assert rules and wrong <= 12
    assert quality_rules.learn_rules([]) == [] and quality_rules.learn_rules([row | {"bad": 0} for row in rows]) == []


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    odds, ties, owner = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 0, 0, 1, 2, 2, 2])
    got, _ = quality_crf.line_marginals(odds, ties, owner)
    weights = {}
    for m in range(1 << 7):
        y = [m >> i & 1 for i in range(7)]
        weights[m] = np.exp(sum(o for o, on in zip(odds, y, strict=True) if on)
                            + sum(ties[y[i], y[i + 1]] for i in range(6) if owner[i] == owner[i + 1]))
    total = sum(weights.values())
    assert got == pytest.approx([sum(w for m, w in weights.items() if m >> i & 1) / total for i in range(7)])


def test_quality_scores_separate_held_out_labels(spark, data_root):
    data = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = queries.document_quality_scores(spark, data).join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").collect()
    bad = [r.score for r in rows if r.quality == 0]
    good = [r.score for r in rows if r.quality == 1]
    assert np.mean([b < g for b in bad for g in good]) > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_scores_of_odd_texts(spark):
    model = quality_crf.LineQualityModel.fit(["fine words here.", "### $$$"], [1, 0])
    docs = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "\n \n", "", ""), (4, "x" * 200_000, "", "")], DOCS)
    assert all(0 <= r.score <= 1 for r in quality_crf.score_documents(docs, model).collect())
    assert quality_crf.LineQualityModel.fit([], []).score([""]).tolist() == [0.5]
    labels = spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, quality int")
    for few in (quality_crf.fit_on_labels(docs.limit(0), labels), quality_crf.fit_on_labels(docs, labels.limit(0))):
        assert quality_crf.score_documents(docs, few).where("score = 0.5").count() == 4
    assert quality_crf.score_documents(docs.limit(0), model).count() == 0
