"""Languages, quality, page texts, URL templates, shards and text counts on built rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendscope.llm import extract, langid, quality_net, quality_rules, sharding, urls


def test_languages(spark):
    # Made-up languages that differ in their syllables.
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "ré", "on"]}

    def say(lang, n, seed):
        return " ".join("".join(random.Random(seed + k).choices(parts[lang], k=3)) for k in range(n))

    rows = [(k, say(lang, 60, 100 * k), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)]
    model = langid.fit_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    test = [(1, say("aa", 9000, 7), "aa"), (2, say("bb", 5, 8), "bb"), (3, say("cc", 9, 9), "cc"), (4, None, "und"), (5, "", "und"), (6, "12 -", "und")]
    found = langid.identify_languages(spark.createDataFrame(test, "doc_id long, text string, lang_pred string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {k: lang for k, _, lang in test}
    assert found.where("lang_score < 0 or lang_score > 1").count() == 0


def test_languages_with_many_letters(spark):
    # Made-up scripts: two of 600 letters each, and one that shares the letters of the first.
    scripts = {"xx": range(0x4E00, 0x5058), "yy": range(0x6000, 0x6258), "zz": range(0x4E00, 0x5058, 7)}

    def say(lang, n, seed):
        return "".join(chr(k) for k in random.Random(seed).choices(scripts[lang], k=n))

    rows = [(k, say(lang, 400, k), lang) for k, lang in enumerate(["xx", "yy", "zz"] * 40)]
    model = langid.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([say("xx", 90, 900), say("yy", 90, 901), say("zz", 90, 902)])[0] == ["xx", "yy", "zz"]


def test_nothing_to_learn_languages_from(spark):
    rows = [(k, "é€"[: k % 3] + "x" * (k // 3), None) for k in range(12)] + [(None, None, None), (1, None, "aa"), (2, "12", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (docs, docs.where("false")):
        found = langid.identify_languages(docs, langid.fit_languages(known)).collect()
        assert len(found) == len(rows) and {(r.lang_pred, r.lang_score) for r in found} == {("und", 0.0)}
    assert langid.identify_languages(docs.where("false"), langid.fit_languages(docs)).count() == 0


def test_quality_of_odd_texts(spark):
    # Texts of 0 to 5 bytes, repeated rows, a null id and a column that is called like a result.
    rows = [(k, text, 1.0) for k, text in enumerate(["", "a", "é", "ab", "€", "abc", "🙂", "abcd", "abcde", None])]
    rows += [rows[3], (None, "word " * 50_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, k % 2) for k in range(9)] + [(5, None)], "doc_id long, quality int")
    for labelled in (docs.join(labels, "doc_id"), docs.join(labels, "doc_id").where("false")):
        net = quality_net.fit_quality(labelled)
        found = quality_net.score_quality(docs, net)
        assert found.columns == docs.columns
        got = found.collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id == 3}) == 1 and len({r.score for r in got if not r.text}) == 1
    assert quality_net.score_quality(docs.where("false"), net).count() == 0


def test_quality_on_held_out_texts():
    words = ["plain", "words", "in", "a", "text", "of", "some", "kind"]
    good = [" ".join(random.Random(k).choices(words, k=60)) for k in range(80)]
    bad = [" ".join(w + "$$$" for w in g.split()) for g in good[:40]] + [" ".join(w + " " + w + " " + w for w in g.split()) for g in good[40:]]
    net = quality_net.fit(good[:60] + bad[:60], [1] * 60 + [0] * 60, steps=200)
    scores = list(net.scores(good[60:] + bad[30:40] + [None, "", "x" * 300_000]))
    assert min(scores[:20]) > 0.5 > max(scores[20:30]) and all(0 <= s <= 1 for s in scores)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies here</div>
<nav><a href="/">Home page</a></nav><aside>Side bar links</aside><article><h1>A title</h1><p>First <b>bo</b>ld &amp; long paragraph
of the article text.</p><div class="ad">Buy this now</div><p>Second paragraph, with&nbsp;more words.</p></article>
<section class="comments"><p>Nice post says a reader</p></section><form>Your mail</form><footer>Legal</footer>"""


def test_page_text():
    text = extract.main_text(PAGE, extract.Weights())
    assert text == "A title First bold & long paragraph of the article text. Second paragraph, with more words."
    assert [extract.main_text(p, extract.Weights()) for p in (None, "", "<p>", "<!-- x")] == [""] * 4


@pytest.mark.parametrize("page, text", [
    ('<div class="site has-sidebar"><nav>Menu</nav><article><p>One two three.</p></article></div>', "One two three."),
    ('<div class="layout header-fixed"><article><p>One two three.</p></article><div class="sidebar">Links</div></div>', "One two three."),
    ('<div class="sidebar-left"><h1>One</h1><p>two three.</p><div class="footer-links">Legal</div></div>', "One two three."),
    ('<article><p>One two.</p><section class="search-engines"><p>Three four.</p></section><p>Five.</p></article>', "One two. Three four. Five."),
    ("<article><p title=don't>One two.</p><p>It's three.</p></article>", "One two. It's three."),
    ("<article><svg class='i'/><p>One two.</p><svg><text>no</text></svg><p>Three.</p></article>", "One two. Three."),
    ('<article><p a="x > y" b>One two.</p></article><section id="comments"><article class="comment"><p>I say a lot more than that.</p></article></section>', "One two."),
    ("<p>" + "word " * 100_000 + "</p><footer>Legal</footer>", ("word " * 100_000).strip()),
])
def test_article_in_ordinary_layouts(page, text):
    assert extract.main_text(page, extract.Weights()) == text


def test_learned_extraction(spark):
    # Made-up pages whose articles are stored documents; ids and columns that repeat or clash.
    texts = {k: " ".join(random.Random(k).choices(["plain", "words", "of", "an", "article", "here"], k=40)) for k in range(30)}
    pages = [(k, f"http://h.org/{k}", f"<div><ul><li>Menu {k}</li></ul><section><p>{t}</p></section><b>Legal</b></div>", "x") for k, t in texts.items()]
    pages += [pages[0], (99, None, None, "x"), (None, "http://h.org/none", "", "x")]
    shown = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    docs = spark.createDataFrame([*texts.items(), (31, None)], "doc_id long, text string")
    for known in (shown, shown.where("false")):
        found = extract.extract_text(shown, extract.fit_extraction(known, docs)).collect()
        assert len(found) == len(pages) and all(texts.get(r.page_id, "") in r.text for r in found)
        assert all(r.text == "" for r in found if not r.html)
    assert extract.extract_text(shown.where("false")).count() == 0


def test_url_rules_and_templates(spark):
    bad = [(k, f"http://h.org/junk/{k}", 0) for k in range(60)]
    good = [(100 + k, f"http://h.org/news/{k}", 1) for k in range(60)]
    odd = [(300, None, None), (301, "no scheme", None), (302, "HTTP://A.Net/ES/?x", None), (303, "http://a.net/es/1#y", None), (303, "http://a.net/es/1#y", None)]
    pages = spark.createDataFrame(bad + good + odd, "page_id long, url string, good int")
    found = urls.judge_urls(pages, [("allow", "net/"), ("block", "net/es/")], F.col("good") == 1)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == pages.count()
    assert {got[k][3] for k in range(60)} == {"block"} and {got[100 + k][3] for k in range(60)} == {"allow"}
    assert got[300][:3] == got[301][:3] == ("", "", None)
    assert got[302] == ("a.net", "/ES/", "net/", "allow") and got[303] == ("a.net", "/es/1", "net/es/", "block")


def test_small_bad_section_of_a_large_host(spark):
    # Made-up URLs: 60 bad ones among 20,000, and input columns that are called like results.
    rows = [(k, f"http://h.org/{'junk' if k < 60 else 'news'}/{k}", int(k >= 60), "x", "y") for k in range(20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good int, merged string, purity string")
    found = urls.judge_urls(pages, [], F.col("good") == 1)
    assert {"good", "merged"} <= set(found.columns)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(60))
    assert urls.judge_urls(pages.where("false"), [], F.col("good") == 1).count() == 0


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(4096).select(F.array(*[F.shiftright("id", 3 * k).bitwiseAND(F.lit(7)).cast("int") for k in range(4)]).alias("c"))
    rows = sorted((r.place, r.c) for r in cells.select("c", sharding.hilbert_index(F.col("c"), bits=3).alias("place")).collect())
    assert [p for p, _ in rows] == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in zip(rows, rows[1:]))


@pytest.mark.parametrize("n", [0, 1, 7, 1003])
def test_shards_are_even(spark, n):
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("one")).alias("source"))
    got = sharding.shard_rows(rows, [sharding.sortable("source"), F.col("doc_id")], ["doc_id"], 10).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == n and (not n or max(sizes.values()) - min(sizes[k] for k in range(10)) <= 1)
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]


def test_text_counts_match_plain_python(spark):
    texts = [None, "", "a", "a b c a b c", "x\nx\n \ny z\nx", "a a a a a", "Q$ |\t<b>\x0b é"]
    texts += [" ".join(random.Random(k).choices("abcd", k=k)) for k in range(40)]
    got = {r.doc_id: r for r in quality_rules.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        again = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
