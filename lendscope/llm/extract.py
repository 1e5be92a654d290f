"""The main text of web pages, as the best-scoring run of words and tags.

A page becomes a sequence of tokens: each word scores for, and each tag
mostly against, being main text. The scores are log-odds learned from pages
whose article is known, by tag and by the landmark (menu, footer, advert ...)
that a word stands in. A linear scan finds the contiguous region with the
largest sum; landmarks inside it that aren't part of the article are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages with a known article used for learning, at most, and their longest.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 200_000

#: What stands in a tag after its name; a quote only counts after an equals sign.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)\b{_ATTRIBUTES}*?/>"
    r"|<(script|style|head|noscript|template|svg|iframe|textarea|select|object|math)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES}*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold something other than the article, and words in a class, id or role that say so.
ASIDE_TAGS = {
    "nav": "menu", "menu": "menu", "header": "header", "footer": "footer", "aside": "sidebar", "form": "form",
    "dialog": "notice", "button": "form", "fieldset": "form",
}
ASIDE_NAMES = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination toc",
    "header": "header masthead banner topbar",
    "footer": "footer copyright colophon",
    "sidebar": "sidebar aside related recommended widget complementary",
    "notice": "notice cookie cookies consent gdpr popup modal alert newsletter subscribe paywall",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promoted",
    "form": "form login signup search",
    "comments": "comment comments disqus replies respond",
    "share": "share sharing social",
}
#: Words that make a longer name one of a layout, and words for places that may follow a landmark's name.
_LAYOUT = frozenset("has with no without is hide show".split())
_PLACES = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner item items left links list "
    "panel posts right section slot stories text top unit widgets wrap wrapper".split()
)
_ASIDES = {word: kind for kind, words in ASIDE_NAMES.items() for word in words.split()}
#: Scores before anything is learned; they also stand for tokens that no known page has.
WORD, WORD_ASIDE, TAG, TEXT_TAG = 1.0, -0.5, -1.0, -0.2
TEXT_TAGS = INLINE | set("p br h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table tr td th".split())


def named_landmark(attributes: str) -> str:
    """The landmark that a class, id or role names, if any.

    A name counts as a whole (``cookie-notice``) or with a word for a place
    after it (``comment-list``). ``has-sidebar`` describes a layout and
    ``search-engines`` something else.
    """
    for group in _NAMED.findall(attributes):
        for name in "".join(group).split():
            words = [w.lower() for w in _PART.findall(name)]
            if not words or words[0] in _LAYOUT:
                continue
            kind = _ASIDES.get(words[-1]) or (words[-1] in _PLACES and _ASIDES.get(words[0]))
            if kind:
                return kind
    return ""


class _Element:
    """An element of a page, with the landmark that its tag or names make it."""

    __slots__ = ("name", "around", "mark", "named", "words", "article", "frame")

    def __init__(self, name: str, around: _Element | None, mark: str, named: bool):
        self.name, self.around, self.mark, self.named = name, around, mark, named
        #: Words inside, words inside articles, and whether it frames the page's other parts.
        self.words, self.article, self.frame = 0, 0, name in ("main", "h1", "nav", "footer")


def tokens(page: str) -> list[tuple[str, str | None]]:
    """``(kind, text)`` in page order: a tag's kind with no text, or a text with the landmark around it.

    Comments, scripts, styles and the head are no tokens. An unclosed landmark
    ends with an element around it that is closed, or with the page. What a
    name alone makes a landmark is none if it holds the page's heading, menu,
    footer or main part, or an article with most of the page's words.
    """
    at = 0
    root = _Element("", None, "", False)
    elements, inside = [root], [root]
    found: list[tuple[_Element, str, str | None]] = []
    for tag in _TOKEN.finditer(page):
        if tag.start() > at:
            inside[-1].words += len(page[at : tag.start()].split())
            found.append((inside[-1], "", page[at : tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        element = inside[-1]
        if tag[2]:
            if any(name == e.name for e in inside):
                while (element := inside.pop()).name != name:
                    pass
            else:
                element = root
        else:
            mark, named = ASIDE_TAGS.get(name, ""), False
            # An article's own heading may stand in a header of its own.
            if name == "header" and any(e.name in ("article", "main") for e in inside):
                mark = ""
            elif not mark and name not in ("html", "body", "main"):
                mark = named_landmark(tag[4])
                named = bool(mark)
            element = _Element(name, element, mark, named)
            elements.append(element)
            if name not in EMPTY and (mark or name not in ("p", "li", "td", "tr", "th", "dd", "dt", "option")):
                inside.append(element)
        found.append((element, f"<{tag[2]}{name}", None))
    if at < len(page):
        inside[-1].words += len(page[at:].split())
        found.append((inside[-1], "", page[at:]))
    for element in reversed(elements[1:]):
        around = element.around
        around.words += element.words
        around.article += element.words if element.name == "article" else element.article
        around.frame |= element.frame
    for element in elements[1:]:
        if element.named and (element.frame or element.mark != "comments" and 2 * element.article > root.words):
            element.mark = ""
    landmark: dict[int, str] = {id(root): ""}
    within = {id(root): False}
    for element in elements[1:]:
        landmark[id(element)] = element.mark or landmark[id(element.around)]
        within[id(element)] = not landmark[id(element)] and (within[id(element.around)] or element.around.name in ("article", "main"))

    def tag(element: _Element, kind: str) -> str:
        about = element.mark if element.mark and "/" not in kind else "within" if within[id(element)] else ""
        return f"{kind}{'.' + about if about else ''}>"

    return [(landmark[id(e)], text) if text is not None else (tag(e, kind), None) for e, kind, text in found]


class Weights:
    """Scores of words by landmark and of tags by name."""

    def __init__(self, learned: dict[str, float] | None = None):
        self.learned = learned or {}

    def score(self, kind: str, words: int) -> float:
        if kind[:1] == "<":
            name, _, about = kind.strip("</>").partition(".")
            # Tags inside an article don't speak against it.
            usual = 0.0 if about == "within" else TEXT_TAG if name in TEXT_TAGS and not about else TAG
            return min(0.0, self.learned.get(kind, usual))
        return words * self.learned.get(f"word {kind}", WORD_ASIDE if kind else WORD)

    @classmethod
    def fit(cls, pages: Iterable[tuple[str, str]]) -> Weights:
        """Learn from ``(html, main text)``: what lies between the text's first and last known words is inside."""
        counts = {True: Counter(), False: Counter()}
        for page, article in pages:
            known = _triples(article.split())
            found = [(k, t and html.unescape(t).split()) for k, t in tokens(page)]
            hits = [n for n, (k, w) in enumerate(found) if w and not known.isdisjoint(_triples(w))]
            if not hits:
                continue
            for n, (kind, words) in enumerate(found):
                counts[hits[0] <= n <= hits[-1]][kind if words is None else f"word {kind}"] += len(words or "?")
        totals = {side: sum(c.values()) or 1 for side, c in counts.items()}
        share = {
            kind: [(counts[side][kind] + 0.5) / totals[side] for side in (True, False)]
            for kind in counts[True] | counts[False]
        }
        return cls({kind: math.log(a / b) for kind, (a, b) in share.items()})


def _triples(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], words[2:], strict=False))


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the page's best region; blocks are joined by one space."""
    found = tokens(page or "")
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for n, (kind, text) in enumerate(found):
        total += weights.score(kind, len(text.split()) if text else 0)
        if total <= 0:
            total, start = 0.0, n + 1
        elif total > best:
            best, region = total, (start, n + 1)
    parts = []
    for kind, text in found[slice(*region)]:
        if text is None:
            if kind.strip("</>").split(".")[0] not in INLINE:
                parts.append(" ")
        elif not kind:
            parts.append(html.unescape(text))
    return " ".join("".join(parts).split())


def fit_extraction(pages: DataFrame, docs: DataFrame, sample: int = SAMPLE_PAGES) -> Weights:
    """Learn from pages whose URL ends in the id of a stored document, which is then their article.

    About ``sample`` such pages are drawn by a hash of their id, very long ones left out; without any,
    the default scores hold.
    """
    shown = F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1)
    known = (
        pages.where(F.length("html") <= SAMPLE_CHARS)
        .select("page_id", "html", shown.try_cast("bigint").alias("doc_id"))
        .where("doc_id is not null")
    )
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("page_id"), F.lit(max(total, 1))) < sample).toPandas()
    ids = [int(k) for k in drawn["doc_id"].unique()]
    texts = dict(map(tuple, docs.where(F.col("doc_id").isin(ids) & F.col("text").isNotNull()).select("doc_id", "text").collect()))
    rows = sorted(zip(drawn["page_id"], drawn["html"], drawn["doc_id"], strict=True), key=lambda r: (r[0], r[1]))
    return Weights.fit((page, texts[doc]) for _, page, doc in rows if doc in texts)


def extract_text(pages: DataFrame, weights: Weights | None = None, source: str | Column = "html") -> DataFrame:
    """``pages`` with the column ``text`` (replaced where it exists): the main text, empty if there is none."""
    chosen = weights or Weights()

    @F.pandas_udf("string")
    def run(values):
        return values.map(lambda page: main_text(page, chosen))

    return pages.withColumn("text", run(source))
