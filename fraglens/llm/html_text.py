"""Main text of web pages, by their article elements or else by deducing each host's page template.

The template decides which elements hold a page's article.  Where a page marks articles, each counts as one element: it
stays or goes as a whole, but for the menus, footers, adverts, forms, comments and the like inside.  Pages of a host are filled-in copies of templates.  Elements (with the elements around
them) and the text blocks inside them are the tokens; tokens that occur in the same pages form a class.  A text that nests
in an element and occurs wherever the element does belongs to the template, be it on all pages or, like a notice, on some.
A class that also holds text of a slot isn't a template but an article that several pages carry.  Elements that hold nothing
but template go.  Those with any text of their own are slots, and all their text stays, headings that every page has included.

A vector over a host's pages would grow with the host, so it is replaced by the number of pages and the sum of a random
number per page.  Sums combine in any order, and no host's pages meet in one task.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.common import small_side, store, table

#: Most hosts whose templates are sent to every executor; with more of them pages are shuffled by host instead.
BROADCAST_HOSTS = 20_000
#: Pages that it takes to tell what they share.
MIN_PAGES = 2
#: Share of the pages with an element that must hold a text in it before the text counts as template.
SHARE = 0.9

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements left out with all they hold, if they are closed.
SKIPPED = {"noscript", "template", "iframe", "svg", "select", "button"}
#: Elements that enclose others and are always closed; these make up a token's path.
CONTAINERS = {"html", "head", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "table",
              "ul", "ol", "dl", "blockquote", "figure", "details", "dialog", "fieldset"}
#: Elements that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "del", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements, and words in class, id or role, that hold no part of an article.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "dialog"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
               "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}
#: Words that may stand beside these in the name of such a part inside an article; a name with any other word is the article's own.
PART_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "inner", "item", "items",
              "left", "link", "links", "list", "post", "posts", "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
HEADINGS = {"header", "masthead", "banner"}
CONTENT = {"article", "main"}
PAGE_WIDE = {"html", "body", *CONTENT}
#: Names such as has-sidebar tell what else is on the page, not what the element is.
ABOUT_OTHERS = re.compile(r"\b(?:no|has|with|without)[-_]+[a-z]+")


def _set_aside(name: str, names: str, in_article: bool) -> bool:
    """Whether an element is no part of an article.  Inside an article its own header stays, and names count only as a whole."""
    if name in ("html", "body"):
        return False
    names = ABOUT_OTHERS.sub(" ", names)
    if not in_article:
        return name in ASIDE or not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))
    for each in names.split():
        words = set(filter(None, re.split(r"[^a-z]+", each)))
        if words & (ASIDE_WORDS - HEADINGS) and words <= ASIDE_WORDS | PART_WORDS:
            return True
    return name in ASIDE - HEADINGS


def _tokens(page: str) -> Iterator[tuple[re.Match[str], int]]:
    """Each token outside skipped elements, and where the text after it begins.

    A closing tag belongs to the nearest open tag of its name; a skipped element without one is empty.
    """
    tokens, ends = list(TOKEN.finditer(page)), {}
    opened: dict[str, list[int]] = defaultdict(list)
    for i, token in enumerate(tokens):
        name = (token[3] or "").lower()
        if name not in SKIPPED:
            continue
        if not token[2]:
            if not token[4].endswith("/"):
                opened[name].append(i)
        elif opened[name]:
            ends[opened[name].pop()] = i
    i = 0
    while i < len(tokens):
        last = ends.get(i, i)
        yield tokens[i], tokens[last].end()
        i = last + 1


def blocks(page: str) -> tuple[list[str], list[tuple[str, str, bool, str]]]:
    """The paths of all containers, and each text block as (path, text, set aside, path of the content element around it).

    A path is a digest of the element and the path around it, so deep nesting doesn't lengthen it.

    Words in names may also describe the page around a content element.  So they don't count on html and body, and if they
    set aside every content element and the most text with them, the content elements in the largest such part stay.
    """
    # name, path, path of the innermost element that sets aside, path of the content element that this one doesn't part from it
    stack: list[tuple[str, str, str, str]] = [("", "", "", "")]
    depth: Counter[str] = Counter()  # open containers by name
    paths, found, text, at = [], [], [], 0

    def end() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            _, path, aside, content = stack[-1]
            found.append((path, joined, aside, content))

    for token, after in _tokens(page):
        text.append(page[at : token.start()])
        at = after
        name = (token[3] or "").lower()
        if not name or name in INLINE or name in SKIPPED:
            continue
        end()
        if name not in CONTAINERS:
            continue
        if token[2]:
            while depth[name]:
                closed = stack.pop()[0]
                depth[closed] -= 1
                if closed == name:
                    break
            continue
        names = " ".join(filter(None, (x for m in NAMES.findall(token[4]) for x in m))).lower()
        # names of these, and numbers in any, often tell the page and not its layout
        role = "" if name in PAGE_WIDE else re.sub(r"\d+", "", names)
        path = stack[-1][1]
        if role or name in PAGE_WIDE or name in ASIDE or not stack[-1][3]:  # plain markup within an article is the article's own
            path = xxhash.xxh64_hexdigest(f"{path}/{name}.{role}")
        aside, content = stack[-1][2:]
        if _set_aside(name, names, content):
            aside, content = path, ""
        paths.append(path)
        if not token[4].endswith("/"):
            stack.append((name, path, aside, content or (path if name in CONTENT else "")))
            depth[name] += 1
    text.append(page[at:])
    end()
    sizes: Counter[str] = Counter()
    for _, joined, aside, content in found:
        if content or not aside:
            sizes[aside] += len(joined)
    kept = ""
    if sizes and not any(content and not aside for _, _, aside, content in found):
        kept = max(sizes, key=sizes.__getitem__)
    return paths, [(path, joined, bool(aside) and not (content and aside == kept), content) for path, joined, aside, content in found]


def _key(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def _candidates(page: str) -> list[tuple[str, str]]:
    """The blocks that may be an article's: the element that stays or goes with each, and its text."""
    found = [b for b in blocks(page)[1] if not b[2]]
    return [(content, text) for _, text, _, content in found if content] or [b[:2] for b in found]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: its elements that hold text (inside 0) and its texts with the element around them, each once."""
    for batch in batches:
        hosts, rows = [], []
        for host, text in zip(batch.column("host"), batch.column("html")):
            text = text.as_py() or ""
            number = xxhash.xxh64_intdigest(text) >> 28
            found = {(_key(path), _key(path, joined)) for path, joined in _candidates(text)}
            own = [(0, element, number) for element in {element for element, _ in found}] + [(*f, number) for f in found]
            rows += own
            hosts += [host.as_py()] * len(own)
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                              names=["host", "inside", "token", "vector"])


def templates(pages: DataFrame) -> DataFrame:
    """host and ``template``, the texts that nearly all of the host's pages with the same element hold in it.

    ``pages`` needs host and html.  Pages without the element, such as empty ones and those of another layout, don't count.
    """
    kept = store(pages.sparkSession)
    tokens = pages.mapInArrow(_occurrences, "host string, inside long, token long, vector long").groupBy("host", "inside", "token").agg(
        F.count("*").alias("pages"), F.sum("vector").alias("vector")).where(F.col("pages") >= MIN_PAGES)
    tokens = kept.materialize(tokens, "occurrences")
    elements = tokens.where("inside = 0").select(
        "host", F.col("token").alias("inside"), F.col("pages").alias("around"), F.col("vector").alias("class"))
    texts = kept.materialize(tokens.where("inside <> 0").join(elements, ["host", "inside"]), "texts")
    fixed = F.col("pages") >= SHARE * F.col("around")
    # an element that comes and goes with text of a slot around it is part of an article that several pages carry
    copied = texts.where(~fixed).select("host", F.col("pages").alias("around"), F.col("vector").alias("class")).distinct()
    return texts.where(fixed).join(copied, ["host", "around", "class"], "left_anti").groupBy("host").agg(
        F.collect_list("token").alias("template"))


def main_text(page: str, template: set[int]) -> str:
    """The page's article, or the text of its slots; blocks are joined by one space."""
    found = _candidates(page)
    slots = {path for path, text in found if _key(path, text) not in template}
    # pages that are copies of each other have nothing but template
    return " ".join(text for path, text in found if path in slots or not slots)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    A NULL html gives an empty text.  Pages with a NULL url count as one host.  A host's only page has
    no template; it is judged by its elements alone.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    known = store(pages.sparkSession).materialize(templates(pages.select("host", "html")), "templates")
    known = small_side(known, BROADCAST_HOSTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "", set(t.as_py() or ())) for p, t in zip(batch["html"], batch["template"])]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(np.array([len(t) for t in texts], np.int64))})

    return pages.join(known, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, tables_dir, "pages"))
