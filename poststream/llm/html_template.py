"""Main text of web pages, through templates deduced from the pages of each host.

Pages of one host come from a template.  Its tokens are elements that can hold blocks, named by
path and class, and the texts that stand in them.  Tokens that occur on the same pages of a host form an
equivalence class; the set of pages is kept as the exclusive or of page hashes, so it can be summed in parts
and no task needs all pages of a host.  A class is valid if it has an element, stands on a quarter of the
host's pages or more, and those pages don't all hold one article, as copies of a page say
nothing about its template.  Texts in valid classes are the template's own.  An element where other text
stands as well is a slot; it is extracted whole, with what is nested in it.  The main text is all text of
slots that may be article by the names of the elements around it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from poststream.llm.batches import text_of, with_arrow_columns, written

FREQUENT = 0.25
# Elements that hold blocks and make up a page's tokens; their end tags close what is open inside.
HOLDERS = frozenset("body div section article main nav header footer aside form table ul ol dl figure".split())
# Elements that end a block of text but are no tokens.
BLOCKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr figcaption caption address "
                             "title head html fieldset legend details summary thead tbody tfoot".split())
# Elements whose content is no markup, and others without text of the article, whatever their class.
RAW = frozenset("script style textarea iframe".split())
NO_TEXT = frozenset("noscript template svg select button title".split())
NO_ARTICLE = frozenset("nav footer aside form".split())
# Starts of text that can't stand in an element of NO_TEXT, so one that is still open lacks its end tag.
PROSE = frozenset("body article main section p h1 h2 h3 h4 h5 h6".split())
# Elements that end where the next of their kind starts.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words of classes and ids that mark what is not part of the article.
ROLES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscri\w+|"
                   r"popup|modal|sidebar|related|shar(?:e|ing)|social|breadcrumbs?|menu|nav\w*|footer|header|masthead|"
                   r"comments?|repl(?:y|ies)|respond|disqus)(?=$|[\s_-])", re.I)
# The heading of an article, which ROLES would take for the head of the page.
HEADING = re.compile(r"(?:^|(?<=\s))(?:entry|post|article|story|content)[_-]+header(?=$|\s)", re.I)


class Blocks(HTMLParser):
    """Collects a page's (path, number of the element, block of text), without what can't be part of an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, str]] = []
        self.tokens: list[str] = []
        self.text: list[str] = []
        self.open: list[tuple[str, str, int, bool]] = [("", "", 0, True)]  # element, path, number, may be article
        self.raw = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.raw:
            return
        if tag in BLOCKS:
            self.close_block()
            self.end_open(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in RAW:
            self.raw = tag
            return
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        last, path, number, article = self.open[-1]
        marked = tag not in ("body", "article", "main") and ROLES.search(HEADING.sub("", names))
        if tag in HOLDERS:
            path = f"{path}>{tag}" + (f".{re.sub('[0-9]+', '#', names)}" if names else "")
            inside = ">article" in path or ">main" in path
            article = article and tag not in NO_ARTICLE and (tag != "header" or inside) and not marked
            self.tokens.append(path)
            self.open.append((tag, path, len(self.tokens), article))
        elif tag not in VOID and (marked or tag in NO_TEXT or tag == last):
            self.open.append((tag, path, number, article and not marked and tag not in NO_TEXT))

    def end_open(self, start: str) -> None:
        """Closes what the start of a block ends: paragraphs, items of the same kind, and unclosed inline elements."""
        while (last := self.open[-1][0]) and last not in HOLDERS:
            if last in NO_TEXT and start not in PROSE or last in BLOCKS - {"p", "title"} and last not in ITEMS.get(start, ()):
                return
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.raw:
            if tag == self.raw:
                self.raw = ""
            return
        if tag in BLOCKS:
            self.close_block()
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                del self.open[i:]
            if name == tag or name in HOLDERS and tag not in HOLDERS:
                return

    def handle_data(self, data: str) -> None:
        if not self.raw and self.open[-1][3]:
            self.text.append(data)

    def close_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.found.append((*self.open[-1][1:3], text))


def parsed(html: str) -> Blocks:
    page = Blocks()
    page.feed(html)
    page.close()
    page.close_block()
    return page


def digest_of(texts: list[str]) -> int:
    data = "\n".join(texts).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def page_tokens(html: str) -> tuple[int, dict[str, int | None]]:
    """A digest of the page's longest element, and for each path one of all its text, None without any."""
    page = parsed(html)
    texts: dict[str, list[str]] = {}
    elements: dict[int, list[str]] = {}
    for path, number, text in page.found:
        texts.setdefault(path, []).append(text)
        elements.setdefault(number, []).append(text)
    article = max(elements.values(), key=lambda blocks: sum(map(len, blocks)), default=[])
    return digest_of(article), dict.fromkeys(page.tokens) | {path: digest_of(blocks) for path, blocks in texts.items()}


def token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, article, token, digest) for each path of each page; see ``page_tokens``."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = []
            for host, page, html in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                article, tokens = page_tokens(html)
                rows += [(host, page, article, token, digest) for token, digest in tokens.items()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()))],
                names=["host", "page", "article", "token", "digest"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): the paths of a host's elements that hold only the template's own text.

    ``pages`` has the columns host, page (a number for each page) and html.  Elements nested in a slot
    belong to it, unless the slot is the page's body.  A host whose pages have no slot has no fixed elements.
    """
    rows = pages.select("host", "page", "html").mapInArrow(token_rows, "host string, page long, article long, token string, digest long")
    texts = written(rows.groupBy("host", "token", "digest").agg(
        F.bit_xor(F.xxhash64("page")).alias("vector"), F.count("*").alias("pages"),
        F.min("article").alias("low"), F.max("article").alias("high")), "page-tokens")
    elements = texts.groupBy("host", "token").agg(
        F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
    hosts = elements.groupBy("host").agg(F.max("pages").alias("of"))
    frequent = elements.join(hosts, "host").where(F.col("pages") >= FREQUENT * F.col("of"))
    classes = frequent.where("low <> high").select("host", "vector", "pages", F.lit(True).alias("valid")).distinct()
    slots = (texts.where("digest is not null").join(classes, ["host", "vector", "pages"], "left")
             .groupBy("host", "token").agg(F.count_if(F.col("valid").isNull()).alias("others")))
    nested = frequent.select("host", "token").join(slots, ["host", "token"]).groupBy("host").agg(
        F.collect_list(F.when(F.col("others") == 0, F.col("token"))).alias("fixed"),
        F.collect_list(F.when(F.col("others") > 0, F.col("token"))).alias("slots"))
    inside = lambda token: F.exists("slots", lambda s: F.contains(F.substring(s, 2, 1 << 30), F.lit(">")) & F.startswith(token, F.concat(s, F.lit(">"))))
    return nested.where(F.size("slots") > 0).select("host", F.filter("fixed", lambda token: ~inside(token)).alias("fixed"))


def main_text(html: str, fixed: list[str] | None) -> str:
    """The blocks that may be article and don't stand in a fixed element, joined by blank lines."""
    template = set(fixed or ())
    return "\n\n".join(text for path, _, text in parsed(html).found if path not in template)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the string column ``out`` in place of ``html``: the article's text, '' where there is none.

    Character references are decoded and white space within a block is one space.  Pages without a
    url form one host; null html is empty.  Repeated rows get equal texts.
    """
    source, host = text_of(pages, html), host_of(pages[f"`{url}`"].cast("string"))
    templates = host_templates(pages.select(host.alias("host"), F.xxhash64(source, pages[f"`{url}`"]).alias("page"), source.alias("html")))
    templates = templates.select(F.col("host").alias("__host"), F.col("fixed").alias("__fixed"))
    joined = pages.join(templates, host == templates["__host"], "left").drop("__host")

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {out: pa.array([main_text(x["html"], x["fixed"]) for x in column.to_pylist()], pa.string())}

    both = F.struct(text_of(joined, html).alias("html"), F.col("__fixed").alias("fixed"))
    kept = joined.withColumn("__both", both).drop("__fixed")
    return with_arrow_columns(kept.drop(html), kept["__both"], {out: StringType()}, compute, drop="__both")
