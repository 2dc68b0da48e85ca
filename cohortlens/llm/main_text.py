"""The main text of web pages: a template is deduced for each host, and its content slot is read.

Pages of one host come from few templates. Elements that occur equally often
in every page of a template form an equivalence class, known by its occurrence
vector: how often each page holds the element. The vectors are never gathered;
a checksum over pages and counts stands for them, so a host may hold any share
of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlens.llm.tables import stored

# A class of elements is used if it covers at least this share of the host's pages.
LEAST_SHARE = 0.01
# An element that holds the same text in so many pages, and in all of its template, is no content.
LEAST_PAGES = 5

CONTAINERS = frozenset("article body dd div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote button details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 head header hr html legend li menu nav ol p pre select summary table tbody tfoot th thead tr ul".split())
NO_CONTENT = frozenset("aside button dialog fieldset footer form head menu nav select".split())
# Words in the class, id or role of an element that isn't part of the article.
NO_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies search share sharing sidebar social sponsored subscribe widget".split())
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|template|noscript|textarea|title|svg|iframe|math|object|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


class Page:
    """The text blocks of a page and, for each path of elements, what lies below it.

    A path names the elements around a place with their classes, without digits,
    as numbers tell pages apart. ``blocks`` holds ``(path, content, text)`` in
    page order; ``content`` is false in menus, forms and the like. ``below``
    gives for each path the number of its elements, the characters of content
    and of links in them, whether they hold a main heading, and a checksum of
    the text that stands in the element itself, or in the whole page for the
    empty path.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, bool, str]] = []
        self.below: dict[str, list] = {"": [1, 0, 0, False, 0]}
        self._open: list[tuple[str, str, bool]] = [("", "", True)]
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        at = 0
        for token in TOKEN.finditer(html):
            self._add(html[at:token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "a":
                self._in_link = not token["end"]
            elif tag == "br":
                self._text.append(" ")
            elif tag in BLOCKS:
                self._flush()
                if token["end"]:
                    self._close(tag)
                else:
                    self._start(tag, token["attributes"])
        self._add(html[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            text = unescape(text)
            self._text.append(text)
            self._linked += self._in_link * len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1][0] == "p" or tag == "li" == self._open[-1][0]:
            self._open.pop()
        if tag == "hr":
            return
        kind, names = tag, set()
        for name, value in ATTRIBUTE.findall(attributes):
            words = re.findall("[^\\W\\d_]+", value.lower())
            names.update(words)
            if name.lower() == "class":
                kind += "." + "-".join(words)
        _, path, content = self._open[-1]
        inside = any(tag in ("article", "main") for tag, _, _ in self._open)
        content = (content and tag not in NO_CONTENT and (tag != "header" or inside)
                   and (tag in ("html", "body") or not names & NO_CONTENT_NAMES))
        path = f"{path}/{kind}"
        self._open.append((tag, path, content))
        self.below.setdefault(path, [0, 0, 0, False, 0])[0] += 1
        if tag == "h1" and content:
            for _, above, _ in self._open:
                self.below[above][3] = True

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        _, path, content = self._open[-1]
        if text:
            self.blocks.append((path, content, text))
            if content:
                for _, above, _ in self._open:
                    self.below[above][1] += len(text)
                    self.below[above][2] += min(self._linked, len(text))
                for own in {"", path}:
                    self.below[own][4] = crc32(text.encode("utf-8", "replace"), self.below[own][4])
        self._text, self._linked = [], 0

    def region(self) -> str:
        """The path of the main region, by the page alone."""
        total = self.below[""][1]
        return max((path for path, (count, chars, _, _, _) in self.below.items()
                    if count == 1 and 2 * chars > total and is_container(path)),
                   key=lambda path: (self.below[path][3], path.count("/")), default="")

    def text(self, regions: list[str], fixed: list[str]) -> str:
        """The content of the deepest of the ``regions`` that the page has, without ``fixed`` elements."""
        here = [path for path in regions if path in self.below and self.below[path][1]]
        region = max(here, key=lambda path: path.count("/")) if here else self.region()
        content = [(path, text) for path, content, text in self.blocks if content and within(path, region)]
        varied = [text for path, text in content if not any(within(path, above) for above in fixed)]
        return "\n".join(varied or [text for _, text in content])


def is_container(path: str) -> bool:
    return re.split(r"\W", path.rsplit("/", 1)[-1])[0] in CONTAINERS


def within(path: str, region: str) -> bool:
    return path == region or path.startswith(region + "/")


def host_of(url: Column) -> Column:
    """The host name of a URL in lower case, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def element_counts(pages: DataFrame) -> DataFrame:
    """A row for each page and path of elements in it, from ``page_id, host, html``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[] for _ in range(9)]
            for i, html in enumerate(batch.column("html")):
                page = Page(html.as_py() or "")
                total = page.below[""][1]
                for path, values in page.below.items():
                    rows.append(i)
                    for column, value in zip(columns, [path, path.count("/"), is_container(path), total, *values]):
                        column.append(value)
            ids = batch.select(["page_id", "host"]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, *(pa.array(column, kind) for column, kind in zip(columns, kinds))],
                ["page_id", "host", *names])

    fields = {"path": "string", "depth": "long", "container": "boolean", "page_chars": "long", "elements": "long",
              "chars": "long", "link_chars": "long", "heading": "boolean", "own_text": "long"}
    names = list(fields)
    kinds = [{"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[kind] for kind in fields.values()]
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "host", "html").mapInArrow(
        run, f"page_id {id_type}, host string, " + ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, regions, fixed``: the main regions of a host's templates, and elements that aren't content.

    Paths with equal occurrence vectors form a class. Paths nest, so classes of
    elements that occur once a page nest as well. The region of a class is the
    deepest container that holds over half of the content of its pages and
    their main heading, if it has any. A class needs ``LEAST_SHARE`` of the
    host's pages, so a host has a bounded number of them. Fixed are elements
    with the same text in all pages, unless it is the main heading or all pages
    are copies, and lists of links.
    """
    page = F.struct("page_id", "elements")
    paths = element_counts(pages).groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.max("elements").alias("most"),
        F.bit_xor(F.xxhash64(page)).alias("v1"), F.bit_xor(F.xxhash64(F.lit(1), page)).alias("v2"),
        F.first("depth").alias("depth"), F.first("container").alias("container"),
        F.sum("page_chars").alias("page_chars"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"),
        F.count_if("heading").alias("headings"), F.min("own_text").alias("least"), F.max("own_text").alias("greatest"))
    paths = stored(paths.where("most = 1"), "page-elements")
    hosts = paths.where("path = ''").select("host", F.col("pages").alias("host_pages"),
                                            (F.col("least") != F.col("greatest")).alias("varied"))
    central = F.col("container") & (2 * F.col("chars") > F.col("page_chars"))
    constant = (F.col("varied") & (F.col("least") == F.col("greatest")) & (F.col("least") != 0)
                & (F.col("pages") >= LEAST_PAGES) & ~F.col("path").rlike("/h1[^/]*$"))
    links = (F.col("pages") >= 2) & (5 * F.col("link_chars") > 4 * F.col("chars"))
    order = F.struct(2 * F.col("headings") > F.col("pages"), "depth", "path")
    classes = (paths.join(hosts, "host")
               .where((F.col("pages") >= 2) & (F.col("pages") >= LEAST_SHARE * F.col("host_pages")))
               .groupBy("host", "v1", "v2")
               .agg(F.max_by(F.when(central, F.col("path")), F.when(central, order)).alias("region"),
                    F.collect_set(F.when(constant | links, F.col("path"))).alias("fixed")))
    return classes.groupBy("host").agg(F.collect_set("region").alias("regions"),
                                       F.flatten(F.collect_list("fixed")).alias("fixed"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page: ``page_id, url, text``.

    ``pages`` has ``page_id, url, html``; further columns aren't read. Menus,
    headers, footers, side bars, notices, adverts, forms, scripts, styles and
    comments are left out, and character references decoded. White space within
    a block becomes one space, and blocks are joined by a line end. A page
    without a template, such as the only one of its host, is judged by its own
    elements. A null or empty page gives an empty text; repeated rows stay.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    templates = stored(host_templates(pages), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").text(regions.as_py() or [], fixed.as_py() or [])
                     for html, regions, fixed in zip(*(batch.column(name) for name in ("html", "regions", "fixed")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "host", "left").mapInArrow(run, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, table_folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = spark.read.parquet(f"{table_folder}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
