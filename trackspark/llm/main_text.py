"""The main text of web pages, without the boilerplate that a host repeats from page to page.

Mark-up settles clear cases: a menu or an advert is no main text. For all other text, the pages of a host tell. Their
words form one stream, page after page. Its suffixes are sorted by host and by a hash of their first ``run`` words, so
suffixes that share so many words are neighbours, as in a suffix array. Where neighbours come from different pages,
that run of words is boilerplate. Longer repeats show as consecutive suffixes.

Articles quote each other and share passages, so inside an ``article`` a repeat alone proves nothing. There the suffixes
that begin a block are sorted by the whole block, and a block is boilerplate if most articles of the host have it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.sized import broadcast_if_small, small_batches
from trackspark.llm.text_arrays import mix, pieces, windows
from trackspark.session import work_dir

#: Elements whose text a reader does not see as text.
UNSEEN = {"canvas", "datalist", "head", "iframe", "noframes", "noscript", "object", "script", "style", "svg", "template", "title"}
#: Elements that hold menus, notices, forms and the like.
SIDE = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select", "textarea"}
SIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}
#: First or last words of class names and ids that mark such parts.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Such a name tells how the rest of the page looks ("with-sidebar").
LAYOUT_WORDS = {"has", "is", "no", "with", "without"}
#: Elements that do not interrupt a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end with the next one of their kind, or with their parent, if not closed.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody"}
WORD = re.compile(r"[^\W_]+")
OPEN, MAIN, ARTICLE = range(3)


def _is_side(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether the element holds something other than main text."""
    if tag in SIDE or tag == "header" and not in_article or attributes.get("role") in SIDE_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = WORD.findall(name.lower())
        if words and words[0] not in LAYOUT_WORDS and not SIDE_WORDS.isdisjoint((words[0], words[-1])):
            return True
    return False


class PageReader(HTMLParser):
    """Collects a page's blocks of text as (text, place, side): place is OPEN, MAIN or ARTICLE; side text is no main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def read(self, html: str) -> list[tuple[str, int, bool]]:
        self.reset()
        self.blocks: list[tuple[str, int, bool]] = []
        self.words: list[str] = []
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, place, side, unseen
        self.count: dict[str, int] = {}
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks

    @property
    def state(self) -> tuple[int, bool, bool]:
        return self.open[-1][1:] if self.open else (OPEN, False, False)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((text, *self.state[:2]))
        self.words = []

    def _pop(self, tag: str) -> None:
        """Close ``tag`` and whatever is open inside it."""
        while self.count.get(tag):
            last = self.open.pop()[0]
            self.count[last] -= 1
            if last == tag:
                break

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            return
        if tag not in UNSEEN:
            self._end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in LOOSE and (self.open[-1][0] == tag or self.open[-1][0] == "p"):
            self._pop(self.open[-1][0])
        found = dict(attributes)
        if tag == "article":  # a menu or a form that was never closed must not swallow it
            for before in ("form", "header", "menu", "nav"):
                self._pop(before)
        place, side, unseen = self.state
        if tag == "article" or found.get("itemprop") == "articleBody":
            place = ARTICLE
        elif tag == "main" or found.get("role") == "main":
            place = max(place, MAIN)
        side = side or _is_side(tag, found, place == ARTICLE)
        self.open.append((tag, place, side, unseen or tag in UNSEEN))
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # the slash of <div/> means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            if tag not in UNSEEN:
                self._end_block()
            self._pop(tag)

    def handle_data(self, data: str) -> None:
        if not self.state[2]:
            self.words.append(data)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[tuple[str, int]] | None], list[str]]]:
    """Per batch: its rows, each page's article, its other main text as (block, first word) if it has none, and its stream.

    The stream holds the words of all text outside the article, menus and adverts included. Line breaks part an
    article's blocks.
    """
    reader = PageReader()
    for batch in batches:
        articles, blocks, streams = [], [], []
        for html in batch["html"].to_pylist():
            found = reader.read(html or "")
            place = max((x[1] for x in found if not x[2]), default=OPEN)
            article = [text for text, at, side in found if at == ARTICLE and not side]
            kept, stream, n = [], [], 0
            for text, at, side in found:
                if at == ARTICLE and not side:
                    continue
                if at == place and not side:
                    kept.append((text, n))
                stream.append(text)
                n += text.count(" ") + 1
            articles.append("\n".join(article))
            blocks.append(None if article else kept)
            streams.append(" ".join(stream))
        yield batch, articles, blocks, streams


def _hashes(texts: list[str]) -> np.ndarray:
    """A 64-bit hash of each text."""
    return np.concatenate([np.zeros(0, np.uint64), *(x.hashes(x.edges[:-1], x.edges[1:]) for x in pieces(pa.array(texts, pa.string())))])


def _long_blocks(article: str, run: int) -> list[str]:
    """The different blocks of an article that have at least ``run`` words."""
    return [x for x in dict.fromkeys(article.split("\n")) if x.count(" ") + 1 >= run]


def _suffixes(run: int):
    """Per suffix of each page's stream: page, host, stream (hashes), at (its first word) and key, a hash of host and first words.

    Long blocks of an article follow with ``article`` set: stream is the whole article, at the block's number, and key a
    hash of host and block. An article has a row without a key, too.
    """

    def blocks(articles: list[str], pages: np.ndarray, hosts: np.ndarray) -> pa.RecordBatch:
        there = [i for i, x in enumerate(articles) if x]
        own = [_long_blocks(articles[i], run) for i in there]
        owner = np.repeat(np.array(there, np.int64), [len(x) + 1 for x in own])
        hashes = _hashes([x for i, found in zip(there, own) for x in (articles[i], *found)])
        first = np.cumsum([0, *(len(x) + 1 for x in own)])[:-1].astype(np.int64)
        size = np.diff(np.append(first, len(owner)))
        at = np.arange(len(owner)) - np.repeat(first, size) - 1
        keys = mix(hashes + mix(hosts[owner].view(np.uint64))).view(np.int64)
        columns = {"page": pages[owner], "host": hosts[owner], "stream": np.repeat(hashes[first], size).view(np.int64), "at": at.astype(np.int32)}
        return pa.RecordBatch.from_pydict(columns | {"key": pa.array(keys, mask=at < 0), "article": np.ones(len(owner), bool)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, articles, _, streams in _read_pages(batches):
            pages, hosts = (batch[x].to_numpy() for x in ("page", "host"))
            yield blocks(articles, pages, hosts)
            for texts in pieces(pa.array(streams, pa.string())):
                words = texts.words
                edges = texts.edges_in(words[0])
                keys, first = windows(texts.hashes(*words), edges, run)
                row = np.searchsorted(edges, first, "right") - 1
                streams_hash = texts.hashes(texts.edges[:-1], texts.edges[1:]).view(np.int64)
                keys = mix(keys + hosts.view(np.uint64)[texts.first + row]).view(np.int64)
                columns = {"page": pages[texts.first + row], "host": hosts[texts.first + row], "stream": streams_hash[row], "at": (first - edges[row]).astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns | {"key": keys, "article": np.zeros(len(keys), bool)})

    return find


def _cut(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Remove the words that repeated runs cover and the common blocks of articles, and count their words."""
    for batch in batches:
        texts, repeated = batch["text"].to_pylist(), []
        for i, (starts, blocks, firsts) in enumerate(zip(*(batch[x].to_pylist() for x in ("runs", "blocks", "firsts")))):
            covered = {x for start in starts or () for x in range(start, start + run)}
            repeated.append(len(covered))
            if blocks is not None:
                left = (" ".join(w for k, w in enumerate(text.split(" "), first) if k not in covered) for text, first in zip(blocks, firsts))
                texts[i] = "\n".join(filter(None, left))
        for i, common in enumerate(batch["common"].to_pylist()):
            if common:
                long = _long_blocks(texts[i], run)
                gone = {long[k] for k in common}
                left = [x for x in texts[i].split("\n") if x not in gone]
                n_words, n_left = len(texts[i].split()), sum(len(x.split()) for x in left)
                if 2 * n_left >= n_words:  # otherwise the host holds copies of this article
                    texts[i] = "\n".join(left)
                    repeated[i] += n_words - n_left
        yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_repeated": pa.array(repeated, pa.int64())})


def _common_blocks(repeated: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The keys of article blocks that most articles of a host have, three at least. Equal articles count as one."""
    articles = suffixes.where("article AND key IS NULL").select("host", "stream").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    having = repeated.where("article").select("host", "key", "stream").distinct().groupBy("host", "key").agg(F.count("*").alias("n"))
    return having.where("n >= 3").join(articles, "host").where("2 * n > articles").select("key")


def extract_main_text(pages: DataFrame, run: int = 8) -> DataFrame:
    """The main text of each page of ``pages`` (page_id, url, html): page_id, url, text, n_chars and n_repeated.

    A page with an ``article`` keeps its text, less the blocks of ``run`` or more words that over half of the host's
    articles have, three at least. If they make up most of an article, it is a copy and stays whole. Any other page
    keeps what no mark-up excludes, less all runs of ``run`` or more words that a different page of its host has, too.
    Pages whose text outside articles is equal count as one, and so do equal articles. White space in a block becomes one
    space; a line break joins blocks. ``n_repeated`` counts the words outside the article that repeat on the host, and
    those of the article's blocks that were taken out. A page without html has the text
    ''. Pages without a url form one host. Repeated rows stay, each with the same result.
    """
    spark, id_type = pages.sparkSession, pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    rows = small_batches(pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"), F.xxhash64(host).alias("host")))
    path = work_dir(spark, "main-text")
    rows.select("page", "host", "html").mapInArrow(_suffixes(run), "page long, host long, stream long, at int, key long, article boolean").write.parquet(f"{path}/suffixes")
    suffixes = spark.read.parquet(f"{path}/suffixes")
    neighbours = suffixes.where("key IS NOT NULL").groupBy("key").agg(F.min("stream").alias("one"), F.max("stream").alias("other"))
    neighbours.where("one <> other").select("key").write.parquet(f"{path}/repeated")
    repeated = suffixes.join(broadcast_if_small(spark.read.parquet(f"{path}/repeated")), "key", "left_semi")
    _common_blocks(repeated, suffixes).write.parquet(f"{path}/common")
    common = broadcast_if_small(spark.read.parquet(f"{path}/common"))
    found = repeated.where("NOT article").union(repeated.where("article").join(common, "key", "left_semi"))
    runs = found.groupBy("page").agg(*(F.collect_set(F.when(F.col("article") == article, F.col("at"))).alias(name) for name, article in (("runs", False), ("common", True))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, articles, blocks, _ in _read_pages(batches):
            own = [None if x is None else [y[0] for y in x] for x in blocks]
            firsts = [None if x is None else [y[1] for y in x] for x in blocks]
            columns = {"text": pa.array(articles, pa.string()), "blocks": pa.array(own, pa.list_(pa.string())), "firsts": pa.array(firsts, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "page": batch["page"], **columns})

    texts = rows.mapInArrow(read, f"page_id {id_type}, url string, page long, text string, blocks array<string>, firsts array<int>")
    joined = texts.join(runs, "page", "left")
    cut = joined.mapInArrow(lambda batches: _cut(batches, run), f"page_id {id_type}, url string, text string, n_repeated long")
    return cut.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
