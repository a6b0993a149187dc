"""The main text of web pages, by wrappers learnt from pages of the same host.

A page is read as a tree of its block elements.  The commonest tree of a host is its
reference.  Every other tree is aligned with it by simple tree matching, so that each
block of each page has a slot of the host's wrapper.  A text that nearly all pages of
a host hold in the same slot is part of the template; what varies is content.

Menus, adverts and footers often vary too, so elements that say what they are by their
tag, class or id are left out beforehand.  Where a page marks its article, only that
counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.llm.hosts import host_of
from waferline.llm.similar import stored

# A text is template if this share of a host's pages hold it in one slot.  Hosts
# with fewer pages have no template.
TEMPLATE_SHARE, LEAST_PAGES = 0.9, 5
# Deeper elements count to their ancestor of this depth.
MOST_DEPTH = 60

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S | re.X)
MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav
    ol p pre search section summary table tbody tfoot thead tr ul caption""".split())
# Elements whose content isn't markup, up to their end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in (
    "script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes")}
NOT_TEXT_TAGS = frozenset("""nav aside footer form dialog menu search template object select button
    datalist svg math audio video canvas""".split())
NOT_TEXT_WORDS = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies disqus footer login menu modal nav
    navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar
    signup social sponsor sponsored subscribe toolbar""".split())
COMMENT_WORDS = frozenset(("comment", "comments"))
SPACES = frozenset(("br", "td", "th", "hr", "img", "wbr"))
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
# An item ends the one before it, unless a list of its own lies between.
ITEM_LISTS = {"li": ("ul", "ol", "menu", "dir"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",)}


class Element(NamedTuple):
    tag: str
    node: int
    # Left out by its tag, or by a class that an article inside it overrules.
    by_tag: bool
    by_word: bool
    in_article: bool


class Page:
    """The blocks of text of one page, and the tree of elements they lie in."""

    def __init__(self, source: str):
        self.parents, self.labels = [-1], ["page"]
        self.children: list[dict[str, int]] = [{}]
        self.last = [-1]
        self.open = [Element("", 0, False, False, False)]
        self.blocks: list[tuple[int, bool, str]] = []
        self.parts: list[str] = []
        self._read(source)

    def _read(self, source: str) -> None:
        at, find = 0, TOKEN.search
        while token := find(source, at):
            if token.start() > at:
                self._add(source[at:token.start()])
            at = token.end()
            closing, tag, attributes = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in RAW:
                end = None if closing else RAW[tag].search(source, at)
                at = at if closing else end.start() if end else len(source)
            elif closing:
                self._close(tag)
            elif tag in SPACES:
                self._add(" ")
            else:
                self._open(tag, attributes)
        self._add(source[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        inside = self.open[-1]
        if not (inside.by_tag or inside.by_word):
            self.parts.append(text)

    def _end_block(self) -> None:
        while self.open[-1].tag and self.open[-1].tag not in BLOCKS:
            self.open.pop()
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append((self.open[-1].node, self.open[-1].in_article, text))
        self.parts.clear()

    def _open(self, tag: str, attributes: str) -> None:
        words = set()
        if attributes and not attributes.isspace():
            for value in MARKS.findall(attributes):
                words.update(re.split(r"[^a-z]+", value.lower()))
        article = tag in ("article", "main")
        marked = tag not in ("html", "body") and bool(words & (COMMENT_WORDS if article else NOT_TEXT_WORDS))
        if tag in BLOCKS:
            self._end_block()
        elif tag not in NOT_TEXT_TAGS and not marked:
            return
        if tag in ENDS_PARAGRAPH and self.open[-1].tag == "p":
            self.open.pop()
        if tag in ITEM_LISTS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ITEM_LISTS[tag]:
                    break
                if ITEM_LISTS.get(self.open[depth].tag) == ITEM_LISTS[tag]:
                    del self.open[depth:]
                    break
        inside = self.open[-1]
        self.open.append(Element(
            tag, self._node(inside.node, tag, words),
            inside.by_tag or tag in NOT_TEXT_TAGS or (tag == "header" and not inside.in_article),
            marked or (inside.by_word and not article), inside.in_article or article))

    def _node(self, parent: int, tag: str, words: set[str]) -> int:
        """The tree's node for an element.  Repeated leaves share one, and so do
        neighbours of one kind."""
        if len(self.open) > MOST_DEPTH:
            return parent
        label = ".".join([tag, *sorted(words - {""})])
        known = self.children[parent].get(label)
        if known is None or (self.children[known] and self.last[parent] != known):
            known = len(self.labels)
            self.parents.append(parent)
            self.labels.append(label)
            self.children.append({})
            self.last.append(-1)
            self.children[parent][label] = known
        self.last[parent] = known
        return known

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                if tag in BLOCKS:
                    self._end_block()
                del self.open[depth:]
                return
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                return

    def tree(self) -> str:
        return " ".join(f"{parent}:{label}" for parent, label in zip(self.parents, self.labels))

    def texts(self) -> list[tuple[int, str]]:
        """Each block's node and text; those of the article alone, if it is marked."""
        marked = any(inside for _, inside, _ in self.blocks)
        return [(node, text) for node, inside, text in self.blocks if inside or not marked]


def read_tree(tree: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of a written tree's nodes."""
    labels, children = [], []
    for node, part in enumerate(tree.split(" ")):
        parent, label = part.split(":", 1)
        labels.append(label)
        children.append([])
        if int(parent) >= 0:
            children[int(parent)].append(node)
    return labels, children


def match_trees(tree: str, reference: str) -> list[int]:
    """Simple tree matching: for every node of ``tree`` its partner in ``reference``,
    or -1.  Partners have equal labels, matched parents and the same order, and there
    are as many of them as possible."""
    labels, children = read_tree(tree)
    if tree == reference:
        return list(range(len(labels)))
    other_labels, other_children = read_tree(reference)

    def match(a: int, b: int) -> tuple[int, tuple]:
        if labels[a] != other_labels[b]:
            return 0, ()
        above = [(0, ())] * (len(other_children[b]) + 1)
        for child in children[a]:
            row = [above[0]]
            for j, other in enumerate(other_children[b]):
                size, pairs = match(child, other)
                best = max(row[j], above[j + 1], key=lambda found: found[0])
                if size and above[j][0] + size > best[0]:
                    best = above[j][0] + size, (above[j][1], pairs)
                row.append(best)
            above = row
        return above[-1][0] + 1, (above[-1][1], (a, b))

    partners, todo = [-1] * len(labels), [match(0, 0)[1]]
    while todo:
        found = todo.pop()
        if found and isinstance(found[0], int):
            partners[found[0]] = found[1]
        else:
            todo.extend(found)
    return partners


def read_pages(pages: DataFrame, key: str, url: str, source: str) -> DataFrame:
    """Every page's ``host``, ``tree`` and ``blocks`` of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
        for batch in batches:
            read = [Page(text or "") for text in batch.column(3).to_pylist()]
            texts = [[{"node": node, "text": text} for node, text in page.texts()] for page in read]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([page.tree() for page in read], pa.string()),
                 pa.array(texts, blocks)], ["key", "url", "host", "tree", "blocks"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                        F.col(source).cast("string").alias("source"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, url string, "
                                "host string, tree string, blocks array<struct<node: int, text: string>>")


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def matched(tree: pd.Series, reference: pd.Series) -> pd.Series:
    return pd.Series([match_trees(a, b) for a, b in zip(tree, reference)])


def wrappers(read: DataFrame) -> DataFrame:
    """For every tree of every host its nodes' ``slots`` in the host's reference, and
    the host's ``template``: the slot and text hash of what nearly all pages hold."""
    trees = read.groupBy("host", "tree").agg(F.count("*").alias("n"))
    hosts = trees.groupBy("host").agg(F.max(F.struct("n", "tree"))["tree"].alias("reference"),
                                      F.sum("n").alias("n_pages"))
    aligned = stored(trees.join(hosts, "host").select(
        "host", "tree", "n_pages", matched("tree", "reference").alias("slots")), "page-trees")
    held = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        F.get("slots", b["node"]).alias("slot"), F.xxhash64(b["text"]).alias("hash"))))
    constant = (read.join(aligned.where(F.col("n_pages") >= LEAST_PAGES), ["host", "tree"])
                .select("host", "n_pages", F.explode(held).alias("held")).where("held.slot >= 0")
                .groupBy("host", "n_pages", "held").agg(F.count("*").alias("n"))
                .where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages")))
    # At most a few more than one page has blocks.
    template = constant.groupBy("host").agg(F.collect_list("held").alias("template"))
    return stored(aligned.join(template, "host").select("host", "tree", "slots", "template"), "wrappers")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page: its key, ``url`` and ``text``.

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by line ends.  Template texts are left out, unless they are more
    than half of a page: then the host's pages are copies of each other, not a template.
    A null or empty page, or one without text, gives an empty text.  Repeated rows
    stay, other columns are left out whatever their names, and an empty table gives no
    rows.
    """
    read = stored(read_pages(pages, key, url, source), "pages")
    size = lambda blocks: F.aggregate(blocks, F.lit(0), lambda n, b: n + F.char_length(b["text"]))
    content = F.filter("blocks", lambda b: ~F.array_contains("template", F.struct(
        F.get("slots", b["node"]).alias("slot"), F.xxhash64(b["text"]).alias("hash"))))
    return (read.join(wrappers(read), ["host", "tree"], "left")
            .withColumn("content", F.when(F.col("template").isNotNull(), content))
            .withColumn("blocks", F.when(2 * size("content") >= size("blocks"), F.col("content"))
                        .otherwise(F.col("blocks")))
            .select(F.col("key").alias(key), F.col("url").alias(url),
                    F.array_join(F.col("blocks.text"), "\n").alias("text")))
