"""The main text of web pages: the run of blocks with the greatest sum of scores.

A page is read as words and tags.  A word scores by how surely its surroundings hold
main text, and every tag costs something, the more the less its surroundings do.
Both are learnt from pages that mark their article themselves.  One scan finds the
contiguous part with the greatest total.  Menus, adverts, comments and the like are
left out wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value
from assayframe.sources.tables import read_table

ship_by_value(__name__)

#: Pages that surroundings are learnt from, about, and words of one kind of surroundings from which it is known.
SAMPLE, KNOWN = 20_000, 20
#: Words that surroundings seem to have been seen with beforehand.
PRIOR_WORDS = 20.0
#: What a tag costs in surroundings that never hold main text.
TAG_COST = 1.0
#: Score of a word in the surest surroundings.
MAX_SCORE = 5.0

#: Elements that hold the main text, that surround it, and that stand for page furniture.
BODIES = {"article", "main"}
FRAMES = {"html", "body"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select", "template", "svg", "noscript", "object", "canvas", "audio", "video", "head"}
#: Words in class, id and role that name page furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer header login masthead menu modal"
    " nav navbar navigation newsletter notice notices pager pagination popup promo related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
COMMENT_WORDS = {"comment", "comments", "discussion", "disqus", "replies", "responses"}
#: Elements that don't end a block of text; all unknown ones do.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text usually belongs to the main text, before any page was seen.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())

ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>=]++|=)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe|xmp)\b{ATTRIBUTES}>?.*?(?:</\1\b[^>]*+>?|\Z)"
    r"|<[!?][^>]*+>?"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>]++))""", re.I)


class Block(NamedTuple):
    """A block of text; ``kinds`` are its surroundings, the broadest first."""

    furniture: bool
    marked: bool
    element: str
    kinds: list[str]
    tags: int
    words: int
    text: str


class Open(NamedTuple):
    """An open element and what it says about the text in it."""

    name: str
    names: str
    furniture: str
    marked: bool


def opened(name: str, attributes: str, around: Open) -> Open:
    """The element that a start tag opens inside ``around``."""
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    words = set(re.findall(r"[a-z]+", named))
    furniture = around.furniture
    if words & COMMENT_WORDS and name not in FRAMES:
        furniture = "comments"
    elif name in BODIES:
        furniture = furniture if furniture == "comments" else ""
    elif not furniture and name not in FRAMES and not (around.marked and (name == "header" or "header" in words)):
        furniture = name if name in FURNITURE else min(words & FURNITURE_WORDS, default="")
    return Open(name, named[:40], furniture, around.marked or name in BODIES)


def blocks(html: str) -> Iterator[Block]:
    """The blocks of text of a page, in order, with the number of tags before each.

    Text is decoded, its white space is single, and text that is never shown is no block.
    """
    outside = Open("", "", "", False)
    stack, depth, pieces, tags, at = [outside], Counter(), [], 0, 0

    def block() -> Iterator[Block]:
        nonlocal tags
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            top = stack[-1]
            words = text.count(" ") + 1
            length = [] if top.furniture else [f"length {min(words.bit_length(), 8)}"]
            kinds = [*length, f"{top.furniture}/{top.name}.{top.names}"]
            yield Block(bool(top.furniture), top.marked, top.name, kinds, tags, words, text)
            tags = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(unescape(html[at : token.start()]))
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        tags += 1
        if name == "br":
            pieces.append("\n")
            continue
        if name in INLINE:
            continue
        yield from block()
        if token[2]:
            if depth[name]:
                while stack[-1].name != name:
                    depth[stack.pop().name] -= 1
                depth[stack.pop().name] -= 1
        elif name not in VOID:
            if stack[-1].name == "p":  # a new block ends an open paragraph
                depth[stack.pop().name] -= 1
            stack.append(opened(name, token[4], stack[-1]))
            depth[name] += 1
    pieces.append(unescape(html[at:]))
    yield from block()


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside of the marked article, for each kind of surroundings."""
    inside, total = Counter(), Counter()
    for batch in batches:
        for html in batch["html"]:
            found = list(blocks(html.as_py() or ""))
            if any(b.marked for b in found):
                for b in found:
                    for kind in b.kinds:
                        total[kind] += b.words
                        inside[kind] += b.words * (b.marked and not b.furniture)
    kinds = list(total)
    yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()), pa.array([total[k] for k in kinds], pa.int64())], ["kind", "inside", "total"])


class Model:
    """Shares of main text by surroundings, and the best part of a page."""

    def __init__(self, seen: dict[str, tuple[int, int]]) -> None:
        self.seen = seen

    def share(self, block: Block) -> float:
        """How surely the block is main text: by its element, its length, and its element with its names."""
        share = 0.02 if block.furniture else 0.8 if block.element in PROSE else 0.3 if block.words < 16 else 0.7
        for kind in block.kinds:
            inside, total = self.seen.get(kind, (0, 0))
            share = (inside + PRIOR_WORDS * share) / (total + PRIOR_WORDS)
        return share

    def text(self, html: str | None) -> str:
        found = list(blocks(html or ""))
        best, span, total, start = 0.0, (0, 0), 0.0, 0
        for k, block in enumerate(found):
            share = self.share(block)
            cost = TAG_COST * (1 - share) * block.tags
            if total - cost <= 0:
                total, start, cost = 0.0, k, 0.0
            word = math.log(max(share, 1e-9) / max(1 - share, 1e-9))
            total += max(-MAX_SCORE, min(MAX_SCORE, word)) * block.words - cost
            if total > best:
                best, span = total, (start, k + 1)
        return "\n\n".join(b.text for b in found[slice(*span)] if not b.furniture)


def learnt(pages: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from about ``sample`` of ``pages``, chosen by checksum; only those that mark an article teach it."""
    share = min(1.0, sample / max(pages.count(), 1))
    some = pages.select("html").filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    counts = some.mapInArrow(_surroundings, "kind string, inside bigint, total bigint").groupBy("kind")
    counts = counts.agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).filter(F.col("total") >= KNOWN)
    return Model({r["kind"]: (r["inside"], r["total"]) for r in counts.toArrow().to_pylist()})


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page's main text.

    Blocks are joined by an empty line.  Character references are decoded, and white
    space inside a block is one space.  A null or empty page, and one without main text,
    gives an empty text.  Repeated rows are read one by one; other columns are ignored.
    """
    model = learnt(pages)
    text = F.arrow_udf(lambda pages: pa.array([model.text(p.as_py()) for p in pages], pa.string()), "string")
    return pages.select("page_id", "url", text("html").alias("text")).select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page of the folder."""
    return main_text(read_table(spark, sf_dir, "pages"))
