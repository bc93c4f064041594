"""Main text of web pages by consensus: pages of a host vote on where its articles lie.

Each page votes for the path, of tags and classes, of the smallest container that holds its
heading and nearly all of its text. The path with most votes in a host is then used to extract all of
its pages, so that a page with a long menu or a short article is read like its siblings.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.llm.frames import stored

#: An attribute as browsers read it: a stray quote is a name, and a value without quotes may hold some.
ATTRIBUTE = r"""[^\s/>=][^\s/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?"""
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/=]+|{ATTRIBUTE})*+)>|<[!?][^>]*+>""", re.S)
PARTS = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?""")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a text runs through without a break.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body div main section td".split())
#: Opening one of these ends an open one of the same group, when its end tag was left out.
ENDS_ITSELF = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: Elements, and words in class, id or role, that mark what is not the article.
NOISE_TAGS = frozenset("aside button dialog footer form head menu nav select svg".split())
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal navbar navigation newsletter notice popup promo recommended related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that a name of noise may have besides, as in "comments-area"; others tell of the layout, as in "has-sidebar".
PLACE_WORDS = frozenset(
    "area bar block bottom box btn button buttons center container content entry feed form global google group holder icons inner item "
    "items left level links list main mobile nav outer overlay page panel post posts primary right secondary section site slot "
    "text thread top unit wrap wrapper".split()
)
#: Those that tell of the content, so that any name with one of them is noise, as "newsletter-signup".
TELLING_WORDS = frozenset(
    "ad ads advert advertisement advertising consent cookie cookies newsletter promo recommended related sponsor sponsored subscribe".split()
)
#: Readers' comments can be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: An article's container holds at least this share of the page's unlinked text.
NEARLY_ALL = 0.95


class Doubt(NamedTuple):
    """An element that is noise by its name, unless it turns out to hold the article."""

    at: int
    comments: bool


class Piece(NamedTuple):
    """Text within one run of inline markup, and the paths of the containers around it."""

    text: str
    containers: tuple[str, ...]
    linked: bool
    heading: bool
    doubts: tuple[Doubt, ...]


class _Element(NamedTuple):
    name: str
    path: str
    containers: tuple[str, ...]
    noise: bool
    linked: bool
    heading: bool
    doubts: tuple[Doubt, ...]


@lru_cache(100_000)
def _attributes(tag: str) -> dict[str, str]:
    """Values in lower case, without quotes, by name; of a repeated name, the first counts."""
    found: dict[str, str] = {}
    for name, value in PARTS.findall(tag):
        found.setdefault(name.lower(), (value[1:-1] if value[:1] in ("'", '"') else value).lower())
    return found


@lru_cache(100_000)
def _noise_words(tag: str) -> frozenset[str]:
    """Noise words of the classes, ids and roles that say nothing else, or that tell of the content."""
    attributes = _attributes(tag)
    names = (name for key in ("class", "id", "role") for name in attributes.get(key, "").split())
    words = [set(re.findall(r"[a-z]+", name)) for name in names]
    return frozenset().union(*(each & (NOISE_WORDS if each <= NOISE_WORDS | PLACE_WORDS else TELLING_WORDS) for each in words))


def _opened(name: str, attributes: str, parent: _Element, at: int) -> _Element:
    in_article = any("article" in c or "main" in c for c in parent.containers)
    noise = parent.noise or name in NOISE_TAGS or (name == "header" and not in_article)
    named = _attributes(attributes) if attributes else {}
    noise = noise or "hidden" in named or bool(INVISIBLE.search(named.get("style", "")))
    words = _noise_words(attributes) if attributes and name != "body" else None
    doubts = (*parent.doubts, Doubt(at, bool(words & COMMENT_WORDS))) if words else parent.doubts
    linked, heading = parent.linked or name == "a", parent.heading or name == "h1"
    if name not in CONTAINERS:
        return _Element(name, parent.path, parent.containers, noise, linked, heading, doubts)
    classes = sorted({re.sub(r"\d+", "#", c) for c in named.get("class", "").split()})
    path = "/".join(filter(None, (parent.path, ".".join([name, *classes]))))
    return _Element(name, path, (*parent.containers, path), noise, linked, heading, doubts)


def pieces(page: str) -> list[Piece | None]:
    """The page's text outside noise, in order; None where a block ends.

    An element with a name of noise is kept if it holds most of the page's unlinked
    text; one named after comments must hold an h1, too.
    """
    found = list(_parsed(page))
    doubts = {doubt for piece in found if piece for doubt in piece.doubts}
    if not doubts:
        return found
    titled = {doubt for piece in found if piece and piece.heading for doubt in piece.doubts}
    noise = {doubt for doubt in doubts if doubt.comments} - titled
    sizes: dict[Doubt | None, int] = defaultdict(int)
    for piece in found:
        if piece and not piece.linked and noise.isdisjoint(piece.doubts):
            for held in (None, *piece.doubts):
                sizes[held] += _length(piece.text)
    noise |= {doubt for doubt in doubts if 2 * sizes[doubt] <= sizes[None]}
    return [piece for piece in found if piece is None or noise.isdisjoint(piece.doubts)]


def _parsed(page: str) -> Iterator[Piece | None]:
    stack = [_Element("", "", ("",), False, False, False, ())]
    at = 0
    while True:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not stack[-1].noise:
            yield Piece(references.unescape(text), stack[-1].containers, *stack[-1][4:])
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            yield None
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth and not (name in INLINE | {"p"} and any(e.name in CONTAINERS for e in stack[depth:])):
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
        elif name not in VOID:
            if name not in INLINE:
                _end_implied(stack, name)
            stack.append(_opened(name, tag[3], stack[-1], at))


def _end_implied(stack: list[_Element], name: str) -> None:
    """A block ends an open paragraph; a list item, row or cell ends the one before it."""
    group = ENDS_ITSELF.get(name)
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name == "p" or (group and ENDS_ITSELF.get(stack[i].name) == group):
            del stack[i:]
            return
        if stack[i].name not in INLINE:
            return


def _length(text: str) -> int:
    return len("".join(text.split()))


def best_container(page: str | None) -> str | None:
    """Path of the smallest container that holds the page's article. None without unlinked text.

    That is the one with nearly all unlinked text and every unlinked h1. If it is a part of an
    article element, that element is taken, so that articles of one and of several parts agree.
    """
    sizes: dict[str, int] = defaultdict(int)
    headings: dict[str, int] = defaultdict(int)
    around: dict[str, tuple[str, ...]] = {}
    for piece in pieces(page or ""):
        if piece and not piece.linked and (size := _length(piece.text)):
            for path in piece.containers:
                sizes[path] += size
                headings[path] += piece.heading
                around.setdefault(path, piece.containers)
    if not sizes:
        return None
    whole = [path for path in sizes if sizes[path] >= NEARLY_ALL * sizes[""] and headings[path] == headings[""]]
    best = max(whole, key=lambda path: (around[path].index(path), path))
    chain = around[best][: around[best].index(best) + 1]
    inside = (inner for outer, inner in pairwise(chain) if re.match(r"/?article(?![^.])", inner[len(outer) :]))
    return next(inside, best)


def main_text(page: str | None, path: str | None) -> str:
    """The text under every container with this path, or under the page's own best one where there is none.

    White space becomes single spaces; blocks are joined by one space.
    """
    found = pieces(page or "")
    if path is None or not any(p and path in p.containers for p in found):
        path = best_container(page)
    if path is None:
        path = ""
    return " ".join("".join(" " if p is None else p.text if path in p.containers else "" for p in found).split())


@F.pandas_udf(T.StringType())
def _best_container(pages: pd.Series) -> pd.Series:
    return pd.Series([best_container(page) for page in pages], dtype=object)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, path) for page, path in zip(pages, paths)], dtype=object)


def host_of(url: Column) -> Column:
    """Host name in lower case, without user and port; empty for a null or relative address."""
    found = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(found, F.lit(""))


def consensus_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The winning container path of every host: host, path, votes. Ties go to the last path in text order."""
    votes = (
        pages.select(host_of(F.col(url)).alias("host"), _best_container(F.col(html)).alias("path"))
        .where(F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    winner = F.max(F.struct("votes", "path")).alias("w")
    return votes.groupBy("host").agg(winner).select("host", "w.path", "w.votes")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, the article without its surroundings.

    Null and empty pages, and pages of noise alone, give an empty text. Pages
    without a host vote together. An input column called ``main_text`` is replaced.
    """
    paths = stored(consensus_paths(pages, url, html), "host-paths")
    pages = pages.drop("main_text").alias("p")
    joined = pages.join(paths.alias("w"), host_of(F.col(f"p.{url}")) == F.col("w.host"), "left")
    return joined.select("p.*", _main_text(F.col(f"p.{html}"), F.col("w.path")).alias("main_text"))
