"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a few templates. Each page's containers are scored by
the running text in them, each page votes for the tag-and-class path of its
best one, and the winning path says where the text of a template's pages lies.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import bound_arrow_batches, slices
from orderlens.session import broadcast_if_small, checkpointed

TOKEN = re.compile(
    r"<(?:(?P<end>/?)(?!(?:script|style|noscript|template|textarea|svg|iframe|title)\b)(?P<tag>[a-z][a-z0-9:-]*)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|[!?/][^>]*>)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([\w-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body center div main section table tbody td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: An open element of the first kind ends when one of the second kind starts.
ENDED_BY = {
    "p": frozenset("address article aside blockquote center div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}

#: Elements, and words in a class, id or role, that never hold the main text.
LEFT_OUT = frozenset("aside button dialog footer form head menu nav select".split())
LEFT_OUT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion recommended related reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget widgets".split()
)

#: Of these, words that a text's own topic seldom explains: what bears them is left
#: out even within the article, unless it is a heading.
SURE_WORDS = frozenset("ad ads adsense advert advertisement adverts comment comments consent cookie cookies disqus gdpr newsletter sponsored".split())

#: And words that often are a topic, so that a section or an id needs further signs.
TOPIC_WORDS = frozenset("discussion notice notices promotion recommended related reply respond search share sharing social sponsor".split())

#: Words that mark who wrote a text and when.
BYLINE_WORDS = frozenset("author byline date dateline meta published time updated".split())

#: Words that mark an element which only holds or lies beside such parts.
LAYOUT_WORDS = frozenset("container has layout no page with without wrapper".split())

#: Elements of running text. Their names often come from its topic ("related-work"),
#: so they are left out only if they are mostly links or hold a form.
#: The same holds for the ids of sections, lists and tables within a container.
TEXT_ELEMENTS = HEADINGS | frozenset("blockquote caption dd dt figcaption figure p pre".split())
SECTIONS = frozenset("dl li ol section table td th tr ul".split())
FORM_ELEMENTS = frozenset("button form input select".split())


#: Pages that a template needs for their votes to count.
AGREEING = 3

BLOCKS = "array<struct<path:string,own:boolean,heading:boolean,text:string>>"


class Element(NamedTuple):
    tag: str
    container: int
    shown: str  # "all", "title" (headings and leads), "nothing" or, until its text is known, "doubtful"
    link: bool
    doubt: tuple[int, int] | None = None  # blocks and form elements before a doubtful element


class Page(NamedTuple):
    """Containers as (path, parent, tag), blocks as (container, text, linked characters)
    and which texts are headings."""

    containers: list[tuple[str, int, str]]
    blocks: list[tuple[int, str, int]]
    headings: set[str]


def _shown(tag: str, attributes: dict[str, str], around: str, in_container: bool) -> str:
    if around == "nothing":
        return around
    if tag in LEFT_OUT or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return "nothing"
    if tag in ("article", "body", "html", "main"):
        return "all"
    words, id_words = (
        set(re.findall("[a-z]+", " ".join(attributes.get(name, "") for name in names).lower())) for names in (("class", "role"), ("id",))
    )
    named = (words | id_words) & LEFT_OUT_WORDS
    if named and not (words | id_words) & LAYOUT_WORDS:
        if tag in INLINE and tag != "a":
            return "all"
        if tag in HEADINGS:
            return "doubtful"
        if named & SURE_WORDS:
            return "nothing"
        in_text = tag in TEXT_ELEMENTS or tag in SECTIONS and in_container and not words & LEFT_OUT_WORDS
        if in_text or in_container and named <= TOPIC_WORDS and (tag == "section" or not words & LEFT_OUT_WORDS):
            return "doubtful"
        return "nothing"
    words |= id_words
    if around == "title":
        return "all" if tag in HEADINGS or tag == "p" and not words & BYLINE_WORDS else around
    if tag == "header" or "header" in words and not words & LAYOUT_WORDS:
        return "title" if in_container else "nothing"
    return "all"


def parse(html: str) -> Page:
    """Text blocks outside menus, adverts and the like, with their containers.

    Open elements may lack their end tags, and end tags without a start are
    passed over. Text without any element lies in a container of its own.
    """
    containers, blocks = [("", -1, "")], []
    stack = [Element("", 0, "all", False)]
    text: list[str] = []
    headings: set[str] = set()
    linked = forms = 0

    def finish_block() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1].container, joined, linked))
            if any(element.tag in HEADINGS for element in stack[-3:]):
                headings.add(joined)
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(element.tag not in INLINE for element in stack[depth:]):
            finish_block()
        while len(stack) > depth:
            doubt = stack.pop().doubt
            if doubt and (forms > doubt[1] or 2 * sum(b[2] for b in blocks[doubt[0] :]) > sum(len(b[1]) for b in blocks[doubt[0] :])):
                del blocks[doubt[0] :]

    at = 0
    for token in TOKEN.finditer(html):
        if stack[-1].shown == "all" and token.start() > at:
            text.append(html[at : token.start()])
            linked += (token.start() - at) * stack[-1].link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS and tag in ("p", "li", *INLINE):
                    break
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if tag in ENDED_BY.get(stack[depth].tag, ()):
                close(depth)
                break
            if stack[depth].tag not in INLINE:
                break
        if tag not in INLINE:
            finish_block()
        forms += tag in FORM_ELEMENTS
        if tag in VOID:
            continue
        attributes = {
            name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(token["attributes"])
        } if token["attributes"] else {}
        parent = stack[-1]
        container = parent.container
        in_container = containers[container][2] not in ("", "body")
        if tag in CONTAINERS:
            classes = sorted({re.sub(r"[\d_-]+", "", name) for name in attributes.get("class", "").lower().split()} - {""})
            containers.append((f"{containers[container][0]}/{'.'.join([tag, *classes])}", container, tag))
            container = len(containers) - 1
        shown, doubt = _shown(tag, attributes, parent.shown, in_container), None
        if shown == "doubtful":
            shown, doubt = "all", (len(blocks), forms)
        stack.append(Element(tag, container, shown, parent.link or tag == "a", doubt))
    if stack[-1].shown == "all":
        text.append(html[at:])
    finish_block()
    close(1)
    return Page(containers, blocks, headings)


def best_container(page: Page) -> int | None:
    """The container that holds the article.

    A block counts for its container, half for the next one around it and so
    on; links don't count. The best container is widened to those around it
    as long as they add running text, such as a title and lead beside the body
    or a second part, but not beyond an ``article`` or ``main`` element. To the
    whole page it is widened only for text outside any other container, or for
    at least a quarter as much as it has. None for a page without text.
    """
    scores = [0.0] * len(page.containers)
    running, all_text = [0] * len(page.containers), [0] * len(page.containers)
    if not page.blocks:
        return None
    for container_of_block, text, linked in page.blocks:
        container = container_of_block
        weight = float(max(len(text) - 2 * linked, 0)) + 1e-3
        while container >= 0:
            scores[container] += weight * (1.5 if page.containers[container][2] in ("article", "main") else 1.0)
            weight /= 2
            container = page.containers[container][1]
        running[container_of_block] += max(len(text) - linked, 0)
        all_text[container_of_block] += len(text)
    best, direct = max(range(len(scores)), key=scores.__getitem__), running.copy()
    for container in range(len(scores) - 1, 0, -1):  # containers come after those around them
        running[page.containers[container][1]] += running[container]
        all_text[page.containers[container][1]] += all_text[container]
    around = page.containers[best][1]
    widest = best
    while around >= 0 and page.containers[widest][2] not in ("article", "main"):
        added = running[around] - running[widest]
        whole_page = page.containers[around][2] in ("", "body")
        if 2 * added > all_text[around] - all_text[widest] and (not whole_page or direct[around] or 4 * added >= running[widest]):
            widest = around
        around = page.containers[around][1]
    return widest


def best_path(page: Page) -> str | None:
    best = best_container(page)
    return None if best is None else page.containers[best][0]


def _inside(page: Page, container: int | None) -> list[bool]:
    """Whether each container is, or lies in, the given one."""
    inside: list[bool] = []
    for own, (_, parent, _) in enumerate(page.containers):
        inside.append(own == container or parent >= 0 and inside[parent])
    return inside


def own_text(page: Page) -> str:
    """Text of the page's own best container, in page order, joined by spaces."""
    inside = _inside(page, best_container(page))
    return " ".join(text for container, text, _ in page.blocks if inside[container])


def host_of(url: Column) -> Column:
    """Lower-case host name of an address; NULL if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def template_of(page: Page) -> int:
    """The same number for pages whose text lies in the same kinds of containers."""
    paths = sorted({page.containers[container][0] for container, _, _ in page.blocks})
    return xxhash.xxh64_intdigest("\n".join(paths)) - (1 << 63)


def winning_paths(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Where the text of each template lies: ``host, template, path, agreed``.

    It is the path that most of the template's pages vote for, ties by path.
    Templates with fewer than ``AGREEING`` pages get that of their host, and
    ``agreed`` is false.
    """

    @F.arrow_udf("struct<template:long,path:string>")
    def vote(html: pa.Array) -> pa.Array:
        parsed = (parse(page or "") for pages in slices(html) for page in pages)
        return pa.array([(template_of(page), best_path(page)) for page in parsed], pa.struct({"template": pa.int64(), "path": pa.string()}))

    votes = pages.select(host_of(F.col(url_col)).alias("host"), vote(html_col).alias("vote")).select("host", "vote.*")
    counts = checkpointed(votes.where("host is not null and path is not null").groupBy("host", "template", "path").agg(F.count("*").alias("n")))
    most = F.min(F.struct(-F.col("n"), "path"))["path"]
    by_host = counts.groupBy("host", "path").agg(F.sum("n").alias("n")).groupBy("host").agg(most.alias("host_path"))
    by_template = counts.groupBy("host", "template").agg(most.alias("path"), (F.sum("n") >= AGREEING).alias("agreed"))
    path = F.when(F.col("agreed"), F.col("path")).otherwise(F.col("host_path"))
    return by_template.join(by_host, "host").select("host", "template", path.alias("path"), "agreed")


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``main_text``, the text of the article in each page.

    A column of that name is replaced, all others are kept.

    That is what lies in the page's own best container or at the winning path of
    its template, so a page is never cut down to where others have their text. A
    page of a rare template is read at its own best container alone; but if that
    has no heading and the place where its host has its articles has one, there.
    Character references are decoded, white space in a block becomes one space and
    blocks are joined by one space. NULL or empty pages give an empty text.
    """

    @F.arrow_udf(f"struct<template:long,blocks:{BLOCKS}>")
    def read(html: pa.Array) -> pa.Array:
        found = []
        for page in (parse(source or "") for pages in slices(html) for source in pages):
            own = _inside(page, best_container(page))
            found.append((template_of(page), [(page.containers[container][0], own[container], text in page.headings, text) for container, text, _ in page.blocks]))
        block = pa.struct({"path": pa.string(), "own": pa.bool_(), "heading": pa.bool_(), "text": pa.string()})
        return pa.array(found, pa.struct({"template": pa.int64(), "blocks": pa.list_(block)}))

    bound_arrow_batches(pages.sparkSession)
    winners = broadcast_if_small(winning_paths(pages, html_col, url_col).select(F.struct("host", "template", "path", "agreed").alias("__winner")))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("__row")
    parsed = pages.select(row, host_of(F.col(url_col)).alias("__host"), read(html_col).alias("__page"))
    here = (F.col("__host") == F.col("__winner.host")) & (F.col("__page.template") == F.col("__winner.template"))
    path = F.col("__winner.path")

    def at_path(block: Column) -> Column:
        return F.coalesce((block["path"] == path) | F.startswith(block["path"], F.concat(path, F.lit("/"))), F.lit(False))

    titled = F.exists("__page.blocks", lambda b: at_path(b) & b["heading"]) & ~F.exists("__page.blocks", lambda b: b["own"] & b["heading"])
    kept_blocks = (
        F.when(F.col("__winner.agreed"), F.filter("__page.blocks", lambda b: b["own"] | at_path(b)))
        .when(titled, F.filter("__page.blocks", at_path))
        .otherwise(F.filter("__page.blocks", lambda b: b["own"]))
    )
    text = F.array_join(F.transform(kept_blocks, lambda b: b["text"]), " ")
    kept = [F.col(f"__row.`{c}`") for c in pages.columns if c != "main_text"]
    return parsed.join(winners, here, "left").select(*kept, text.alias("main_text"))
