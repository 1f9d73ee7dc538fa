"""The main text of web pages, found by tag-path ratios.

Text nodes of one kind share the path of tags from the root to them: all paragraphs of an
article do, and so do all entries of a menu. Per path, the text outside links and its
punctuation are added up and divided by the number of nodes (Wu et al., "Web News Extraction
via Path Ratios"). The ratios of paths next to each other in one container are smoothed into
one another, the two measures are fused, and paths above a share of the best one are content.
So is all else in their article, or in the container around them: tables and nested lists too.
Containers that say what they are, such as ``nav`` or ``class="comments"``, never are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes count only where a value starts, and nothing is tried twice, so broken tags cost little.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*+(?<![\s\"']/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=){0,250}+)>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr br img "
                   "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover "
                   "semantics svg object select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same group when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table tbody thead tfoot".split())
NEVER_TAGS = frozenset("nav aside footer menu dialog button head label fieldset svg object select annotation".split())
NEVER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "pager popup promo promoted promotion recommended related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget contentinfo complementary alert gdpr".split())
# What readers write is left out even where an article seems to lie in it, as each comment may be marked up as one.
READERS = frozenset("comment comments disqus replies respond".split())
# A name such as "has-sidebar" tells what a container holds, not what it is.
HOLDS = re.compile(r"\b(?:has|with|no|without|hide)[-_]+\w+(?:-\w+)*")
ARTICLES = frozenset("article main".split())
PUNCTUATION = re.compile(r"[.,;:!?、。，？！]")
# A path needs this share of the best score; neighbours pass on this share of theirs.
LEAST_SHARE, PASSED_ON = 0.2, 0.5


@dataclass(frozen=True, eq=False)
class Path:
    """The open elements around a text; texts of one kind share the same object."""

    up: Path | None
    name: str
    tag: str


@dataclass
class Block:
    """One run of text between block tags: its path, text and characters inside links."""

    path: Path
    text: str
    linked: int


@dataclass
class Element:
    """An open element and what holds for everything inside it."""

    tag: str
    path: Path
    out: bool
    in_link: bool
    in_article: bool
    doubtful: tuple | None  # places of the containers around that are left out for their names alone


# Why an element is left out: for what it is, or only for what it is called.
SURELY, BY_NAME, BY_READERS = 1, 2, 3


def boilerplate(tag: str, rest: str, in_article: bool) -> int:
    """Whether an element is left out, and why; 0 if it is not."""
    if tag in NEVER_TAGS or (tag == "header" and not in_article) or (rest and HIDDEN.search(rest)):
        return SURELY
    names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower() if rest else ""
    words = set(re.split(r"[^a-z]+", HOLDS.sub(" ", names)))
    if tag in ("html", "body", *ARTICLES) or (tag == "header" and in_article):
        return 0
    if words & READERS:
        return BY_READERS
    if in_article:
        words -= {"header", "masthead"}
    return BY_NAME if tag == "form" or words & NEVER_WORDS else 0


def text_blocks(html: str, spared: frozenset[int] = frozenset()) -> list[Block]:
    """Text of the page outside boilerplate containers, in page order.

    A container is left out for its name only if the article does not lie inside it: where the page
    has its only article, or else its only main heading, in such containers, those are ``spared``.
    """
    blocks: list[Block] = []
    root = Path(None, "", "")
    paths: dict[tuple[Path, str], Path] = {}
    stack = [Element("", root, False, False, False, ())]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked, at = 0, 0
    seen, lost = set(), {}  # article and heading tags in plain sight, and the containers around hidden ones

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1].path, text, linked))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].out:
            parts.append(text)
            if stack[-1].in_link:
                linked += len(text.strip())

    def leave(depth: int) -> None:
        if any(e.tag not in INLINE for e in stack[depth:]):
            close_block()
        for e in stack[depth:]:
            open_tags[e.tag] -= 1
        del stack[depth:]

    end = html.rfind(">") + 1  # no tag ends after this
    for token in TOKEN.finditer(html, 0, end):
        add(html[at:token.start()])
        at = token.end()
        if at == end and (token["raw"] or token[0].startswith("<!--")) and not re.search(r"(?:--|</\w+\s*)>\Z", token[0][-40:]):
            at = len(html)  # never closed, so nothing after it is text
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if open_tags.get(tag):
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag not in INLINE and not open_tags.get("svg"):
            groups = CLOSES.get(tag, set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in groups:
                    leave(i)
                    break
                if stack[i].tag in LISTS or stack[i].tag in ("div", "section", *ARTICLES):
                    break
            close_block()
        elif tag == "br":
            add(" ")
        if tag in VOID or token["rest"].endswith("/"):
            continue
        around = stack[-1]
        why = 0 if token.start() in spared else boilerplate(tag, token["rest"], around.in_article)
        doubtful = around.doubtful
        if why in (SURELY, BY_READERS):
            doubtful = None
        elif why and doubtful is not None:
            doubtful = (token.start(), doubtful)
        mark = "article" if tag in ARTICLES else tag
        if mark in ("article", "h1"):
            if not around.out:
                seen.add(mark)
            elif doubtful:
                lost.setdefault(mark, doubtful)
        path = around.path
        if tag not in INLINE:
            names = NAMES.search(token["rest"]) if token["rest"] else None
            first = next(iter((names[1] or names[2] or names[3] or "").split()), "") if names else ""
            name = f"{tag}.{first}" if first else tag
            path = paths.setdefault((path, name), Path(path, name, tag))
        stack.append(Element(tag, path, around.out or bool(why), around.in_link or tag == "a",
                             around.in_article or tag in ARTICLES, doubtful))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    add(html[at:])
    close_block()
    mark = "article" if "article" in seen or "article" in lost else "h1"
    if spared or mark in seen or mark not in lost:
        return blocks
    places, rest = set(), lost[mark]
    while rest:
        place, rest = rest
        places.add(place)
    return text_blocks(html, frozenset(places))


def content_paths(blocks: list[Block]) -> set[Path]:
    """The tag paths whose smoothed and fused ratios mark them as content."""
    measures: dict[Path, np.ndarray] = {}
    for block in blocks:
        own = max(len(block.text) - block.linked, 0)
        marks = len(PUNCTUATION.findall(block.text)) if own else 0
        measures.setdefault(block.path, np.zeros(3))
        measures[block.path] += (own, marks, 1)
    # The outermost article around each path, else the outermost main element; parents come first.
    article: dict[Path | None, tuple[Path | None, Path | None]] = {None: (None, None)}

    def from_root(path: Path) -> list[Path]:
        """The elements of a path that are not known yet, outermost first."""
        new = []
        while path is not None and path not in article:
            new.append(path)
            path = path.up
        return new[::-1]

    for path in measures:
        for p in from_root(path):
            inner, main = article[p.up]
            article[p] = (inner or (p if p.tag == "article" else None), main or (p if p.tag == "main" else None))
    scores = {path: chars / nodes * (1 + marks / nodes) * (4 if any(article[path]) else 1)
              for path, (chars, marks, nodes) in measures.items()}
    best_in: dict[Path, float] = {}
    for path, score in scores.items():
        for around in (path.up, path.up and path.up.up):
            if around and around.tag not in ("", "html", "body"):  # neighbours share a container of their own
                best_in[around] = max(best_in.get(around, 0.0), score)
    near = lambda path: max(PASSED_ON * best_in.get(around, 0.0) for around in (path.up, path.up and path.up.up))
    smooth = {path: max(score, near(path)) for path, score in scores.items()}
    limit = LEAST_SHARE * max(smooth.values(), default=0.0)
    chosen = {path for path, score in smooth.items() if score > 0 and score >= limit}
    containers = set()
    for path in chosen:
        if scores[path] >= limit:
            around = article[path][0] or article[path][1] or path.up
            if around and around.tag not in ("", "html", "body"):
                containers.add(around)
    within: dict[Path | None, bool] = {None: False}
    for path in article:  # in the order they were met, so parents come first
        if path is not None:
            within[path] = within[path.up] or path in containers
    return chosen | {path for path in scores if within[path]}


def main_text(html: str) -> str:
    """The page's article: its blocks in page order, two line breaks between them."""
    blocks = text_blocks(html)
    chosen = content_paths(blocks)
    return "\n\n".join(block.text for block in blocks if block.path in chosen)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points of the text) of every page.

    The text is empty where the page is null, empty or has no text outside menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments. White space inside
    a block becomes one space. Repeated rows and null keys are returned like any other; other
    columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(key).cast("long"), F.col(url).cast("string"), F.col(html).cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
