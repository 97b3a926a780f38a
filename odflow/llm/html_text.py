"""Main text of web pages, by container paths that the pages of a host agree on.

Pages of a host mostly share a template.  Each page scores its containers by the
running text they hold and votes for the best one under a generalised path
(tags with their classes, numbers left out).  Votes are summed per host, and
every page is extracted from the container its host elected, together with the
running text around it.  A page with little text in that container uses its own
best one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.storage import store

# A tag.  Quotes enclose only what follows an equals sign; no part is ever read twice.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|)|["'])*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Elements whose content is no text.  Without an end tag the first ones run to the end of the page, the others are ignored.
_RAW = frozenset("script style textarea title iframe".split())
_OPAQUE = _RAW | frozenset("noscript template select svg object canvas".split())

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br input ruby rt rp".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button head".split())
# Words in a class, id or role that mark parts of a page other than its article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted recommended related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Furniture with this many times the running text of all that is outside furniture is taken for a wrapper of the page.
WRAPPER_TIMES = 10
#: Containers nested deeper belong to the path of the one at this depth.
DEEPEST = 64
# Elements that hold text themselves; others group blocks.
_TEXT_TAGS = re.compile(r"(?:p|h\d?|li|ul|ol|dl|dt|dd|blockquote|pre|table|tbody|thead|tr|td|th|figure|figcaption)(?:\.|$)")
_CLOSED_BY_BLOCK = frozenset(["p"])
_SAME_CLOSES = frozenset("li dt dd tr td th option".split())


class Block(NamedTuple):
    """A run of text between block tags, the containers around it, and its characters in links."""

    path: tuple[str, ...]
    text: str
    linked: int

    @property
    def running(self) -> int:
        """Characters of running text; those in links count against it."""
        return max(0, len(self.text) - 2 * self.linked)


class Furniture:
    """An element that looks like page furniture, and the next such element around it."""

    def __init__(self, tag: str, around: Furniture | None) -> None:
        self.tag, self.around = tag, around
        self.depth: int = around.depth + 1 if around else 1
        self.running = 0
        self.holds: set[str] = set()  # "article" and "main" if such an element is inside

    def wraps(self, outside: int, article_outside: bool) -> bool:
        """Whether the page's article is in here, given the running text outside furniture."""
        if "main" in self.holds:
            return True
        if self.holds and not article_outside or self.tag in ("form", "head"):
            return self.running > outside
        return self.tag not in FURNITURE_TAGS and self.running > WRAPPER_TIMES * outside


def _words(names: str) -> set[str]:
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower()))


def _container(tag: str, attributes: str, path: tuple[str, ...]) -> tuple[str, bool, bool]:
    """The generalised step an element adds to the path, whether it looks like furniture, and whether its names do."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = " ".join(found[a] for a in ("class", "id", "role") if a in found)
    named = bool(names) and not (_TEXT_TAGS.fullmatch(tag) or FURNITURE_NAMES.isdisjoint(_words(names)))
    furniture = (
        tag in FURNITURE_TAGS
        or "hidden" in found or found.get("aria-hidden", "").lower() == "true" or bool(_NO_DISPLAY.search(found.get("style", "")))
        or tag == "header" and not any(step.startswith(("article", "main")) for step in path)
        or named and tag not in ("html", "body", "article", "main")
    )
    classes = sorted(re.sub(r"\d+", "", found.get("class", "")).split())
    return ".".join([tag, *classes]), furniture, named


def _without_furniture(found: list[tuple[Block, Furniture | None]]) -> list[Block]:
    """The blocks outside furniture; an element that wraps the article is none, but those inside it are."""
    for block, part in found:
        while part:
            part.running += block.running
            part = part.around
    opened: set[Furniture | None] = {None}
    while True:
        kept = [block for block, part in found if part in opened]
        closed = set()
        for _, part in found:
            while part not in opened:
                if part.around in opened:
                    closed.add(part)
                    break
                part = part.around
        outside = sum(block.running for block in kept)
        article = any(step.startswith(("article", "main")) for block in kept for step in block.path)
        wrappers = {part for part in closed if part.wraps(outside, article)}
        if not wrappers:
            return kept
        opened.add(max(wrappers, key=lambda part: ("main" in part.holds, part.running)))


def markup(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """``(start, end, closing, tag, attributes)`` of each piece of markup, in one pass over the page.

    Comments, declarations and elements that hold no text come whole, without a
    tag.  A tag that the page breaks off in is dropped with what follows, as
    browsers do.
    """
    at, unclosed = html.find("<"), set()
    while at >= 0:
        if html.startswith(("<!", "<?"), at):
            last = "-->" if html.startswith("<!--", at) else ">"
            found = html.find(last, at + 2)
            end = found + len(last) if found >= 0 else len(html)
            yield at, end, False, "", ""
        elif html[at + 1 : at + 2].isalpha() or html[at + 1 : at + 2] == "/" and html[at + 2 : at + 3].isalpha():
            m = _TAG.match(html, at)
            end, closing, tag, attributes = (m.end(), bool(m[1]), m[2].lower(), m[3]) if m else (len(html), False, "", "")
            if tag in _OPAQUE and not closing and tag not in unclosed and not attributes.endswith("/"):
                last = re.compile(f"</{tag}(?=[\\s/>])[^>]*+>", re.IGNORECASE).search(html, end)
                if last or tag in _RAW:
                    end, tag = last.end() if last else len(html), ""
                else:
                    unclosed.add(tag)
            yield at, end, closing, "" if tag in _OPAQUE else tag, attributes
        else:
            end = at + 1
        at = html.find("<", end)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, without those in page furniture."""
    out: list[tuple[Block, Furniture | None]] = []
    stack: list[tuple[str, tuple[str, ...], Furniture | None]] = []  # open containers: tag, path, furniture around
    pieces: list[str] = []
    opened: dict[str, int] = defaultdict(int)  # open containers of each tag
    links = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                _, path, part = stack[-1] if stack else ("", (), None)
                out.append((Block(path, text, linked), part))
        pieces.clear()
        linked = 0

    for start, end, closing, tag, attributes in markup(html):
        if start > at:
            pieces.append(html[at:start])
            linked += (start - at) * (links > 0)
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if closing else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        links = 0
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if stack and (stack[-1][0] in _CLOSED_BY_BLOCK or stack[-1][0] == tag and tag in _SAME_CLOSES):
                opened[stack.pop()[0]] -= 1
            _, around, part = stack[-1] if stack else ("", (), None)
            step, furniture, named = _container(tag, attributes, around)
            if tag in ("article", "main") and not named:
                holder = part
                while holder:
                    holder.holds.add(tag)
                    holder = holder.around
            if not attributes.endswith("/"):
                path = (*around, step) if len(around) < DEEPEST else around
                stack.append((tag, path, Furniture(tag, part) if furniture and (part is None or part.depth < DEEPEST) else part))
                opened[tag] += 1
    pieces.append(html[at:])
    close_block()
    return _without_furniture(out)


def _containers(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path up to the innermost element that groups blocks."""
    n = len(path)
    while n and _TEXT_TAGS.match(path[n - 1]):
        n -= 1
    return path[:n]


def best_container(page: list[Block]) -> tuple[str, float]:
    """The path of the container with most running text, and its score.

    Text counts fully for the container right around it and less for each one
    further out; text in links counts against it.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in page:
        path = _containers(block.path)
        worth = block.running
        for depth in range(len(path), 0, -1):
            named = path[depth - 1].startswith(("article", "main"))
            scores["/".join(path[:depth])] += worth * (2.0 if named else 1.0)
            worth *= 0.7
    return max(scores.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))


def _running(page: list[Block], container: str) -> int:
    return sum(b.running for b in page if f"{'/'.join(b.path)}/".startswith(f"{container}/"))


def _branch(path: tuple[str, ...], container: str) -> str | None:
    """The outermost step of ``path`` that leads away from the container; None inside it."""
    at = ""
    for step in path:
        at += f"{step}/"
        if at == f"{container}/":
            return None
        if not f"{container}/".startswith(at):
            break
    return at


def text_in(page: list[Block], container: str | None) -> str:
    """The article around a container, its blocks joined by line feeds.

    All blocks in the container belong to it, and so does what stands beside it
    or further out, such as a title, a lead or another section, unless it is
    mostly links.  If the page's own best container holds more than twice the
    container's running text, it takes its place.
    """
    held = _running(page, container) if container else 0
    if not held or 3 * held < sum(b.running for b in page):
        own = best_container(page)[0]
        if not held or _running(page, own) > 2 * held:
            container = own
    if not container:
        return "\n".join(b.text for b in page)
    branches = {path: _branch(path, container) for path in {b.path for b in page}}
    worth: dict[str | None, int] = defaultdict(int)
    for b in page:
        title = b.path and re.match(r"h[12](?:\.|$)", b.path[-1])  # titles often link to their own page
        worth[branches[b.path]] += len(b.text) - (0 if title else 2 * b.linked)
    return "\n".join(b.text for b in page if branches[b.path] is None or worth[branches[b.path]] > 0)


def elect_containers(pages: DataFrame) -> DataFrame:
    """``(host, container)``: the container path with most votes among a host's pages.

    Every page gives one vote to its best container; equal votes go to the
    first path in order.  Votes are summed before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                container, worth = best_container(blocks(html or ""))
                if worth > 0:
                    votes[host, container] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(list(votes.values()), pa.int64())],
                names=["host", "container", "votes"],
            )

    votes = pages.select("host", "html").mapInArrow(run, "host string, container string, votes long")
    summed = votes.groupBy("host", "container").agg(F.sum("votes").alias("votes"))
    return summed.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "container")).alias("best")).select("host", "best.container")


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` with the main text of every page (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block is one space,
    and blocks are joined in page order by a line feed.  A page without text,
    or with NULL html, has an empty text.  Pages without a usable address vote
    together as one host.  Repeated rows are extracted like any others.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    sited = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_in(blocks(html or ""), container) for html, container in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    # Read back as a table, the votes are broadcast if they are small; else Spark can split a host with many pages.
    containers = store(elect_containers(sited), "containers").rows
    elected = sited.join(containers, "host", "left")
    return elected.select("page_id", "url", "html", "container").mapInArrow(run, "page_id long, url string, text string, n_chars long")
