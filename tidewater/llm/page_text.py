"""Main text of web pages by tag-path ratios.

Every piece of text lies under a path of tags from the root. All text under
equal paths is added up: an article's paragraphs share a path with much text
and punctuation per node, while menus and footers have many short nodes. The
paths' ratios are smoothed with those of the paths around them, the two
measures are fused, and the paths above a threshold are content. The element
that holds their text is the article, short lines included, but for the parts
inside it that are set apart, such as comments and advertisements.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# A tag ends before the next one begins, so unclosed tags are not searched to the end of the page.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
HINT = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
SPACES = re.compile(r"\s+")
MARKS = re.compile(r"[.,;:!?…。、，！？；：]")
#: Elements whose content is not markup, elements without content, and elements that begin a block of text.
RAW = {"script", "style", "textarea", "title", "template", "iframe", "xmp", "svg", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu",
    "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements, and words in class, id or role, of which nothing is main text.
APART = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "search", "fieldset", "label"}
CLEAR_WORDS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?"
    r"|sidebar|comments?|replies|reply|disqus|respond|share|social|login|pagination|pager|toolbar"
)
#: Words that may also name the subject of an article's section.
VAGUE_WORDS = (
    r"nav\w*|banner|notification|alert|header|masthead|footer|side|aside|widget|discussion|complementary|related|recommend\w*|search"
    r"|contentinfo|legal|copyright"
)
CLEAR_HINT = re.compile(rf"(?:^|[^a-z])(?:{CLEAR_WORDS})(?:$|[^a-z])")
APART_HINT = re.compile(rf"(?:^|[^a-z])(?:{CLEAR_WORDS}|{VAGUE_WORDS})(?:$|[^a-z])")
#: Classes that tell what a page has or is filed under, not what the element is.
ABOUT = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag|type|status|format)[-_]\S+")
#: Elements that the next of their kind closes, and inline elements that a block's end closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
THRESHOLD = 0.6
#: How often a path counts beside its two neighbours in smoothing.
OWN = 3
#: The least share of the content's text that its element holds, where no article or main element is marked.
HELD = 0.8


class Block(NamedTuple):
    """A block of text with the names and numbers of the block elements around it; the first is the page."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters in links
    elements: tuple[int, ...]

    @property
    def plain(self) -> int:
        return max(0, len(self.text) - self.linked)


def holders(found: list[Block], hinted: set[int], articles: set[int]) -> set[int]:
    """The elements of ``hinted`` that hold the page's content, so their class or id describes a layout.

    They hold a main element, an article at least half as long as the longest
    one, or, where neither is outside them, most of the page's text. ``articles``
    are the main elements and the articles that are no comments or teasers.
    """
    size: Counter[int] = Counter()
    inside: dict[int, set[tuple[str, int]]] = defaultdict(set)
    marked: set[tuple[str, int]] = set()
    for block in found:
        own = [(name, n) for name, n in zip(block.path, block.elements, strict=True) if n in articles]
        marked.update(own)
        for n in block.elements:
            size[n] += block.plain
            if n in hinted:
                inside[n].update(a for a in own if a[1] > n)
    longest = max((size[n] for name, n in marked if name == "article"), default=0)
    return {
        n for n, held in inside.items()
        if any(name == "main" or 2 * size[a] >= longest for name, a in held) or held == marked and 2 * size[n] > size[0]
    }


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without the parts that are never main text."""
    found: list[Block] = []
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    hinted: set[int] = set()
    articles: set[int] = set()
    number = 0
    text: list[str] = []
    linked = link = 0
    at = 0

    def flush() -> None:
        nonlocal linked
        joined = SPACES.sub(" ", html.unescape("".join(text))).strip()
        if joined and not any(apart for _, _, apart in stack):
            found.append(Block(tuple(name for name, _, _ in stack), joined, linked, tuple(n for _, n, _ in stack)))
        text.clear()
        linked = 0

    while tag := TAG.search(page, at):
        piece, at = page[at : tag.start()], tag.end()
        text.append(piece)
        linked += len(piece) if link else 0
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            link = 0 if closing else 1
        if name == "br":
            text.append(" ")
        if name not in BLOCKS and name not in APART:
            continue
        flush()
        if name in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if name in CLOSED_BY_NEXT and stack[-1][0] == name or stack[-1][0] == "p":
            stack.pop()  # a new block ends an open paragraph
        hint = ABOUT.sub("", " ".join(m[1].strip("\"'").lower() for m in HINT.finditer(tag[3]))) if tag[3] else ""
        inside, number = any(e[0] in ("article", "main") for e in stack), number + 1
        # The class or id of a heading, or of a section of an article, can name its subject or its looks.
        words = CLEAR_HINT if name == "article" or name == "section" and inside else APART_HINT
        told = bool(hint and name not in {"html", "body", *HEADINGS} and words.search(hint))
        if told and name != "main":
            hinted.add(number)
        elif name in ("article", "main"):
            articles.add(number)
        stack.append((name, number, name in APART and not (name == "header" and inside)))
        link = 0
    text.append(page[at:])
    flush()
    apart = hinted - holders(found, hinted, articles) if hinted else hinted
    return [block for block in found if apart.isdisjoint(block.elements)]


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Each tag path's text and punctuation per block, smoothed along the page and fused."""
    totals: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in found:
        total = totals[block.path]
        total[0] += block.plain
        total[1] += len(MARKS.findall(block.text)) if block.linked < len(block.text) / 2 else 0
        total[2] += 1
    ratio = {path: (size / n, math.log1p(marks / n)) for path, (size, marks, n) in totals.items()}
    # A path is read with its neighbours in page order.
    smooth: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for i, block in enumerate(found):
        near = [ratio[b.path] for b in found[max(0, i - 1) : i + 2]] + [ratio[block.path]] * OWN
        smooth[block.path].append(sum(a * (1 + b) for a, b in near) / len(near))
    return {path: sum(values) / len(values) for path, values in smooth.items()}


def containers(found: list[Block], content: list[Block]) -> set[int]:
    """The elements whose whole text is the article, given the blocks ``content`` that surely belong to it.

    These are the outermost articles, or the main element, around at least half
    of the content. Where none is marked so, it is the innermost element of
    several blocks that holds nearly all content, widened to the elements around
    it that add more content than other text.
    """
    size: Counter[int] = Counter()
    for block in content:
        size.update(dict.fromkeys(block.elements, block.plain))
    for kind in ("article", "main"):
        held = {b.elements[b.path.index(kind)] for b in content if kind in b.path}
        if held and 2 * sum(size[n] for n in held) >= size[0]:
            return held
    several: Counter[int] = Counter()
    whole: Counter[int] = Counter()
    for block in found:
        several.update(block.elements)
        whole.update(dict.fromkeys(block.elements, len(block.text)))
    best = max((n for n in size if several[n] > 1 and size[n] >= HELD * size[0]), default=0)
    around = next((b.elements[: b.elements.index(best)] for b in content if best in b.elements), ())
    for n in reversed(around):
        if 2 * (size[n] - size[best]) > whole[n] - whole[best]:
            best = n
    return {best}


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """The page's main text, one line per block; empty if it has none.

    Tag paths count as content from ``threshold`` times the best path's score.
    """
    found = blocks(page)
    scores = path_scores(found)
    limit = threshold * max(scores.values(), default=0)
    sure = [i for i, b in enumerate(found) if scores[b.path] >= limit and b.linked <= len(b.text) / 2]
    held = containers(found, [found[i] for i in sure])

    def stays(i: int, block: Block) -> bool:
        if held.isdisjoint(block.elements):
            return False
        # Where the text has no element of its own, links before and after it are the site's.
        wide = all(name in ("", "html", "body") for name, n in zip(block.path, block.elements, strict=True) if n <= max(held))
        return not wide or block.linked <= len(block.text) / 2 or bool(sure) and sure[0] < i < sure[-1]

    kept = [i for i, block in enumerate(found) if stays(i, block)]
    if kept and not any(found[i].path[-1] == "h1" for i in kept):  # the headline can stand before the article's element
        kept = [i for i in range(kept[0]) if found[i].path[-1] == "h1" and not found[i].linked][-1:] + kept
    return "\n".join(found[i].text for i in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each whole page in ``html``, and ``n_chars``, its code points.

    NULL, empty and textless pages have an empty text. All columns but ``html``
    stay; columns named ``text`` or ``n_chars`` are replaced.
    """
    pages = pages.drop("text", "n_chars")
    names = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [main_text(page or "") for page in part["html"].to_pylist()]
                made = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *made], names=[*names, "text", "n_chars"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(run, ", ".join([*schema, "text string, n_chars long"]))
