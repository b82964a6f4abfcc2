"""Main text of HTML pages by the ratios of their tag paths.

Every text node belongs to a path of tags from the root. For each path of a page the text
length and the punctuation are summed over its nodes and divided by their number; both
ratios are smoothed over neighbouring paths in page order and fused into one. Paths whose
fused ratio is high against the page's hold content, and their text selects the region of the
page that is its article: one of its ``article`` and ``main`` elements, whose text counts ``ARTICLE_BONUS``
times, or the element around the content outside them. Others that hold much less content, such as a list
of teasers, go. Headings and short blocks inside the region stay with it.

Parts that HTML itself names as not being the article (navigation, footers, comment
sections ...) are left out beforehand. A class or id such as ``has-sidebar`` may also stand on the
element around everything, so a name does not drop an element that holds the article or
most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that never hold article text.
SKIPPED = frozenset(
    "header script style noscript template head title nav aside footer button select option textarea input svg iframe object canvas menu dialog".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay within a line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id or role that name boilerplate.
BOILERPLATE = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted
    promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: The same for an ``article`` element, which may well mention its header or sidebar.
NOT_ARTICLES = frozenset("ad ads advert advertisement comment comments promo promoted related replies sponsored".split())
#: Names of reader comments. They read like an article, so their length does not speak against their name.
THREADS = frozenset("comment comments disqus replies respond".split())
KEPT_SHARE = 0.25
#: How many times text in ``article`` and ``main`` elements counts against text outside them.
ARTICLE_BONUS = 2.0
#: Characters from which a block is more than a label or a link.
PROSE_CHARS = 80
#: Elements that can be the region of an article; others are parts of its text.
REGIONS = frozenset("article body center div form html main section td".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>|<[!?/A-Za-z][^>]*>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?]")


@dataclass(slots=True)
class Element:
    """An element of the page; ``above`` is the place of the one around it in the page's list.

    ``named`` tells that its names mention boilerplate, ``itself`` that one begins so (``sidebar``, but not
    ``has-sidebar``), ``thread`` that this one is for reader comments.
    """

    tag: str
    above: int
    named: bool = False
    itself: bool = False
    thread: bool = False
    article: bool = False
    size: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries, with the path and the element it stands in."""

    path: int
    element: int
    article: bool
    parts: list[tuple[int, str]] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def _is_skipped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED:
        return not (tag == "header" and in_article)
    return bool(attributes) and tag not in ("html", "body", "main") and bool(_HIDDEN.search(attributes))


def _boilerplate_names(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """``named``, ``itself`` and ``thread`` of an element; a form counts as named."""
    if tag == "form":
        return True, False, False
    if not attributes or tag in ("html", "body", "main"):
        return False, False, False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    words = {w.lower() for w in _WORDS.findall(names)} & (NOT_ARTICLES if tag == "article" else BOILERPLATE)
    if in_article:
        words.discard("header")
    if not words:
        return False, False, False
    firsts = words & {first[0].lower() for name in names.split() if (first := _WORDS.search(name))}
    return True, bool(firsts), bool(firsts & THREADS)


@dataclass(slots=True)
class Open:
    """An open tag: its element, the closest one that is not inline, and the number of its path of such tags."""

    tag: str
    skipped: bool
    place: int
    holder: int
    path: int


def _implied_ends(tag: str, stack: list[Open]) -> int:
    """How many open elements an opening tag closes: a paragraph before a block, an item before the next."""
    if not stack:
        return 0
    last = stack[-1].tag
    if last == "p" and tag not in INLINE and tag not in VOID | {"script", "style"} or last == "p" and tag == "hr":
        return 1
    return int(tag == last and tag in ("li", "dt", "dd", "tr", "td", "th", "option"))


def _parse(html: str) -> tuple[list[Element], list[Block]]:
    """All elements, each after the one around it, and the blocks of visible text in page order."""
    elements, blocks = [Element("", 0)], []
    root = Open("", False, 0, 0, 0)
    stack: list[Open] = []
    opened: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    state = {"open": None}

    def text(piece: str) -> None:
        last = stack[-1] if stack else root
        if not piece or last.skipped:
            return
        if state["open"] is None:
            state["open"] = Block(last.path, last.holder, elements[last.holder].article)
            blocks.append(state["open"])
        state["open"].parts.append((last.place, piece))

    def close(depth: int) -> None:
        opened.subtract(x.tag for x in stack[depth:])
        del stack[depth:]

    at = 0
    raw = None
    while match := (raw or _MARKUP).search(html, at):
        if raw:
            at, raw = match.end(), None
            close(len(stack) - 1)
            continue
        text(html[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            if match[0].startswith("<![CDATA["):
                text(match[0][9:].removesuffix("]]>"))
            continue
        if tag not in INLINE:
            state["open"] = None
        if match["end"]:
            depth = len(stack) - 1 if opened[tag] else -1
            while depth >= 0 and stack[depth].tag != tag:
                # An inline end tag does not reach over the block it stands in.
                depth = -1 if tag in INLINE and stack[depth].tag not in INLINE else depth - 1
            if depth >= 0:
                close(depth)
            continue
        if tag in VOID:
            continue
        close(len(stack) - _implied_ends(tag, stack))
        last = stack[-1] if stack else root
        skipped, above = last.skipped, last.place
        if match["attributes"].rstrip().endswith("/") and tag not in INLINE:
            continue
        in_article = elements[above].article
        skipped = skipped or _is_skipped(tag, match["attributes"], in_article)
        if not skipped:
            names = _boilerplate_names(tag, match["attributes"], in_article)
            elements.append(Element(tag, above, *names, in_article or tag in ("article", "main")))
            above = len(elements) - 1
        if tag in INLINE:
            stack.append(Open(tag, skipped, above, last.holder, last.path))
        else:
            stack.append(Open(tag, skipped, above, above, paths.setdefault((last.path, tag), len(paths) + 1)))
        opened[tag] += 1
        if tag in ("script", "style", "textarea", "title", "noscript", "iframe"):
            raw = re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    if not raw:
        text(html[at:])
    return elements, blocks


def _dropped(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """For each element whether it stands in boilerplate by its name or that of an element around it."""
    if not any(e.named for e in elements):
        return [False] * len(elements)
    prose = [0] * len(elements)
    for block in blocks:
        length = 0
        for place, piece in block.parts:
            size = len(piece.strip())
            elements[place].size += size
            length += size
        prose[block.element] += length if length >= PROSE_CHARS else 0
    open_prose, by_name = 0, [False] * len(elements)
    for i, e in enumerate(elements):
        by_name[i] = e.named or by_name[e.above]
        open_prose += 0 if by_name[i] else prose[i]
    for e in reversed(elements[1:]):
        elements[e.above].size += e.size
    articles = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and not e.named]
    largest = max((elements[i].size for i in articles), default=0)
    holds = [False] * len(elements)
    for i in articles:
        if elements[i].size and elements[i].size >= KEPT_SHARE * largest:
            holds[i] = True
    for i in range(len(elements) - 1, 0, -1):
        holds[elements[i].above] |= holds[i]
    out = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        # An advertisement may be longer than a short article, and comments longer than any.
        other = e.thread and open_prose or e.itself and (largest or open_prose) >= max(1, KEPT_SHARE * e.size)
        most = 2 * e.size > elements[0].size and not other
        out[i] = out[e.above] or e.named and not holds[i] and not most
    return out


def page_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order, without those in boilerplate."""
    return _page(html)[1]


def _page(html: str) -> tuple[list[Element], list[Block]]:
    elements, blocks = _parse(html)
    out = _dropped(elements, blocks)
    in_link = [False] * len(elements)
    for i, e in enumerate(elements):
        in_link[i] = e.tag == "a" or in_link[e.above]
    for block in blocks:
        block.text = _SPACE.sub(" ", unescape("".join(piece for place, piece in block.parts if not out[place]))).strip()
        block.linked = sum(len(piece) for place, piece in block.parts if in_link[place] and not out[place])
    return elements, [block for block in blocks if block.text]


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """Fused tag-path ratio of each path: geometric mean of its smoothed text and punctuation ratios, by the largest."""
    sums: dict[int, list[float]] = {}
    for block in blocks:
        text = block.text
        own = sums.setdefault(block.path, [0.0, 0.0, 0.0])
        own[0] += len(text)
        own[1] += len(_PUNCTUATION.findall(text))
        own[2] += 1
    values = np.array(list(sums.values()))
    ratios = np.stack((values[:, 0] / values[:, 2], (values[:, 1] + 0.5) / values[:, 2]), 1)
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.1 * padded[:-2] + 0.8 * padded[1:-1] + 0.1 * padded[2:]
    fused = np.sqrt(smooth[:, 0] * smooth[:, 1])
    return dict(zip(sums, fused / fused.max(), strict=True))


def _region_blocks(elements: list[Element], blocks: list[Block], content: list[bool]) -> list[Block]:
    """The blocks of the smallest region around all content outside ``article`` and ``main`` elements."""
    count = [0] * len(elements)
    places = [i for i, block in enumerate(blocks) if content[i] and not block.article]
    for i in places:
        count[blocks[i].element] += 1
    for i in range(len(elements) - 1, 0, -1):
        count[elements[i].above] += count[i]
    region = max((i for i, e in enumerate(elements) if count[i] == len(places) and e.tag in REGIONS), default=0)
    whole_page = elements[region].tag in ("", "html", "body")
    inside, holder = [False] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements):
        inside[i] = i == region or inside[e.above]
        holder[i] = i if e.tag in REGIONS and e.tag != "td" else holder[e.above]

    def stays(i: int, block: Block) -> bool:
        between = places[0] < i < places[-1]
        if not inside[block.element] or block.article and not between:
            return False
        if content[i] or elements[block.element].tag == "h1":
            return True
        # Lists of links are menus, and on a page without an element around its article so are parts without content.
        return 2 * block.linked < len(block.text) and (between or not whole_page or count[holder[block.element]] > 0)

    kept = [i for i, block in enumerate(blocks) if stays(i, block)]
    titles = [i for i, block in enumerate(blocks) if elements[block.element].tag == "h1" and not block.article and 2 * block.linked < len(block.text)]
    if not set(titles) & set(kept):
        kept = [i for i in titles if i < places[0]][-1:] + kept
    return [blocks[i] for i in kept]


def _article_blocks(elements: list[Element], blocks: list[Block], weights: list[float]) -> list[Block]:
    """The blocks of the ``article`` or ``main`` element with most content, of what it holds and of others with nearly as much.

    A title may also stand in the ``main`` element around the article.
    """
    unit = [0] * len(elements)
    for i, e in enumerate(elements):
        unit[i] = i if e.tag in ("article", "main") else unit[e.above]
    sums: dict[int, float] = {}
    for block, weight in zip(blocks, weights, strict=True):
        if block.article:
            sums[unit[block.element]] = sums.get(unit[block.element], 0.0) + weight
    best = max(sums, key=lambda i: (sums[i], -i))
    around, above = set(), unit[elements[best].above]
    while above:
        around.add(above)
        above = unit[elements[above].above]
    stays = {}
    for i in sorted(sums):
        above = unit[elements[i].above]
        inside = elements[best].tag == "article" and (above == best or stays.get(above) == "inside")
        stays[i] = "inside" if i == best or inside else "beside" if sums[i] >= KEPT_SHARE * sums[best] else ""
    return [
        block
        for block in blocks
        if block.article and (stays[unit[block.element]] or unit[block.element] in around and elements[block.element].tag == "h1")
    ]


def main_text(html: str | None, least: float = KEPT_SHARE) -> str:
    """The article's text: blocks joined by a space, white space inside a block turned into one space; empty for null or no text."""
    if not html:
        return ""
    elements, blocks = _page(html)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    content = [scores[block.path] >= least for block in blocks]
    weights = [is_content * scores[block.path] * len(block.text) for block, is_content in zip(blocks, content, strict=True)]
    in_articles = sum(weight for block, weight in zip(blocks, weights, strict=True) if block.article)
    if any(block.article for block in blocks) and ARTICLE_BONUS * in_articles >= sum(weights) - in_articles:
        kept = _article_blocks(elements, blocks, weights)
    else:
        kept = _region_blocks(elements, blocks, content)
    return " ".join(block.text for block in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            sizes = pa.array(map(len, texts), pa.int64(), size=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as long)", "cast(url as string)", "cast(html as string)")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
