"""Main text of web pages by composite text density.

Each block of the page gets a density: its characters outside links for each tag, lowered by the
share of its text that is in links. A block's score is the sum of its children's densities. The sparsest
step from the block with the highest score up to below the body sets a threshold. In every block that
reaches it, the part with the highest score is main text; sparse blocks and lists of links beside or
inside it are not. Menus, adverts, forms and the like never count and are never taken, unless such a
name or form turns out to wrap the text of the whole page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements whose content is text, not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others start a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
    "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that are never main text.
DROPPED = RAW | {
    "head", "nav", "footer", "aside", "button", "select", "input", "menu", "dialog", "svg", "canvas",
    "object", "embed", "audio", "video", "template", "map", "datalist",
}
#: Elements that are no main text, though some pages are wrapped in one as a whole.
FORMS = {"form", "fieldset"}
DROPPED_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog",
    "form", "menu", "menubar", "toolbar", "status",
}
#: Words in a class or id that mark a part around the main text.
DROPPED_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ad|ads|adv|advert|adverts|advertisement|advertising|banner|breadcrumbs?|comments?|"
    r"consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"notification|pagination|popup|promo|promotion|related|replies|respond|share|sharing|sidebar|"
    r"social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Names of reader comments; they can outweigh the text that they are about.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
#: A wrapper without <article> or <main> holds at least so many characters.
WRAPPED_CHARS = 140
#: What an opening block tag closes if it is still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: So many links make a list of links.
LINK_LIST = 3
#: An end tag or an implied end does not reach beyond these.
WALLS = {"table", "ul", "ol", "dl", "body", "html"}


#: Why a part is dropped: for what it is, for its name or form, or as reader comments.
ALWAYS, NAMED, COMMENTS = "always", "named", "comments"


class Block:
    """A block element: its parts in order, text runs and blocks, and its counts.

    ``named`` tells that it is dropped for its name only, so that it may be a wrapper.
    """

    __slots__ = ("tag", "parent", "parts", "tags", "chars", "linked", "links", "dropped", "named")

    def __init__(self, tag: str, parent: Block | None, dropped: str = ""):
        self.tag, self.parent, self.dropped = tag, parent, bool(dropped)
        self.named = dropped if dropped in (NAMED, COMMENTS) else ""
        self.parts: list = []
        self.tags, self.chars, self.linked, self.links = 1, 0, 0, 0


def _dropped(tag: str, attributes: str, inside_article: bool) -> str:
    """Why an element is dropped; empty if it is not."""
    if tag in DROPPED or (tag == "header" and not inside_article):
        return ALWAYS
    reason = NAMED if tag in FORMS else ""
    if not attributes or tag in ("html", "body", "main") or (tag == "article" and not inside_article):
        return reason
    for name, a, b, c in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), a or b or c
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return ALWAYS
        if name == "role" and value.lower() in DROPPED_ROLES:
            if value.lower() != "form":
                return ALWAYS
            reason = reason or NAMED
        if name in ("class", "id") and DROPPED_NAMES.search(value):
            reason = COMMENTS if COMMENT_NAMES.search(value) else reason or NAMED
    return reason


def _closed_inline(html: str) -> set[int]:
    """Where the inline elements start whose end tag comes before the end of their block."""
    closed: set[int] = set()
    stack: list[tuple[str, int]] = []
    waiting: Counter[str] = Counter()
    for m in MARKUP.finditer(html):
        tag = (m[2] or m[5] or "").lower()
        if not tag or tag in VOID:
            continue
        if (m[1] or m[4]) != "/":
            stack.append((tag, m.start()))
            waiting[tag] += 1
        elif waiting[tag]:
            while True:
                last, start = stack.pop()
                waiting[last] -= 1
                if last == tag:
                    break
            if tag in INLINE:
                closed.add(start)
    return closed


def parse(html: str) -> Block:
    """The tree of blocks. Unclosed and stray tags are tolerated as browsers do."""
    root = at = Block("html", None)
    link = articles = 0
    skipped: list[str] = []  # open elements inside a dropped inline element
    closed: set[int] | None = None
    unclosed = False  # whether that element lacks its end tag
    end = 0

    def text(piece: str) -> None:
        if piece and not skipped:
            at.parts.append((unescape(piece) if "&" in piece else piece, link > 0))

    while True:
        m = MARKUP.search(html, end)
        text(html[end:m.start()] if m else html[end:])
        if not m:
            return root
        end = m.end()
        tag = m[2] or m[5]
        if not tag:
            continue
        tag, closing, attributes = tag.lower(), (m[1] or m[4]) == "/", m[3] or m[6] or ""
        if not closing and tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, end)
            end = close.end() if close else len(html)
            continue
        if skipped and unclosed and tag not in INLINE:
            skipped.clear()  # it ends where the next block starts or its own ends
        if skipped:
            if closing and tag in skipped:
                while skipped.pop() != tag:
                    pass
            elif not closing and tag not in VOID:
                skipped.append(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if closing else 1
                at.links += not closing
            elif tag == "br":
                text(" ")
            elif not closing and attributes and _dropped(tag, attributes, articles > 0) and tag not in VOID:
                skipped.append(tag)
                closed = _closed_inline(html) if closed is None else closed
                unclosed = m.start() not in closed
            continue
        if closing:
            node = at
            while node.parent and node.tag != tag and not (node.tag in WALLS and tag not in WALLS | {"article", "main", "div", "section"}):
                node = node.parent
            if node.parent and node.tag == tag:
                step = at
                while step is not node.parent:
                    articles -= step.tag == "article"
                    step = step.parent
                at, link = node.parent, 0
            continue
        if tag in ("html", "body") and (tag == "html" or at is not root):
            if tag == "html":
                continue
            while at.parent:  # the head was left open
                at = at.parent
        ends = CLOSES.get(tag, {"p"})
        node = at
        while node.parent and node.tag not in WALLS and node.tag in ends | {"p"}:
            node = node.parent
        at = node
        block = Block(tag, at, _dropped(tag, attributes, articles > 0))
        at.parts.append(block)
        if tag not in VOID:
            at, link = block, 0
            articles += tag == "article"


def _keep_wrappers(root: Block) -> None:
    """Take back parts that were dropped for their names but hold the text of the page.

    Such a part has more text than all of the page outside named parts. Without a heading or an article
    in it, only a quarter of its text counts, and that of comments not at all.
    """
    blocks, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        blocks.append(node)
        waiting += [p for p in node.parts if isinstance(p, Block) and (p.named or not p.dropped)]
    named = [n for n in blocks if n.named]
    if not named:
        return
    chars: dict[int, int] = {}
    article: dict[int, bool] = {}
    heading: dict[int, bool] = {}
    weight: dict[int, float] = {}
    for node in reversed(blocks):
        inside = [p for p in node.parts if isinstance(p, Block) and id(p) in chars]
        # A wrapper may lie in another one; a named part beside the text adds nothing to it.
        own = sum(len(p[0].strip()) for p in node.parts if not isinstance(p, Block) and not p[1])
        plain = own + sum(chars[id(p)] for p in inside if not p.named)
        wrapped = max((p for p in inside if p.named), key=lambda p: weight[id(p)], default=None)
        if wrapped and node.named and weight[id(wrapped)] > plain:
            plain += chars[id(wrapped)]
        else:
            wrapped = None
        counted = [p for p in inside if not p.named or p is wrapped]
        chars[id(node)] = plain
        article[id(node)] = (node.tag in ("article", "main") and not node.named) or any(article[id(p)] for p in counted)
        heading[id(node)] = node.tag == "h1" or any(heading[id(p)] for p in counted)
        if node.named:
            telling = article[id(node)] or heading[id(node)]
            share = 1.0 if telling else 0.0 if node.named == COMMENTS else 0.25
            weight[id(node)] = share * plain if article[id(node)] or plain >= WRAPPED_CHARS else 0.0
    least = max(chars[id(root)], max(weight.values()) / 4)
    for node in named:
        if weight[id(node)] > least:
            node.dropped = False


def _in_order(root: Block) -> list[Block]:
    """All blocks that count, parents first, without recursion."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [p for p in reversed(node.parts) if isinstance(p, Block) and not p.dropped]
    return found


def _density(node: Block, link_share: float) -> float:
    """Composite density; ``link_share`` is the body's share of linked characters."""
    plain = node.chars - node.linked
    if plain <= 0:
        return 0.0
    base = math.log(node.chars / plain * node.linked + link_share * node.chars + math.e)
    ratio = node.chars / max(1, node.linked) * node.tags / max(1, node.links)
    return plain / node.tags * math.log(max(ratio, 1.0) + math.e) / max(base, 1.0)


def _blocks(node: Block) -> list[Block]:
    return [p for p in node.parts if isinstance(p, Block) and not p.dropped]


def main_block(root: Block) -> Block:
    """The block that holds the main text, with all other parts taken out of it."""
    _keep_wrappers(root)
    blocks = _in_order(root)
    for node in reversed(blocks):
        for part in node.parts:
            if isinstance(part, Block):
                if not part.dropped:
                    node.tags += part.tags
                    node.chars += part.chars
                    node.linked += part.linked
                    node.links += part.links
            else:
                size = len(part[0].strip())
                node.chars += size
                node.linked += size * part[1]
    share = root.linked / max(1, root.chars)
    density = {id(n): _density(n, share) for n in blocks}
    score = {id(n): sum(density[id(p)] for p in _blocks(n)) for n in blocks}
    body = next((n for n in blocks if n.tag == "body"), root)

    best = max(blocks, key=lambda n: score[id(n)])
    path = []
    while best and best is not body:
        path.append(best)
        best = best.parent
    # The body's own density says little: every menu and footer line on the page lowers it.
    threshold = min(density[id(n)] for n in path or [body])
    # A page that names its article says where the main text starts and ends.
    articles = [n for n in path if n.tag == "article"]
    top = (articles or [n for n in path if n.tag == "main"] or [body])[-1]
    _take_out_the_rest(top, density, score, threshold, whole=bool(articles))
    return top


def _take_out_the_rest(
    top: Block, density: dict[int, float], score: dict[int, float], threshold: float, whole: bool
) -> None:
    """Keep the block with the highest score in each block of ``top`` that reaches the threshold.

    What is kept is kept with its short lines, but without sparse lists of links. ``whole`` keeps ``top``.
    """
    blocks = _in_order(top)
    highest: dict[int, Block] = {}
    for node in reversed(blocks):
        highest[id(node)] = max([node, *(highest[id(p)] for p in _blocks(node))], key=lambda n: score[id(n)])
    kept = {id(top)} if whole else set()
    for node in blocks:
        if node is not top and id(node.parent) in kept:
            kept.add(id(node))
        elif density[id(node)] >= threshold:
            kept.add(id(highest[id(node)]))
    holds = set(kept)
    for node in reversed(blocks):
        if node is not top and node.links >= LINK_LIST and 2 * node.linked > node.chars and density[id(node)] < threshold:
            node.dropped = True
        elif id(node) not in kept:
            parts, follows = [], False
            for part in reversed(node.parts):
                if not isinstance(part, Block):
                    size = len(part[0].strip())
                    if not part[1] and size * math.log(size + math.e) >= threshold:
                        parts.append(part)
                        holds.add(id(node))
                elif not part.dropped:
                    # A heading belongs to what it stands above.
                    if id(part) in holds or (follows and part.tag in HEADINGS):
                        parts.append(part)
                        holds.add(id(node))
                    follows = id(part) in holds or (follows and part.tag in HEADINGS)
            if node.tag not in HEADINGS:
                node.parts = parts[::-1]


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one to a line; empty if there is none."""
    if not html:
        return ""
    lines: list[str] = []
    run: list[str] = []

    def close() -> None:
        if run and (line := " ".join("".join(run).split())):
            lines.append(line)
        run.clear()

    waiting: list = [main_block(parse(html))]
    while waiting:
        part = waiting.pop()
        if part is None:
            close()
        elif isinstance(part, Block):
            close()
            if not part.dropped:
                waiting.append(None)
                waiting += reversed(part.parts)
        else:
            run.append(part[0])
    close()
    return "\n".join(lines)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each page.

    A NULL or empty page, and one without main text, gives an empty text. Repeated pages are
    repeated in the result, and columns beyond page_id, url and html are ignored.
    """

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    text = F.pandas_udf(texts, "string")
    return pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
