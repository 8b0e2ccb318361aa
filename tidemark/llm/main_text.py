"""Main text of web pages, by scoring the element tree.

Each paragraph earns points for its length and commas and passes them on to the
elements around it, less with every level and less the more of the text is links. The
container with most points holds the article. Containers beside it that score well
are kept too, as are paragraphs beside it that read like text. Elements that are never
part of an article are left out beforehand: menus, forms, scripts, adverts, comments and
the like, unless the article turns out to be inside.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.llm.texts import map_texts

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>|[^<]+|<""", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea iframe title svg object canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE = frozenset("nav footer aside form menu button select dialog head".split())
# Class, id and role names that mark what is not part of an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name, as in "site-footer"; "has-sidebar" or "comments-open" tell of something else.
NEUTRAL_WORDS = frozenset(
    "area article bar block body bottom box button buttons container content footer global group head header inner item items left link links "
    "list main media page panel post posts primary right row secondary section site slot text title top unit wrap wrapper".split()
)
# Start tags that end an open element of the listed kinds, up to the nearest list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table menu".split())
_ROOTS = frozenset(("html", "body"))


class _Element:
    __slots__ = ("tag", "parent", "skipped", "hidden", "size", "points", "chars", "linked", "children")

    def __init__(self, tag: str, parent: _Element | None, skipped: bool, hidden: bool = False):
        self.tag, self.parent, self.skipped, self.hidden = tag, parent, skipped, hidden
        self.size, self.points, self.chars, self.linked, self.children = 0, 0.0, 0, 0, []


DEEPEST = 200
"""Elements nested deeper are taken as part of the one around them, as browsers do at some depth.

Pages full of unclosed elements would otherwise take time by the square of their length."""


def _marks_boilerplate(name: str) -> bool:
    words = [w for w in re.split(r"[^a-z]+", name) if len(w) > 1]
    return any(w in BOILERPLATE_NAMES for w in words) and all(w in BOILERPLATE_NAMES or w in NEUTRAL_WORDS for w in words)


def _is_boilerplate(tag: str, attributes: str, parent: _Element) -> bool:
    if tag in _ROOTS or tag in ("article", "main"):
        return False
    if tag in BOILERPLATE:
        return True
    if tag == "header":  # an article's own header holds its title
        while parent is not None and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    return any(_marks_boilerplate(name) for m in _NAMES.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split())


def _wrappers(elements: list[_Element]) -> set[int]:
    """Numbers of skipped elements that hold the article after all.

    These are the ones around an ``article`` or ``main`` with more text than all that is
    not skipped, and forms and elements skipped by name with nearly all text of the page.
    A mere majority is not enough: comments are often longer than what they are about.
    """
    outside = sum(e.size for e in elements if not e.skipped)
    largest = [0] * len(elements)
    number = {id(e): i for i, e in enumerate(elements)}
    for i in range(len(elements) - 1, 0, -1):  # children come behind their parents
        e, up = elements[i], number[id(elements[i].parent)]
        if not e.hidden:
            elements[up].size += e.size
            largest[up] = max(largest[up], largest[i], e.size if e.tag in ("article", "main") else 0)
    most, never = 0.9 * elements[0].size, BOILERPLATE - {"form"} | {"header"}
    return {i for i, e in enumerate(elements) if e.skipped and not e.hidden and (largest[i] > outside or e.size > most and e.tag not in never)}


def _blocks(page: str, wrappers: set[int] | None = None) -> tuple[_Element, list[tuple[_Element, str]]]:
    """The element tree and, in page order, each block of text with its element.

    Elements numbered in ``wrappers`` are not skipped; by default they are found first.
    """
    root = here = _Element("", None, False)
    elements = [root]
    blocks: list[tuple[_Element, str]] = []
    pieces: list[str] = []
    links = linked = 0
    at, size = 0, len(page)
    depth, beyond = 0, Counter()

    def close_block():
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            holder = here
            while holder.tag not in BLOCKS and holder.parent is not None:
                holder = holder.parent
            holder.chars += len(text)
            holder.linked += min(linked, len(text))
            blocks.append((holder, text))
        pieces.clear()
        linked = 0

    while at < size:
        m = _TOKEN.match(page, at)
        at, tag = m.end(), m[2]
        if tag is None:
            if (text := m[0])[0] != "<" or len(text) == 1:
                here.size += len(text.strip())
                if not here.skipped:
                    pieces.append(html.unescape(text) if "&" in text else text)
                    linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            close_block()
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            if beyond[tag]:
                beyond[tag] -= 1
                continue
            found, up = here, 1
            while found is not root and found.tag != tag:
                found, up = found.parent, up + 1
            if found is not root:
                here, depth = found.parent, depth - up
                beyond.clear()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
        elif tag in VOID:
            if tag == "br":
                pieces.append(" ")
        else:
            ends = ENDS.get(tag) or ({"p"} if tag in BLOCKS else ())
            found, up = here, 1
            while ends and found is not root and found.tag not in _LISTS and (found.tag in ends or tag == "tr" or found.tag not in BLOCKS or found.tag == "p"):
                if found.tag in ends:
                    here, depth, up = found.parent, depth - up, 0
                    beyond.clear()
                found, up = found.parent, up + 1
            links += tag == "a"
            if depth == DEEPEST:
                beyond[tag] += 1
                continue
            hidden = here.hidden or tag not in _ROOTS and tag not in ("article", "main") and bool(m[3] and _HIDDEN.search(m[3]))
            skipped = here.skipped or hidden or len(elements) not in (wrappers or ()) and _is_boilerplate(tag, m[3], here)
            child = _Element(tag, here, skipped, hidden)
            elements.append(child)
            here.children.append(child)
            here, depth = child, depth + 1
            links = links if tag not in BLOCKS else 0
    close_block()
    if wrappers is None and any(e.skipped for e in elements) and (wrappers := _wrappers(elements)):
        return _blocks(page, wrappers)
    return root, blocks


def _value(element: _Element) -> float:
    return element.points * (1 - element.linked / element.chars) if element.chars else 0.0


def _reads_like_text(element: _Element, texts: list[str]) -> bool:
    """Whether a paragraph of its own is long enough, or has enough commas, and few links."""
    return sum(len(t) + 20 * t.count(",") for t in texts) >= 80 and element.linked <= 0.25 * element.chars


def extract(page: str | None) -> str:
    """The article of one page: its blocks joined by line breaks, each with single spaces."""
    root, blocks = _blocks(page or "")
    if not blocks:
        return ""
    elements, texts = {}, {}
    for holder, text in blocks:
        texts.setdefault(id(holder), []).append(text)
        points, share = 1 + text.count(",") + min(len(text) / 100, 20), 1.0
        # A paragraph's own element can't be the container; text right inside a container counts for it.
        above = holder.parent if holder.parent is not None and holder.tag not in ("div", "section", "article", "main", "body") else holder
        chars, in_links = len(text), min(holder.linked, len(text))
        while above is not None:
            above.points += points * share
            if above is not holder:
                above.chars += chars
                above.linked += in_links
            elements[id(above)] = above
            above, share = above.parent, share * 0.5
    best = max(elements.values(), key=_value)  # the first of equals
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    kept = {id(best)}
    if best.parent is not None:
        least = 0.2 * _value(best)
        for sibling in best.parent.children:
            good = sibling.tag == best.tag or best.tag not in ("article", "main")
            if good and (_value(sibling) >= least or sibling.tag in ("h1", "h2")):
                kept.add(id(sibling))
            elif good and sibling.tag == "p" and _reads_like_text(sibling, texts.get(id(sibling), [])):
                kept.add(id(sibling))

    def is_kept(element: _Element | None) -> bool:
        while element is not None and id(element) not in kept:
            element = element.parent
        return element is not None

    known: dict[int, bool] = {}
    return "\n".join(t for e, t in blocks if known.setdefault(id(e), is_kept(e)))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text``; it is empty for null and empty pages and for pages without text."""
    return map_texts(pages, [StructField("main_text", StringType())], lambda: lambda rows: [[extract(p) for p in rows]], html_col, keep)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
