"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
the characters or tags belong to links.  The element whose children have the
largest sum of densities is the core of the article.  From there the selection
grows to the outermost element that is still at least as dense as the page
body.  Text beside it counts, too, if it is as dense, and so do headings and
loose paragraphs, so that an article split over several sections stays whole.

Elements that are boilerplate by their own markup (navigation, forms, adverts,
reader comments and so on) don't count as text, and neither do containers made
mostly of links.  A name or a form tag proves little where an element holds most
of the page's text, so such elements stay.

A NULL or empty page, and a page without text, gives an empty text.  Broken
markup (unclosed or stray tags, a page cut off in the middle) is read as far
as it goes.  Each page is handled on its own, so repeated pages and page sizes
need no care beyond the memory of one page.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start and end separate blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold other blocks; only these can be the article.
CONTAINERS = frozenset("article blockquote body center div main section table tbody td tr".split())
#: Elements that are never part of the article.
BOILERPLATE_TAGS = frozenset(
    "aside button canvas datalist dialog footer head header iframe input label menu nav "
    "noscript object script select style svg template textarea title".split())
#: The same by an element's role, id or one of its classes.  The whole name must
#: consist of such words: "has-sidebar" is no sidebar.
_WORD = (r"(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|"
         r"complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|"
         r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promotion|related|replies|"
         r"respond|search|share|sharing|sidebar|signup|skip|social|sponsored|sponsor|subscribe|"
         r"toolbar|widget)")
BOILERPLATE_NAMES = re.compile(
    rf"(?:(?:site|global|main|top|bottom|left|right|primary|secondary)[_-]+)?{_WORD}(?:[_-]+(?:{_WORD}|"
    r"area|articles|bar|block|bottom|box|buttons?|container|form|icons|inner|items?|left|links?|list|"
    r"overlay|posts|primary|right|secondary|section|top|wrap|wrapper|\d+))*", re.IGNORECASE)
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOT_SLUG = re.compile(r"[\W_]+")
#: An element that starts closes these open ones, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Page(HTMLParser):
    """The elements of a page in page order, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags = ["html"]
        self.parents = [-1]
        self.boilerplate = [False]
        self.named: dict[int, str | None] = {}  # boilerplate by name or form tag; the id if only that says so
        self.pieces: list[tuple[int, str | None]] = []  # None: a block starts or ends
        self.open = [0]

    def _close(self, names: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        """Close the innermost open element of ``names`` and all inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, CONTAINERS)
            if tag in CLOSES:
                self._close(CLOSES[tag], frozenset({"ul", "ol", "dl", "table", "div"}))
            self.pieces.append((self.open[-1], None))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        values = {k: v for k, v in reversed(attrs) if v and k in ("class", "id", "role")}
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        # The header of an article holds its title.
        titled = tag == "header" and any(self.tags[i] in ARTICLES for i in self.open)
        self.boilerplate.append(tag in BOILERPLATE_TAGS and not titled)
        if tag == "form" or values and tag not in ("html", "body", "main", "article"):
            names = f"{values.get('class', '')} {values.get('role', '')}".split()
            if tag == "form" or any(map(BOILERPLATE_NAMES.fullmatch, names)):
                self.named[len(self.tags) - 1] = None
            elif tag not in HEADINGS and BOILERPLATE_NAMES.fullmatch(values.get("id", "").strip()):
                self.named[len(self.tags) - 1] = values["id"]
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], None))
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, body_links: float) -> float:
    """Characters per tag, scaled down as links take over the element."""
    if not chars:
        return 0.0
    tags, link_chars_, link_tags = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + body_links * chars + math.e)
    return chars / tags * math.log(chars / link_chars_ * tags / link_tags + 1) / math.log(base + 1)


def _drop_named(page: _Page) -> None:
    """Mark elements as boilerplate by name or form tag where nothing speaks against it.

    These stay: parts of code listings (classes such as "comment" colour them),
    sections whose id repeats their title, and elements with most of the text
    (unless the page marks an article elsewhere, which a long advert may exceed).
    """
    tags, parents, n = page.tags, page.parents, len(page.tags)
    unseen, code = page.boilerplate[:], [tag in ("code", "pre") for tag in tags]
    for i in range(1, n):  # parents come before their children
        unseen[i] = unseen[i] or unseen[parents[i]]
        code[i] = code[i] or code[parents[i]]
    chars = [0] * n
    for node, text in page.pieces:
        if text and not unseen[node]:
            chars[node] += len("".join(text.split()))
    last = list(range(n))  # the last element inside each one
    for i in range(n - 1, 0, -1):
        chars[parents[i]] += chars[i]
        last[parents[i]] = max(last[parents[i]], last[i])
    titles: dict[int, str] = {}
    named = [i in page.named for i in range(n)]
    for i in range(1, n):
        named[i] = named[i] or named[parents[i]]
    articles = [i for i in range(n) if tags[i] in ("article", "main") and chars[i] and not named[i]]
    if any(page.named.values()):
        heading = [0] * n
        for i in range(1, n):
            heading[i] = i if tags[i] in HEADINGS else heading[parents[i]]
        text_of: dict[int, str] = {}
        for node, text in page.pieces:
            if text and heading[node]:
                text_of[heading[node]] = text_of.get(heading[node], "") + text
        for i, text in text_of.items():
            titles.setdefault(parents[i], text)
    for i, name in page.named.items():
        titled = name and i in titles and \
            NOT_SLUG.sub("-", titles[i].lower()).strip("-") == NOT_SLUG.sub("-", name.lower()).strip("-")
        most = 2 * chars[i] > chars[0] and not any(a > last[i] or last[a] < i for a in articles)
        page.boilerplate[i] = page.boilerplate[i] or not (titled or code[parents[i]] or most)


def extract(html: str | None) -> str:
    """The main text of one page: blocks joined by an empty line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    if page.named:
        _drop_named(page)
    tags, parents, n = page.tags, page.parents, len(page.tags)
    dropped = page.boilerplate[:]
    for i in range(1, n):  # parents come before their children
        dropped[i] = dropped[i] or dropped[parents[i]]
    in_link, in_article = [False] * n, [False] * n
    for i in range(1, n):
        in_link[i] = tags[i] == "a" or in_link[parents[i]]
        in_article[i] = tags[i] in ARTICLES or in_article[parents[i]]

    def measured(skip: list[bool]) -> tuple[list[int], list[int], list[int], list[int]]:
        chars, link_chars = [0] * n, [0] * n
        for node, text in page.pieces:
            if text and not skip[node]:
                length = len(text) - text.count(" ") if text.isspace() else len(text)
                chars[node] += length
                link_chars[node] += length * in_link[node]
        count = [int(not skip[i]) for i in range(n)]
        links = [int(in_link[i] and not skip[i]) for i in range(n)]
        for i in range(n - 1, 0, -1):
            for sums in (chars, link_chars, count, links):
                sums[parents[i]] += sums[i]
        return chars, link_chars, count, links

    unseen = [tag in ("head", "script", "style", "template", "title") for tag in tags]
    for i in range(1, n):
        unseen[i] = unseen[i] or unseen[parents[i]]
    body = next((i for i, tag in enumerate(tags) if tag == "body"), 0)
    all_chars, all_link_chars, all_tags, all_links = measured(unseen)
    body_links = all_link_chars[body] / max(all_chars[body], 1)
    threshold = _density(all_chars[body], all_tags[body], all_link_chars[body], all_links[body],
                         body_links)

    chars, link_chars, count, links = measured(dropped)
    for i in range(1, n):  # lists of links without a telling name; in an article, they are references
        dropped[i] = dropped[i] or dropped[parents[i]] or not in_article[i] and (
            (tags[i] in CONTAINERS or tags[i] in ("ul", "ol"))
            and links[i] > 1 and 2 * link_chars[i] > chars[i])
    density = [0.0 if dropped[i] else _density(chars[i], count[i], link_chars[i], links[i],
                                               body_links) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += density[i]
    inside = [i for i in range(n) if tags[i] in CONTAINERS and i != body and not dropped[i]
              and chars[i]]
    best = max(inside, key=lambda i: (sums[i], -i), default=body)
    chosen, node = best, best
    while node not in (body, -1):
        if density[node] >= threshold:
            chosen = node
        node = parents[node]
    if 2 * chars[chosen] < chars[body]:  # most text stands beside it, directly in the body
        chosen = body

    around, node = set(), parents[chosen]
    while node >= 0:  # elements around the chosen one, as far as the body
        around.add(node)
        node = -1 if node == body else parents[node]
    kept = [False] * n
    for i in range(n):
        kept[i] = not dropped[i] and (
            i == chosen or i > 0 and kept[parents[i]] or tags[i] == "h1" or i not in around and (
                density[i] >= threshold > 0 and tags[i] in BLOCKS
                or parents[i] in around and tags[i] in BLOCKS - CONTAINERS))
    # Headings stand above the text that they belong to.
    beside = {parents[i] for i in range(1, n) if kept[i]}
    for i in range(1, n):
        kept[i] = kept[i] or not dropped[i] and (
            kept[parents[i]] or tags[i] in HEADINGS and parents[i] in beside)
    # Loose text around the chosen element, unless it is a row of links.
    own, inline = dict.fromkeys(around, 0), {node: [] for node in around}
    for node, text in page.pieces:
        if text and node in around:
            own[node] += len(text.strip())
    for i in range(1, n):
        if parents[i] in around and tags[i] not in BLOCKS and not dropped[i]:
            inline[parents[i]].append(i)
            own[parents[i]] -= link_chars[i]
    for node in around:
        if own[node] > 0 and not dropped[node]:
            for i in [node, *inline[node]]:
                kept[i] = True
    for i in range(1, n):  # inside loose inline elements
        kept[i] = kept[i] or not dropped[i] and kept[parents[i]] and parents[i] not in around
    blocks, current = [], []
    for node, text in [*page.pieces, (0, None)]:
        if text is None:
            if block := " ".join("".join(current).split()):
                blocks.append(block)
            current = []
        elif kept[node]:
            current.append(text)
    return "\n\n".join(blocks)


@F.pandas_udf(StringType())
def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(extract)


def main_text(html: Column) -> Column:
    """The main text of a page's HTML; never NULL."""
    return _main_text(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` per page."""
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
