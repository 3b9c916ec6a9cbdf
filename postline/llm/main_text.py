"""Find a web page's main text by two passes over its blocks.

The first pass judges blocks alone: long ones with many function words and few links are
text, those of mostly links are not.  The second gives the undecided, such as headings and
short paragraphs, the label of the nearest decided block.  Markup that names its purpose
(menus, footers, forms, adverts, comments) counts as decided from the start.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.text import blocks as text_blocks

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was we were which will with you "
    "als auch auf aus bei das dem den der des die ein eine er es für ich ist mit nicht sich sie sind so über um und von "
    "war wie wird zu zum "
    "au aux avec ce cette dans de du elle en est et il la le les leur mais ne nous ou par pas pour qui que se sont sur "
    "un une vous "
    "al como con del el ella entre era está fue las lo los más no o para pero por se sin son su sus una y ya".split()
)
#: A block of this many characters is judged by its words.
LONG = 70
#: Least share of function words in running text, and the largest share of characters in links.
STOP_SHARE, LINK_SHARE = 0.1, 0.5

#: Elements whose content is no text to read.
UNSEEN = frozenset(
    "head script style noscript template svg math iframe object canvas audio video select button textarea datalist".split()
)
#: Elements whose text stands beside the article.
BESIDE = frozenset("nav footer aside form dialog menu".split())
#: Words in class names and ids of such elements.
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar widget related recommended recommendations share sharing social comment comments disqus respond footer "
    "masthead pagination pager toolbar topbar".split()
)
#: Names made of these words only mark a page's header, not an article's.
PAGE_HEADER_NAMES = frozenset("header site page top global inner wrapper container".split())
#: Roles that say the same.
BESIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu".split())
#: After these words a name speaks of what a page has, not of what the element is.
_ABOUT_THE_PAGE = frozenset("has with no without".split())

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))                                                       # comments
    |<(script|style|textarea|title|iframe|noembed|noframes|xmp)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)  # content without tags
    |<(/?)([a-z][^\s/>]*+)((?:[^"'>]|"[^"]*+"|'[^']*+')*+)>                                # tags
    |<(/?)([a-z][^\s/>]*+)([^>]*+)>                                                       # tags with a stray quote
    |<[a-z/!?][^>]*+(?:>|\Z)                                                              # declarations and cut tags
    """,
    re.S | re.I | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden|href)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class TextBlock:
    """One block of a page: its text and what its place in the page says about it."""

    text: str
    linked: int  # characters inside links
    beside: bool  # markup says that this is not the article
    article: int  # number of the article around it, 0 without
    item: bool  # entry of a list or table
    heading: bool


@dataclass
class _Element:
    name: str
    unseen: bool = False
    beside: bool = False
    article: int = 0
    item: bool = False


@lru_cache(maxsize=10_000)
def _attributes(text: str) -> tuple[bool, bool, bool, bool, bool]:
    """Whether an element is hidden, stands beside the article, heads a page, is the page's main part, and is a link."""
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(text)}
    hidden = "hidden" in found or found.get("aria-hidden", "").lower() == "true"
    hidden = hidden or bool(re.search(r"display\s*:\s*none", found.get("style", ""), re.I))
    role = found.get("role", "").lower()
    names = [w.lower() for w in _NAME_WORDS.findall(found.get("class", "") + " " + found.get("id", ""))]
    named = any(w in BESIDE_NAMES and not (k and names[k - 1] in _ABOUT_THE_PAGE) for k, w in enumerate(names))
    header = "header" in names and PAGE_HEADER_NAMES.issuperset(names)
    return hidden, named or role in BESIDE_ROLES, header, role == "main", bool(found.get("href"))


@dataclass
class _Page:
    """Reads tags and text in order and collects blocks."""

    stack: list[_Element] = field(default_factory=lambda: [_Element("")])
    open: Counter = field(default_factory=Counter)
    blocks: list[TextBlock] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    link_depth: int = 0  # elements around the open link, 0 without one
    articles: int = 0
    paragraph_beside: bool = False
    heading: bool = False

    def text(self, text: str) -> None:
        if text and not self.stack[-1].unseen:
            if "&" in text:
                text = html.unescape(text)
            self.pieces.append(text)
            if self.link_depth:
                self.linked += len("".join(text.split()))

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            top = self.stack[-1]
            beside = top.beside or self.paragraph_beside
            self.blocks.append(TextBlock(text, self.linked, beside, top.article, top.item, self.heading))
        self.pieces, self.linked, self.paragraph_beside, self.heading = [], 0, False, False

    def start(self, name: str, attributes: str) -> None:
        block = name in _BLOCKS
        if block:
            self.end_block()
        if name == "br":
            self.pieces.append(" ")
        if name in _EMPTY:
            return
        hidden, named, header, main, link = _attributes(attributes) if attributes.strip() else (False,) * 5
        if name == "a":
            self.link_depth = len(self.stack) if link else 0
        if name == "p":
            self.paragraph_beside = named
        self.heading |= name in _HEADINGS
        if not (hidden or name in UNSEEN or (block and name != "p")):
            return
        above = self.stack[-1]
        element = _Element(name, above.unseen or hidden or name in UNSEEN, above.beside, above.article, above.item)
        if name not in ("html", "body", "article", "main"):
            element.beside |= named or name in BESIDE or ((header or name == "header") and not above.article)
            element.item |= name in ("li", "td", "th", "dd", "dt")
        elif (name == "article" and not (above.beside and self.articles)) or name == "main" or main:
            # The first article counts wherever it stands: some pages lie in one form as a whole.
            self.articles += 1
            element.article, element.beside, element.item = self.articles, False, False
        if main and not element.article:
            self.articles += 1
            element.article, element.beside = self.articles, False
        self.stack.append(element)
        self.open[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCKS:
            self.end_block()
        elif name == "a":
            self.link_depth = 0
        if self.open[name]:
            while True:
                closed = self.stack.pop().name
                self.open[closed] -= 1
                if closed == name:
                    break
            if len(self.stack) < self.link_depth:
                self.link_depth = 0


def page_blocks(page: str) -> list[TextBlock]:
    """The blocks of a page in order, white space inside them turned into single spaces."""
    out, last = _Page(), 0
    for token in _TOKEN.finditer(page):
        out.text(page[last : token.start()])
        last = token.end()
        _, closing, name, attributes, closing2, name2, attributes2 = token.groups()
        name, closing, attributes = name or name2, closing or closing2, attributes or attributes2 or ""
        if name and closing:
            out.end(name.lower())
        elif name:
            out.start(name.lower(), attributes)
    out.text(page[last:])
    out.end_block()
    return out.blocks


def _judge(block: TextBlock, stop_words: frozenset[str]) -> bool | None:
    """First pass: is the block text of the article?  None where it alone doesn't tell."""
    if block.beside:
        return False
    if block.linked > LINK_SHARE * len(block.text.replace(" ", "")):
        return False if block.item or not block.article else None
    if len(block.text) < LONG:
        return None
    found = [w.lower() for w in _WORD.findall(block.text)]
    if sum(w in stop_words for w in found) >= STOP_SHARE * max(len(found), 1):
        return True
    return None if block.article else False


def _inherit(found: list[TextBlock], labels: list[bool | None], places: list[int]) -> dict[int, bool | None]:
    """Second pass: per place its own label or that of the nearest decided one; text wins at equal distance.

    A heading belongs to what follows and takes the next decided label.
    """
    before: dict[int, int | None] = {}
    after: dict[int, int | None] = {}
    for nearest, order in ((before, places), (after, places[::-1])):
        last = None
        for i in order:
            last = i if labels[i] is not None else last
            nearest[i] = last
    out = {}
    for i in places:
        a, b = before[i], after[i]
        if a is None or b is None:
            out[i] = None if a is b else labels[b if a is None else a]
        elif found[i].heading or b - i < i - a:
            out[i] = labels[b]
        else:
            out[i] = labels[a] or (b - i == i - a and labels[b])
    return out


def main_text(page: str, stop_words: Iterable[str] = STOP_WORDS) -> str:
    """The main text of one page, blocks parted by an empty line."""
    found, stop_words = page_blocks(page), frozenset(stop_words)
    labels = [_judge(block, stop_words) for block in found]
    if True not in labels:  # an unknown language, or short blocks only: nothing speaks against long text
        labels = [None if label is False and not (b.beside or b.linked) else label for b, label in zip(found, labels, strict=True)]
    if any(label and b.article for b, label in zip(found, labels, strict=True)):
        labels = [label if b.article else False for b, label in zip(found, labels, strict=True)]
    kept = set()
    for article in {b.article for b in found}:
        # Undecided blocks look at neighbours of their own article only.  Where none is decided, they are its text.
        places = [i for i, b in enumerate(found) if b.article == article and not b.beside]
        kept.update(i for i, label in _inherit(found, labels, places).items() if label is not False)
    return "\n\n".join(b.text for i, b in enumerate(found) if i in kept)


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """``pages`` with ``text``, the article of every page, in place of the page itself.

    Null and empty pages, and pages of menus and the like only, give an empty text.  Unclosed
    comments and scripts reach to the page's end, as in a browser.  Rows keep their number and
    all other columns; a column ``text`` is replaced.
    """
    stop_words = frozenset(stop_words)
    rows = pages.withColumn("text", F.col(html_col).cast("string"))
    rows = rows if html_col == "text" else rows.drop(html_col)
    at = rows.columns.index("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                texts = [main_text(block.bytes_of(i).decode(), stop_words) for i in range(len(block))]
                part = batch.slice(block.first, len(block))
                yield part.set_column(at, "text", pa.array(texts, pa.string()))

    return rows.mapInArrow(extract, rows.schema)
