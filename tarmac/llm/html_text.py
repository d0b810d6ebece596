"""Main text of web pages by the text that gathers on their tag paths.

A page is cut into blocks of text, each with the path of block elements from
the root down to it. For every path, text length and punctuation per block are
summed up over the page; navigation has many short blocks without punctuation,
an article few long ones with it. Both ratios are smoothed over neighbouring
blocks and multiplied, and paths that reach a share of the page's typical score
are content. Elements whose name, class or id says that they are no part of the
article (menus, adverts, comments and the like) are set aside first. A class or
id can also name what a page's layout has beside the article (has-sidebar), so
a marked element stays in if it holds a main or article element, or if its names
have other words too and it holds most of the text. Readers' comments do not.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.words import slices
from tarmac.sources import read_table

#: Elements without article text, whatever they hold.
ASIDE = frozenset("head title script style noscript template svg math iframe object nav header footer aside form menu dialog "
                  "button select textarea datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var".split())
#: Words in a class or id that mark what is not the article.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                        "notices pagination pager popup promo promoted related replies reply search share sharing sidebar signup social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: First words of a class or id that mark readers' comments, which can be longer than the article and made of article elements.
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
#: Blocks that end where another block element begins.
CLOSED_BY_BLOCK = frozenset(["p"])
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
HOLDERS = frozenset("ul ol dl table body article section div".split())
MARKS = re.compile(r"[.,;:!?…、。，！？]")
BLANKS = re.compile(r"\s+")

#: Elements nested deeper become neighbours of the last one, as in browsers.
DEEPEST = 512

#: Share of the page's mean score, weighted by text, that a path must reach.
THRESHOLD = 0.1
#: Weights of a block and its neighbours in the smoothed ratios.
SMOOTHING = (0.25, 0.5, 0.25)


class PageBlocks(HTMLParser):
    """Collects (path, text, characters inside links) for every block of text outside the elements set aside.

    Paths are numbered: the path of an element follows from its parent's and its name. Whether an element marked by its class or id is set aside is known at the
    end of the page only; until then, its blocks are kept with its number.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int | None, int]] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.aside = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        #: Whether a CDATA section may still find its end.
        self.sections_end = True
        self.found: list[tuple[tuple[int, str, int], list[int]]] = []
        #: Per marked element, whether it surely stays in.
        self.stays: list[bool] = []
        #: Marked elements that do not stay in for their amount of text; of these, those with comments.
        self.named: set[int] = set()
        self.comments: set[int] = set()

    def end_block(self) -> None:
        if self.parts:
            text = BLANKS.sub(" ", "".join(self.parts)).strip()
            if text:
                self.found.append(((self.path(), text, min(self.linked, len(text))), self.marked_around()))
            self.parts, self.linked = [], 0

    def path(self) -> int:
        return self.open[-1][3] if self.open else 0

    def marked_around(self) -> list[int]:
        return [number for _, _, number, _ in self.open if number is not None]

    def close_from(self, place: int) -> None:
        self.aside -= sum(aside for _, aside, _, _ in self.open[place:])
        del self.open[place:]

    def blocks(self) -> list[tuple[int, str, int]]:
        """The blocks outside the elements set aside, once the page has ended."""
        unlinked = [0] * len(self.stays)
        total = 0
        for (_, text, linked), around in self.found:
            if self.named.isdisjoint(around):
                total += len(text) - linked
                for number in around:
                    unlinked[number] += len(text) - linked
        stays = [sure or 2 * own > total for sure, own in zip(self.stays, unlinked)]
        return [block for block, around in self.found if all(stays[number] for number in around)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in INLINE and not self.marked(attrs):
            self.links += tag == "a"
            return
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        closes = SIBLINGS.get(tag, frozenset())
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0]
            if name in closes or name in CLOSED_BY_BLOCK and tag not in INLINE:
                self.close_from(place)
                break
            if name in HOLDERS:
                break
        aside, number = tag in ASIDE, None
        if tag in ("article", "main"):
            if not self.aside:
                around = self.marked_around()
                if tag == "main" or self.comments.isdisjoint(around):
                    for outer in around:
                        self.stays[outer] = True
                        self.named.discard(outer)
                        self.comments.discard(outer)
        elif not aside and tag not in ("html", "body") and self.marked(attrs):
            aside = self.hidden(attrs)
            if not aside:
                number = len(self.stays)
                self.stays.append(False)
                names = [re.findall(r"[a-z]+", part) for name, value in attrs if name in ("class", "id") for part in (value or "").lower().split()]
                if any(words and words[0] in COMMENT_WORDS for words in names):
                    self.comments.add(number)
                if number in self.comments or all(ASIDE_WORDS.issuperset(words) for words in names):
                    self.named.add(number)
        if len(self.open) >= DEEPEST:
            self.close_from(DEEPEST - 1)
        self.open.append((tag, aside, number, self.paths.setdefault((self.path(), tag), len(self.paths) + 1)))
        self.aside += aside

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.end_block()
                self.close_from(place)
                return
        self.links -= tag == "a" and self.links > 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end reaches to the end of the page."""
        end = self.rawdata.find("-->", i + 2)
        return end + 3 if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """A section such as <![CDATA[...]]>, of whatever kind, is a comment."""
        end = self.rawdata.find(">", i)
        if self.rawdata[i: i + 9].upper() == "<![CDATA[" and self.sections_end:
            close = self.rawdata.find("]]>", i)
            self.sections_end = close >= 0
            end = close + 2 if close >= 0 else end
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    @staticmethod
    def hidden(attrs: list[tuple[str, str | None]]) -> bool:
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    @classmethod
    def marked(cls, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether role, class, id or hidden say that an element is no part of the article."""
        if cls.hidden(attrs):
            return True
        for name, value in attrs:
            if name in ("class", "id", "role") and value and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", value.lower())):
                return True
        return False


def smoothed(values: list[float]) -> list[float]:
    before, here, after = SMOOTHING
    padded = [values[0], *values, values[-1]]
    return [before * a + here * b + after * c for a, b, c in zip(padded, padded[1:], padded[2:])]


def content_blocks(blocks: list[tuple[int, str, int]]) -> list[str]:
    """The texts of the blocks whose tag paths carry the article."""
    if not blocks:
        return []
    length: dict[str, float] = defaultdict(float)
    marks: dict[str, float] = defaultdict(float)
    count: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        length[path] += len(text) - linked
        marks[path] += len(MARKS.findall(text)) * (1 - linked / len(text))
        count[path] += 1
    by_length = smoothed([length[path] / count[path] for path, _, _ in blocks])
    by_marks = smoothed([marks[path] / count[path] for path, _, _ in blocks])
    scores: dict[str, float] = defaultdict(float)
    for (path, _, _), a, b in zip(blocks, by_length, by_marks):
        scores[path] = max(scores[path], (a * (b + 0.1)) ** 0.5)
    total = sum(len(text) for _, text, _ in blocks)
    typical = sum(scores[path] * len(text) for path, text, _ in blocks) / total
    return [text for path, text, _ in blocks if scores[path] >= THRESHOLD * typical]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    page, html = PageBlocks(), html or ""
    # No tag is whole after the last >, so a < there is no reason to look for one.
    last = html.rfind(">") + 1
    page.feed(html[:last])
    page.close()
    if last < len(html) and not page.cdata_elem:
        page.handle_data(unescape(html[last:].partition("<")[0]))
    page.end_block()
    return "\n".join(content_blocks(page.blocks()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every page, from its whole html.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without an article, has empty text.
    Malformed pages are read as browsers read them: unclosed comments reach to
    the end, unknown declarations are comments, and an unfinished last tag is left out.
    Repeated rows give repeated results; other columns are ignored; an empty
    table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every row of pages."""
    return extract_main_text(read_table(spark, table_dir, "pages"))
