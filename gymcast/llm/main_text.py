"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each under the path of structural tags from the root to it. Per
path, the average length of its blocks and their punctuation are summed up, smoothed over
neighbouring blocks and fused into one ratio. Paths whose ratio reaches a share of the page's best
are content, if they are not mostly links. The element that holds most of the content is the story:
linked headings and lists of links within its text are kept, and what stands beside it is left out.
Site furniture (menus, side bars, adverts, forms, reader
comments and the like) is known by tag, role or class and never counts; an element that holds most
of the page's text is no side bar, though, even if its class speaks of one, and a whole sentence is
kept where a class such as share-price only sounds like furniture. A marked article lifts its
short parts, such as headings and lists, towards its best path; it has to compete with the rest of
the page all the same, as teasers of other stories are often marked too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.words import in_chunks

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template head title iframe object svg math canvas audio video".split())
FURNITURE = frozenset("nav aside footer form button select textarea dialog menu".split())
ARTICLE = frozenset(("article", "main"))
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promotion promoted related replies respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar topbar widget".split()
)
# A class such as has-sidebar or page-with-sidebar describes the page around it.
ABOUT_OTHERS = frozenset("has with no without".split())
# Parts of a layout; in a longer class, such as content-sidebar-wrap, they may describe what is around them.
LAYOUT_NAMES = frozenset("banner footer header masthead menu nav navbar navigation side sidebar toolbar topbar".split())
# These have other meanings in a longer class, such as share-price or side-effects.
AMBIGUOUS_NAMES = frozenset("alert form search share side social".split())
# With one of these, as in entry-header, a header is that of a text.
TEXT_NAMES = frozenset("article entry post story".split())
# Tags that end an open one of the same group, as their end tags may be left out.
CLOSES = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
HOLDERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")
SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)]*$")
SENTENCE_WORDS = 10
HEADING = re.compile(r"(?:^|/)h[1-6](?=/|$)")
# The part of a path that leads to its innermost article.
TO_ARTICLE = re.compile(r"(?:.*/)?(?:article|main)(?=/|$)")


def _furniture(names: str) -> str:
    """What classes and ids say of an element: "" for no furniture, "yes", or a doubt.

    The doubts are "maybe" for a layout's part in a longer name and "prose" for a word with other meanings in one.
    """
    found = ""
    for name in names.lower().split():
        parts = re.split("[_-]+", name)
        known = {part for before, part in zip(["", *parts], parts) if part in FURNITURE_NAMES and before not in ABOUT_OTHERS}
        if known == {"header"} and not TEXT_NAMES.isdisjoint(parts):
            continue
        if known and (known <= LAYOUT_NAMES and not FURNITURE_NAMES.issuperset(parts)):
            found = found or ("prose" if known <= AMBIGUOUS_NAMES else "maybe")
        elif known and known <= AMBIGUOUS_NAMES and not FURNITURE_NAMES.issuperset(parts):
            found = found or "prose"
        elif known:
            found = "yes"
    return found


class _Blocks(HTMLParser):
    """Collects blocks as (path, text, characters in links, element, elements around it that are furniture by name)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it begins something to leave out, and number
        self.parents = [0]  # by number of an element; the page itself is 0
        self.named: list[tuple[int, int]] = []  # open elements that are furniture by name: depth, number
        self.names: list[str] = []  # by number: what the name says
        self.headed: set[int] = set()  # numbers of those with the page's heading or main part
        self.left_out = self.articles = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str, int, int, tuple[int, ...]]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = "/".join(tag for tag, *_ in self.open if tag not in INLINE)
            holder = self.open[-1][2] if self.open else 0
            self.blocks.append((path, text, self.linked, holder, tuple(number for _, number in self.named)))
        self.parts, self.linked = [], 0

    def pop_to(self, index: int) -> None:
        for tag, out, _ in self.open[index:]:
            self.left_out -= out
            self.articles -= tag in ARTICLE
            self.links -= tag == "a"
        del self.open[index:]
        while self.named and self.named[-1][0] >= index:
            self.named.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            # A block ends an open paragraph; items end the item before within their own list or table.
            ends, holders = CLOSES.get(tag, ("p",)), HOLDERS.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in holders:
                    break
                if self.open[i][0] in ends:
                    self.pop_to(i)
                    break
                if ends == ("p",) and self.open[i][0] not in INLINE:
                    break
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        by_name = "" if names == " " or tag in ("html", "body", "main") else _furniture(names)
        # An article's own header holds its heading; the body or an article is no furniture, whatever its class says.
        of_site = tag == "header" and not self.articles and TEXT_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower()))
        out = tag in UNREAD or tag in FURNITURE or of_site or named.get("role") in ROLES
        out = out or by_name != "" and tag in INLINE
        out = out or "hidden" in named
        if by_name and not out:
            self.named.append((len(self.open), len(self.names)))
            self.names.append(by_name)
        if tag in ("h1", "main") and not self.left_out:
            self.headed.update(number for _, number in self.named)
        self.parents.append(self.open[-1][2] if self.open else 0)
        self.open.append((tag, out, len(self.parents) - 1))
        self.left_out += out
        self.articles += tag in ARTICLE
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                self.pop_to(i)
                return
            # An inline end tag doesn't reach out of its block.
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def without_furniture(self) -> list[tuple[str, str, int, int]]:
        """The blocks outside of elements that are furniture by name, unless these hold most of the text.

        One whose name leaves no doubt must hold the page's heading or main part as well. Where the name
        has other meanings, whole sentences stay.
        """
        blocks = self.blocks
        for sure in (True, False):
            held: dict[int, int] = defaultdict(int)
            for _, text, linked, _, around in blocks:
                for number in around:
                    held[number] += len(text) - linked
            half = sum(len(text) - linked for _, text, linked, *_ in blocks) / 2
            out = {i for i, n in held.items() if (self.names[i] == "yes") == sure and (n <= half or sure and i not in self.headed)}
            blocks = [b for b in blocks if all(i not in out or self.names[i] == "prose" and _is_sentence(b[1], b[2]) for i in b[4])]
        return [block[:4] for block in blocks]

    def story(self, held: dict[int, int], headings: dict[int, int], share: float) -> list[bool]:
        """By number of an element: whether it lies in the innermost one with ``share`` of the characters held and all headings."""
        sums, heads = ([counts.get(i, 0) for i in range(len(self.parents))] for counts in (held, headings))
        for i in range(len(self.parents) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
            heads[self.parents[i]] += heads[i]
        chosen = max(i for i in range(len(sums)) if sums[i] >= share * sums[0] and heads[i] == heads[0])
        inside = [chosen == 0]
        for i in range(1, len(self.parents)):
            inside.append(i == chosen or inside[self.parents[i]])
        return inside


def _is_sentence(text: str, linked: int) -> bool:
    return 2 * linked <= len(text) and len(text.split()) >= SENTENCE_WORDS and bool(SENTENCE_END.search(text))


def main_text(
    html: str | None, least_ratio: float = 0.2, most_links: float = 0.5, article_share: float = 0.5,
    story_share: float = 0.7,
) -> str:
    """The main text: white space within a block is one space, blocks are joined by one space.

    ``least_ratio`` is the share of the best path's ratio that content needs, ``most_links`` the share of
    its characters that may be links. Paths in a marked article have at least ``article_share`` of the
    ratio of the article's best path. The story is the innermost element with ``story_share`` of the content
    and all main headings. Empty if there is no text.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.without_furniture()
    sums: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked, _ in blocks:
        for i, value in enumerate((1, len(text), len(PUNCTUATION.findall(text)), linked)):
            sums[path][i] += value
    fused = {path: s[1] / s[0] * (1 + s[2] / s[0]) for path, s in sums.items()}
    article = {path: found[0] if (found := TO_ARTICLE.match(path)) else "" for path in sums}
    ratio: dict[str, float] = defaultdict(float)
    for i, (path, *_) in enumerate(blocks):
        # A teaser gains nothing from the story that it stands next to.
        near = [fused[other] for other, *_ in blocks[max(i - 1, 0) : i + 2] if article[other] == article[path]]
        ratio[path] += sum(near) / len(near) / sums[path][0]
    ratio = {path: value for path, value in ratio.items() if sums[path][3] <= most_links * sums[path][1]}
    best = {a: max((v for path, v in ratio.items() if f"{path}/".startswith(f"{a}/")), default=0) for a in set(article.values()) if a}
    enough = least_ratio * max(ratio.values(), default=0)
    content = {path for path, value in ratio.items() if max(value, article_share * best.get(article[path], 0)) >= enough}
    taken = [i for i, (path, *_) in enumerate(blocks) if path in content]
    if not taken:
        return ""
    held: dict[int, int] = defaultdict(int)
    headings: dict[int, int] = defaultdict(int)
    for i in taken:
        path, text, _, holder = blocks[i]
        held[holder] += len(text)
        headings[holder] += path.endswith("h1")
    inside = parser.story(held, headings, story_share)
    if any(path.endswith("h1") and inside[holder] for path, _, _, holder in blocks):
        taken = [i for i in taken if inside[blocks[i][3]]]
    found = set(taken)
    # Links that the text runs around belong to it, and so do linked headings above a part of it.
    for i in range(taken[0] if taken else 0, taken[-1] if taken else 0):
        path, _, _, holder = blocks[i]
        if path not in ratio and inside[holder]:
            found.add(i)
    for i in range(taken[0] - 1 if taken else -1, -1, -1):
        path, _, _, holder = blocks[i]
        if path not in ratio and inside[holder] and HEADING.search(path):
            found.add(i)
    return " ".join(text for i, (_, text, *_) in enumerate(blocks) if i in found)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text``, and without ``html``. Null pages have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "html"):
                texts = pa.array([main_text(page) for page in chunk.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([chunk.column("_row"), texts], names=["_row", "text"])

    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("html", "text")]
    packed = pages.select(F.struct(*rest).alias("_row"), "html")
    return packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, text string").select("_row.*", "text")


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all saved pages."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
