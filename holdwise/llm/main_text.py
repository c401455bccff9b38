"""Extract the main text of web pages by consensus among the pages of a host.

Every page scores its own containers. The containers' paths, of tags and classes without
numbers, are votes, which Spark adds up per host. Each page is then extracted again around
the path that won on its host. What surrounds the winning containers counts as part of the
article only if it is the page's own: blocks that say the same on many pages of a host, such
as slogans and legal notices, are left out, whatever they are called.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.frames import staged
from holdwise.llm.url_rules import url_host

#: A quoted value, up to the next such quote. If that one opens another value or a word, the
#: closing quote is missing, and the value ends with the tag.
QUOTED = "|".join(
    rf"""{quote}[^{quote}]*+(?:(?<!=){quote}|{quote}(?=[\s>]))(?!\w[^\s=>"'<]*+(?!=))""" for quote in ('"', "'")
)
ATTRIBUTES = rf"""(?:[^>"']++|{QUOTED}|["'])*+"""
TAG = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*> |
        (?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>{ATTRIBUTES})(?:>|\Z))""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|hidden|style|role)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea".split())
RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW}
#: Elements without text of the article. Those that lack an end tag hold nothing.
SKIPPED = set("noscript template iframe svg math object select".split())
#: Their tags, outside comments and raw text.
SKIPPED_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <({"|".join(RAW)})\b(?:[^>]*[^>/])?>.*?(?:</\1\b|\Z) |
        <(?P<end>/?)(?P<name>{"|".join(SKIPPED)})(?=[\s/>]){ATTRIBUTES}(?:>|\Z)""",
    re.S | re.X | re.I,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("article main section div td body".split())
#: What can be a menu without any mark.
MENU_BLOCKS = set("div section td table ul ol".split())
DROPPED_TAGS = set("nav footer aside form button head dialog menu".split())
#: Those that can turn out to hold the article: some sites wrap whole pages in a form, and a
#: head without an end tag holds the body.
WRAPPER_TAGS = set("form head".split())
#: Words in a class or id that mark what is not part of the article.
DROPPED_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer sidebar aside widget "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login "
    "comment comments disqus respond reply replies share sharing social related recommended toolbar".split()
)
#: The same for marks that an article's own head may bear.
HEADER_WORDS = set("header masthead".split())
CONTENT_WORDS = set("article content entry post story text body main".split())
TAG_WEIGHT = {"article": 6.0, "main": 4.0, "body": 0.5}
DEEPER_IF_KEEPS = 0.9

#: Elements that end where the next one of these starts, unless a table or list lies between.
CELLS, ROWS, ITEMS = {"td", "th"}, {"tr", "td", "th"}, {"li", "dt", "dd"}
ENDED_BY = {"td": CELLS, "th": CELLS, "tr": ROWS, "tbody": ROWS, "tfoot": ROWS, "li": ITEMS, "dt": ITEMS, "dd": ITEMS}
ENCLOSING = {"table", "ul", "ol", "dl"}

#: A block is repeated if this many different pages of a host have it, and this share of them.
REPEATED_ON = 3
REPEATED_SHARE = 0.3


class Element(NamedTuple):
    parent: int
    path: str  # a hash of the tags and classes from the page down to here
    depth: int
    weight: float  # 0 where it cannot be a container
    by_word: bool  # its class or id has a word for what is not part of the article
    mark: str  # what sets it apart from the article; empty if nothing does
    chance: float  # how much its text counts when the article is looked for inside marked elements
    tag: str


class Page(NamedTuple):
    elements: list[Element]
    texts: list[tuple[int, str]]  # the element that holds each text; blocks are set apart by blanks
    dropped: list[bool]  # for each element


def parse_page(source: str) -> Page:
    """The elements of a page, and its texts with the element that holds each.

    Missing end tags are supplied when an outer element ends, and end tags without a start
    are ignored.
    """
    elements = [Element(0, "", 0, 0.0, False, "", 1.0, "")]
    texts: list[tuple[int, str]] = []
    here = at = 0
    opened: dict[str, int] = defaultdict(int)  # how many elements of each tag are open

    def close(outermost: int) -> int:
        """End `outermost` and all elements inside it; gives the one around it."""
        inner = here
        while inner >= outermost:
            opened[elements[inner].tag] -= 1
            inner = elements[inner].parent
        return inner

    skipped: dict[int, int] | None = None
    while True:
        tag = TAG.search(source, at)
        if text := source[at : tag.start() if tag else len(source)]:
            texts.append((here, html.unescape(text)))
        if tag is None:
            dropped = _dropped(elements, texts)
            return Page(elements, [(n, text) for n, text in texts if not dropped[n]], dropped)
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name not in INLINE:
            texts.append((here, " "))
        if tag["end"]:
            if opened[name]:
                ended = here
                while elements[ended].tag != name:
                    ended = elements[ended].parent
                here = close(ended)
        elif name in RAW:
            end = RAW_END[name].search(source, at)
            at = end.end() if end else at if tag["attributes"].endswith("/") else len(source)
        elif name in SKIPPED:
            if skipped is None:
                skipped = _skipped_elements(source, tag.start())
            at = skipped.get(tag.start(), at)
        elif name not in VOID:
            if name in ENDED_BY and any(opened[tag_name] for tag_name in ENDED_BY[name]):
                ended, inner = 0, here
                while inner and elements[inner].tag not in ENCLOSING:
                    if elements[inner].tag in ENDED_BY[name]:
                        ended = inner
                    inner = elements[inner].parent
                if ended:
                    here = close(ended)
            here = _open(elements, here, name, tag["attributes"], opened["article"] > 0)
            opened[name] += 1


def _skipped_elements(source: str, at: int) -> dict[int, int]:
    """Where the elements to skip from `at` on start and end, without those that have no end tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = defaultdict(list)
    for tag in SKIPPED_TAG.finditer(source, at):
        name = (tag["name"] or "").lower()
        if tag["end"]:
            if opened[name]:
                ends[opened[name].pop()] = tag.end()
        elif name and not (name in ("svg", "math") and tag[0].endswith("/>")):
            opened[name].append(tag.start())
    return ends


class Marks(NamedTuple):
    """What an element's attributes say of it."""

    classes: str
    content: bool = False
    dropped: bool = False
    header: bool = False
    hidden: bool = False


@lru_cache(maxsize=10_000)
def _marks(attributes: tuple[tuple[str, str], ...]) -> Marks:
    values = {name.lower(): value.strip("\"'").lower() for name, value in attributes}
    classes = re.sub(r"\d+", "0", ".".join(sorted(values.get("class", "").split())))
    words = set(re.split(r"[^a-z]+", " ".join(values.get(name, "") for name in ("class", "id", "role"))))
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(" ", "")
    return Marks(classes, bool(words & CONTENT_WORDS), bool(words & DROPPED_WORDS), bool(words & HEADER_WORDS), hidden)


def _open(elements: list[Element], parent: int, name: str, attributes: str, in_article: bool) -> int:
    """Add an element and return its place."""
    marks = _marks(tuple(ATTRIBUTE.findall(attributes))) if attributes else Marks("")
    by_word = (marks.dropped and name not in ("body", "article", "main")) or (
        marks.header and not in_article and name != "body"
    )
    by_tag = marks.hidden or name in DROPPED_TAGS or (name == "header" and not in_article)
    path, depth, weight = elements[parent].path, elements[parent].depth, 0.0
    mark = f"{path} {name}.{marks.classes}" if by_word or by_tag else ""
    chance = 1.0
    if mark:
        chance = 0.0 if marks.hidden or (by_tag and name not in WRAPPER_TAGS) else 1.0 if by_tag else 0.5
    if name in CONTAINERS:
        path, depth = xxhash.xxh64_hexdigest(f"{path}>{name}.{marks.classes}"), depth + 1
        weight = TAG_WEIGHT.get(name, 1.0) * (2.0 if marks.content else 1.0)
    elements.append(Element(parent, path, depth, weight, marks.dropped, mark, chance, name))
    return len(elements) - 1


def _dropped(elements: list[Element], texts: list[tuple[int, str]]) -> list[bool]:
    """Which elements are not part of the article: the marked ones and all inside them.

    But a mark can also stand on a wrapper of the whole article, such as a form around the page
    or a class that says there is no sidebar. So the text outside links is added up for every
    marked element, without that of marked ones inside it, and for the page outside all of
    them, times the largest weight of the containers around it. If an element has the most, it
    and the marked ones around it are kept, with those that bear the very same mark by a word;
    of a kept form, the labels go.
    """
    home, chance, worth = [0] * len(elements), [1.0] * len(elements), [1.0] * len(elements)
    for n, element in enumerate(elements[1:], 1):
        home[n] = home[element.parent]
        if element.mark or (element.by_word and home[n]):  # single comments are often articles, too
            home[n] = n
        worth[n] = worth[element.parent]
        if not (element.by_word and home[n]):
            worth[n] = max(worth[n], element.weight)
        chance[n] = min(chance[element.parent], element.chance if element.mark else 1.0)
    size = [0.0] * len(elements)
    for n, text in texts:
        size[home[n]] += len(text.strip()) * (0.2 if elements[n].tag == "a" else 1.0) * worth[n] * chance[n]
    n = max(range(len(elements)), key=size.__getitem__)
    wrappers, marks, in_form = set(), set(), False
    while n := home[n]:
        wrappers.add(n)
        if elements[n].tag in WRAPPER_TAGS:
            in_form |= elements[n].tag == "form"
        else:
            marks.add(elements[n].mark)
        n = elements[n].parent
    dropped = [False] * len(elements)
    for n, element in enumerate(elements[1:], 1):
        marked = element.mark and n not in wrappers and element.mark not in marks
        dropped[n] = dropped[element.parent] or bool(marked) or (in_form and element.tag == "label")
    return dropped


def score_containers(page: Page) -> dict[str, float]:
    """Score of each container path: its text outside links, times what its tag and class
    suggest. Of containers that keep nearly all of the best score the deepest gets a little
    more than the best."""
    size = [0.0] * len(page.elements)
    for element, text in page.texts:
        size[element] += len(text.strip()) * (0.2 if page.elements[element].tag == "a" else 1.0)
    scores: dict[str, float] = defaultdict(float)
    depth = {element.path: element.depth for element in page.elements}
    for n in range(len(page.elements) - 1, 0, -1):
        element = page.elements[n]
        size[element.parent] += size[n]
        if element.weight and not page.dropped[n]:
            scores[element.path] += size[n] * element.weight
    best = max(scores.values(), default=0.0)
    if best:
        near = max((depth[path], path) for path, score in scores.items() if score >= DEEPER_IF_KEEPS * best)[1]
        scores[near] = 1.01 * best
    return scores


def block_marks(page: Page) -> dict[int, int]:
    """A number for each container with text, the same wherever its path and text are the same."""
    marks = [0] * len(page.elements)
    for n, text in page.texts:
        if words := text.strip():
            marks[n] += xxhash.xxh64_intdigest(words)
    for n in range(len(page.elements) - 1, 0, -1):
        marks[page.elements[n].parent] += marks[n]
    return {
        n: xxhash.xxh64_intdigest(f"{element.path} {marks[n] % 2**64}") >> 1
        for n, element in enumerate(page.elements)
        if element.weight and marks[n] and not page.dropped[n]
    }


def text_at(page: Page, path: str | None, repeated: frozenset[int] = frozenset()) -> str:
    """The text of the article that the containers at `path` belong to, or those at the page's
    own best path if it has none there. White space becomes one blank.

    The article reaches as far as the outermost main element around them, else the outermost
    article element, else the whole page. Of it, only menus and `repeated` blocks outside the
    containers are left out.
    """
    if path is None or all(e.path != path or gone for e, gone in zip(page.elements, page.dropped, strict=True)):
        scores = score_containers(page)
        path = max(scores, key=lambda p: (scores[p], p), default="")
    chosen = [not path or (e.path == path and e.weight > 0) for e in page.elements]
    taken = [False] * len(page.elements)
    for n, outermost in enumerate(_articles(page.elements)):
        if chosen[n] and not page.dropped[n]:
            taken[outermost] = True
    menu = _set_apart(page, chosen, repeated)
    for n, element in enumerate(page.elements[1:], 1):
        chosen[n] |= chosen[element.parent]
        taken[n] = chosen[n] or ((taken[n] or taken[element.parent]) and not menu[n])
    return " ".join("".join(text for element, text in page.texts if taken[element]).split())


def _articles(elements: list[Element]) -> list[int]:
    """For each element the outermost main element around it, else the outermost article, else the page."""
    mains, articles = [0] * len(elements), [0] * len(elements)
    for n, element in enumerate(elements[1:], 1):
        mains[n] = mains[element.parent] or n * (element.tag == "main")
        articles[n] = articles[element.parent] or n * (element.tag == "article")
    return [main or article for main, article in zip(mains, articles, strict=True)]


def _set_apart(page: Page, chosen: list[bool], repeated: frozenset[int]) -> list[bool]:
    """Which blocks are `repeated`, or menus without a mark: those have several links with more
    text than there is outside them. A block with a chosen element or the page's headline is
    neither."""
    size = len(page.elements)
    links, linked, plain, in_link = [0] * size, [0] * size, [0] * size, [False] * size
    holds = [here or element.tag == "h1" for here, element in zip(chosen, page.elements, strict=True)]
    for n, element in enumerate(page.elements[1:], 1):
        links[n] = int(element.tag == "a")
        in_link[n] = in_link[element.parent] or element.tag == "a"
    for n, text in page.texts:
        (linked if in_link[n] else plain)[n] += len(text.strip())
    for n in range(size - 1, 0, -1):
        parent = page.elements[n].parent
        for counted in (links, linked, plain):
            counted[parent] += counted[n]
        holds[parent] |= holds[n]
    menus = [e.tag in MENU_BLOCKS and links[n] > 1 and linked[n] > plain[n] for n, e in enumerate(page.elements)]
    if repeated:
        for n, mark in block_marks(page).items():
            menus[n] |= mark in repeated
    return [menu and not here for menu, here in zip(menus, holds, strict=True)]


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host (columns host, main_path).

    A page shares out one vote among its containers in proportion to their scores' squares.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, source in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                scores = score_containers(parse_page(source.as_py() or ""))
                total = sum(score**2 for score in scores.values())
                for path, score in scores.items():
                    if score:
                        votes[host, path] += score**2 / total
            hosts, paths = zip(*votes, strict=True) if votes else ((), ())
            columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes double")
    return (
        votes.groupBy("host", "path")
        .agg(F.round(F.sum("votes"), 6).alias("votes"))
        .groupBy("host")
        .agg(F.max(F.struct("votes", "path"))["path"].alias("main_path"))
    )


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """The blocks that many different pages of a host share (columns host and repeated, an
    array). Copies of a page count once. As each block is on a good share of the host's
    pages, their number is bounded by that of the blocks of a page."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, source in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                blocks = set(block_marks(parse_page(source.as_py() or "")).values())
                whole = sum(blocks) % 2**63
                rows.update((host, block, whole) for block in (*blocks, None))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            types = (pa.string(), pa.int64(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["host", "block", "page"])

    seen = pages.select("host", "html").mapInArrow(mark, "host string, block long, page long").distinct()
    counts = staged(seen.groupBy("host", "block").count().where((F.col("count") >= REPEATED_ON) | F.col("block").isNull()), "blocks")
    sizes = counts.where("block IS NULL").select("host", F.col("count").alias("pages"))
    often = counts.where("block IS NOT NULL").join(sizes, "host").where(F.col("count") >= REPEATED_SHARE * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("block").alias("repeated"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: the article without menus, site headers, footers,
    sidebars, notices, adverts, forms, scripts, styles, markup and reader comments.

    Reads page_id, url and html; other columns are ignored. Returns page_id, url, text
    (empty if there is none) and n_chars. Null pages count as empty ones, pages without a
    host vote together, and repeated rows are kept.
    """
    located = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    # written first, so that Spark knows its size and broadcasts it only if it is small
    winners = staged(vote_on_paths(located).join(repeated_blocks(located), "host", "left"), "main-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"], batch["main_path"].to_pylist(), batch["repeated"].to_pylist(), strict=True)
            texts = [text_at(parse_page(source.as_py() or ""), path, frozenset(shared or ())) for source, path, shared in rows]
            texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])

    return (
        located.join(winners, "host", "left")
        .select("page_id", "url", "html", "main_path", "repeated")
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
