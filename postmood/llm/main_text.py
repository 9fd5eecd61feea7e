"""The main text of web pages, without menus, notices, adverts and the like.

A page is cut into flat blocks of text. Each block is described by its words,
the share of them that are links, the same two figures of the blocks before
and after it, and by what kind of element it stands in. A decision tree fitted
on the small labelled table below tells text from boilerplate. The names of
elements and classes only shift how long and how free of links a block must be.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = (
    "place", "words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
)
# Where a block stands, from the least to the most likely place of main text. An
# extra is a menu, an aside, a form or the like; a named block is in an element
# with a class that says so, and a hinted one in an element whose class or id
# merely holds such a word. Outside means that the page has an article and the
# block is not in it.
EXTRA, HINTED_OUTSIDE, OUTSIDE, NAMED, HINTED, UNMARKED, ARTICLE = PLACES = range(7)
NOWHERE = len(PLACES)

# Blocks of news, blog, shop and forum pages: words and share of links of the
# block, of the one before and the one after, and the least likely place where
# such a block is still main text.
LABELLED_BLOCKS = [
    (1, 1.0, 1, 1.0, 2, 1.0, NOWHERE),
    (3, 1.0, 3, 1.0, 4, 0.0, NOWHERE),
    (3, 1.0, 50, 0.0, 2, 1.0, NOWHERE),
    (1, 1.0, 2, 1.0, 0, 0.0, NOWHERE),
    (9, 1.0, 40, 0.0, 9, 1.0, NOWHERE),
    (18, 0.9, 20, 0.9, 15, 0.9, NOWHERE),
    (30, 0.8, 10, 1.0, 25, 0.7, NOWHERE),
    (60, 0.7, 6, 1.0, 50, 0.8, NOWHERE),
    # Linked sentences and list items between blocks of text.
    (4, 1.0, 60, 0.0, 70, 0.0, ARTICLE),
    (2, 1.0, 18, 0.0, 20, 0.0, ARTICLE),
    (6, 1.0, 18, 0.0, 18, 0.0, ARTICLE),
    (9, 1.0, 12, 0.0, 3, 0.0, ARTICLE),
    (14, 1.0, 25, 0.0, 40, 0.0, ARTICLE),
    (3, 1.0, 5, 0.0, 4, 0.0, ARTICLE),
    (3, 1.0, 2, 0.0, 3, 0.0, ARTICLE),
    (2, 1.0, 3, 0.0, 2, 0.0, ARTICLE),
    (6, 1.0, 4, 0.0, 5, 0.0, ARTICLE),
    (4, 0.0, 2, 1.0, 1, 1.0, ARTICLE),
    (5, 0.0, 3, 0.0, 0, 0.0, UNMARKED),
    (3, 0.0, 2, 0.0, 0, 0.0, UNMARKED),
    (9, 0.0, 6, 0.0, 0, 0.0, UNMARKED),
    (3, 0.0, 0, 0.0, 4, 0.0, UNMARKED),
    (6, 0.5, 4, 1.0, 3, 0.5, ARTICLE),
    (8, 0.2, 60, 0.0, 0, 0.0, ARTICLE),
    (7, 0.0, 2, 1.0, 60, 0.0, UNMARKED),
    (4, 0.0, 80, 0.0, 90, 0.1, UNMARKED),
    (2, 0.0, 55, 0.0, 48, 0.0, UNMARKED),
    (16, 0.0, 9, 0.0, 22, 0.0, HINTED),
    (20, 0.0, 3, 1.0, 2, 1.0, HINTED),
    (15, 0.0, 2, 1.0, 18, 0.0, HINTED),
    (15, 0.0, 2, 0.0, 0, 0.0, HINTED),
    (17, 0.0, 20, 0.0, 0, 0.0, HINTED),
    (8, 0.0, 45, 0.0, 70, 0.0, HINTED),
    (25, 0.1, 30, 0.0, 4, 0.0, HINTED),
    (40, 0.0, 1, 1.0, 35, 0.0, HINTED),
    (70, 0.2, 50, 0.0, 6, 1.0, NAMED),
    (120, 0.0, 0, 0.0, 0, 0.0, OUTSIDE),
    (55, 0.3, 40, 0.1, 60, 0.2, HINTED),
    (90, 0.0, 80, 0.0, 70, 0.0, OUTSIDE),
    (110, 0.1, 95, 0.0, 120, 0.1, OUTSIDE),
    (200, 0.0, 150, 0.0, 180, 0.0, HINTED_OUTSIDE),
    (260, 0.1, 220, 0.0, 190, 0.0, HINTED_OUTSIDE),
]

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Elements whose content is never text of the page.
    rf"|<(script|style|title|textarea|select|option|button|template|noscript|svg|iframe|object)\b{_ATTRIBUTES}>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_EXTRA_ELEMENTS = frozenset("nav aside footer menu dialog".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_EXTRA_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|disclaimer|discussion|footer|header|login|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|notification|pager|pagination|popup|promo|promotion|related|replies|reply"
    r"|responses|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
# Words that go with an extra's name without changing its meaning, and words
# that name a section's subject as often as an extra.
_BOX_NAMES = frozenset("area bar block body box container content inner item list section text unit wrapper".split())
_SUBJECTS = frozenset("alert discussion disclaimer login promotion reply replies responses search social".split())
_ARTICLE_NAMES = re.compile(
    r"(?<![a-z])(?:article|main|content|entry|post|story)(?![a-z])", re.IGNORECASE
)


class Marks(NamedTuple):
    """How many forms and elements with extra-like names are around an element."""

    forms: int = 0
    named: int = 0
    hinted: int = 0


class Surroundings(NamedTuple):
    """What is known of an element from its own name and those around it."""

    # In a menu, an aside, a footer or the like.
    extra: bool = False
    marks: Marks = Marks()
    # The marks around the article that it is in, if it is in one.
    article: Marks | None = None
    heading: bool = False


def names_an_extra(names: str) -> bool:
    """Whether some class or id says nothing but what kind of extra its element is."""
    return any(
        any(_EXTRA_NAMES.fullmatch(part) for part in parts)
        and all(_EXTRA_NAMES.fullmatch(part) or part.lower() in _BOX_NAMES for part in parts)
        and not any(part.lower() in _SUBJECTS for part in parts)
        for parts in (re.split("[-_]+", name) for name in names.replace('"', " ").replace("'", " ").split())
    )


def surroundings(name: str, attributes: str, outer: Surroundings) -> Surroundings:
    """The surroundings of what stands in an element, given those of the element itself.

    Classes and ids of articles and headings often name their subject, so they
    tell nothing, and hints around a heading inside an article do not count for it.
    """
    if name in _EXTRA_ELEMENTS or (name == "header" and outer.article is None):
        return outer._replace(extra=True)
    if name in ("article", "main"):
        return outer if outer.extra or outer.article is not None else outer._replace(article=outer.marks)
    marks = outer.marks
    if name in _HEADINGS:
        hinted = outer.article.hinted if outer.article else 0
        return outer._replace(marks=marks._replace(hinted=hinted), heading=True)
    if name in ("html", "body"):
        return outer
    if name == "form":
        return outer._replace(marks=marks._replace(forms=marks.forms + 1))
    named = " ".join(_NAMES.findall(attributes)) if attributes else ""
    if named and _EXTRA_NAMES.search(named):
        if names_an_extra(named):
            return outer._replace(marks=marks._replace(named=marks.named + 1))
        return outer._replace(marks=marks._replace(hinted=marks.hinted + 1))
    if named and not outer.extra and outer.article is None and _ARTICLE_NAMES.search(named):
        return outer._replace(article=marks)
    return outer


def block_places(blocks: list[Surroundings]) -> list[int]:
    """The place of every block of a page.

    Marks that all articles share, or all blocks of a page without one, come
    from a wrapper of the whole page and do not count. A class alone does not
    make an extra: long text under it can still be the article's, unless it
    comes after the last plain block, where comments and notices stand.
    """
    articles = [block.article for block in blocks if block.article is not None]
    inside = articles or [block.marks for block in blocks if not block.extra] or [Marks()]
    shared = Marks(*(min(counts) for counts in zip(*inside, strict=True)))

    def place(block: Surroundings) -> int:
        if block.extra or block.marks.forms > shared.forms:
            return EXTRA
        outside = bool(articles) and block.article is None
        if block.marks.named > shared.named:
            return EXTRA if outside else NAMED
        if block.marks.hinted > shared.hinted:
            return HINTED_OUTSIDE if outside else HINTED
        return OUTSIDE if outside else ARTICLE if articles else UNMARKED

    places = [place(block) for block in blocks]
    last = max((i for i, found in enumerate(places) if found >= HINTED), default=len(places))
    return [EXTRA if found == NAMED and i > last else found for i, found in enumerate(places)]


def text_blocks(page: str | None) -> list[tuple[str, Surroundings, int, int]]:
    """The blocks of a page in order: text, surroundings, words, and words in links."""
    blocks: list[tuple[str, Surroundings, int, int]] = []
    pieces: list[str] = []
    links: list[str] = []
    open_elements: list[tuple[str, Surroundings]] = []
    place = Surroundings()
    paragraph: Surroundings | None = None
    in_link = False

    def close_block() -> None:
        if pieces:
            words = html.unescape("".join(pieces)).split()
            if words:
                here = place if paragraph is None else paragraph
                # A linked heading is a title, not a menu.
                linked = 0 if here.heading else sum(len(x.split()) for x in links)
                blocks.append((" ".join(words), here, len(words), linked))
            pieces.clear()
            links.clear()

    page = page or ""
    position = 0
    for tag in _TAG.finditer(page):
        if tag.start() > position:
            pieces.append(page[position : tag.start()])
            if in_link:
                links.append(pieces[-1])
        position = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if name in _INLINE:
            in_link = not closing if name == "a" else in_link
            continue
        if name == "br":
            pieces.append(" ")
            continue
        close_block()
        paragraph, in_link = None, False
        if name == "p":
            paragraph = None if closing else surroundings(name, tag[4], place)
        elif not closing:
            if name not in _VOID:
                open_elements.append((name, place))
                place = surroundings(name, tag[4], place)
        elif any(name == opened for opened, _ in open_elements):
            while True:
                opened, place = open_elements.pop()
                if opened == name:
                    break
    pieces.append(page[position:])
    close_block()
    return blocks


def block_rows(page: str | None) -> list[tuple]:
    """Per block its text and ``FEATURES``; one empty block for a page without text."""
    blocks = text_blocks(page) or [("", Surroundings(), 0, 0)]
    places = block_places([around for _, around, _, _ in blocks])
    figures = [(0, 0.0), *((words, links / max(words, 1)) for _, _, words, links in blocks), (0, 0.0)]
    return [
        (text, places[i], *figures[i + 1], *figures[i], *figures[i + 2]) for i, (text, *_) in enumerate(blocks)
    ]


def fit_block_tree(spark: SparkSession) -> PipelineModel:
    """The decision tree, fitted on ``LABELLED_BLOCKS`` in every place."""
    rows = [
        (float(place), *map(float, figures), float(place >= least and place != EXTRA))
        for *figures, least in LABELLED_BLOCKS
        for place in PLACES
    ]
    labelled = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (*FEATURES, "label"))).coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), tree]).fit(labelled)


def extract_main_text(
    pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html"
) -> DataFrame:
    """One row per page: ``key``, ``url`` and ``text``, the blocks judged to be main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. NULL and empty
    pages, and pages without main text, have an empty text. Repeated pages give
    repeated rows.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"))
    key_type = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (key, url, i, *row)
                for key, url, page in zip(*(batch[c].astype(object) for c in ("key", "url", "page")), strict=True)
                for i, row in enumerate(block_rows(page))
            ]
            yield pd.DataFrame(out, columns=["key", "url", "number", "text", *FEATURES])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A page's blocks follow each other; its last ones may come in the next batch.
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
            starts = held.index[held["number"] == 0].tolist()
            if len(starts) > 1:
                yield joined(held, starts)
            held = held.iloc[starts[-1] :].reset_index(drop=True)
        if len(held):
            yield joined(held, [0, len(held)])

    def joined(blocks: pd.DataFrame, bounds: list[int]) -> pd.DataFrame:
        texts, chosen = blocks["text"].tolist(), blocks["prediction"].tolist()
        out = [
            " ".join(texts[i] for i in range(start, stop) if chosen[i] and texts[i])
            for start, stop in pairwise(bounds)
        ]
        return blocks.iloc[bounds[:-1]][["key", "url"]].astype(object).assign(text=out)

    kinds = ", ".join(f"{c} double" for c in FEATURES)
    blocks = rows.mapInPandas(cut, f"key {key_type}, url string, number int, text string, {kinds}")
    judged = fit_block_tree(pages.sparkSession).transform(blocks)
    return (
        judged.select("key", "url", "number", "text", "prediction")
        .mapInPandas(join, f"key {key_type}, url string, text string")
        .withColumnRenamed("key", key)
        .withColumnRenamed("url", url)
    )
