"""Main text of web pages from flat text blocks.

A page becomes a list of text blocks.  A decision tree classifies each block by
its number of words and share of linked words, those of the blocks before and
after it, and what kind of element holds it.  The tree is learned from the small
labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import arrow_schema, slices, to_batch, tuples

#: Markup of a page: comments, elements whose content is no text, and tags.  Quotes hold a value only after "=".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
#: Elements inside a line of text; every other element starts a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class, id or role, that hold what surrounds an article.
ASIDE_TAGS = frozenset("nav header footer aside menu dialog button select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu nav navbar navigation newsletter popup promo promoted promotion "
    "related replies reply respond share sharing signup sponsor sponsored subscribe".split())
#: Words that name surroundings as often as the layout around a whole article.
FRAME_WORDS = frozenset("banner form header modal notice notices sidebar social toolbar widget".split())
#: Words that name a layout if the element holds most of a page's text.
LAYOUT_WORDS = FRAME_WORDS | frozenset("breadcrumb breadcrumbs footer login masthead menu nav navbar navigation".split())
#: Names with these tell a state or topic, as in has-sidebar or category-cookies, not what an element holds.
STATE_WORDS = frozenset("category closed free has no open tag with without".split())
MAIN_TAGS = frozenset(("article", "main"))
MAIN_WORDS = frozenset("article content entry main post story".split())
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD_IN_HINT = re.compile(r"[a-z]+")

#: Blocks of made-up pages in page order, a blank line between pages: the kind of
#: element around the block (page, main, aside, or marked by a word for either layout
#: or surroundings), its words, its linked words, and whether it belongs to the main text.
LABELLED_BLOCKS = """
aside 1 1 no
aside 2 2 no
aside 1 1 no
main 9 0 yes
main 45 0 yes
main 80 2 yes
main 3 0 yes
main 120 5 yes
aside 30 0 no
aside 12 3 no

aside 14 0 no
main 2 0 yes
main 1 0 yes
main 7 0 yes
main 25 1 yes
aside 60 0 no
aside 90 1 no
aside 6 0 no

page 2 2 no
page 1 1 no
page 3 3 no
page 8 0 yes
page 60 1 yes
page 75 4 yes
page 40 0 yes
page 4 4 no
page 5 4 no

page 3 3 no
page 12 12 no
page 35 0 yes
page 9 0 yes
page 52 3 yes
page 2 2 no
page 6 6 no

main 6 0 yes
main 4 4 yes
main 33 0 yes
main 15 15 yes
main 50 6 yes
aside 4 4 no
aside 120 0 no
aside 45 2 no

aside 3 0 no
aside 25 0 no
page 11 0 yes
page 90 2 yes
page 22 0 yes
page 7 7 no
page 2 2 no
aside 8 1 no

marked 2 2 no
marked 6 0 yes
marked 3 0 yes
marked 48 0 yes
marked 22 2 yes
marked 5 0 yes
marked 70 3 yes
marked 12 12 yes
marked 38 1 yes
marked 2 0 no
marked 5 5 no
marked 6 6 no

main 7 0 yes
main 44 1 yes
marked 4 0 no
main 38 0 yes
marked 3 0 no
marked 14 0 no
main 61 2 yes
marked 1 0 no
marked 2 0 no
marked 3 3 no

page 3 3 no
page 8 0 yes
page 55 0 yes
page 47 1 yes
marked 2 0 no
marked 24 0 no
marked 3 3 no
marked 5 5 no
marked 4 4 no
marked 1 0 no

page 1 1 no
page 2 2 no
page 7 0 yes
page 3 0 yes
page 42 0 yes
page 12 12 yes
page 51 2 yes
page 20 2 yes
page 35 9 yes
page 64 0 yes
page 2 0 no
page 7 7 no
page 8 8 no
page 9 9 no
page 10 0 no
page 1 1 no
page 2 2 no

page 2 2 no
page 1 1 no
page 13 0 no
page 3 3 no
page 2 2 no
page 6 0 yes
page 20 2 yes
page 28 3 yes
page 4 0 yes
page 33 0 yes
page 9 0 yes
page 45 4 yes
page 1 1 no
page 16 0 no
page 1 1 no
page 4 0 no
page 3 3 no
page 6 0 no

page 2 2 no
page 5 5 no
page 9 0 yes
page 38 0 yes
page 3 0 yes
page 26 26 yes
page 57 0 yes
page 6 6 yes
page 49 1 yes
page 11 0 yes
page 40 7 yes
page 3 3 no
page 19 0 no
page 2 2 no
page 8 0 no
page 4 4 no

aside 2 2 no
aside 1 1 no
page 5 0 yes
page 12 0 yes
page 20 2 yes
page 8 0 yes
page 17 0 yes
aside 3 3 no

aside 2 2 no
page 11 0 no
aside 1 1 no
aside 3 3 no
page 6 0 yes
page 31 2 yes
page 4 0 yes
page 72 0 yes
page 5 0 yes
aside 4 4 no
page 7 0 no
aside 2 2 no

page 9 0 yes

page 4 0 yes
page 10 0 yes
page 7 0 yes

page 1 1 no
page 2 2 no
page 21 2 yes
page 2 2 no
page 3 3 no

page 2 2 no
page 1 1 no
page 34 0 yes
page 1 1 no
page 15 0 no
page 5 5 no

page 2 2 no
page 4 0 yes
page 44 0 yes
page 1 0 yes
page 27 0 yes
page 6 0 yes
page 2 0 yes
page 39 0 yes
page 1 0 yes
page 3 0 yes
page 6 0 yes
aside 3 3 no

page 2 2 no
page 6 0 yes
page 81 0 yes
page 2 0 yes
aside 5 0 no

page 2 2 no
page 5 0 yes
page 6 0 yes
page 2 0 yes
page 30 0 yes
page 1 0 yes
aside 5 0 no

page 1 1 no
page 2 2 no
page 1 1 no
page 65 0 yes
page 50 1 yes
page 2 2 no
page 5 5 no
page 80 0 yes
page 2 2 no

marked 5 0 yes
marked 31 0 yes
marked 20 2 yes
marked 2 0 yes
marked 46 0 yes
marked 1 0 yes
marked 62 4 yes
marked 8 0 yes
marked 28 0 yes
marked 3 0 yes
aside 3 3 no

aside 2 2 no
marked 4 0 yes
marked 9 0 yes
marked 40 0 yes
marked 14 14 yes
marked 53 0 yes
marked 1 0 yes
marked 2 0 yes
marked 37 0 yes
aside 5 0 no

aside 2 2 no
marked 7 0 yes
marked 120 0 yes
aside 5 0 no
marked 3 0 no
marked 1 1 no
marked 2 2 no
marked 11 0 no
marked 2 2 no

page 2 2 no
page 5 0 yes
page 3 0 yes
page 5 0 yes
aside 4 0 no

aside 2 2 no
page 1 0 yes
page 2 0 yes
page 6 0 yes
page 1 0 yes
aside 4 0 no

main 6 0 yes
main 52 0 yes
page 1 0 no
aside 20 0 no
page 2 0 no
aside 1 1 no

marked 6 0 yes
marked 58 0 yes
marked 33 0 yes
marked 1 0 no
marked 3 3 no
marked 4 4 no

marked 4 0 yes
marked 36 0 yes
marked 2 0 yes
marked 41 0 yes
marked 2 0 no
marked 2 2 no
marked 1 0 no
marked 5 5 no
"""
KINDS = {"aside": -2, "marked": -1, "page": 0, "main": 1}


def block_features(kinds, words, linked) -> np.ndarray:
    """Kind, words and link density of each block, and words and link density of its neighbours.

    Neighbours of another kind count as having no words, so a box inside an article stands alone.
    """
    kinds, words = np.asarray(kinds, float), np.asarray(words, float)
    density = np.asarray(linked, float) / np.maximum(words, 1)
    alike = kinds[1:] == kinds[:-1]
    around = [np.concatenate(([0.0], x)) for x in (words[:-1] * alike, density[:-1])]
    around += [np.concatenate((x, [0.0])) for x in (words[1:] * alike, density[1:])]
    return np.column_stack([kinds, words, density, *around])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A decision tree as nested (feature, threshold, lower, upper); leaves are booleans."""
    best = (len(labels) * labels.mean() * (1 - labels.mean()), None, None)
    for column in range(features.shape[1] if depth and best[0] else 0):
        values = np.unique(features[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= threshold
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if impurity < best[0] - 1e-9:
                best = (impurity, column, threshold)
    if best[1] is None:
        return bool(labels.mean() >= 0.5)
    low = features[:, best[1]] <= best[2]
    return (best[1], best[2], grow_tree(features[low], labels[low], depth - 1),
            grow_tree(features[~low], labels[~low], depth - 1))


def classify(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    column, threshold, low, high = tree
    return np.where(features[:, column] <= threshold, classify(low, features), classify(high, features))


@cache
def block_tree():
    """The tree learned from LABELLED_BLOCKS."""
    features, labels = [], []
    for page in LABELLED_BLOCKS.strip().split("\n\n"):
        kinds, words, linked, main = zip(*(line.split() for line in page.split("\n")))
        features.append(block_features([KINDS[k] for k in kinds], [*map(int, words)], [*map(int, linked)]))
        labels += [m == "yes" for m in main]
    features, labels = np.vstack(features), np.array(labels, float)
    tree = False  # for aside
    for kind in sorted(KINDS.values())[1:]:  # kinds are split first, so no other feature stands in for them
        own = features[:, 0] == kind
        tree = (0, kind - 0.5, tree, grow_tree(features[own], labels[own]))
    return tree


def element_kind(tag: str, attributes: str, around: int, holds_most: bool) -> int:
    """What an element holds, given what the element around it holds.

    An article among surroundings is marked, not taken for one of them: its blocks decide.
    So is a layout, which holds most of the page's text whatever its name.
    """
    names = [set(WORD_IN_HINT.findall(name)) for found in HINTS.findall(attributes)
             for name in "".join(found).lower().split()]
    words = {word for name in names if not name & STATE_WORDS for word in name}
    if tag == "main":
        return KINDS["main"]
    if tag in ("html", "body"):
        return KINDS["main"] if words & MAIN_WORDS else around
    if tag == "header" and around == KINDS["main"]:
        return KINDS["aside"] if words & ASIDE_WORDS else around  # the title of an article
    boxes = words & ASIDE_WORDS | {word for name in names if len(name) == 1 for word in name & FRAME_WORDS}
    if tag in ASIDE_TAGS or boxes - LAYOUT_WORDS or (boxes or tag == "form") and not holds_most:
        return KINDS["aside"]
    if tag in MAIN_TAGS:
        return KINDS["marked" if around == KINDS["aside"] else "main"]
    if around == KINDS["marked"] and words & MAIN_WORDS and holds_most and not boxes:
        return KINDS["main"]
    if around < 0:
        return around
    if boxes or words & FRAME_WORDS or tag == "form" and around == KINDS["main"]:
        return KINDS["marked"]
    return KINDS["main"] if words & MAIN_WORDS else around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page in order: text, kind, words and linked words.  Character references are decoded."""
    blocks, parts = [], []
    elements = [(0, "", "")]  # all elements: the one around it, tag and attributes
    opened, names = [0], Counter()
    linked, in_link, at = 0, False, 0

    def close_block():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, opened[-1], text.count(" ") + 1, linked))
        parts.clear()
        linked = 0

    def close_element():
        names[elements[opened.pop()][1]] -= 1

    def add(text: str):
        nonlocal linked
        text = html.unescape(text)
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for found in MARKUP.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close_block()
        if found[2]:
            if names[tag]:  # otherwise the end of nothing
                while elements[opened[-1]][1] != tag:
                    close_element()
                close_element()
        elif tag not in VOID and (tag not in INLINE or found[4]):
            if elements[opened[-1]][1] == tag in ("p", "li", "option", "td", "tr", "dd", "dt"):
                close_element()  # these end where the next one begins
            elements.append((opened[-1], tag, found[4]))
            opened.append(len(elements) - 1)
            names[tag] += 1
    add(page[at:])
    close_block()

    held = [0] * len(elements)
    for _, element, words, _ in blocks:
        held[element] += words
    for element in range(len(elements) - 1, 0, -1):
        held[elements[element][0]] += held[element]
    kinds = [KINDS["page"]]
    for (around, tag, attributes), words in zip(elements[1:], held[1:]):
        kinds.append(element_kind(tag, attributes, kinds[around], 2 * words > held[0]))
    return [(text, kinds[element], words, linked) for text, element, words, linked in blocks]


def main_text(page: str) -> str:
    """The blocks of a page that belong to its article, joined by spaces.

    If none does, what the page says outside links and surroundings is its text.
    """
    blocks = text_blocks(page)
    if not blocks:
        return ""
    texts, kinds, words, linked = zip(*blocks)
    keep = classify(block_tree(), block_features(kinds, words, linked))
    if not keep.any():
        keep = (np.array(kinds) >= 0) & (np.array(linked) == 0)
    return " ".join(text for text, kept in zip(texts, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html counts as empty.
    Returns a row per page: ``page_id``, ``url``, ``text`` (empty if the page has
    no main text) and ``n_chars``.
    """
    schema = "page_id long, url string, text string"
    out_schema = arrow_schema(schema)

    def extract(batches):
        for batch in slices(batches, 1000):
            yield to_batch([(page_id, url, main_text(page or "")) for page_id, url, page in tuples(batch)], out_schema)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, schema).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
