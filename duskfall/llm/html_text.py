"""Main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its own and its
neighbours' word counts and link densities, and by the kind of container it stands in; a small
decision tree, trained on the labelled blocks below, tells main text from the rest.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, SIDE, MAIN = 0, 1, 2
FEATURES = ("words", "link_density", "words_before", "density_before", "words_after",
            "density_after", "container")
# Blocks made up for training: the features in order, then 1 for main text and 0 for the rest.
LABELLED_BLOCKS = (
    (80, 0.00, 0, 0.0, 65, 0.00, PLAIN, 1), (65, 0.05, 80, 0.0, 40, 0.00, PLAIN, 1),
    (40, 0.00, 65, 0.1, 3, 1.00, PLAIN, 1), (25, 0.10, 90, 0.0, 70, 0.00, PLAIN, 1),
    (12, 0.00, 70, 0.0, 55, 0.00, PLAIN, 1), (6, 0.00, 45, 0.0, 60, 0.05, PLAIN, 1),
    (4, 0.00, 2, 1.0, 85, 0.00, PLAIN, 1), (30, 0.20, 1, 1.0, 50, 0.00, PLAIN, 1),
    (3, 1.00, 0, 0.0, 2, 1.00, PLAIN, 0), (2, 1.00, 3, 1.0, 1, 1.00, PLAIN, 0),
    (1, 1.00, 2, 1.0, 4, 0.00, PLAIN, 0), (9, 0.90, 4, 1.0, 8, 1.00, PLAIN, 0),
    (5, 0.00, 1, 1.0, 2, 1.00, PLAIN, 0), (7, 0.30, 3, 1.0, 0, 0.00, PLAIN, 0),
    (22, 0.80, 6, 1.0, 5, 1.00, PLAIN, 0), (35, 0.95, 60, 0.0, 2, 1.00, PLAIN, 0),
    (60, 0.00, 2, 1.0, 3, 1.00, SIDE, 0), (45, 0.00, 50, 0.0, 70, 0.00, SIDE, 0),
    (3, 1.00, 2, 1.0, 2, 1.00, SIDE, 0), (12, 0.00, 1, 1.0, 80, 0.00, SIDE, 0),
    (90, 0.10, 40, 0.0, 0, 0.00, SIDE, 0), (1, 0.00, 0, 0.0, 1, 1.00, SIDE, 0),
    (25, 0.50, 70, 0.0, 60, 0.00, SIDE, 0), (8, 0.00, 90, 0.0, 85, 0.00, SIDE, 0),
    (20, 0.00, 95, 0.0, 0, 0.00, SIDE, 0), (55, 0.00, 120, 0.0, 2, 0.00, SIDE, 0),
    (14, 0.00, 80, 0.0, 3, 1.00, SIDE, 0), (70, 0.00, 65, 0.0, 60, 0.00, SIDE, 0),
    (50, 0.00, 60, 0.0, 0, 0.00, PLAIN, 1), (60, 0.00, 70, 0.0, 2, 1.00, PLAIN, 1),
    (45, 0.00, 3, 0.0, 2, 1.00, PLAIN, 1), (33, 0.10, 2, 1.0, 1, 1.00, PLAIN, 1),
    (75, 0.00, 10, 0.0, 50, 0.00, MAIN, 1), (1, 0.00, 75, 0.0, 60, 0.00, MAIN, 1),
    (2, 1.00, 40, 0.0, 55, 0.00, MAIN, 1), (10, 0.00, 2, 1.0, 1, 0.00, MAIN, 1),
    (5, 0.40, 3, 1.0, 4, 1.00, MAIN, 1), (30, 0.90, 1, 0.0, 0, 0.00, MAIN, 1),
    (1, 0.00, 1, 1.0, 1, 1.00, MAIN, 1), (15, 0.00, 0, 0.0, 9, 0.00, MAIN, 1),
)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|title|iframe)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
OWN_HEADER = re.compile(r"(?<![^\s_-])(?:header|masthead)(?![^\s_\d-])", re.IGNORECASE)
# A layout named "with-sidebar" holds the article as well, so such words tell nothing.
SIDE_WORDS = re.compile(
    r"(?:^|(?<!\bwith)(?<!\bhas)(?<!\bno)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menus?|breadcrumbs?|footer"
    r"|header|masthead|sidebar|widget|related|share|social|comments?|disqus|replies|notices?"
    r"|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|complementary|contentinfo)"
    r"(?=$|[\s_\d-])", re.IGNORECASE)
SIDE_TAGS = frozenset(("nav", "footer", "aside", "form", "head", "button", "dialog", "menu"))
CONTAINERS = SIDE_TAGS | {"div", "section", "article", "main", "header", "body", "ul", "ol", "dl",
                          "table", "p", "li", "figure", "blockquote"}
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))


def _kind(name: str, rest: str, outer: int) -> int:
    """The kind of a container from its tag and names. What stands aside stays aside. Within an
    article, a header is that of the article."""
    if outer == SIDE or name in SIDE_TAGS or (name == "header" and outer != MAIN):
        return SIDE
    named = " ".join("".join(found) for found in NAMES.findall(rest)) if rest else ""
    if name in ("article", "main"):
        return SIDE if re.search(r"(?:^|[\s_-])comments?(?=$|[\s_\d-])", named, re.I) else MAIN
    if outer == MAIN:
        named = OWN_HEADER.sub(" ", named)
    return SIDE if named and name != "body" and SIDE_WORDS.search(named) else outer


def blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Text blocks in page order: text, words, share of words in links, kind of container."""
    out, text, linked = [], [], []
    open_tags, kind, in_link, at = [], PLAIN, False, 0

    def finish():
        whole = " ".join("".join(text).split())
        if whole:
            n_words = whole.count(" ") + 1
            n_linked = len(" ".join(linked).split())
            out.append((whole, n_words, min(1.0, n_linked / n_words), kind))
        text.clear()
        linked.clear()

    def add(piece: str):
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            text.append(piece)
            if in_link:
                linked.append(piece)

    for tag in TOKEN.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not tag["close"]
        elif name == "br":
            text.append(" ")
        elif name not in INLINE:
            finish()
            if name in CONTAINERS:
                if not tag["close"]:
                    open_tags.append((name, kind))
                    kind = _kind(name, tag["rest"], kind)
                elif any(name == other for other, _ in open_tags):
                    while (last := open_tags.pop())[0] != name:
                        pass
                    kind = last[1]
    add(html[at:])
    finish()
    return out


def _features(found: list[tuple[str, int, float, int]]) -> np.ndarray:
    own = np.array([block[1:] for block in found], dtype=float).reshape(-1, 3)
    edge = np.zeros((1, 2))
    return np.column_stack((own[:, :2], np.vstack((edge, own[:-1, :2])),
                            np.vstack((own[1:, :2], edge)), own[:, 2]))


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A binary decision tree by Gini impurity: a leaf is the majority label, a node the tuple
    of feature, threshold, and the trees for values up to it and above it."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1] - 1, -1, -1):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean())
                           for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return (feature, threshold, train_tree(rows[low], labels[low], depth - 1),
            train_tree(rows[~low], labels[~low], depth - 1))


def _is_main(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, _is_main(low, rows), _is_main(high, rows))


@cache
def _tree():
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    found = blocks(html or "")
    if not found:
        return ""
    keep = _is_main(_tree(), _features(found))
    return "\n".join(block[0] for block, main in zip(found, keep, strict=True) if main)


def _texts(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def extract(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text."""
    return F.arrow_udf(_texts, "string")(html)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One row per page: its other columns, then ``text`` and ``n_chars`` (code points).

    A column that is already named so is replaced; repeated rows give repeated rows."""
    others = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]
    return (pages.select(*[F.col(f"`{name}`") for name in others], extract(F.col(html_col))
                         .alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
