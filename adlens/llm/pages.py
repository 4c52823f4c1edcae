"""Main text of web pages.

A page is cut into flat blocks of text.  A decision tree decides for each block whether
it belongs to the main text, from its word count and link density, those of the blocks
before and after it, and whether it stands in an article or in page furniture.  The tree
is learnt from the small table of labelled blocks below.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.llm.text import map_documents

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript title textarea select option button iframe object svg canvas math audio video datalist".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
#: Words in the class, id or role of an element that mark furniture, and those that mark the article.
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs captcha comment comments consent contentinfo cookie "
    "cookies disqus dialog footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination "
    "popup privacy promo promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split()
)
#: Words that a name of furniture may have besides, such as those in "main-nav" and "sidebar-left".
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box button buttons container desktop footer global group inner item items left link links list main mobile page panel "
    "primary right secondary section site top wrap wrapper".split()
)
#: Furniture that may hold articles other than the page's own.
OTHER_ARTICLES = frozenset("comment comments disqus modal popup promo promotion related replies reply respond sponsor sponsored widget widgets".split())
#: Words that mark furniture whatever stands beside them, as in "user-comments" or "ad-slot"; the first may hold other articles.
OTHERS_FURNITURE = re.compile(r"comments?(?:list|form|area|section|wrap)?|disqus|related\w*|sponsor\w*|promo\w*")
STRONG_FURNITURE = re.compile(r"ads?|ads(?:ense|lot|bygoogle)|adv|advert\w*|cookies?\w*|newsletters?\w*|" + OTHERS_FURNITURE.pattern)
#: Unless the name only says what an element is like, as in "no-comments" or "has-ads".
DESCRIBING_WORDS = frozenset("allow closed disabled enabled free has hide is no not off on open show with without".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "in_furniture", "in_article"]

#: Labelled blocks: the features in the order above, then 1 for main text and 0 for the rest.
LABELLED_BLOCKS = """
  1 1.00   0 0.00   1 1.00 1 0 0
  1 1.00   1 1.00   1 1.00 1 0 0
  2 1.00   1 1.00  12 0.00 1 0 0
 12 0.00   1 1.00   8 0.00 1 0 0
 30 0.00   2 1.00  10 0.00 1 0 0
 80 0.02  60 0.00  70 0.00 1 0 0
 45 0.00  90 0.00   0 0.00 1 0 0
  9 0.00 120 0.00   0 0.00 1 0 0
  6 0.20  40 0.00   0 0.00 1 0 0
 25 0.00 150 0.00  12 0.00 1 1 0
 60 0.05  80 0.00  90 0.00 1 1 0
  4 0.50  80 0.00  20 0.00 1 1 0
  2 1.00  33 0.00   2 1.00 1 1 0
  1 0.00  14 0.00  50 0.00 1 1 0
  8 0.00  12 0.00  60 0.00 0 1 1
 60 0.00   8 0.00  90 0.03 0 1 1
 90 0.03  60 0.00   1 0.00 0 1 1
  1 0.00  90 0.03 200 0.00 0 1 1
200 0.00   1 0.00  10 0.00 0 1 1
  2 0.00   1 0.00   2 0.00 0 1 1
  1 0.00   2 1.00   9 0.00 0 1 1
  3 0.00   0 0.00   0 0.00 0 1 1
 15 0.40  50 0.00  20 0.10 0 1 1
  6 1.00  70 0.00  80 0.00 0 1 1
  2 1.00  40 0.00   9 0.00 0 1 1
  3 0.00   2 0.00   8 0.90 0 1 1
  2 1.00   5 1.00   7 1.00 0 1 1
 12 0.00   4 1.00   3 1.00 0 1 1
  9 0.95   1 0.00   1 0.00 0 1 1
  4 0.35  14 0.00  30 0.60 0 1 1
 40 0.00   0 0.00  60 0.00 0 0 1
 60 0.02  40 0.00  35 0.00 0 0 1
 35 0.00  60 0.02   4 0.00 0 0 1
 18 0.10  55 0.00  42 0.00 0 0 1
120 0.08   2 1.00   3 1.00 0 0 1
 22 0.00   3 0.00   5 1.00 0 0 1
  7 0.00  40 0.00  50 0.00 0 0 1
  5 0.00  30 0.00  64 0.00 0 0 1
  3 1.00   2 1.00   4 1.00 0 0 0
  1 1.00   1 1.00  20 0.00 0 0 0
  3 0.40  60 0.00  40 0.00 0 0 0
  8 0.00   3 0.30   2 1.00 0 0 0
  9 0.00   0 0.00   4 1.00 0 0 0
 10 0.00   5 0.00   0 0.00 0 0 0
  6 0.00   2 0.00   6 0.00 0 0 0
  5 0.50   2 1.00  75 0.00 0 0 0
  2 1.00  60 0.00   2 1.00 0 0 0
 14 0.90   3 1.00   6 1.00 0 0 0
 25 0.80  10 0.90  12 1.00 0 0 0
  4 0.00   2 1.00   3 1.00 0 0 0
  3 0.00   5 0.00   2 0.50 0 0 0
  6 0.30   4 0.00   3 0.00 0 0 0
  2 0.00  60 0.00  45 0.00 0 0 1
  3 0.00  35 0.00  30 0.00 0 0 1
  4 0.00  80 0.00  12 0.00 0 0 1
  6 0.00  50 0.00  22 0.00 0 0 1
  8 0.00  25 0.00  40 0.00 0 0 1
 10 0.00  45 0.00  18 0.00 0 0 1
 12 0.00   4 0.00  30 0.00 0 0 1
 12 0.00  30 0.00   5 0.00 0 0 1
 14 0.00  18 0.00  35 0.00 0 0 1
  9 0.00  60 0.00   3 0.00 0 0 1
  8 0.00  40 0.00   1 0.00 0 0 1
 11 0.00  70 0.00   2 1.00 0 0 1
  9 0.00  35 0.00   0 0.00 0 0 1
 13 0.00  22 0.00   0 0.00 0 0 1
  5 0.00  12 0.00  14 0.00 0 0 1
  3 0.00   2 1.00  20 0.00 0 0 1
  6 0.00   1 1.00  45 0.00 0 0 1
  8 0.00   3 1.00  30 0.00 0 0 1
  5 0.00   4 0.00  18 0.00 0 0 1
  2 0.00   1 1.00  60 0.00 0 0 1
  9 0.00   6 0.00  25 0.00 0 0 1
  2 0.00  14 0.00  25 0.00 0 0 1
  2 0.00  30 0.00  14 0.00 0 0 1
  3 0.00  16 0.00  12 0.00 0 0 1
  2 1.00  30 0.00  40 0.00 0 0 0
  3 0.90   3 0.00  25 0.00 0 0 0
  1 1.00   0 0.00   2 1.00 0 0 0
  2 1.00   1 1.00   1 1.00 0 0 0
  2 1.00   1 0.00   0 0.00 0 0 0
  3 1.00   0 0.00   3 1.00 0 0 0
 14 0.00   5 0.00   5 0.00 0 0 1
 13 0.00   3 0.00   3 0.00 0 0 1
 15 0.00   4 0.00   6 0.00 0 0 1
  8 0.00  11 0.00   1 0.00 0 0 1
  9 0.00  14 0.00   2 0.00 0 0 1
 14 0.00   5 0.00   2 0.00 0 0 1
 25 0.00   5 0.00   2 0.00 0 0 1
  1 0.00   1 0.00   1 0.00 0 0 0
  2 0.00   2 0.00   2 0.00 0 0 0
  2 0.00   3 0.00   0 0.00 0 0 0
  1 1.00   2 1.00   8 0.00 0 0 0
  2 1.00   1 1.00  10 0.00 0 0 0
  2 1.00   2 1.00   6 0.00 0 0 0
  1 0.00  60 0.00   0 0.00 0 0 0
  1 0.00  12 0.00   2 1.00 0 0 0
  1 0.00   8 0.00   2 1.00 0 0 0
  3 0.00  45 0.00   0 0.00 0 0 0
  2 0.00  30 0.00   3 1.00 0 0 0
  4 0.00   9 0.00   0 0.00 0 0 0
  3 0.00   2 1.00   2 1.00 0 0 0
  2 0.00  12 0.00   2 0.00 0 0 0
  3 1.00   2 1.00   4 1.00 0 1 1
  1 1.00   1 1.00  20 0.00 0 1 1
  3 0.40  60 0.00  40 0.00 0 1 1
  8 0.00   3 0.30   2 1.00 0 1 1
  9 0.00   0 0.00   4 1.00 0 1 1
 10 0.00   5 0.00   0 0.00 0 1 1
  6 0.00   2 0.00   6 0.00 0 1 1
  5 0.50   2 1.00  75 0.00 0 1 1
  2 1.00  60 0.00   2 1.00 0 1 1
 14 0.90   3 1.00   6 1.00 0 1 1
 25 0.80  10 0.90  12 1.00 0 1 1
  4 0.00   2 1.00   3 1.00 0 1 1
  3 0.00   5 0.00   2 0.50 0 1 1
  6 0.30   4 0.00   3 0.00 0 1 1
  2 1.00  30 0.00  40 0.00 0 1 1
  3 0.90   3 0.00  25 0.00 0 1 1
  1 1.00   0 0.00   2 1.00 0 1 1
  2 1.00   1 1.00   1 1.00 0 1 1
  2 1.00   1 0.00   0 0.00 0 1 1
  3 1.00   0 0.00   3 1.00 0 1 1
  1 0.00   1 0.00   1 0.00 0 1 1
  2 0.00   2 0.00   2 0.00 0 1 1
  2 0.00   3 0.00   0 0.00 0 1 1
  1 1.00   2 1.00   8 0.00 0 1 1
  2 1.00   1 1.00  10 0.00 0 1 1
  2 1.00   2 1.00   6 0.00 0 1 1
  1 0.00  60 0.00   0 0.00 0 1 1
  1 0.00  12 0.00   2 1.00 0 1 1
  1 0.00   8 0.00   2 1.00 0 1 1
  3 0.00  45 0.00   0 0.00 0 1 1
  2 0.00  30 0.00   3 1.00 0 1 1
  4 0.00   9 0.00   0 0.00 0 1 1
  3 0.00   2 1.00   2 1.00 0 1 1
  2 0.00  12 0.00   2 0.00 0 1 1
"""

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")
_SIZES = re.compile(r"\d+(?:x\d+)?")


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    article: bool

    def link_density(self) -> float:
        return min(1.0, self.linked / len(self.text))


def _marks(name: str, attributes: str, around: list[tuple[str, int, bool]]) -> tuple[int, bool]:
    """How far an element is furniture, and whether it is an article.

    0 stands for no furniture, 1 for furniture by its name, which an article inside may
    clear, and 2 for furniture whose articles are not the page's own.  ``around`` are the
    open elements with their marks.
    """
    _, outer, inside_article = around[-1]
    values = [v.strip("\"'").lower() for _, v in _ATTRIBUTE.findall(attributes)] if "=" in attributes else []
    names = [set(_NAME_PARTS.findall(_SIZES.sub("", word))) for value in values for word in value.split()]
    article = name in ("article", "main") or any(parts & ARTICLE_WORDS for parts in names)
    # A whole name has to name furniture: "has-sidebar" says something about an element that is none.
    named = set().union(*[parts for parts in names if parts & FURNITURE_WORDS and parts <= FURNITURE_WORDS | NEUTRAL_WORDS])
    strong = {part for parts in names if not parts & DESCRIBING_WORDS for part in parts if STRONG_FURNITURE.fullmatch(part)}
    named |= strong
    others = bool(named & OTHER_ARTICLES) or any(OTHERS_FURNITURE.fullmatch(part) for part in strong)
    if name in ("html", "body"):
        return outer, article
    if name in ("article", "main"):
        own = outer == 1 and not others and not any(e[0] in ("article", "main") for e in around)
        return 0 if own else 2 if others else outer, article
    # The header of an article holds its title; the header of a page is furniture.
    if name in FURNITURE_ELEMENTS or (name == "header" and not inside_article) or others:
        return 2, article
    return max(outer, int(bool(named))), article


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, with character references decoded and white space made single spaces."""
    found: list[Block] = []
    parts: list[str] = []
    linked_parts: list[str] = []
    # Open elements with what they say about the text inside: (name, furniture, article).
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    in_link = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(linked_parts)).split()))
            found.append(Block(text, linked, stack[-1][1] > 0, stack[-1][2]))
        parts.clear()
        linked_parts.clear()

    position = 0
    while True:
        tag = _TAG.search(page, position)
        piece = page[position : tag.start() if tag else len(page)]
        if piece:
            parts.append(piece)
            if in_link:
                linked_parts.append(piece)
        if not tag:
            break
        position = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in HIDDEN:
            if not closing:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, position)
                position = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            close_block()
            in_link = False
        if name in VOID or not name or name == "a" and not _ATTRIBUTE.search(attributes) and not closing:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and (name in BLOCKS or not any(s[0] in BLOCKS for s in stack[depth + 1 :])):
                del stack[depth:]
        elif name in BLOCKS:
            # The next block ends a paragraph, and the next item an item.
            if stack[-1][0] == "p" or name == "li" == stack[-1][0]:
                stack.pop()
            furniture, article = _marks(name, attributes, stack)
            stack.append((name, furniture, stack[-1][2] or article))
    close_block()
    return found


def block_features(page: list[Block]) -> np.ndarray:
    own = np.array([[b.text.count(" ") + 1, b.link_density()] for b in page], float).reshape(len(page), 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    marks = np.array([[b.furniture, b.article] for b in page], float).reshape(len(page), 2)
    return np.hstack([own, around[:-2], around[2:], marks])


@dataclass
class DecisionTree:
    """A binary tree by Gini impurity; a leaf has no feature and holds the share of class 1."""

    share: float
    feature: int | None = None
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @staticmethod
    def learn(x: np.ndarray, y: np.ndarray) -> DecisionTree:
        """Split until every leaf is pure or no split tells its rows apart."""
        tree = DecisionTree(float(y.mean()))
        best = (tree.share * (1 - tree.share) * len(y), None, 0.0)
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for threshold in (values[:-1] + values[1:]) / 2:
                low = x[:, feature] <= threshold
                impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
                if impurity < best[0] - 1e-12:
                    best = (impurity, feature, float(threshold))
        _, tree.feature, tree.threshold = best
        if tree.feature is not None:
            low = x[:, tree.feature] <= tree.threshold
            tree.low, tree.high = DecisionTree.learn(x[low], y[low]), DecisionTree.learn(x[~low], y[~low])
        return tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.share >= 0.5)
        low = x[:, self.feature] <= self.threshold
        out = np.empty(len(x), bool)
        out[low], out[~low] = self.low.predict(x[low]), self.high.predict(x[~low])
        return out


@lru_cache(maxsize=1)
def block_tree() -> DecisionTree:
    """The tree learnt from the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return DecisionTree.learn(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks in order with an empty line between them."""
    found = blocks(page or "")
    if not found:
        return ""
    return "\n\n".join(b.text for b, keep in zip(found, block_tree().predict(block_features(found))) if keep)


def extract_text(pages: DataFrame, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its code points.

    Null and empty pages, and pages without main text, have the empty text.  Broken markup
    is read as far as it goes.  Columns named like the new ones are replaced.
    """

    def compute(column: pa.Array) -> list:
        texts = [main_text(page) for page in column.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return map_documents(pages, source, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], compute, keep)
