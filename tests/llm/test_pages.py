import random

import numpy as np
import pytest

from adlens.llm.pages import FEATURES, LABELLED_BLOCKS, DecisionTree, extract_text, main_text

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p > b {}</style></head><body class="home sidebar-left">
<header><h1>Site name</h1></header><NAV><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></NAV>
<div id="cookie-notice"><p>We use cookies to make this site better for everybody who comes here.</p></div>
<main><article class=post><header><h1>Title &lt;x&gt;</h1></header><!-- <p>hidden</p> --><p>Short.<p>Two&nbsp;words
 <a title="a>b" href=x>link</a>ed <b>he</b>re<br>and th&eacute;re &amp&#33;</p>
<aside class="sidebar">Read this too</aside><ul><li>one<li>two</ul><div class="advert">Buy this</div>
<script>document.write("<p>no</p>")</script><form><label>Name</label><input></form><blockquote>quoted</blockquote></article>
<section id="comments"><article class="comment"><p>I like this very much and so I write a long comment about it here.</p></article>
</section></main><footer>&copy; 2020 Someone</footer></body></html>"""


def test_article_without_furniture():
    want = ["Title <x>", "Short.", "Two words linked here and thére &!", "one", "two", "quoted"]
    assert main_text(ARTICLE) == "\n\n".join(want)


def test_page_without_article_element():
    first, second = "This long paragraph stands in no article, yet it is " + "text " * 20, "And so is " + "this one " * 15
    page = f"<body><ul><li><a href=1>Start</a><li><a href=2>End</a></ul><div>{first}</div><p>{second}</p><div>Imprint</div>"
    assert main_text(page) == f"{first.strip()}\n\n{second.strip()}"


@pytest.mark.parametrize("short", [5, 9, 12, 16])
@pytest.mark.parametrize("long", [14, 25, 45, 80])
def test_short_blocks_of_a_page_of_plain_elements_stay(short, long):
    say = lambda n: " ".join(["word"] * n)
    article = [say(n) for n in (4, long, short, long, 3, long, 12)]
    menu = "".join(f"<div><a href=x>{label}</a></div>" for label in ("Start", "Latest news", "End"))
    page = f"{menu}{''.join(f'<div>{block}</div>' for block in article)}<div>Imprint</div><div><a href=y>Privacy policy</a></div>"
    assert main_text(page) == "\n\n".join(article)


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "post share-on", "sidebar", "content sidebar", "no-comments", "has-ads", "commentary"])
def test_wrapper_does_not_hide_the_article(wrapper):
    page = f'<div class="{wrapper}"><article><h1>Title</h1><p>Some text.</p></article><div class="main-nav"><p>{"menu " * 30}</p></div></div>'
    assert main_text(page) == "Title\n\nSome text."


FURNITURE = [
    "user-comments", "post-comments", "commentlist", "comments-area clearfix", "ad-slot", "ad-unit", "google-ads", "adsbygoogle", "cookie-law-info",
    "newsletter-form", "related-posts", "sponsored-content",
]


@pytest.mark.parametrize("name", FURNITURE)
@pytest.mark.parametrize("inside", [True, False])
def test_adverts_notices_and_comments_stay_out(name, inside):
    said = "This is a long remark by somebody who is not the author, and it has more than ten words."
    other = f'<div class="{name}"><p>{said}</p><ul><li>{said}</li><li><div>{said}</div></li></ul><p>{said}</p></div>'
    text = "<h1>Title</h1><p>Some text of the page.</p>"
    page = f"<article>{text}{other}</article>" if inside else f"<article>{text}</article>{other}"
    assert main_text(page) == "Title\n\nSome text of the page."


def test_nested_comment_lists_stay_out():
    said = "<div><p>I like this text very much and say so at some length here.</p></div>"
    answers = f"<ol><li>{said}</li><li>{said}<ul><li>{said}</li></ul></li></ol>"
    page = f'<article><p>Some text.</p><ol><li class="comment">{said}{answers}{said}</li><li class="comment">{said}</li></ol><p>The end.</p></article>'
    assert main_text(page) == "Some text.\n\nThe end."


def test_comments_stay_out_without_an_article_around_them():
    page = '<article><p>Some text.</p></article><div id="comments"><article><p>I like this text very much.</p></article></div>'
    assert main_text(page) == "Some text."


def test_broken_markup_ends_without_losing_text():
    assert main_text("<article><p>a < b and <b>c<p>next &am") == "a < b and c\n\nnext &am"
    assert main_text("<article><p>kept<p cl") == "kept"
    assert main_text('<article><p>one<a href="x>two</a> three') == "onetwo three"
    assert main_text("<article><p>x</p><script>var a = 1") == "x"
    assert main_text("plain") == main_text("") == main_text(None) == main_text("<!-- x") == ""


def test_tree_predicts_held_out_blocks():
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    assert table.shape[1] == len(FEATURES) + 1
    order = random.Random(0).sample(range(len(table)), len(table))
    right = 0
    for fold in range(8):
        test = np.isin(np.arange(len(table)), order[fold::8])
        tree = DecisionTree.learn(table[~test, :-1], table[~test, -1])
        right += (tree.predict(table[test, :-1]) == table[test, -1]).sum()
    assert right >= 0.85 * len(table)


def test_every_page_has_a_row(spark):
    rows = [(1, ARTICLE, "clash"), (1, ARTICLE, "clash"), (2, None, ""), (3, "", ""), (None, "<article>" + "<p>é</p>" * 20_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "html", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.n_chars) for r in got.collect()) == [(0, 59_998), (1, 71), (1, 71), (2, 0), (3, 0)]
    assert extract_text(pages.limit(0)).count() == 0
