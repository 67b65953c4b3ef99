"""Article text of pages in several layouts, made up for these tests; the cut against trying all subsets; odd pages."""

import itertools
import random

import pytest

from outletlens.llm.main_text import extract, main_text, minimum_cut, read_blocks

STORY = [
    "The river rose by two metres in a single night, and the mill stood in water up to its door.",
    "Nobody had expected it.",
    "Farmers from three villages carried sacks of sand until morning, while the fire brigade pumped out cellars.",
    "By noon the worst was over; the bridge, built in 1902, had held once more.",
]
TEXT = " ".join(["Flood in the valley", *STORY])
PARAGRAPHS = "<h1>Flood in the valley</h1>" + "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/sport'>Sport &amp; play</a></li></ul>"
CLAIM = "We use cookies to improve our service, and you can read more about this in our long and detailed policy."
OPINION = "I live near the bridge, and I can tell you that the water was much higher than they say in this article."

LAYOUTS = {
    "semantic": f"<header>The Daily Valley<nav>{MENU}</nav></header><main><article><header>{PARAGRAPHS}</header></article></main><aside><p>{CLAIM}</p></aside><footer><p>{CLAIM}</p></footer>",
    "plain boxes": f"<div>{MENU}</div><div>{PARAGRAPHS}</div><div><a href='/a'>About</a> | <a href='/i'>Imprint</a></div>",
    "named boxes": f"<div id='page'><div class='top-nav'>{MENU}</div><div class='cookie-notice'><p>{CLAIM}</p></div><div class='post-content'>{PARAGRAPHS}</div><div id='sidebar'><p>{OPINION}</p></div></div>",
    "reader comments": f"<article>{PARAGRAPHS}</article><section id='comments'><h2>2 comments</h2><article class='comment'><p>{OPINION}</p></article><article class='comment'><p>{OPINION} {CLAIM}</p></article></section>",
    "comments inside": f"<article>{PARAGRAPHS}<div class='commentList'><p>{OPINION}</p><p>{OPINION}</p></div></article>",
    "wrapper named after a part": f"<div class='has-sidebar'><div>{PARAGRAPHS}</div><div class='sidebar'><p>{CLAIM}</p></div></div>",
    "advert and form inside": f"<article><h1>Flood in the valley</h1><p>{STORY[0]}</p><div class='ad'>Buy our new boots now, they are warm and dry.</div><p>{STORY[1]}</p><form>Your address <input><button>Send</button></form><p>{STORY[2]}<p>{STORY[3]}</article>",
    "scripts and markup": f"<!-- <p>no</p> --><style>p {{ a: b }}</style><article><script>if (a < b) document.write('<p>{CLAIM}</p>')</script>{PARAGRAPHS}<noscript>{CLAIM}</noscript></article>",
    "attributes": f"<article title='a > b' data-x=\"</article>\">{PARAGRAPHS}</article><footer>{CLAIM}</footer>",
    "upper case, unclosed": f"<BODY><NAV>{MENU}</NAV><ARTICLE>" + PARAGRAPHS.replace("</p>", "").upper().replace("H1", "h1"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts(name):
    page = f"<!DOCTYPE html><html><head><title>Flood</title></head><body>{LAYOUTS[name]}</body></html>"
    assert main_text(page) == (TEXT.upper() if "upper" in name else TEXT)


def test_lists_quotes_and_tables_stay_in_the_article():
    page = f"<nav>{MENU}</nav><article>{PARAGRAPHS}<h2>What to do</h2><ul><li>Stay <b>up</b>stairs</li><li>Call <a href='tel:1'>112</a></li></ul><table><tr><td>Noon<td>4.1&nbsp;m</table><blockquote>Never again!</blockquote></article>"
    assert main_text(page) == TEXT + " What to do Stay upstairs Call 112 Noon 4.1 m Never again!"


def test_cut_by_trying_all_subsets():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.randrange(1, 8)
        gains = [draw.randrange(-9, 10) for _ in range(size)]
        edges = [(a, b, draw.randrange(8)) for a, b in itertools.combinations(range(size), 2) if draw.random() < 0.6]
        cost = lambda kept: sum(abs(g) for g, k in zip(gains, kept, strict=True) if (g > 0) != k and g) + sum(c for a, b, c in edges if kept[a] != kept[b])
        assert cost(minimum_cut(gains, edges)) == min(map(cost, itertools.product([False, True], repeat=size)))


def test_blocks():
    assert [b.text for b in read_blocks("a<br>b <i>c</i>d<p>e &lt; f\n\n g<p>h</div>i<hr>j < k")] == ["a b cd", "e < f g", "hi", "j < k"]


def test_odd_rows(spark):
    long = "<article>" + "<p>It rained all day in the hills.</p>" * 30_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<<<>"), (None, f"<article>{PARAGRAPHS}"), (5, long), (5, long), (6, "<div>" * 5000 + STORY[0]), (7, f"<nav>{MENU}</nav>")]
    pages = spark.createDataFrame([(i, h, None, "clash") for i, h in rows], "page_id long, html string, url string, text string")
    out = [(r.page_id, r.text, r.n_chars) for r in extract(pages).collect()]
    assert out[0] == (1, "", 0) and out[1] == (2, "", 0) and out[2][0] == 3
    assert out[3] == (None, TEXT, len(TEXT))
    assert out[4] == out[5] == (5, " ".join(["It rained all day in the hills."] * 30_000), 32 * 30_000 - 1)
    assert out[6:] == [(6, STORY[0], len(STORY[0])), (7, "", 0)]
    assert extract(pages.limit(0)).count() == 0
