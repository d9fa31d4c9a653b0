"""Main text of pages made up for the tests: layouts with and without telling markup, and odd ones."""

import random

import pytest

from casepanel.llm import html_text as ht


def test_tree_matching():
    tree = lambda label, *children: (label, children)
    a = tree("a", tree("b"), tree("c", tree("d"), tree("e")), tree("b"))
    b = tree("a", tree("c", tree("x"), tree("e")), tree("f"), tree("b"))
    size, nodes = ht.match_trees(a, b)
    assert (size, nodes) == (4, {0: 0, 2: 1, 4: 3, 5: 5})
    assert ht.match_trees(a, tree("z")) == (0, {})


def test_marked_up_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-menu">
    <header>Top</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use</div><!-- <p>no</p> -->
    <article><header><h1>A &amp; B</h1></header><p><b>Bold<br>text</b> é&#233;<p>Next &lt;i&gt;<div class="ad">Buy</div><ul><li>one<li>two</ul>
    tail<form>Search</form><table><tr><td>x<td>y</table><section id="comments"><p>Reader</section></article>
    <aside>Side</aside><p>Outside</p><footer>&copy;</footer>"""
    assert [t for _, t in ht.text_blocks(ht.parse(page))] == [
        "A & B", "Bold text éé", "Next <i>", "one", "two", "tail", "x", "y"]


@pytest.mark.parametrize("page, want", [
    ('<div class="layout has-sidebar"><main><p>Text</main><div class="sidebar">Side</div></div>', ["Text"]),
    ('<div class="with-header"><p>Text</div><div class="site-footer">End</div>', ["Text"]),
    ('<div id="header"><div class="sidebar"><h1>Title</h1><p>Text</div></div><div class="menu">Menu</div>', ["Title", "Text"]),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Text</article>', ["Title", "Text"]),
    ('<main><article><p>Text</article><div id="comments"><article class="comment-body"><p>Reader</article></div></main>', ["Text"])])
def test_names_do_not_hide_the_article(page, want):
    assert [t for _, t in ht.text_blocks(ht.parse(page))] == want


@pytest.mark.parametrize("broadcast", [ht.BROADCAST_BYTES, -1])
def test_template_is_learned_from_pages_of_a_host(spark, monkeypatch, broadcast):
    monkeypatch.setattr(ht, "BROADCAST_BYTES", broadcast)
    rng = random.Random(1)
    sentence = lambda: " ".join(rng.choice("ab cd ef gh ij kl".split()) for _ in range(8)) + f" {rng.randrange(10**6)}"
    pages, want = [], {}
    for i in range(12):
        body = [sentence() for _ in range(rng.randrange(1, 6))] + ["One line of all pages."]
        html = (f"<body><div>My site</div><div class=x><h1>Title {i}</h1>" + "".join(f"<p>{p}</p>" for p in body)
                + "</div><div><span>Made with love</span></div></body>")
        pages.append((i, f"http://site.example/{i}", html))
        want[i] = "\n".join([f"Title {i}", *body])
    pages += [(20 + i, f"https://copies.example/{i}", "<p>Same</p>") for i in range(9)]
    pages += [(40, "http://site.example/x", None), (41, None, "<p>a&nbsp; b</p>"), (42, "no url", ""), (43, "http://deep.example", "<div>" * 3000 + "end"),
              (None, "http://o.example:80/", "plain <b>text"), (44, "http://long.example", "<p>w</p><h2>v</h2>" * 900)]
    want |= {20 + i: "Same" for i in range(9)} | {40: "", 41: "a b", 42: "", 43: "end", None: "plain text", 44: "\n".join("wv" * 900)}
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = ht.main_text(table).collect()
    assert len(got) == len(pages) and {r.page_id: r.text for r in got} == want


def test_every_layout_has_its_template_and_deviating_pages_do_not_matter(spark):
    pages, want = [], {}
    for i in range(60):
        text = f"<h1>Title {i}</h1><p>Text {i}</p>" + f"<ul><li>Item {i}</ul>" * (i % 3 == 0)
        year = 1999 if i in (7, 8) else 2024
        pages.append((i, f"<div><ol><li>Home<li>News</ol></div><div>{text}</div><div><h4>Since {year}</h4></div>" if i % 2 else
                      f"<table><tr><td>Start</table><section>{text}</section><center>Bye {year}</center>"))
        want[i] = f"Title {i}\nText {i}" + f"\nItem {i}" * (i % 3 == 0) + {7: "\nSince 1999", 8: "\nBye 1999"}.get(i, "")
    pages += [(100 + i, "" if i else "<p>Not found") for i in range(3)]
    want |= {100: "Not found", 101: "", 102: ""}
    table = spark.createDataFrame([(i, f"http://site.example/{i}", html) for i, html in pages], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in ht.main_text(table).collect()} == want


def test_headings_that_all_articles_share_stay(spark):
    page = "<div>My site</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Stir {0}</article>"
    rows = [(i, f"http://food.example/{i}", page.format(i)) for i in range(20)]
    got = ht.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i}" for i in range(20)}


def test_template_within_a_named_article_is_left_out(spark):
    page = "<article><h1>Dish {0}</h1><p>Cook with us every day</p><h2>Method</h2><p>Stir {0}</p><table><tr><th><p>Time<td>{0} h</table></article>"
    rows = [(i, f"http://food.example/{i}", page.format(i)) for i in range(20)]
    got = ht.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Dish {i}\nMethod\nStir {i}\nTime\n{i} h" for i in range(20)}


def test_children_of_a_long_block_have_no_node():
    blocks = ht.text_blocks(ht.parse("<div>" + "<p>w</p><h2>v</h2>" * 150 + "</div><h3>End</h3>"))
    assert {node for node, text in blocks if text != "End"} == {-1} and blocks[-1] == (2, "End")


def test_empty_table(spark):
    assert ht.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
