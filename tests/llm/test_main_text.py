import html
import re

from concord.llm.main_text import Page, main_text, unimportant_branches

SCHEMA = "page_id long, url string, html string, text string, host string"


def extract(spark, rows):
    frame = spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(rows)], SCHEMA)
    got = main_text(frame).collect()
    assert all(r.n_chars == len(r.text) for r in got)
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_declared_parts_go(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</li></ul></nav>
    <article><header><h1>Title &amp; more</h1></header><p>One&nbsp;<b>bold</b> <i>word</i>s<br>next<p>Two &lt;3 &copy
    <ul><li>a<li>b<ul><li>c</ul></ul><div class="ad">Buy</div><script>var t = "</p>";</script><aside>Side</aside>
    <form><input>Name</form></article><section id="comments"><p>Nice!</p></section><div>Loose notice</div><footer>&copy; us</footer></body></html>"""
    plain = "<body><div class='sidebar'>no</div><div><p>Only</p> text</div></body>"
    got = extract(spark, [("http://a.b/1", page), ("http://a.b/2", plain), (None, plain), ("http://a.b/3", None), ("x", ""), ("http://a.b", "just text")])
    assert got == ["Title & more\nOne bold words next\nTwo <3 ©\na\nb\nc", "Only\ntext", "Only\ntext", "", "", "just text"]


def test_site_wide_branches_go(spark):
    """Made-up site: a strip without any telling name is the same on all pages, and most articles are copies."""
    page = lambda text: f"<body><div class='x1'><p>Call us now</p></div><div class='y'><p>{text}</p><p>Shared line</p></div></body>"
    rows = [(f"http://site.example/{i}", page(f"Story {i} with its own words" if i % 2 else "A story that was copied to many pages")) for i in range(40)]
    got = extract(spark, rows + [("http://other.example/", page("Lone"))])
    assert got[1] == "Story 1 with its own words\nShared line"
    assert got[0] == "A story that was copied to many pages\nShared line"
    assert got[-1] == "Call us now\nLone\nShared line"  # a single page shows no pattern


def test_fixed_layouts_keep_their_texts(spark):
    """Made-up sites whose pages all have the same 30 elements: only the texts that repeat go."""
    body = lambda i: "".join(f"<p>Line {k} of story {i}</p>" for k in range(29)) + "<div>Call us now</div>"
    table = lambda i: "<table>" + "".join(f"<tr><td>Cell {k} of page {i}</td></tr>" for k in range(30)) + "</table>"
    rows = [(f"http://a.example/{i}", f"<html><body>{body(i)}</body></html>") for i in range(12)]
    rows += [(f"http://b.example/{i}", f"<html><body>{table(i)}</body></html>") for i in range(12)]
    got = extract(spark, rows)
    assert got[:12] == ["\n".join(f"Line {k} of story {i}" for k in range(29)) for i in range(12)]
    assert got[12:] == ["\n".join(f"Cell {k} of page {i}" for k in range(30)) for i in range(12)]


def test_names_never_remove_the_article():
    text = lambda source: [t for _, t in Page(source).article()]
    comments = "<div id='comments'><article class='comment'>Nice, and much longer than the story</article></div>"
    assert text("<div id='content-sidebar-wrap'><article>Story</article><div class='sidebar'>no</div></div>") == ["Story"]
    assert text(f"<main class='has-sidebar'><p>Story</p><div class='ad'>Buy</div>{comments}</main>") == ["Story"]
    assert text(f"<main><article class='post category-social'>Story<p class='share'>Share</p></article>{comments}</main>") == ["Story"]
    assert text("<div><article class='post'>One</article><article class='post tag-banner'>Another</article></div>") == ["One", "Another"]
    assert text(f"<div>{'A long story. ' * 20}</div><div class='widget'><article>Teaser</article></div>") == [("A long story. " * 20).strip()]


def test_parts_with_most_of_the_text_stay():
    """Made-up layouts in which the article stands in a form, a named part or a plain element."""
    text = lambda source: [t for _, t in Page(source).article()]
    story = "A long story. " * 20
    assert text("<form id='aspnetForm'><nav>Menu</nav><article>Story</article><footer>All about us and our firm</footer></form>") == ["Story"]
    assert text(f"<form><nav>Menu</nav><div>{story}</div><footer>Us</footer></form>") == [story.strip()]
    assert text(f"<div>{story}</div><div><article>Card one</article><article>Card two</article></div>") == [story.strip()]
    assert text("<section class='form-page'>Only text</section>") == ["Only text"]
    assert text("<article>Verbs<p id='form-of-verbs'>go, went</p><div class='social-history'>Past</div></article>") == ["Verbs", "go, went", "Past"]
    assert text("<head><title>T</title><p>No end of the head, <script>x</script>one block") == ["No end of the head, one block"]


def test_repeated_menu_goes_without_a_name(spark):
    """Made-up site: its menu has no telling tag or name and is longer than the stories."""
    menu = "".join(f"<li>Department {k} of the shop</li>" for k in range(9))
    rows = [(f"http://shop.example/{i}", f"<body><div class='q'><ul>{menu}</ul></div><div class='r'><p>Story {i}</p></div></body>") for i in range(20)]
    assert extract(spark, rows) == [f"Story {i}" for i in range(20)]


def test_pages_table(spark, data_dir):
    """The pages hold one article element each: its text without tags is the result."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    got = {r.page_id: r.text for r in main_text(rows).collect()}
    for r in rows.collect():
        inner = r.html[r.html.index("<article>") + 9 : r.html.index("</article>")]
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", inner))
        assert got[r.page_id] == "\n".join(b for b in blocks if b)


def test_deep_and_broken_markup():
    assert Page("<div>" * 50_000 + "x").article()[0][1] == "x"
    assert [t for _, t in Page("</p></div>a<p>b</i></b><table><tr><td>c<td>d</table>e < f").article()] == ["a", "b", "c", "d", "e < f"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert main_text(empty).collect() == []
    assert unimportant_branches(empty).collect() == []
