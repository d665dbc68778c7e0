from duskfall.llm.html_text import extract_pages, main_text

# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-menu">
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href=x>One</a></li></ul></nav>
<div id='cookie-notice'>We use cookies on this site to make it work for all of you.</div>
<aside class="sidebar"><p>A long text that stands aside of everything else on this page.</p></aside>
<article><header><h1>Title &amp; more</h1></header><!-- ad <p>no</p> -->
<p>First   <b>bold</b> <a href="u">link</a>,
next.<br>Line<p>Un&#233;nd &lt;b&gt; 3 < 4<div class="ad">Buy now, a long text of an advert here.</div>
<script>var a = "</p><p>no</p>";</script><ul><li><a href=q>All link</a></li></ul>
<form><label>Name</label><input></form><p>Ok.</p><section class="comments"><p>Reader says no</p>
</section></article><footer>&copy; site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("Title & more\nFirst bold link, next. Line\nUnénd <b> 3 < 4\nAll link"
                               "\nOk.")


def test_pages_without_an_article_element():
    long = "<p>" + "Plain words of the text go on and on here. " * 6 + "</p>"
    links = "".join(f"<li><a href=/{i}>Go {i}</a></li>" for i in range(6))
    found = main_text(f"<body><ul>{links}</ul><h1>A title here</h1>{long}{long}<ul>{links}</ul>")
    assert found.split("\n") == ["A title here"] + [(long[3:-5]).strip()] * 2


def test_layouts_named_for_what_surrounds_the_article():
    inner = ('<article><header class="entry-header"><h1>Title</h1></header><p>Text of it.</p>'
             '<div class="share-header">Share</div></article><div class="sidebar">Side</div>')
    for name in ("layout with-sidebar", "has-menu", "no-sidebar wide"):
        assert main_text(f'<div class="{name}">{inner}</div>') == "Title\nText of it."


def test_odd_pages(spark):
    pages = [(1, None, "t"), (2, "", "t"), (3, "<article>cut off &am", "t"), (4, "<article>a<di", "t"),
             (5, "<article>" + "<p>word</p>" * 5000, "t"), (5, "<p", None), (None, "<!-- open", None)]
    found = extract_pages(spark.createDataFrame(pages, "page_id bigint, html string, text string"))
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(((r.page_id, r.text[:20], r.n_chars) for r in found.collect()), key=str) == sorted([
        (1, "", 0), (2, "", 0), (3, "cut off &am", 11), (4, "a", 1), (5, "word\nword\nword\nword\n", 24999),
        (5, "", 0), (None, "", 0)], key=str)
    assert extract_pages(found.withColumnRenamed("text", "html").limit(0)).collect() == []
