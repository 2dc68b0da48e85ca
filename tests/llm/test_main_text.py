"""Main texts of pages, which are made up for the tests."""

from __future__ import annotations

import pytest

from cohortlens.llm import main_text

ARTICLE = "<h1>Title {0}</h1><p>First part of {0} &amp; more,<br>with <b>bold</b>ness {0}.<p>Second  part\n of {0}.</p>"
EXPECTED = "Title {0}\nFirst part of {0} & more, with boldness {0}.\nSecond part of {0}."
MARKED = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home {0}</a></nav><!-- <p>no -->"
          "<script>var t='</p>';</script><article>" + ARTICLE + "</article><footer>&copy; {0}</footer>")
# No element has a telling name: the side text is known by its place in the template, the slogan by never changing.
UNMARKED = ("<div class='page{0}'><div class='left'>Side text number {0}</div><div class='middle'>" + ARTICLE +
            "<section>Our slogan never changes</section><ul class=q><li><a href=1>Another {0}</a></ul></div></div>")
ODD = {
    "": "", "plain text &lt;3": "plain text <3", "<p>cut off &amp": "cut off &", "<p title='a > b'>quoted</p>": "quoted",
    "<script>never closed <p>text": "", "<p>a</p><form><p>name</p></form><p>b</p>": "a\nb",
    "<div class='user-comments'><p>first!</p></div><main><p>news</p></main>": "news",
    "<body class='sidebar'><p>all</p></body>": "all", "</div></p>stray": "stray", "<p>" + "long " * 50_000: "long " * 49_999 + "long",
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"https://Marked.example/{i}", MARKED.format(i), EXPECTED.format(i)) for i in range(12)]
    rows += [(100 + i, f"http://unmarked.example?{i}", UNMARKED.format(i), EXPECTED.format(i)) for i in range(12)]
    rows += [(200, "http://single.example/", MARKED.format(200), EXPECTED.format(200))]
    # Copies of one page on a host of their own keep their text.
    rows += [(300 + i, "http://copies.example/", MARKED.format(3), EXPECTED.format(3)) for i in range(8)]
    rows += [(400 + i, f"http://odd{i}.example/", html, text) for i, (html, text) in enumerate(ODD.items())]
    rows += [(500, None, None, ""), (501, "not a url", MARKED.format(7), EXPECTED.format(7)), (501, "x", None, "")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_main_text(pages):
    found = main_text.main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert (sorted(map(tuple, found.fillna("").collect()))
            == sorted((row.page_id, row.url or "", row.text) for row in pages.collect()))
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_classes_share_their_occurrences(pages):
    """The main regions are those of the templates, found without reading any name."""
    found = {row.host: set(row.regions) for row in main_text.host_templates(
        pages.withColumn("host", main_text.host_of(pages.url))).collect()}
    assert found["marked.example"] == {"/html/body/article"}
    assert found["unmarked.example"] == {"/div.page/div.middle"}


def test_pages_of_the_tables(spark, sf001):
    rows = main_text.page_texts(spark, sf001).collect()
    assert len(rows) == 250 and all(row.n_chars == len(row.text) > 0 for row in rows)
    assert not any("<" in row.text or "&copy;" in row.text for row in rows)
