"""The main text of pages, on made-up pages whose article is known."""

import pytest

from tresorium.llm.main_text import extract_main_text, main_text

FRAME = ('<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no</article>";</script></head><body>'
         '<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy now, it is cheap and good.</div>'
         '%s<aside>Read also</aside><form><label>Mail</label><button>Send</button></form><footer>&copy; us</footer></body></html>')


@pytest.mark.parametrize("page, text", [
    (FRAME % "<article><h1>Title</h1><p>One &amp; <b>tw</b>o.<p>\n Three\t four<br>five.</article>", "Title One & two. Three four five."),
    (FRAME % "<article><header><h1>T</h1></header><p>a<div class='cookie-notice'>Cookies!</div><p>b</article><section class=comments><article>I agree, and at length.</article></section>", "T a b"),
    (FRAME % "<article><p>x</p></article><div><p>Something far longer than the article, beside it.</p></div>", "x"),
    (FRAME % "<div class='has-sidebar'><h1>Head</h1><p>A text of some length.</p><p>Short.</p></div><div></div><div></div><div>Tail</div>", "Head A text of some length. Short."),
    ("<ul><li><a>one</a><li><a>two</a></ul><h1>Head</h1><p>Body of text.", "Head Body of text."),
    ("<form id=all><main><p>inside a form</main></form>", "inside a form"),
    ("&lt;p&gt; is markup &am &amp", "<p> is markup &am &"),
    ("no markup\n at all", "no markup at all"),
    (FRAME % "", ""), ("", ""), (None, ""), ("<", "<"), ('<p>a<a href="x>b</a><p>c', "ab c"),
])
def test_keeps_the_article_only(page, text):
    assert main_text(page) == text


def test_long_articles_stay_whole():
    words = [f"word{k}" for k in range(200_000)]
    page = FRAME % ("<article>" + "".join(f"<p>{w}</p>" for w in words) + "</article>")
    assert main_text(page) == " ".join(words)


def test_table_keeps_rows_and_replaces_a_clashing_column(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", 5), (1, "<p>a</p>", 5), (2, None, 6)], "page_id int, html string, text int")
    assert sorted(map(tuple, extract_main_text(pages).select("page_id", "text").collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_main_text(pages.limit(0)).collect() == []
