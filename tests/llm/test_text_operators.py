"""Page text, tokens and addresses."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postmood.llm import bpe, main_text
from postmood.llm.url_filter import canonical_url, judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li><a href="/x">Home</a></li></ul></nav>
<article><h1>Big &amp; small</h1><p>One<b>two</b>
 three.<br><p>Four.</p><div class="ad">Buy now</div><form><label>Mail</label><input></form></article>
<aside>More stories</aside><section class="comments"><p>I liked it very much indeed, thank you all.</p></section>
<script>var t = "</p>";</script><footer>&copy; us</footer></body></html>"""


def test_main_text_of_marked_page(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE), (4, "u", "<nav>Menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    text = "Big & small Onetwo three. Four."
    assert found == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_main_text_without_marks_goes_by_length_and_links(spark):
    body = "A long paragraph of plain words that goes on for quite a while and says something of note."
    page = f'<div><a href="/">Home</a></div><div><a href="/b">Blog</a></div><div>{body}</div><div>{body}</div>'
    pages = spark.createDataFrame([(1, "u", page)], "page_id int, url string, html string")
    assert main_text.extract_main_text(pages).first().text == f"{body} {body}"


def test_names_of_elements_alone_do_not_decide(spark):
    body = "A long paragraph of plain words that goes on for quite a while and says something of note."
    links = '<ul class="tags"><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul>'
    pages = {
        f'<article class="post category-social"><p>{body}</p><p>Short.</p></article>': f"{body} Short.",
        f'<main class="has-sidebar"><p>{body}</p></main>': body,
        f'<div class="has-sidebar"><article><p>Short.</p><p>{body}</p></article></div>': f"Short. {body}",
        f'<article><h2 id="search-and-rescue">Search</h2><p>{body}</p></article>': f"Search {body}",
        f'<article><p>{body}</p><section id="discussion"><h2>Talk</h2><p>{body}</p></section></article>': f"{body} Talk {body}",
        f"<article><p>{body}</p><figure><figcaption>A red boat</figcaption></figure></article>": f"{body} A red boat",
        # Links in a row are no text, wherever they stand.
        f"<article><p>{body}</p>{links}</article>": body,
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").selectExpr("*", "'u' AS url")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert found == dict(enumerate(pages.values()))


def test_extras_inside_and_after_an_article(spark):
    body = "A long paragraph of plain words that goes on for quite a while and says something of note."
    extra = "Made-up words of a reader or an advertiser that go on for some twenty-five words, as they often do, and are still no part of it at all."
    last = "And this is the end."
    thread = f'<div class="comment">{extra * 6}</div>' * 3
    pages = {
        f"<article><p>{body}</p><{element}>{extra}</{close}><p>{last}</p></article>": f"{body} {last}"
        for element, close in [
            ("aside", "aside"), ("footer", "footer"), ("form", "form"), ('div class="comments"', "div"),
            ('div class="advert"', "div"), ('div class="cookie notice"', "div"), ('section id="comments-area"', "section"),
        ]
    }
    pages |= {
        f"<article><p>{body}</p></article><section class='comments'>{thread}</section>": body,
        f"<article><p>{body}</p><p>{last}</p><section class='comments'>{thread}</section></article>": f"{body} {last}",
        f"<div><p>{body}</p><p>{body}</p></div><div id='comments'>{thread}</div>": f"{body} {body}",
        # Linked headings, sentences and list items belong to the text.
        f'<article><h2><a href="/a">Linked title</a></h2><p>{body}</p></article>': f"Linked title {body}",
        f'<article><p>{body}</p><p><a href="/a">Read all about it here.</a></p><p>{body}</p></article>': f"{body} Read all about it here. {body}",
        f'<article><p>{body}</p><ul><li>One plain item</li><li><a href="/a">One linked item</a></li><li>And a last one</li></ul></article>': f"{body} One plain item One linked item And a last one",
        "<body><h1>A title</h1><p>One short paragraph.</p></body>": "A title One short paragraph.",
        # A class alone takes no long text away, nor does a wrapper of the whole page.
        f'<article><div class="notice"><p>{body * 5}</p></div></article>': body * 5,
        f'<form><div class="menu-wrapper"><p>{body}</p><p>{last}</p></div></form>': f"{body} {last}",
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").selectExpr("*", "'u' AS url")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert found == dict(enumerate(pages.values()))


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_rank_file())


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(docs, ranks):
    import tiktoken

    texts = ["", None, "It's 12  o'clock\n\n <|endoftext|>", "naïve 東京 🙂\t x", "word " * 300, "a" * 500, " " * 300 + "b"]
    texts += ["mixed text, with 123 numbers;   spaces\n" * 20] * 2
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs(enumerate(texts)), ranks, chunk_chars=64, overlap_chars=16)
    rows = {r.doc_id: r for r in bpe.decode(encoded, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded).decode() == (text or "")


def test_rank_file_comes_from_the_environment():
    assert bpe.default_rank_file().startswith(os.environ["TOKENIZER_DIR"])


def test_url_verdicts(spark):
    urls = [
        "https://WWW.Example.net/en/1", "http://a.example.net/de/1", "x://example.com/de/", "http://example.com/listed/?ref=a#top",
        "http://example.com/other", None, "no address", "http://notexample.com/de/", "http://a.org?x=/fr/", "http://example.com/listed",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("https://www.example.com/listed",), (None,), ("",)], "url string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules).collect()}
    assert found == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.example.net", "/de/1", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("example.com", "/listed/", None, "block"),
        4: ("example.com", "/other", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notexample.com", "/de/", None, "allow"),
        8: ("a.org", "", None, "allow"),
        9: ("example.com", "/listed", None, "block"),
    }


def test_url_list_is_exact_when_the_filter_is_full(spark):
    pages = spark.range(2000).selectExpr("id AS page_id", "concat('http://h.com/', id) AS url")
    listed = pages.where("page_id % 3 = 0").select("url")
    judged = judge_urls(pages, listed, [], blocks=2)
    assert judged.where("(verdict = 'block') != (page_id % 3 = 0)").count() == 0
    assert judged.count() == 2000


def test_canonical_url(spark):
    row = spark.createDataFrame([("http://www.A.com/b/?utm_source=x&q=1&ref=2#c",)], "u string")
    assert row.select(canonical_url(row.u)).first()[0] == "a.com/b?q=1"
