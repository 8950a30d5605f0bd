"""Main text extraction on pages with known articles."""

from __future__ import annotations

import html
import re
import time

import pyarrow.parquet as pq

from tests.conftest import lake_folder
from tidewater.llm.page_text import THRESHOLD, extract_text, main_text


def article(page):
    """The article of a generated page, read off its known layout."""
    inner = re.search(r"<article>(.*?)</article>", page, re.DOTALL)[1]
    parts = re.split(r"</?(?:p|h1)>", inner)
    lines = (re.sub(r"\s+", " ", html.unescape(re.sub(r"<[^>]+>", " " if "<br" in x else "", x))).strip() for x in parts)
    return "\n".join(x for x in lines if x)


def test_generated_pages(spark):
    pages = spark.read.parquet(f"{lake_folder('sf0.1')}/pages.parquet")
    want = {r.page_id: article(r.html) for r in pages.collect()}
    rows = extract_text(pages).collect()
    assert len(rows) == len(want)
    assert [r.page_id for r in rows if r.text != want[r.page_id]] == []
    assert all(r.n_chars == len(r.text) for r in rows)


def test_everything_around_the_article_goes():
    long = "A sentence, with some words in it, that goes on for a while. " * 4
    page = f"""<html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body>
      <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, as all do. Accept?</div>
      <div id=content><h2>News &amp; more</h2><p>{long}<p>Short   one.<ul><li>First item, of two.</li><li>Second item.</li></ul><p>{long}
      <form><input value=x>Your mail, please. <button>Go</button></form></div>
      <div class="sidebar"><p>{long}</p></div><section id="comments"><p>{long}</p></section><footer>© 2025, all rights.</footer></body></html>"""
    text = long.strip()
    assert main_text(page) == f"News & more\n{text}\nShort one.\nFirst item, of two.\nSecond item.\n{text}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "just text"), (5, "<div><p>open <b>bold</p"), (6, "<script>x"), (None, "<p>a&nbsp;b<br>c</p>"), (6, "<")]
    df = spark.createDataFrame([(i, t, "old") for i, t in rows], "page_id long, html string, text string")
    got = sorted((str(r.page_id), r.text) for r in extract_text(df).collect())
    assert got[:5] == [("1", ""), ("2", ""), ("3", ""), ("4", "just text"), ("5", "open bold</p")]
    assert ("None", "a b c") in got
    assert extract_text(df.limit(0)).count() == 0


def test_layout_and_subject_words_do_not_set_text_apart():
    long = "A sentence, with some words in it, that goes on for a while. " * 4
    text = long.strip()
    menu = '<div class="sidebar"><p>Some words, of the site.</p></div>'
    assert main_text(f'<body><div class="layout has-sidebar"><article><p>{long}</p></article>{menu}</div>') == text
    assert main_text(f'<body><div class="layout has-sidebar"><main><p>{long}</p></main>{menu}</div>') == text
    assert main_text(f'<body><div class="layout has-sidebar"><p>{long}</p>{menu}</div>') == text
    sections = f'<section id="related-work"><p>{long}</p></section><section id="discussion"><h2 class="section-header">Ends</h2><p>{long}</p></section>'
    assert main_text(f"<body><article><p>{long}</p>{sections}</article>") == f"{text}\n{text}\nEnds\n{text}"


def test_articles_in_comments_and_teasers_stay_apart():
    long = "A sentence, with some words in it, that goes on for a while. " * 4
    others = f'<div id="comments"><article class="comment"><p>{long}</p></article></div><div class="related"><article><p>Read this, too.</p></article></div>'
    assert main_text(f"<body><article><p>{long}</p></article>{others}") == long.strip()


def test_short_lines_of_the_article_stay():
    long = "Six marks, in all, are here, and many words go on and on, so that it is long, as it is. " * 5
    text = long.strip()
    items = [f"{i} cups flour" for i in range(8)]
    listed = f"<p>{long}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{long}</p>"
    table = "<table><tr><th>Size</th><td>12</td></tr><tr><td><a href=/x>Large</a></td><td>40</td></tr></table><pre>x = 1</pre>"
    want = "\n".join([text, *items, text, "Size", "12", "Large", "40", "x = 1"])
    for begin, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<div id=text>", "</div>")):
        page = f"<body><div class=top><a href=/>Home</a></div>{begin}{listed}{table}{end}<div class=end><a href=/a>About</a></div></body>"
        assert main_text(page) == want
    assert main_text(f"<body><div><a href=/>Home</a></div>{listed}</body>") == "\n".join([text, *items, text])


def test_unclosed_tags_take_linear_time():
    for tag in ("<a ", "<p", "<!x ", "<a b='c' "):
        begin = time.process_time()
        main_text("<p>Some text.</p>" + tag * 300_000)
        assert time.process_time() - begin < 20


def test_ratios_alone_find_the_article():
    """Without telling tags, classes and ids, the threshold decides what is content."""
    pages = page_texts("sf0.01")
    bare = [re.sub(r"(</?)(?:nav|footer|article)\b", r"\1div", page.replace(' class="ad"', "")) for page in pages]
    share = {t: sum(main_text(b, t) == article(p) for b, p in zip(bare, pages, strict=True)) / len(pages) for t in (0.0, 0.3, THRESHOLD)}
    assert share[0.0] < 0.05 < share[0.3] < share[THRESHOLD] and share[THRESHOLD] > 0.85


def page_texts(scale):
    return pq.read_table(f"{lake_folder(scale)}/pages.parquet", columns=["html"])["html"].to_pylist()


def test_comments_adverts_and_notices_inside_the_article_go():
    long = "A sentence, with some words in it, that goes on for a while. " * 4
    for mark in ('id="comments"', 'class="newsletter"', 'class="advert"', 'class="cookie notice"'):
        for tag in ("section", "div"):
            page = f"<body><article><p>{long}</p><{tag} {mark}><p>{long}</p></{tag}><p>Last, but not least.</p></article></body>"
            assert main_text(page) == f"{long.strip()}\nLast, but not least."
    beside = f'<article class="post tag-ads has-sidebar"><p>{long}</p></article><article class="comment"><p>{long}</p></article>'
    assert main_text(f"<body>{beside}</body>") == long.strip()


def test_headlines_and_formulas_stay():
    long = "A sentence, with some words in it, that goes on for a while. " * 4
    formula = '<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="tex">x=2</annotation></math>'
    page = f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{long}</p><p>So {formula}<noscript>, it says</noscript>.</p></article>"
    assert main_text(page) == f"Title\n{long.strip()}\nSo x=2, it says."
    assert main_text(f"<h1>Title</h1><div><p>{long}</p><p>{long}</p></div>") == f"Title\n{long.strip()}\n{long.strip()}"
