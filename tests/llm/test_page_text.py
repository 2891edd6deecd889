import pytest

from aqualedger.llm.page_text import main_text, parsed

SCHEMA = "page_id bigint, url string, html string, text string"


def texts(spark, pages):
    rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
    return {row.page_id: row.text for row in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_keeps_the_article_only(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>
      <!-- note --><div class="ad">Buy</div><article><h1>One &amp; two</h1><p><b>bold</b>er<br>next
      line<p>second &lt;p&gt; &am <form>Name <input></form><div id="comments"><p>First!</p></div><aside>See also</aside></article><footer>&copy; us</footer>"""
    assert texts(spark, [("http://a.example/1", page), (None, None), ("x", ""), ("http://a.example/2", page)]) == {
        0: "One & two bolder next line second <p> &am", 1: "", 2: "", 3: "One & two bolder next line second <p> &am"}


def test_repeated_runs_are_dropped_where_no_article_is_marked(spark):
    notice = "this site is run by volunteers and needs your help to stay online"
    pages = [(f"http://b.example/{i}", f"<body><div>{notice}</div><div>story {name} tells of {name} and nobody else</div><div>Top</div></body>")
             for i, name in enumerate(["ann", "bob", "cy"])]
    pages.append((pages[0][0], pages[0][1]))  # a copy doesn't make a story boilerplate
    pages.append(("http://c.example/", f"<div>{notice}</div>"))
    found = texts(spark, pages)
    assert [found[i] for i in range(4)] == [f"story {name} tells of {name} and nobody else" for name in ("ann", "bob", "cy", "ann")]
    assert found[4] == notice


def test_whole_texts_and_empty_tables(spark):
    long = "word " * 200_000
    assert texts(spark, [("http://a.example/", f"<main><p>{long}</p></main>")]) == {0: long.strip()}
    assert texts(spark, []) == {}


def test_unwanted_parts_inside_a_paragraph_and_elements_left_open(spark):
    page = """<article><p>Before <span class="ad">Buy now</span> after<p class="share">Send this <b>on<div>Next <a class="related">more</a></div>
      <ul><li class="promo">Offer<li>Point</ul></article>"""
    assert texts(spark, [("http://a.example/", page)]) == {0: "Before after Next Point"}


def test_articles_inside_unclosed_heads_forms_and_marked_wrappers(spark):
    story = "<h1>Bridge</h1><p>It opened today.</p>"
    pages = [
        f"<html><head><meta charset=utf-8><title>T</title><body><nav>Menu</nav><article>{story}</article>",
        f"<head><title>T</title><div>Top</div><main>{story}</main>",
        f"<body><form action=/><div>Long list of settings and other things</div><article>{story}</article><input></form>",
        f'<div class="content with-sidebar"><article>{story}</article><div class="sidebar">More</div></div>',
        f'<div class="page no-header"><main>{story}</main></div>',
        f'<div class="page no-header">{story}</div>',
        f'<main><div class="sidebar layout"><article>{story}</article></div></main>',
        f'<main><article>{story}</article><div id="comments"><article>{"First! " * 20}</article></div></main>',
        f'<article>{story}<div id="comments"><article>{"First! " * 20}</article></div></article>',
        "<head><title>T</title>Bridge <p>It opened today.",
    ]
    assert texts(spark, [(f"http://{i}.example/", page) for i, page in enumerate(pages)]) == dict.fromkeys(range(10), "Bridge It opened today.")


def test_headlines_and_short_blocks_stay_where_no_article_is_marked(spark):
    notice = "this site is run by volunteers and needs your help to stay online"
    stories = {"Old bridge reopens to all traffic after nine years of repairs": "Cars crossed at noon while bands played on both banks.",
               "Mayor resigns": "A letter read out on Monday gave poor health as the reason."}
    links = "".join(f"<li><a href=/>{title}</a></li>" for title in stories)
    pages = [(f"http://d.example/{len(title)}", f"<nav><ul>{links}</ul></nav><div>{notice}</div><h1>{title}</h1><p>{text}</p><h2>Summary</h2><p>Yes.</p><p>{text[::-1]}</p>")
             for title, text in stories.items()]
    assert texts(spark, pages) == {i: f"{title} {text} Summary Yes. {text[::-1]}" for i, (title, text) in enumerate(stories.items())}


def test_near_copies_keep_their_text_where_no_article_is_marked(spark):
    notice = "this site is run by volunteers and needs your help to stay online"
    story = "The old bridge opened again at noon and bands played on both banks until the rain came"
    pages = [(f"http://e.example/{day}", f"<script>nonce={day}</script><div>{notice}</div><p>Seen {day} May</p><p>{story}</p>") for day in range(1, 21)]
    copies = {i: f"Seen {i + 1} May {story}" for i in range(20)}
    assert texts(spark, pages) == {i: f"{notice} {text}" for i, text in copies.items()}
    other = "A letter read out on Monday gave poor health as the reason why the mayor left"
    assert texts(spark, [*pages, ("http://e.example/", f"<div>{notice}</div><p>{other}</p>")]) == copies | {20: other}


@pytest.mark.parametrize("html, text", [
    ("a<![endif-->b<![x[y]]>c<![>d", "abcd"), ("a<!-->b<!--->c<!-- > --!>d", "abcd"), ("a < b <3 &lt;p&gt; &#9999999999999;", "a < b <3 <p> \ufffd"),
    ("a<i title='>' class = x>b</i ><?php x ?>c</>d", "abcd"), ("a<script>'<b>'</script >b<textarea><b></textarea>c", "a b c"), ("a<b unfinished", "a"),
    ("a<!-- never closed <p>b", "a"), ("a<i title=\"b>c", "ac"),
])
def test_odd_markup(html, text):
    assert " ".join(parsed(f"<main>{html}").main) == text


@pytest.mark.parametrize("part", [
    "<b><li>", "<div></b></i></x>", "<a ", '<a b="', '<a b=">"', "<!--", "<", "</ ", "<script>", '<div class="menu ad ">', "<p><b>", "<![", "&#9", "<a = "])
def test_long_pages_of_odd_markup(part):
    page = parsed("<main>story</main>" + part * (1_000_000 // len(part)))
    assert page.main == ["story"]
