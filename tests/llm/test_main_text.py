import random
import re

from starload.llm.main_text import extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var x="</p><p>no";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href="/a">One menu entry</a><li><a href="/b">Two</a></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy this wonderful thing now, it is quite long but still an advert.</div>
<div id="page"><div class="cookieNotice">We use cookies, as everybody does, and tell you so at length.</div>
<article><header><h1>The   head&shy;line</h1></header><p><b>First&nbsp;part<br>goes on &lt;here&gt; with <a href="x">a link</a>.
<p>Second part is a little longer, with caf&eacute; and 3 < 4.<div><p>Nested.</p><ul><li>item one<li>item two</ul></div>
<div class="comments"><p>Great article, I read every word of it and have much to say about it here.</p></div></article>
<aside><p>Read also this and that and more of it.</p></aside></div><form><p>Sign up</p></form><footer>&copy; us</footer>"""
TEXT = ["The head\xadline", "First part goes on <here> with a link.", "Second part is a little longer, with café and 3 < 4.",
        "Nested.", "item one", "item two"]


def test_article_without_the_rest():
    assert extract(PAGE).split("\n\n") == TEXT
    plain = PAGE.replace("<article><header>", "<div>").replace("line</h1></header>", "line</h1>").replace("</article>", "</div>")
    assert extract(plain).split("\n\n") == TEXT


def test_wrappers_named_like_side_parts():
    body = PAGE[PAGE.index("<body>") + 6:].replace("<form><p>Sign up</p></form>", "")
    assert extract(f'<body><form id="aspnetForm">{body}</form>').split("\n\n") == TEXT
    assert extract(PAGE.replace('id="page"', 'class="content has-sidebar"')).split("\n\n") == TEXT
    talk = "<p>A long comment that says more than the article itself.</p>" * 20
    assert extract(f"<body><div><h1>Title</h1><p>A short article.</p></div><div class=comments>{talk}</div>") == "Title\n\nA short article."


def test_articles_of_several_parts():
    long = "A sentence that says something of interest to those who read it. "
    blocks = ["Title", "Intro.", "One", long * 5, long * 6, long * 4, "Two", long, "Said by a reader:", long * 9, "Subheading", "The end."]
    blocks = [b.strip() for b in blocks]
    parts = ("<h1>{}</h1><p>{}</p><section><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>"
             "<p>{}</p><blockquote><p>{}</p></blockquote><h3>{}</h3><p>{}</p>").format(*blocks)
    menu = "<ul><li><a href='/1'>One story</a><li><a href='/2'>Another story</a></ul>"
    for page in (f"<article>{parts}</article>", f"<main>{parts}</main>", f"<div><div>{parts}</div></div>", f"<div>{parts}{menu}</div>",
                 f"<div>{parts.replace('h1', 'h2')}</div>"):
        assert extract(f"<body><div>{menu}</div>{page}<div>{menu}</div><footer>f</footer></body>").split("\n\n") == blocks, page


def test_columns_with_clashing_names(spark):
    df = spark.createDataFrame([("<p>a b</p>", 7, "x"), (None, 8, "y")], "text string, n_chars int, _main string")
    got = main_text(df, html_col="text")
    assert sorted(map(tuple, got.select("_main", "text", "n_chars").collect())) == [("x", "a b", 3), ("y", "", 0)]


def test_page_shapes():
    assert extract("only text") == "only text"
    assert extract("<nav>menu</nav>") == extract("") == extract("<p>") == extract("<!-- <p>x") == ""
    assert extract("<p class='x>a</p><p>b c d e f</p>").endswith("b c d e f")
    long = "<p>word word.</p>" * 20_000
    assert extract(f"<body><article>{long}</article>").count("word") == 40_000
    assert extract("<div>" * 3000 + "deep text" + "</span>" * 3000) == "deep text"


def test_random_articles(spark):
    rnd = random.Random(9)
    rows, want = [(0, "u", None, "k"), (1, "u", "", "k")], {0: "", 1: ""}
    for i in range(2, 60):
        blocks = [" ".join(rnd.choice("one two three four five six".split()) for _ in range(rnd.randrange(1, 120)))
                  for _ in range(rnd.randrange(1, 12))]
        menu = "".join(f"<li><a href='/{k}'>entry {k}</a></li>" for k in range(rnd.randrange(1, 30)))
        body = "".join(f"<p>{b}" for b in blocks[1:])
        rows.append((i, "u", f"<body><ul class=menu>{menu}</ul><article><h1>{blocks[0]}</h1>{body}</article><footer>f</footer>", "k"))
        want[i] = "\n\n".join(blocks)
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = main_text(df).collect()
    assert {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text(df.limit(0)).count() == 0
    assert not re.search(r"\s$", got[5].text)
