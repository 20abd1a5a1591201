"""Main text of small pages that are made up for the test."""

import time

from zonescore.llm.html_text import extracted, main_text

ARTICLE = ("<article><h1>A title &amp; more</h1><p><b>First   paragraph\n of the <i>text</i>, which is rather long.<br><p>"
           "Second one with a <a href='/x'>link</a> in it.</p><ul><li>One<li>Two</ul><p>Sh.</article>")
TEXT = ("A title & more\nFirst paragraph of the text, which is rather long.\nSecond one with a link in it.\nOne\nTwo\nSh.")


def test_article_without_its_surroundings():
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p><p>x';</script></head><body>"
            "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>B</a></li></ul></nav><div class='ad'>Buy this now.</div>"
            f"{ARTICLE}<aside>More to read in the side bar</aside><div id='comments'><p>A long comment by a reader of it."
            "</p></div><form><p>Your name</p></form><footer>&copy; us</footer></body></html>")
    assert main_text(page) == TEXT
    assert main_text(page.replace("</body></html>", "").replace("article", "div")) == TEXT


def test_density_finds_the_text_without_names():
    links = "".join(f"<div><a href='/{i}'>Link number {i}</a></div>" for i in range(30))
    text = "".join(f"<p>Paragraph {i} with a good many words, as texts have them.</p>" for i in range(9))
    page = f"<body><div>{links}</div><div><div>{text}</div></div></body>"
    assert main_text(page) == "\n".join(f"Paragraph {i} with a good many words, as texts have them." for i in range(9))


def test_text_in_sibling_sections_without_an_article():
    menu = "".join(f"<li><a href='/{i}'>Link number {i}</a></li>" for i in range(20))
    lines = [[f"Part {s}"] + [f"Paragraph {i} of part {s} " + "has a good many words " * (1 + s % 3) + "in it."
                              for i in range(3 + s % 2)] for s in range(5)]
    parts = "".join(f"<div><h2>{head}</h2>" + "".join(f"<p>{p}</p>" for p in rest) + "</div>" for head, *rest in lines)
    page = f"<body><div><ul>{menu}</ul></div><div>{parts}</div><div><ul>{menu}</ul></div></body>"
    expected = "\n".join(line for part in lines for line in part)
    assert main_text(page) == expected
    assert main_text(f"<body><ul>{menu}</ul>{parts}<ul>{menu}</ul></body>") == expected


def test_names_of_sections_in_an_article():
    page = ("<body><article><header class='entry-header'><h1>The title</h1></header><p>A paragraph that opens the text.</p>"
            "<section id='related-work'><h2 id='search'>Search</h2><p>What others found before.</p></section>"
            "<section id='social-history'><p>How people lived.</p></section><div class='share'>Tell your friends</div>"
            "<div class='related-posts'><a href='/a'>Another one</a> <a href='/b'>And more</a></div></article></body>")
    assert main_text(page) == ("The title\nA paragraph that opens the text.\nSearch\nWhat others found before.\n"
                               "How people lived.")


def test_comments_end_where_browsers_end_them():
    page = "<body>{}<article><p>The text of the page, with a few words.</p></article></body>"
    for start in ("<script><!-- var a = '<p>'; </script>", "<!-- one --!>", "<!-->", "<!--->", "<!-- a -- > b -->",
                  "<nav title='<!--'>Menu</nav>", "<style><!-- p {} </style>"):
        assert main_text(page.format(start)) == "The text of the page, with a few words.", start
    assert main_text("<p title='a <!-- b'>One</p><p>Two<!-- never ended <p>Three") == "One\nTwo"


def test_adverts_notices_and_comments_in_an_article():
    comments = "".join(f"<article><p>Reader {i} thinks a great deal about it and says so at length.</p></article>" for i in range(9))
    page = ("<body><article><h1>Title</h1><div class='ad-slot'><p>Buy this, it is cheap.</p></div><p>The text itself.</p>"
            f"<div class='cookie-notice'>We use them.</div><p>Its end.</p><section>{comments}</section></article></body>")
    assert main_text(page) == "Title\nThe text itself.\nIts end."
    assert main_text("<article><h1>Title</h1><article><p>Wrapped text.</p></article></article>") == "Title\nWrapped text."


def test_deep_pages_take_no_longer_than_flat_ones():
    start = time.process_time()
    assert main_text("<div><b>" * 40_000 + "deep") == "deep"
    assert time.process_time() - start < 10


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain text"), (4, "<p>a" * 3000), (5, "<div>" * 5000 + "deep"), (6, "<nav>menu</nav>"),
            (7, "<p>x < y &lt; z</p>"), (8, "</div></p><!-- a"), (9, "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame([(i, f"u{i}", h, "t") for i, h in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extracted(pages).collect()}
    assert found == {1: "", 2: "", 3: "plain text", 4: "\n".join("a" * 3000), 5: "deep", 6: "", 7: "x < y < z", 8: "",
                     9: " ".join(["long"] * 100_000)}
    assert extracted(pages.limit(0)).collect() == []
