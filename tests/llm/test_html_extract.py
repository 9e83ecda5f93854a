"""Main text of made-up web pages."""

import html
import re

import pytest

from linkrank.llm.html_extract import extract_main_text, main_text

ARTICLE = "<article><h1>A &amp; B</h1><p><b>First  \n line<br>goes on<p>It&#39;s short.</p></article>"
LONG = ("words " * 40).strip()
TEXT = "A & B\n\nFirst line goes on\n\nIt's short."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("plain text only", "plain text only"),
        (ARTICLE, TEXT),
        (f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>{ARTICLE}<footer>&copy; x</footer>", TEXT),
        (f"<header>Site</header>{ARTICLE}<section id=comments><article>I agree</article></section><aside>More</aside>", TEXT),
        ("<article><p>One.</p><form><input>Mail<button>Go</button></form><p>Two.</p><!-- <p>no</p> --></article>", "One.\n\nTwo."),
        ("<div class='menu'><div>a</div><div>b</div></div><p>" + "words " * 40 + "</p><p>end</p>", ("words " * 40).strip() + "\n\nend"),
        ("<p>1 < 2 &lt; 3</p>", "1 < 2 < 3"),
        ("<article><p title='a > b'>kept</p><p>cut <b", "kept\n\ncut"),
        ("<script>never closed <p>x</p>", ""),
        ("<article></article><p>outside</p>", "outside"),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><article>Card one</article><article>Card two</article>", f"{LONG}\n\n{LONG}"),
        (f"<div>Site</div><nav>Menu</nav><div><p>{LONG}</p><aside>More</aside><p>The end.</p></div>", f"{LONG}\n\nThe end."),
        (f"<main><h1>Title</h1><article><p>{LONG}</p><div class='ad'>Buy</div><section><p>The end.</p></section></article></main>", f"Title\n\n{LONG}\n\nThe end."),
        ("<p class='notice'>Notice<p>One.</p><p>Two.</p>", "One.\n\nTwo."),
        ("<ul><li class='menu'>Menu<li>One.</li><li>Two.</li></ul>", "One.\n\nTwo."),
        ("<section><div class='ad'>Buy</section><p>One.</p><div>Two.</div>", "One.\n\nTwo."),
        ("<table><tr><td class='ad'>Buy<td>One.<tr><td>Two.</table>", "One.\n\nTwo."),
        ("<head><title>T</title><meta charset=utf-8><body><p>One.</p>", "One."),
        (f"<div class='content has-sidebar'>{ARTICLE}</div>", TEXT),
        ("<div class='no-sidebar'><p>One.</p></div><div class='site-footer'>Imprint</div><div id='adSlot'>Buy</div>", "One."),
        (f"<div class='widget'>{ARTICLE}</div><p>Site</p><div class='comments'><article>I agree</article></div>", TEXT),
        (f"<section>{LONG}</section><nav>Menu</nav><section>Short end.</section>", f"{LONG}\n\nShort end."),
        (f"<section><p>{LONG}</p></section><nav>Menu</nav><section><p>Short</p><p>end.</p></section>", f"{LONG}\n\nShort\n\nend."),
        ("<article>" * 30 + f"<p>{LONG}</p>" + "</article>" * 15 + "<nav>Menu</nav><p>The end.</p>", f"{LONG}\n\nThe end."),
        ("<div class='ad'><p>Buy<ul><li>this<li>that</ul></div><p>One.</p>", "One."),
    ],
)
def test_pages(page, expected):
    assert main_text(page) == expected


def test_long_page():
    page = "<article>" + "<p>some text</p>" * 50_000 + "</article>"
    assert main_text(page).count("\n\n") == 49_999


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_articles_of_the_page_table(spark, data_dir, folder):
    """Every page there has one article without markup that leaves anything out."""
    rows = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("html", extract_main_text("html").alias("text")).collect()
    for row in rows:
        inner = re.search(r"<article>(.*)</article>", row.html or "", re.DOTALL)
        blocks = re.split(r"</?(?:h1|p)>", re.sub(r"<(?!/?(?:h1|p)>)[^>]*>", " ", inner[1] if inner else ""))
        assert row.text == "\n\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def test_null_and_no_pages(spark):
    frame = spark.createDataFrame([(None,), ("<p>x</p>",)], "html string")
    assert [r[0] for r in frame.select(extract_main_text("html")).collect()] == ["", "x"]
    assert frame.limit(0).select(extract_main_text("html")).collect() == []
