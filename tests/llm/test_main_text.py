"""Main text of made-up web pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayframe.llm import main_text

PROSE = "This sentence stands for the prose of an article and is long enough to be one."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul>"

PAGES = {
    "furniture": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body class='with-sidebar'><header>Site</header><nav>{MENU}</nav>"
        f"<div class='cookie-notice'>We use cookies. {PROSE}</div><article><header><h1>Head</h1></header><p>{PROSE}<div class=ad>Buy now</div>"
        f"<p>Yes.</p><form>Your name <input></form><script>if (a<b) '</p>'</script><p>{PROSE}</p></article>"
        f"<section id='comments'><article><p>Nice! {PROSE}</p></article></section><aside>{PROSE}</aside><footer>&copy; us</footer>",
        ["Head", PROSE, "Yes.", PROSE],
    ),
    "references": ("<article><p>a &amp;amp; b&nbsp;&lt;i&gt; \n\t <b>b</b>old&#233; caf&eacute<br>x &am</p></article>", ["a &amp; b <i> boldé café x &am"]),
    "no article": (f"<div class='menu'>{MENU}</div><h1>Title</h1><div>{PROSE} {PROSE}</div><div class='footer'>{PROSE}</div>", ["Title", f"{PROSE} {PROSE}"]),
    "comment tag": (f"<p>{PROSE}</p><!-- <p>hidden</p> --><p>{PROSE}</p><!-- open <p>hidden</p>", [PROSE, PROSE]),
    "unclosed menu": (f"<nav>{MENU}<main><p title='a > b'>{PROSE}</main>", [PROSE]),
    "list": (f"<article><p>{PROSE}</p><ul><li>one</li><li>two</li></ul><p>{PROSE}</p></article>", [PROSE, "one", "two", PROSE]),
    "menu only": (f"<nav>{MENU}</nav>", []),
    "empty": ("", []),
    "null": (None, []),
    "long": (f"<article>{f'<p>{PROSE}</p>' * 20_000}</article>", [PROSE] * 20_000),
    "open tags": ("<article><p>" + PROSE + "<a " * 50_000, [PROSE]),
}


@pytest.mark.parametrize("learnt", [True, False])
def test_main_text(spark, learnt):
    taught = [f"<nav>{MENU}</nav><div class='teaser'>{PROSE}</div><article><h1>A title</h1><p>{PROSE}</p></article>"] * 50 if learnt else []
    rows = [(k, html, "clash", 1) for k, (html, _) in enumerate(PAGES.values())] + [(-1, html, "clash", 1) for html in taught]
    table = spark.createDataFrame(rows, "page_id bigint, html string, text string, n_chars int").withColumn("url", F.lit("u")).repartition(3)
    found = main_text.main_text(table)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in found.collect()}
    for k, (name, (_, blocks)) in enumerate(PAGES.items()):
        wanted = "\n\n".join(blocks)
        assert texts[k] == (wanted, len(wanted)), name
    if learnt:
        assert texts[-1][0] == f"A title\n\n{PROSE}"


def test_main_text_without_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.main_text(none).count() == 0


def test_staged_pages(spark, data_dir):
    """On pages that mark their article, the text is the article's, block for block."""
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    plain = F.regexp_replace(F.regexp_extract("html", "(?s)<article>(.*)</article>", 1), "<[^>]*>|&[a-z]+;?", "")
    texts = main_text.main_text(pages).select("page_id", "text")
    letters = lambda c: F.regexp_replace(c, r"[^\p{L}]", "")
    both = pages.select("page_id", letters(plain).alias("wanted")).join(texts.select("page_id", letters("text").alias("found")), "page_id")
    assert both.count() == pages.count() and both.filter("wanted != found").count() == 0
