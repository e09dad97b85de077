"""Main text of web pages: block reading on broken markup, and held-out accuracy on layouts not seen in training. All pages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lakekit.llm import main_text

WORDS = "river stone morning paper garden window letter silver market summer people answer".split()


def sentence(draw: random.Random, n: int = 12) -> str:
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


def page(draw: random.Random) -> tuple[str, str]:
    """A page that marks its article, and the article's text."""
    title, body = sentence(draw, 4), [sentence(draw, draw.randint(5, 60)) for _ in range(draw.randint(1, 8))]
    menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in draw.choices(WORDS, k=5))
    html = f"<html><head><title>{title}</title></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{sentence(draw)}</div><article><h1>{title}</h1>{''.join(f'<p>{p}' for p in body)}</article><footer>{sentence(draw)}</footer></body>"
    return html, "\n\n".join([title, *body])


@pytest.fixture(scope="module")
def labeller() -> main_text.BlockLabeller:
    draw = random.Random(1)
    return main_text.train_labeller([page(draw)[0] for _ in range(80)])


def extracted(labeller, html: str) -> str:
    blocks = main_text.read_blocks(html)
    return "\n\n".join(b.text for b, wanted in zip(blocks, labeller.label([blocks])[0]) if wanted)


def test_text_of_held_out_pages(labeller):
    draw = random.Random(2)
    for html, text in (page(draw) for _ in range(50)):
        assert extracted(labeller, html) == text


def test_text_of_pages_in_other_layouts(labeller):
    draw = random.Random(3)
    pages = [main_text.read_blocks(page(draw)[0]) for _ in range(150)]
    pool = [block for blocks in pages for block in blocks]
    made = [main_text.redress(draw, [b for b in blocks if "article" in b.path], pool) for blocks in pages]
    right = [a == b for (_, wanted), found in zip(made, labeller.label([blocks for blocks, _ in made])) for a, b in zip(wanted, found)]
    assert sum(right) > 0.98 * len(right)


def test_text_of_a_page_without_semantic_tags(labeller):
    html = """<div class="page"><div id="header">The Daily Stone</div><div class="menu"><ul><li><a href="/">Home</a></li></ul></div>
    <div class="cookie-banner"><p>We use cookies.</p></div><div class="post-content"><h2>Garden &amp; river</h2><p>A <b>silver</b>
    letter<br>came.</p><p>People answer.</p></div><aside><p>Related letters</p></aside><form><label>Mail</label></form>
    <section class="comments"><h2>Comments</h2><p>What a garden.</p></section><script>var a = "</p>";</script><div class="footer">Copyright</div></div>"""
    assert extracted(labeller, html) == "Garden & river\n\nA silver letter came.\n\nPeople answer."


def test_broken_markup_never_stops_the_reader():
    draw = random.Random(4)
    parts = ["<", ">", "<!", "<![", "<!--", "-->", "<p", "</p>", "<div class='a'>", "&amp;", "&#x0;", "&#99999999;", "text ", "<script>", "</script>", "<?x", "]]>", "='", "<li>", "<textarea>", "</"]
    for _ in range(5000):
        main_text.read_blocks("".join(draw.choices(parts, k=10)))
    assert [b.text for b in main_text.read_blocks("a<p>b<p>c</div>d &lt;i&gt;&nbsp; e</b>f")] == ["a", "b", "c", "d <i> ef"]


def test_table_with_null_empty_and_very_long_pages(spark, labeller):
    long = "<article>" + "<p>Silver stone.</p>" * 50_000 + "</article>"
    rows = [(None, 1), ("", 1), (" ", 1), ("<nav>Home</nav>", 1), (long, 1), (long, 1)]
    pages = spark.createDataFrame(rows, "html string, text int")
    found = [r[0] for r in pages.select(main_text.main_text(spark, F.col("html"), labeller)).collect()]
    assert found[:4] == ["", "", "", ""] and found[4] == found[5] and found[4].count("Silver stone.") > 49_000


def test_training_without_pages_or_without_marked_articles(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert main_text.learn_labeller(none).label([[], main_text.read_blocks("<p>word")])[0].size == 0
    unmarked = main_text.train_labeller(["<div>Some river.</div><p>A stone.</p>"], steps=150)
    assert extracted(unmarked, "<div class='menu'>Home</div><article><p>River stone.</p></article>") == "River stone."
