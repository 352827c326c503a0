"""Pages of unusual shape, made up for the test."""

from __future__ import annotations

import time

import pytest

from returnlens.llm import page_text

SCHEMA = "page_id long, url string, html string, text string, host int"


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, "http://f.example/", html, "x", 1) for i, html in enumerate(pages)]
    return [r.text for r in sorted(page_text.main_texts(spark.createDataFrame(rows, SCHEMA)).collect())]


@pytest.mark.parametrize("tag", ["div", "b", "section"])
def test_deep_pages(spark, tag):
    pages = [f"<body>{f'<{tag}>' * 5000}deep text {i}{f'</{tag}>' * 5000}</body>" for i in range(3)]
    assert texts(spark, pages) == [f"deep text {i}" for i in range(3)]


def test_long_tables(spark):
    row = "<tr><td>{0}</td><td>value {0} of {1}</td></tr>"
    pages = [f"<body><nav>Menu</nav><table>{''.join(row.format(k, i) for k in range(10_000 + i))}</table></body>" for i in range(3)]
    start = time.time()
    assert texts(spark, pages) == [" ".join(f"{k} value {k} of {i}" for k in range(10_000 + i)) for i in range(3)]
    assert time.time() - start < 60


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class='text'><p>{}</p></div>"])
def test_a_form_around_the_page(spark, frame):
    pages = [f"<body><form id='aspnet'><div class='menu'>Menu</div>{frame.format(f'Only text {i} of this page')}<form>Search</form></form></body>" for i in range(4)]
    assert texts(spark, pages) == [f"Only text {i} of this page" for i in range(4)]


def test_names_inside_an_article(spark):
    article = ("<h2 class='banner'>Title {0}</h2><p class='social'>Social life {0}</p><div class='search-results'>Results {0}</div>"
               "<form>Your mail</form><div class='newsletter'>Subscribe</div><div class='ad'>Buy</div><div class='comments'>First {0}</div>")
    pages = [f"<body><div class='search'>Search</div><article>{article.format(i)}</article></body>" for i in range(4)]
    assert texts(spark, pages) == [f"Title {i} Social life {i} Results {i}" for i in range(4)]


def test_no_pages(spark):
    assert page_text.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def fixed_texts(a: str, b: str) -> dict[str, bool]:
    """The texts of page ``a`` and whether each belongs to the template it shares with ``b``."""
    page = page_text.parse(a)
    page_text.match_trees(page, page_text.parse(b))
    order, fixed = [page], {}
    for node in order:
        order += node.children
        if node.text is not None:
            fixed[node.text] = node.fixed
    return fixed


@pytest.mark.parametrize("items", [3, 90, 110, 1500])
def test_alignment_is_the_same_at_any_length(items):
    """Entries that are built differently on both sides are aligned in long lists as in short ones."""
    page = "<ul>" + "".join(f"<li><b>Name {k}</b>{{}}</li>" for k in range(items)) + "</ul>"
    fixed = fixed_texts(page.format(*(f"<p>new {k}</p>" for k in range(items))), page.format(*(f"<i>old {k}</i>" for k in range(items))))
    assert fixed == {f"Name {k}": True for k in range(items)} | {f"new {k}": False for k in range(items)}


def test_alignment_finds_the_template():
    """A block that only one side has does not shift what follows."""
    a, b = (page_text.parse(f"<div><p>Top</p>{more}<ul><li>One</li><li>{x}</li></ul><p>{x} text</p><p>End</p></div>") for more, x in (("<p>New</p><hr>", "A"), ("", "B")))
    page_text.match_trees(a, b)
    order, fixed = [a], {}
    for node in order:
        order += node.children
        if node.text is not None:
            fixed[node.text] = node.fixed
    assert fixed == {"Top": True, "New": False, "One": True, "A": False, "A text": False, "End": True}
