import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.extraction import (
    BlockRules,
    Label,
    extract_main_text,
    classify_by_context,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir

LONG_PARAGRAPH = (
    "It was the first of the many days on which the river rose, and all of us were in the fields. "
    * 3
).strip()
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul>"
KEYWORDS = "cheap flights hotels cruises rental cars travel deals holiday packages booking discount codes"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{MENU_HTML}<h1>Flood</h1><p>{LONG_PARAGRAPH}<p>Yes.<p>{LONG_PARAGRAPH}</p><p>Imprint</p>{MENU_HTML}",
            f"Flood {LONG_PARAGRAPH} Yes. {LONG_PARAGRAPH}",
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><p>{KEYWORDS}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p>",
            f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}",
        ),
        (f"<div>Sign in</div><p>{LONG_PARAGRAPH[:92]}</p>", LONG_PARAGRAPH[:92]),
        (
            f"<div class='cookie-notice'><p>{LONG_PARAGRAPH}</p></div><article>Text</article><p>{LONG_PARAGRAPH}</p>",
            "Text",
        ),
        (
            f"<article><header><h1>A</h1></header><p>b</p><div id=comments><article>{LONG_PARAGRAPH}</article></div>",
            "A b",
        ),
        (
            "<article>a <span class='adSlot'>Buy</span> b<form>Mail</form><aside>x</aside><footer>y</footer>",
            "a b",
        ),
        (
            f"<main><p>one <a href=x>two</a></p>{MENU_HTML}<p>three</p></main>",
            "one two three",
        ),
        (
            "<article><p><b>un</b>broken<br>line &amp;amp; &#x41;&eacute;\n\t x</article>",
            "unbroken line &amp; Aé x",
        ),
        (
            "<title>t</title><script>s='</p>'</script><article>a<!-- c --><style>p{}</style><p hidden>h</p>",
            "a",
        ),
        ("<form><div class='has-sidebar'><main>wrapped</main></div></form>", "wrapped"),
        ("<article>1 < 2 </i><![if x]>y<p>cut <a hre", "1 < 2 y cut"),
        (MENU_HTML, ""),
        (
            f"<main><article class='post comments-open'>{LONG_PARAGRAPH}</article><section>{LONG_PARAGRAPH[:92]}</section></main>",
            LONG_PARAGRAPH,
        ),
        (
            f"<main><p>{LONG_PARAGRAPH}</p><article>Next</article></main>",
            f"{LONG_PARAGRAPH} Next",
        ),
        (
            f"<div>{LONG_PARAGRAPH[:92]}</div><div><h1>A</h1><p>b<p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>c</div><h3>More</h3><div>{LONG_PARAGRAPH[:92]}",
            f"A b {LONG_PARAGRAPH} {KEYWORDS} c",
        ),
    ],
)
def test_main_text(page, expected):
    assert BlockRules().main_text(page) == expected


def test_ambiguous_blocks_are_classified_by_nearest_unambiguous_neighbours():
    good, near_good, short, bad = Label
    labels = [
        short,
        near_good,
        short,
        good,
        short,
        bad,
        near_good,
        bad,
        short,
        good,
        short,
        short,
        good,
    ]
    assert (
        "".join(
            "+" if is_content else "-"
            for is_content in classify_by_context(labels, bad)
        )
        == "-+++-----++++"
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;='\" ?", "p", "a", "article", "script", "CDATA", "x", "9"]
        )
    ).map("".join)
)
def test_handles_malformed_html(page):
    text = BlockRules().main_text(f"<article>{page}")
    assert text == " ".join(text.split())


def test_handles_edge_cases(spark):
    deeply_nested_html = "<article>" + "<div><b>word " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<main>x"),
        (3, "<main>y"),
        (3, "<main>y"),
        (4, deeply_nested_html),
    ]
    schema = "page_id long, html string, text int"
    result = extract_main_text(documents(spark, rows, schema))
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, "y"),
        (3, "y"),
        (4, " ".join(["word"] * 50_000)),
    ]
    assert to_multiset(result.select("page_id", "text")) == to_multiset(expected)
    assert_conflicting_columns_preserved(result)
    assert extract_main_text(documents(spark, [], schema)).isEmpty()


def test_extracts_article_from_every_stored_page(spark):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows("sf0.01", "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(
        queries.page_texts(spark, get_data_dir("sf0.01"))
    ) == to_multiset(expected)
