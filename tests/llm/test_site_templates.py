"""Main text extraction on synthetic pages: site templates are removed and articles stay intact."""

import pytest

from retailmart.llm.html_outline import Outline
from retailmart.llm.site_templates import extract_main_text
from tests.llm.corpora import (
    keeps_clashing,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import assert_equal_rows, assert_rows, create_df


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a\n b&nbsp;&amp;&#x263A;&lt;p&gt; <b>c</b>d<br>e", ["a b &☺<p> cd e"]),
        (
            "<P><b>one<br><p>two</P>three<ul><li>x<li>y</ul>",
            ["one", "two", "three", "x", "y"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p title='a>b' data-x=it's>1 < 2 > 0</p></div>&am", ["1 < 2 > 0", "&am"]),
        ("<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form>", ["a"]),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        (
            "x<article><header><h1>T</h1></header><p>a<footer>f</footer></article>y",
            ["T", "a"],
        ),
        (
            "<article>a</article><div id=readerComments><article>c</article></div>",
            ["a"],
        ),
        ("<div class='has-sidebar shadow'>a <span class=ad>buy</span>b</div>", ["a b"]),
        (
            "<p hidden>h</p><p style='display: none'>h</p><p>a<svg/> b<button>x</button>",
            ["a b"],
        ),
        ("<form><main>a</main></form>", ["a"]),
        (
            "<article class='post tag-cookies'>a<div class=tag-widget>t</div></article>",
            ["a"],
        ),
        (
            "<form><label>Find</label><article><h1>T</h1>a<form>f</form></article>",
            ["T", "a"],
        ),
        (
            "x<div class=content-sidebar-wrap><article><h1>T</h1>a</article>s</div>",
            ["T", "a"],
        ),
        (
            "<p>the text<div class=sidebar><article><h1>T</h1>a</article></div>",
            ["the text"],
        ),
        ("<div class=sidebar><article><h3>A teaser</h3></article></div>", []),
        ("<div id=comments><article><h1>A reader</h1>wrote this</article></div>", []),
        ("<pre>x = 1 <span class=hljs-comment># one</span></pre>", ["x = 1 # one"]),
        (
            "<h2 id=related-work>Related work</h2><h2 class=widget-title>w</h2>",
            ["Related work"],
        ),
        ("<div>" * 50_000 + "<li></li>" * 50_000 + "wide", ["wide"]),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table>", ["a", "b"]),
        ("<p>a<noscript><div>n</div></noscript> b<script>never closed", ["a b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a" + "<b " * 20_000, ["a"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_outline_extracts_main_blocks_with_browser_like_parsing(html, blocks):
    outline = Outline(html)
    assert [outline.blocks[index] for index in outline.main] == blocks


def unmarked(text: str, page_id: int = 0) -> str:
    """Build a page with no semantic markup identifying its article."""
    boilerplate = (
        f"<div id=x{page_id}><p>Welcome to the shop</p><p>Open all week</p></div>"
    )
    return (
        f"<body>{boilerplate}<div><p>{text}</p><div>Made by the team</div></div></body>"
    )


def test_removes_site_template_and_preserves_articles(spark):
    texts = [generate_text(seed, 40) for seed in range(12)] + [
        generate_text("long", 200_000)
    ]
    cases = [
        (f"http://A.test/{n}", unmarked(text, n), text) for n, text in enumerate(texts)
    ]
    # These blocks are not a template on a single-article site, however many URLs serve the article.
    full_text = "Welcome to the shop\n\nOpen all week\n\nné\n\nMade by the team"
    cases += [(f"http://b.test/{n}", unmarked("né", n), full_text) for n in range(12)]
    cases += [cases[0], (None, unmarked("né"), full_text), ("http://a.test/", None, "")]
    # Inside articles, a line on every page is removed, but one on half of the pages is kept.
    for n, text in enumerate(texts[:12]):
        blocks = [text, "A popular quotation"][: n % 2 + 1]
        html = f"<article><p>{'<p>'.join(blocks)}<p>Thanks for reading</article>"
        cases.append((f"http://c.test/{n}", html, "\n\n".join(blocks)))

    pages_df = create_df(spark, "url string, html string", [case[:2] for case in cases])
    pages_df = with_conflicting_columns(
        pages_df.selectExpr("*", "7 AS Text", "1 AS host")
    )
    records = collect_records(extract_main_text(pages_df))
    assert_equal_rows(
        [
            (row["url"], row["html"], row["text"], row["n_chars"], row["host"])
            for row in records
        ],
        [(*case, len(case[2]), 1) for case in cases],
    )
    assert all(map(keeps_clashing, records))


def test_detects_rotating_menus_outside_articles_as_template(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        boilerplate = f"<div><p>Menu {page_id % 20}<p>Seen {page_id} times</div>"
        return (
            "http://a.test/",
            f"{boilerplate}<article>{generate_text(page_id, 9)}</article>",
        )

    result_df = extract_main_text(
        create_df(spark, "url string, html string", map(make_page, range(40)))
    )
    expected = [(generate_text(page_id, 9), 3, 1) for page_id in range(40)]
    assert_rows(result_df.select("text", "n_blocks", "n_template_blocks"), expected)


def test_removes_section_menus_from_pages_without_semantic_markup(spark):
    def make_case(
        path: str, menu: str, include_quote: bool = False
    ) -> tuple[str, str, str]:
        blocks = [generate_text(path, 20), "A popular quotation"][: 1 + include_quote]
        html = f"<div>{menu}</div><div><p>{'<p>'.join(blocks)}</div>"
        return f"http://a.test/{path}", html, "\n\n".join(blocks)

    # No menu reaches 30% of the host's pages. Five rotate, and the rest are directory-specific.
    cases = [
        make_case(f"{n}", f"Menu {n % 5}", include_quote=n < 49) for n in range(250)
    ]
    cases += [make_case(f"en/topic{n % 5}/{n}", f"Topic {n % 5}") for n in range(50)]
    cases += [make_case(f"fr/{n}/", "Bienvenue") for n in range(10)]
    cases += [("http://b.test/fr/0/", "<div>Bienvenue</div>", "Bienvenue")]
    result_df = extract_main_text(
        create_df(spark, "url string, html string", [case[:2] for case in cases])
    )
    assert_rows(result_df.select("url", "html", "text"), cases)


def test_empty_input_returns_no_rows(spark):
    assert_rows(extract_main_text(create_df(spark, "url string, html string", [])), [])
