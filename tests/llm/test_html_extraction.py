"""Tests wrapper induction on synthetic sites and against the dataset's `<article>` elements."""

import html
import random
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest

from ordermill.llm import tree_matching
from ordermill.llm.dom import Node
from ordermill.llm.html_extraction import extract_main_text
from ordermill.llm.queries import page_texts
from ordermill.llm.wrappers import extract_site, match_trees
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows

SITE = range(12)


def article(n: int) -> list[str]:
    return [
        f"Story {n}",
        *(random_text(10 * n + part, 30) for part in range(1 + n % 3)),
    ]


def unmarked_page(n: int, article_id: int | None = None) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    headline, *paragraphs = article(n if article_id is None else article_id)
    return f"""<html><body>
        <div>The Daily Example, your source of examples since long ago</div>
        {"<section><h2>Sale ends soon</h2></section>" if n % 2 else ""}
        <div><ul><li><a href=/a>Topic {n}</a><li><a href=/b>Topic {n + 1}</a></ul></div>
        <div><h1>{headline}</h1>
            <div>Try product number {n % 3} today</div>
            <div><p>{"<p>".join(paragraphs)}<p>Thank you for reading.</div></div>
        <div>Served in {n} ms</div>"""


def test_tree_matching_preserves_order_and_ancestry():
    def make_tree(label, *children):
        return Node(label, list(children))

    first = make_tree(
        "r",
        make_tree("a", make_tree("x"), make_tree("y")),
        make_tree("b"),
        make_tree("c", make_tree("z")),
    )
    second = make_tree(
        "r",
        make_tree("b"),
        make_tree("a", make_tree("y"), make_tree("z")),
        make_tree("c"),
    )

    assert [a.label + b.label for a, b in match_trees(first, second)] == [
        "rr",
        "aa",
        "yy",
        "cc",
    ]
    assert match_trees(first, make_tree("other", first)) == []


def test_tree_matching_skips_wrapper_nodes_missing_from_page(monkeypatch):
    page = Node("r", [Node("a"), Node("b")])
    wrapper = Node(
        "r", [Node("a"), *(Node(f"once{n}") for n in range(1000)), Node("b")]
    )
    pair_children_spy = Mock(wraps=tree_matching._pair_children)
    monkeypatch.setattr(tree_matching, "_pair_children", pair_children_spy)

    assert [slot.label for slot, _ in match_trees(wrapper, page)] == ["r", "a", "b"]
    assert pair_children_spy.call_count == 1
    assert [child.label for child in pair_children_spy.call_args.args[0].children] == [
        "a",
        "b",
    ]


def naive_tree_match(first: Node, second: Node) -> list[tuple[Node, Node]]:
    """Return the node pairs found by unoptimized simple tree matching."""
    if first.label != second.label:
        return []
    row = [[]] * (len(second.children) + 1)
    for first_child in first.children:
        prev_row, row = row, [[]]
        for n, second_child in enumerate(second.children):
            candidate = prev_row[n] + naive_tree_match(first_child, second_child)
            row.append(max(row[n], prev_row[n + 1], candidate, key=len))
    return [(first, second), *row[-1]]


@pytest.mark.parametrize("labels", ["a", "ab", "abcdef"])
def test_tree_matching_agrees_with_naive_implementation(labels):
    rng = random.Random(labels)

    def make_random_tree():
        nodes = [Node("r")]
        max_parents = rng.choice([1, 3, 20, 200])
        for _ in range(rng.choice([5, 30, 120, 150])):
            rng.choice(nodes[:max_parents]).children.append(
                node := Node(rng.choice(labels))
            )
            nodes.append(node)
        return nodes[0]

    for first, second in ((make_random_tree(), make_random_tree()) for _ in range(300)):
        assert match_trees(first, second) == naive_tree_match(first, second)


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize("links", [3, 300])
@pytest.mark.parametrize(
    "opening",
    ["<nav>" + "<div><a href=/>Topic</a></div>" * 3000 + "</nav>", "<div>" * 3000],
    ids=["wide", "deep"],
)
def test_extracts_article_without_footer_from_large_dom(opening, links, container):
    def make_page(n):
        headline, *paragraphs = article(n)
        article_html = (
            f"<{container}><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</{container}>"
        )
        footer = " ".join(
            f"<a href=/{k}>Further story {n}.{k}</a>" for k in range(links)
        )
        return f"{opening}{article_html}<div>{footer}</div>{'<div></div>' * (n % 3)}"

    assert extract_site(map(make_page, SITE)) == ["\n\n".join(article(n)) for n in SITE]


def test_removes_static_and_rotating_boilerplate_and_keeps_content():
    texts = extract_site(unmarked_page(n) for n in SITE)

    assert texts == ["\n\n".join(article(n)) for n in SITE]
    assert "Thank you" in extract_site([unmarked_page(0)])[0]


def records(n: int, count: int, title: str) -> list[list[str]]:
    return [
        [f"{title} {n}.{k}", random_text(1000 + 10 * n + k, 60)] for k in range(count)
    ]


def render_items(items: list[list[str]]) -> str:
    return "".join(f"<div><h4>{title}</h4><p>{text}</div>" for title, text in items)


@pytest.mark.parametrize(
    "layout", ["{}<div>{}</div>", "{}{}", "<main>{}<div>{}</div></main>"]
)
def test_removes_unmarked_comments_even_when_longer_than_article(layout):
    articles = [
        f"<div><h1>{article(n)[0]}</h1><p>{'<p>'.join(article(n)[1:])}</div>"
        for n in SITE
    ]
    pages = [
        layout.format(articles[n], render_items(records(n, n % 5, "Reader")))
        for n in SITE
    ]
    assert extract_site(pages) == ["\n\n".join(article(n)) for n in SITE]


def test_sections_after_headline_and_byline_are_not_treated_as_comments():
    headers = [f"<div><h1>Story {n}</h1><p>By writer {n}</div>" for n in SITE]
    texts = extract_site(
        f"{headers[n]}<div>{render_items(records(n, 3, 'Part'))}</div>" for n in SITE
    )
    assert all(
        texts[n].endswith("\n\n".join(sum(records(n, 3, "Part"), []))) for n in SITE
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    article_ids = [0, 1, 2, *[5] * 30]
    pages = [
        f"<article><p>{'<p>'.join(article(n))}<p>Share this</article>"
        for n in article_ids
    ]
    assert extract_site(pages) == ["\n\n".join(article(n)) for n in article_ids]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;\n b&#233;&nbsp;<b>c</b>d<br>e<p>  <p>1 &lt; 2",
            "a & bé cd e\n\n1 < 2",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            "text",
        ),
        ("<header>h</header><nav>n</nav><p>text<aside>s</aside><footer>f", "text"),
        (
            "<div class='ad'>a</div><div id=cookie-notice>c</div><form><p>f</form><p>text",
            "text",
        ),
        (
            "<article><header><h1>head</h1></header>text</article><p>elsewhere",
            "head\n\ntext",
        ),
        (
            "<article><h2 id=related-work>text</h2><div id=comment-7>first!</div>",
            "text",
        ),
        ("<main>text</main><div id=comments><article>first!</article></div>", "text"),
        (
            "<form><div class='has-sidebar'><main><p>text<span class=ad>a</span></main>",
            "text",
        ),
        (
            "<form><article><h1>head</h1>text</article><div id=replies><article>no",
            "head\n\ntext",
        ),
        (
            "<p>the text</p><aside><article><h1>teaser</h1></article></aside>",
            "the text",
        ),
        (
            "<p hidden>h</p><p style='display: none'>h</p><p>text <button>b</button>",
            "text",
        ),
        (
            "<div class=hasSidebar>text<div id=sideBar>s</div><p class=commentList>c</div>",
            "text",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><span class=ad>a</span>",
            "x = 1 # one",
        ),
        ("<p>text</i></div><![odd]><?xml?><p", "text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_site([page])[0].removesuffix("<p") == text


def make_pages_df(spark, pages):
    ids, urls, sources = zip(*pages) if pages else ((), (), ())
    columns = {
        "page_id": pa.array(ids, pa.int64()),
        "url": pa.array(urls, pa.string()),
        "html": pa.array(sources, pa.string()),
        **{
            name: pa.array(urls, pa.string())
            for name in [*CONFLICTING_COLUMNS, "text", "cohort"]
        },
    }
    return spark.createDataFrame(pa.table(columns))


def test_handles_edge_cases_and_host_spanning_multiple_cohorts(spark):
    paragraphs = [random_text(n, 50) for n in range(3000)]
    cases = [
        *(
            (
                n,
                f"HTTP://user@News.test:80/{n}?q#f",
                unmarked_page(n),
                "\n\n".join(article(n)),
            )
            for n in range(150)
        ),
        (200, "https://a.test/", None, ""),
        (201, "https://a.test/", "", ""),
        (202, None, "<p>no url", "no url"),
        (202, None, "<p>no url", "no url"),
        (None, "not a url", "plain text", "plain text"),
        (
            203,
            "https://b.test",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]

    actual = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), cohort_pages=50
    )

    assert_same_rows(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize("dataset", ["medium", "large"])
def test_extracted_text_matches_dataset_article_elements(spark, folder):
    expected = []
    for page in read_rows(folder, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))

    assert_same_rows(page_texts(spark, folder), expected)
