"""Tests for main-text extraction on synthetic page layouts, and for the min-cut solver against brute force."""

import html
import random
import re
from itertools import product

from duesbook.llm import queries
from duesbook.llm.extraction import BlockModel, extract_main_text
from duesbook.llm.html_blocks import parse_blocks
from duesbook.llm.min_cut import solve_min_cut
from tests.llm.support import read_input_rows, generate_text, with_colliding_columns
from tests.support.rows import bag, make_df, physical_plan

PAGES_SCHEMA = "page_id long, html string"
BLOCKS = [
    "A title",
    generate_text(1),
    "Short.",
    generate_text(2, 90),
    "A heading",
    "An item",
    generate_text(3, 30),
]
ARTICLE = (
    "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><h2>{}</h2><ul><li>{}</ul><p>{}</p>".format(
        *BLOCKS
    )
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT_HTML = f"<p>{generate_text(4, 150)}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article><aside>{COMMENT_HTML}</aside></main>",
    f'<div id="top-menu">{LINKS}</div><div class="post has-sidebar">{ARTICLE}</div><div class="mySidebar">{COMMENT_HTML}',
    f"<div><div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>&copy; 2020 Someone</div></div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>We use cookies to count visits.</table>",
    f'<article>{ARTICLE}<section id="comments"><article class="content">{COMMENT_HTML * 4}</article></section></article>',
    f"<div>{ARTICLE}<h3>3 Comments</h3><div>{COMMENT_HTML * 3}</div>{COMMENT_HTML}</div>",
    f'<body class="sidebar-left"><form id="page"><div class="nav">{LINKS}</div><div>{ARTICLE}</div></form>',
    "<article>"
    + ARTICLE.replace(
        "<h2>",
        f'<div class="ad-slot">{COMMENT_HTML}</div><form>{COMMENT_HTML}</form><h2>',
    ),
    f'<ARTICLE>{ARTICLE}<div hidden>{COMMENT_HTML}</div><p style="display: none">x</p><svg><text>y</text></svg></ARTICLE>',
    f"<main><article>{ARTICLE}</article><div><p>{generate_text(6, 20)}</p></div></main><footer>{COMMENT_HTML}</footer>",
]


def run_extraction(spark, pages, **options):
    texts = dict(
        extract_main_text(
            make_df(spark, PAGES_SCHEMA, enumerate(pages)), **options
        ).collect()
    )
    return [texts[page_id] for page_id in range(len(pages))]


def test_extracts_article_from_every_layout(spark):
    assert [text.split("\n\n") for text in run_extraction(spark, LAYOUTS)] == [
        BLOCKS
    ] * len(LAYOUTS)


def test_edge_weights_override_low_confidence_classification(spark):
    page = f'<div><p>{generate_text(1)}</p><p><a href="/">A linked sentence.</a></p><p>{generate_text(2)}</p></div>'
    assert "linked" in run_extraction(spark, [page])[0]
    assert (
        "linked"
        not in run_extraction(
            spark, [page], model=BlockModel(adjacent=0, same_parent=0)
        )[0]
    )


def test_parses_markup_entities_and_whitespace():
    blocks_by_page = {
        "<p> a&amp;b\n &lt;p&gt;&nbsp;&#229;&#x1F600; <b>bo</b>ld<br>line</p>": [
            "a&b <p> å😀 bold line"
        ],
        "<title>t</title><script>s = '</p><p>'</script><style>p{}</style><!-- <p>c --><p>1 < 2": [
            "1 < 2"
        ],
        '<p title="a > b"><b>one<br><p>two</b> more</div></p>three': [
            "one",
            "two more",
            "three",
        ],
        'above<hr>below<a href="cut': ["above", "below"],
        "<![CDATA[x]]><?php y ?></ ><p>&#" + "9" * 5000 + ";": ["�"],
    }
    assert {
        page: [block[0] for block in parse_blocks(page)] for page in blocks_by_page
    } == blocks_by_page


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{generate_text(1)}</p>" * 20_000
    nested_page = "<div><i>" * 50_000 + generate_text(2)
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{LINKS}"),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, long_page),
        (5, nested_page),
    ]
    expected_texts = [
        "",
        "",
        "",
        generate_text(3),
        generate_text(3),
        "\n\n".join([generate_text(1)] * 20_000),
        generate_text(2),
    ]
    result = extract_main_text(
        with_colliding_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    assert bag(result) == bag((row[0], text) for row, text in zip(rows, expected_texts))
    assert extract_main_text(make_df(spark, PAGES_SCHEMA)).isEmpty()


def test_parser_handles_fuzzed_html():
    rng = random.Random(0)
    fragments = re.findall(r"<[^>]*>|[^<]{1,20}", "".join(LAYOUTS)) + list("<>\"'=&/")
    for _ in range(2000):
        assert all(
            text == text.strip() != ""
            for text, *_ in parse_blocks("".join(rng.choices(fragments, k=40)))
        )


def test_min_cut_returns_optimal_labelling_with_fewest_positives():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]

        def score_labels(labels):
            cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_weight, -sum(labels)

        assert tuple(solve_min_cut(gains, edges)) == max(
            product([False, True], repeat=7), key=score_labels
        )


def test_extracts_articles_from_sample_pages(spark, folders):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_input_rows(folders["medium"], "pages", "page_id", "url", "html")
    query = queries.page_texts
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert bag(query(spark, folders["medium"])) == bag(expected)
    assert "Exchange" not in physical_plan(query(spark, folders["medium"]))
