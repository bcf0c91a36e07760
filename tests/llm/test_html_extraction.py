"""Test wrapper induction on small synthetic sites with known article text."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.dom import match_trees, parse_page
from ordertide.llm.html_extraction import extract_main_text
from ordertide.llm.queries import run_html_extraction
from tests.compare import assert_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def assert_extracts(spark, pages):
    """Check the extracted text of each page, given as a (host, html, expected text) tuple."""
    rows = [
        (n, host and f"https://{host}/{n}", page)
        for n, (host, page, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    )
    assert_rows(
        result_df.drop("url"), [(n, text) for n, (_, _, text) in enumerate(pages)]
    )


def make_unlabelled_pages(rng, host, count):
    """Yield pages where no tag or class distinguishes the template from the article."""
    for n in range(count):
        title, paragraphs = generate_text(rng, 4), [
            generate_text(rng, 30) for _ in range(1 + n % 4)
        ]
        paragraphs.insert(1, "A line that every author likes.")
        page = f"""<body><div>{host} daily</div>{'<center>Sale today</center>' * (n % 3 == 0)}
            <div><h2>{title}</h2><div>{''.join(f'<p>{p}' for p in paragraphs)}</div>
            <div>Tell your friends</div></div><div><a href=/x>{generate_text(rng, 5)}</a></div>
            <div>Buy product {n % 2}</div><div>All rights reserved</div>"""
        yield host, page, " ".join([title, *paragraphs])


def test_learns_template_per_host(spark):
    pages = [
        *make_unlabelled_pages(Random(0), "a.example", 30),
        *make_unlabelled_pages(Random(1), "b.example", 9),
    ]
    single_page_site = (
        "c.example",
        "<div>All rights reserved</div>",
        "All rights reserved",
    )
    assert_extracts(spark, [*pages, single_page_site])


def test_excludes_unlabelled_comments_and_teasers_outside_content_container(spark):
    rng, pages = Random(4), []
    for n in range(12):
        title = generate_text(rng, 4)
        first = generate_text(rng, 5 + 40 * n)
        second = generate_text(rng, 20)
        comments = "".join(
            f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 9)}</div>"
            for _ in "ab"
        )
        page = f"""<form><div class="q sidebar-left"><div class=k><h1>{title}</h1></div>
            <div class=z><p>{first}</div><div class=x>{generate_text(rng, 8)}</div>
            <div class=z><p>{second}</div><div class=y>{comments}</div></div></form>"""
        pages.append(("a.example", page, f"{title} {first} {second}"))
    assert_extracts(spark, pages)


def test_duplicate_articles_are_not_treated_as_template(spark, no_broadcasts):
    pages = list(make_unlabelled_pages(Random(2), "a.example", 12))
    duplicates = [
        ("b.example", f"<nav>{n}</nav><p>Same words</p>", "Same words")
        for n in range(9)
    ]
    assert_extracts(spark, pages + pages[:1] * 100 + duplicates)


def test_removes_boilerplate_that_varies_between_pages(spark):
    rng, pages = Random(3), []
    for _ in range(6):
        body = generate_text(rng, 20)
        noise = generate_text(rng, 60)
        page = f"""<head><title>{noise}</title><script>x="</p><p>{noise}"</script></head>
            <body class="has-sidebar"><header>{noise}</header><div id=cookie-notice>{noise}</div>
            <main><article><header><h1>News</h1><span>{noise}</span></header><p>{body}</p>
            <div class="ad">{noise}</div><p hidden>{noise}</p><p class=tip>Like us</p></article>
            <section class="comments"><article>{noise}</article></section></main>
            <aside>{noise}</aside><form>{noise}</form><footer>{noise}</footer>"""
        pages.append(("a.example", page, f"News {body}"))
    assert_extracts(spark, pages)


def test_handles_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        "just  text\n": "just text",
        "<p>a &amp;lt; b&#x21; &copy; un<b>break</b>able<br>c</p>": "a &lt; b! © unbreakable c",
        "<p title='a>b'>1 < 2<!-- no --></p></div><P>cut <a hre": "1 < 2 cut",
        "<p>shown<![if x]><!-- never closed <p>hidden": "shown",
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        "<div>x" * 5000: " ".join("x" * 5000),
        "<div>x</div>" * 5000: " ".join("x" * 5000),
        "<p>y" + "<a " * 100_000: "y",
        "<p>" + "word " * 500_000: " ".join(["word"] * 500_000),
    }
    assert_extracts(
        spark, [(f"h{n}.example", *case) for n, case in enumerate(cases.items())]
    )


def test_handles_null_ids_null_urls_duplicate_rows_and_empty_input(spark):
    result_df = extract_main_text(
        table(spark, [(None, None, "<p>a")] * 2 + [(1, "?", "<p>b")], PAGES_SCHEMA)
    )
    assert_rows(result_df, [(None, None, "a"), (None, None, "a"), (1, "?", "b")])
    assert_rows(extract_main_text(table(spark, [], PAGES_SCHEMA)), [])


@pytest.mark.parametrize(
    "first, second, matching",
    [
        (
            "<div></div><div><h1></h1><p></div>",
            "<div><h1></h1><p></div>",
            {2: 1, 3: 2, 4: 3},
        ),
        ("<h1></h1><div><p></div>", "<div><p></div><h1></h1>", {2: 1, 3: 2}),
        ("<div><p></div>", "<section><p></section>", {}),
    ],
)
def test_tree_matching_is_weighted_ordered_and_top_down(first, second, matching):
    assert (
        match_trees(parse_page(first).layout, parse_page(second).layout)
        == {0: 0} | matching
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <nav> <b> </b> <a> x".split()
        )
    )
)
def test_parser_preserves_text_for_any_tag_nesting(fragments):
    page = parse_page("".join(fragments))
    assert sum(text.count("x") for _, text, _ in page.blocks) == fragments.count("x")


def test_extracts_articles_from_sample_pages(spark, large_shop_data):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = read_sample_rows(large_shop_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in rows
    ]
    assert_rows(run_html_extraction(spark, large_shop_data), expected)
