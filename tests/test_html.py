"""Test the HTML regex patterns against Python's built-in parser. All markup is synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import array, array_size, length, struct, transform

from bellsift.functions.html import (
    Element,
    get_attribute,
    insert_implied_end_tags,
    text_of,
    tidy,
    trimmed_text_of,
)
from bellsift.plans import pages as page_queries
from bellsift.sources.html_tables import extract_table_cells
from tests.support import brute_force, dom
from tests.support.compare import assert_same_rows, evaluate, create_df, collect_tuples
from tests.support.made_up import (
    DAY,
    make_exchange_cells,
    make_exchange_html,
    make_grid_html,
)

TEXTS = [
    "a",
    " b ",
    "\n",
    "c d",
    "&nbsp;",
    "&amp;lt;",
    "&lt;div&gt;",
    "&#x3c;p&#62;",
    "&eacute;",
    "\u2003",
    '"',
    "'",
    "⭐",
]
OPTIONAL_END_TAG = re.compile("(?i)</(?:td|th|tr|thead|tbody|tfoot|p)>")
INERT_MARKUP = [
    "<!-- <div> -->",
    "<!---->",
    "<script>'<div class=\"x\">'</script>",
    "<style>p > a {}</style>",
    "<br>",
]
ATTRIBUTES = [
    *(
        "",
        "",
        ' class="x"',
        " class='y x'",
        " CLASS=x",
        ' class="xx"',
        ' data-class="x"',
        ' hidden class = "x y"',
    ),
    *(
        ' title="<div>" class="x"',
        " title=' class=\"x\"'",
        ' title="<!--"',
        ' title="a>b<c"',
    ),
]


def random_markup(rng: random.Random, depth: int = 0) -> str:
    parts = []
    for _ in range(rng.randrange(5)):
        if depth < 4 and rng.random() < 0.5:
            name = rng.choice(["div", "div", "DIV", "divider", "p", "pre"])
            parts.append(
                f"<{name}{rng.choice(ATTRIBUTES)}>{random_markup(rng, depth + 1)}</{name}>"
            )
        else:
            parts.append(rng.choice(TEXTS + INERT_MARKUP))
    return "".join(parts)


def test_elements_and_text_match_reference_parser(spark):
    def parse_expected(page):
        tree = dom.parse(page, as_written=True)
        word_match = tree.first(
            "div", lambda attributes: "x" in attributes.get("class", "").split()
        )
        exact_match = tree.first(
            "div", lambda attributes: attributes.get("class") == "x"
        )
        return {
            "divs": [div.text() for div in tree.every("div")],
            "classes": [div.attributes.get("class") for div in tree.every("div")],
            "marked": word_match and word_match.trimmed_text(),
            "paragraph": (tree.first("p") or tree).trimmed_text(),
            "inner": exact_match
            and exact_match.first("p")
            and exact_match.first("p").text(),
            "has_exact": exact_match is not None,
            "exact": [
                div.text()
                for div in tree.every("div")
                if div.attributes.get("class") == "x"
            ],
        }

    page, div = tidy("value"), Element("div")
    extracted_col = struct(
        transform(div.every(page), text_of).alias("divs"),
        transform(
            div.opening_tags(page), lambda tag: get_attribute(tag, "class")
        ).alias("classes"),
        trimmed_text_of(div.where_word("class", "x").first(page)).alias("marked"),
        trimmed_text_of(Element("p").first_or_whole(page)).alias("paragraph"),
        text_of(Element("p").first(div.where("class", "x").first(page))).alias("inner"),
        div.where("class", "x").occurs_in(page).alias("has_exact"),
        transform(div.where("class", "x").every(page), text_of).alias("exact"),
    )
    rng = random.Random(7)
    pages = [random_markup(rng) for _ in range(600)]
    assert evaluate(spark, extracted_col, pages) == {
        page: parse_expected(page) for page in pages
    }


def test_entities_are_decoded_exactly_once(spark):
    pages = [
        "&amp;amp;",
        "&#38;lt;",
        "&AMP;gt;",
        "&#x1F600;&#128512;",
        "&#150;",
        "&#0;&#xD800;&#99999999999;",
        "&star;",
    ]
    pages += [
        "&apos;&#39;&quot;",
        "&unknown;",
        "AT&T; a & b &",
        "&&amp;&",
        "&amp;nbsp;",
        "&#0000065;",
        "",
        "1 < 2 > 0",
    ]
    assert evaluate(spark, text_of(tidy("value")), pages) == {
        page: html.unescape(page) for page in pages
    }


def make_nested_markup(name, depth, text):
    return f"<{name}>" * depth + text + f"</{name}>" * depth


def test_deeply_nested_pages_are_fully_parsed(spark, land):
    def make_screener_page(depth):
        page = make_grid_html(
            [["AAAAA", make_nested_markup("div", depth, "12") + "50"]]
        )
        return {
            "html": page.replace(
                "<label>", make_nested_markup("div", depth, "") + "<label>"
            )
        }

    def make_exchange_page(depth):
        page = make_exchange_html(
            [make_exchange_cells()],
            month=make_nested_markup("div", depth, "Sep") + " 2025",
        )
        return {
            "html": page.replace(
                "Kode Saham", make_nested_markup("span", depth, "Ko") + "de Saham"
            )
        }

    depths = (33, 200, 2000)
    data_dir = land(
        screener_pages=list(map(make_screener_page, depths)),
        exchange_pages=list(map(make_exchange_page, depths)),
    )
    assert (
        collect_tuples(page_queries.screener_grid_scan(spark, data_dir), "price")
        == [("1250",)] * 3
    )
    assert (
        collect_tuples(page_queries.screener_page_date(spark, data_dir), "run_date")
        == [(DAY,)] * 3
    )
    assert (
        collect_tuples(
            page_queries.exchange_calendar_check(spark, data_dir), "calendar_text"
        )
        == [("Sep 2025",)] * 3
    )
    assert (
        collect_tuples(page_queries.exchange_page_check(spark, data_dir), "verdict")
        == [("ok",)] * 3
    )
    assert (
        collect_tuples(page_queries.exchange_table_scan(spark, data_dir), "kode_saham")
        == [("AAAAA",)] * 3
    )


def test_element_ends_at_matching_closing_tag(spark):
    page = f"<div>{make_nested_markup('div', 50_000, 'deep')} end</div> outside"
    assert evaluate(
        spark, text_of(Element("div").first(tidy("value"))), [page, None]
    ) == {page: "deep end", None: None}


def test_large_page_is_fully_parsed(spark):
    num_rows = 100_000
    whitespace = " " * 200_000
    image = f'<img alt=">" src="{"A" * 1_000_000}">'
    page = f"<table>{image}{whitespace}x{'<tr><td>&nbsp;1</td><!----></tr>' * num_rows}</table>"
    table = Element("table").first(tidy("value"))
    sizes = array(
        array_size(Element("tr").every(table)), length(trimmed_text_of(table))
    )
    assert evaluate(spark, sizes, [page])[page] == [num_rows, num_rows + 1]


def random_table(rng: random.Random, depth: int = 0) -> str:
    """Generate a table with explicit end tags whose cells contain text, paragraphs, blocks and nested tables."""

    def concat_random(*generators):
        return "".join(rng.choice(generators)() for _ in range(rng.randrange(4)))

    def make_element(tag_names, content):
        name = rng.choice(tag_names.split())
        return f"<{name}{rng.choice(ATTRIBUTES)}>{content}</{name}>"

    def make_text():
        return concat_random(
            lambda: rng.choice(TEXTS + INERT_MARKUP),
            lambda: make_element("a b time", "inline"),
        )

    def make_paragraph():
        return make_element("p P", make_text())

    def make_blocks():
        table_generators = [lambda: random_table(rng, depth + 1)] if depth < 2 else []
        return concat_random(
            make_paragraph,
            make_paragraph,
            lambda: make_element("div", make_text() + concat_random(make_paragraph)),
            *table_generators,
        )

    def make_row():
        return make_element(
            "tr TR",
            concat_random(
                lambda: make_element("td td th TD", make_text() + make_blocks())
            ),
        )

    return make_element(
        "table",
        concat_random(make_row)
        + concat_random(
            lambda: make_element("thead tbody tfoot", concat_random(make_row))
        ),
    )


def test_table_parsing_is_unaffected_by_omitted_optional_end_tags(spark):
    rng = random.Random(11)
    tag_names = ("thead", "tbody", "tr", "td", "th", "p")
    full_pages = [random_table(rng) + "between" + random_table(rng) for _ in range(90)]
    drop_rates = [i % 3 / 2 for i in range(len(full_pages))]
    stripped_pages = [
        OPTIONAL_END_TAG.sub(lambda tag: tag[0] * (rng.random() >= rate), page)
        for page, rate in zip(full_pages, drop_rates)
    ]

    pages_df = create_df(
        spark,
        "page_id int, html string",
        [*enumerate(stripped_pages), (-1, None), (-2, "<p>no table")],
    )
    expected_cells = [
        {"page_id": n, **cell}
        for n, page in enumerate(full_pages)
        for cell in brute_force.table_cells(page)
    ]
    assert_same_rows(extract_table_cells(pages_df, "page_id"), expected_cells)
    normalized_html = insert_implied_end_tags(tidy("value"))
    texts = array(
        *(
            transform(Element(name).every(normalized_html), trimmed_text_of)
            for name in tag_names
        )
    )
    expected_texts = (
        [
            [node.trimmed_text() for node in dom.parse(page).every(name)]
            for name in tag_names
        ]
        for page in full_pages
    )
    assert evaluate(spark, texts, stripped_pages) == dict(
        zip(stripped_pages, expected_texts)
    )


def test_sample_pages_yield_same_rows_without_optional_end_tags(
    spark, sample_dir, land
):
    def read_without_end_tags(name):
        pages = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        return [
            page | {"html": page["html"] and OPTIONAL_END_TAG.sub("", page["html"])}
            for page in pages
        ]

    data_dir = land(
        **{
            name: read_without_end_tags(name)
            for name in ("screener_pages", "exchange_pages")
        }
    )
    assert_same_rows(
        page_queries.screener_grid_scan(spark, data_dir),
        brute_force.screener_grid_scan(sample_dir),
    )
    assert_same_rows(
        page_queries.exchange_table_scan(spark, data_dir),
        brute_force.exchange_table_scan(sample_dir),
    )
