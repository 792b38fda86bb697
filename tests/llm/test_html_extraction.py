"""Test main text extraction from pages with and without semantic markup for boilerplate."""

import html
import random
import re
from itertools import combinations, count

import pytest

from hemline.llm.dom import parse_html
from hemline.llm.html_extraction import extract_main_text
from hemline.llm.page_layout import layout_of
from hemline.llm.queries import page_texts
from hemline.llm.tree_matching import match, merge, build_wrapper
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows, read_table_rows

SCHEMA = "page_id long, url string, html string"
NOTICE = generate_text(random.Random(15), 150)

# Synthetic site layouts. Only the first uses semantic markup to identify its sections.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><div class="cookie-bar">{notice}
        </div><main><article><header><h1>{title}</h1><p>{teaser}</p></header>{paragraphs}<div
        class="ad">{teaser}</div></article><section id=comments>{comments}</section></main><aside>
        {teaser}</aside><form><label>Mail</label>{teaser}</form><footer>{teaser}</footer>""",
    "unnamed": """<div><div>{links}</div><div><p>{notice}</p></div></div><div><div><h1>{title}</h1>
        {paragraphs}<p>Thank you for reading.</p></div><div>{teaser}</div></div>
        <div>© Site</div>""",
    "obscured": """<div class=q>{links}</div><div class=w><h1>{title}</h1>
        <div class=e>{teaser}</div>
        <div class=r>{paragraphs}</div><div class=t><h3>Replies</h3>{comments}</div></div>
        <div class=z>{notice}</div>""",
    "tables": """<form><table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{notice}
        <tr><td>{teaser}</table></form>""",
}
# Synthetic layouts with misleading markup. Here the teaser, if present, ends the main text.
MISLEADING_LAYOUTS = {
    "open comments": '<article class="post comments-open"><h2>{title}</h2>{paragraphs}</article>',
    "sidebar frame": '<div class="content-sidebar-wrap"><h2>{title}</h2>{paragraphs}</div>',
    "page-wide form": "<form><div>{links}</div><div><h2>{title}</h2>{paragraphs}</div></form>",
    "section ids": """<article><h1>{title}</h1><section id=related-work>{paragraphs}</section>
        <section id=binary-search><h2 id=social-history>{teaser}</h2></section></article>""",
    "two divs": "<h1>{title}</h1><div class=a>{paragraphs}</div><div class=b><p>{teaser}</div>",
    "closing table": "<div><h1>{title}</h1>{paragraphs}<table><tr><td>{teaser}</table></div>",
    "comments within": "<article><h1>{title}</h1>{paragraphs}<div>{comments}</div></article>",
}
SITE_TEMPLATES = LAYOUTS | {
    name: f"<div>{{links}}</div>{body}<div>{{notice}}</div>"
    for name, body in MISLEADING_LAYOUTS.items()
}
TAGS = re.split("(?=<)", "".join(LAYOUTS.values()) + "<&#<!<a")


def page(rng, layout):
    """Generate a page with the given layout and return its HTML and expected main text."""
    title, *paragraphs = [generate_text(rng, n) for n in [5, *[40] * rng.randint(1, 5)]]
    comment_template = "<div class=y><div class=u>{}</div><p>{}</p></div>"
    comments = [
        comment_template.format(generate_text(rng, 1), generate_text(rng, 30))
        for _ in range(rng.randrange(8))
    ]
    teaser = generate_text(rng, 12)
    body = SITE_TEMPLATES[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}" for text in paragraphs),
        links="".join(
            f"<a href=/>{generate_text(rng, 2)}</a> " for _ in range(rng.randint(3, 60))
        ),
        comments="".join(comments),
        teaser=teaser,
        notice=NOTICE,
    )
    paragraphs += [teaser] * ("{teaser}" in MISLEADING_LAYOUTS.get(layout, ""))
    return f"<html><head><title>{title}</title><body>{body}", " ".join(
        [title, *paragraphs]
    )


def extract_texts_by_host(spark, *hosts, **options):
    """Return the extracted main text of each page, grouped by host."""
    urls = [f"//{n}.example" for n, pages in enumerate(hosts) for _ in pages]
    markups = (markup for pages in hosts for markup in pages)
    rows = [
        dict(zip(("page_id", "url", "html"), x)) for x in zip(count(), urls, markups)
    ]
    extracted_df = extract_main_text(frame(spark, SCHEMA, rows), **options).orderBy(
        "page_id"
    )
    texts = (row["text"] for row in collect_rows(extracted_df))
    return [[next(texts) for _ in pages] for pages in hosts]


@pytest.mark.parametrize("wrappers_per_merge", [4, 64])
def test_wrapper_separates_article_from_boilerplate(spark, wrappers_per_merge):
    rng = random.Random(16)
    sites = {name: [name] * 8 for name in SITE_TEMPLATES}
    sites |= {
        "mixed": [*LAYOUTS] * 8,
        "rare layout": ["semantic"] * 594 + ["unnamed"] * 6,
    }
    site_pages = {
        name: [page(rng, layout) for layout in layouts]
        for name, layouts in sites.items()
    }
    hosts = ([markup for markup, _ in pages] for pages in site_pages.values())
    actual = extract_texts_by_host(spark, *hosts, wrappers_per_merge=wrappers_per_merge)
    assert [
        name
        for name, texts in zip(site_pages, actual)
        if texts != [x for _, x in site_pages[name]]
    ] == []


def test_template_is_inferred_from_distinct_articles_not_duplicates(spark):
    single_page, _ = page(random.Random(17), "unnamed")
    markup, text = page(random.Random(18), "semantic")
    recrawls = [f"{markup}<div>visit {n}</div>" for n in range(6)]
    retitled = [
        f"<title>{title}</title><div><h1>{title}</h1><p>{NOTICE}" for title in "AB"
    ]
    (single_text,), recrawl_texts, retitled_texts = extract_texts_by_host(
        spark, [single_page], recrawls, retitled
    )
    assert "Thank you" in single_text or NOTICE in single_text
    assert recrawl_texts == [text] * 6
    assert retitled_texts == [f"A {NOTICE}", f"B {NOTICE}"]


def test_merge_aligns_trees_with_optional_nodes():
    ids = count()
    short, long = (
        build_wrapper(layout_of(parse_html(markup)[1]).shape(), ids)
        for extra in ("", "<div class=b>2</div>")
        for markup in [f"<div class=a>1</div>{extra}<div class=c><h1>3</h1><p>4</div>"]
    )
    (wrapper,), id_mapping = merge([short, long])
    assert [slot.name for slot in wrapper.children] == ["a", "b", "c"]
    assert [id_mapping.get(x.id, x.id) for x in long.children] == [
        x.id for x in wrapper.children
    ]


def test_tree_matching_has_maximum_weight():
    rng = random.Random(30)

    def random_tree(depth):
        children = [
            random_tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return [rng.choice("ddp"), rng.choice("ab"), children]

    def brute_force_max_weight(left, right):
        pairings = (
            zip(left_children, right_children)
            for size in range(len(left.children) + 1)
            for left_children in combinations(left.children, size)
            for right_children in combinations(right.children, size)
        )
        if left.kind != right.kind:
            return 0
        children_weight = max(
            sum(brute_force_max_weight(*pair) for pair in pairs) for pairs in pairings
        )
        return 1 + (left.name == right.name) + children_weight

    for _ in range(200):
        left, right = (build_wrapper(random_tree(2), count()) for _ in range(2))
        weight, pairs = match(left, right)
        assert (
            weight
            == brute_force_max_weight(left, right)
            == sum(1 + (a.name == b.name) for a, b in pairs)
        )


SINGLE_PAGE_CASES = [
    (
        "<p>a&amp;b &#233;&eacute; &lt;p&gt;\n\t c<b>d</b><br>e</p><p> f ",
        "a&b éé <p> cd e f",
    ),
    (
        '<script>x="</p>"</script><style>p{}</style><!-- no --><p>a<![x]><p hidden>no<p>b',
        "a b",
    ),
    (
        "<article>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</article>",
        "a b c d e f",
    ),
    (
        "<article><p>a <span class=ad>no <span>no</span> no</span>b<p>a b</article>",
        "a b a b",
    ),
    ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
    (
        "<div class='post comments-open'><h1>a</h1>b c d e</div><p class=ad>no",
        "a b c d e",
    ),
    ("only words", "only words"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<div class=a>tie one</div><div class=b>tie two</div>", "tie one"),
]


def test_parses_html_like_a_browser_and_tolerates_tag_soup(spark):
    rng = random.Random(31)
    malformed_sites = [
        ["".join(rng.choices(TAGS, k=rng.randrange(40))) for _ in "abc"]
        for _ in range(300)
    ]
    actual = extract_texts_by_host(
        spark, *([markup] for markup, _ in SINGLE_PAGE_CASES), *malformed_sites
    )
    assert actual[: len(SINGLE_PAGE_CASES)] == [[text] for _, text in SINGLE_PAGE_CASES]
    assert all(text == " ".join(text.split()) for texts in actual for text in texts)


def test_extracts_text_for_every_row_when_host_is_split(spark):
    rng = random.Random(19)
    cases = [
        (f"https://{x}.example/{n}", *page(rng, x)) for x in LAYOUTS for n in range(8)
    ]
    cases += [
        (f"HTTP://Unnamed.example:80/{n}", *page(rng, "unnamed")) for n in range(150)
    ]
    paragraphs = [generate_text(rng, 20) for _ in range(5000)]
    cases += [("http://long.example", "<p>".join(paragraphs), " ".join(paragraphs))]
    cases += [(None, *page(rng, "semantic")), ("no address", None, ""), ("", "", "")]
    rows = [
        dict(zip(("url", "html", "text"), x), page_id=n or None)
        for n, x in enumerate(cases)
    ]
    rows.append(rows[9])
    pages = add_conflicting_columns(
        frame(spark, SCHEMA, rows), "host", "tree", "text", "cohort"
    )
    expected = [
        {
            "page_id": x["page_id"],
            "url": x["url"],
            "text": x["text"],
            "n_chars": len(x["text"]),
        }
        for x in rows
    ]
    assert_same_rows(collect_rows(extract_main_text(pages)), expected)
    assert extract_main_text(frame(spark, SCHEMA, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, typical_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_table_rows(typical_dir, "pages")
    }
    assert {
        x["page_id"]: x["text"] for x in collect_rows(page_texts(spark, typical_dir))
    } == expected

    pages = read_table_rows(typical_dir, "pages")
    obfuscated = [
        row | {"html": re.sub(r'class="\w+"', 'class="xq"', row["html"])}
        for row in pages
    ]
    actual = collect_rows(extract_main_text(frame(spark, SCHEMA, obfuscated)))
    assert {row["page_id"]: row["text"] for row in actual} == expected
