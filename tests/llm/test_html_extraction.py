"""Tests for wrapper induction and article extraction.

All sites, pages and malformed markup are synthetic.
"""

import random
import re
from html import escape, unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linkloom.llm import queries
from linkloom.llm.html_extraction import extract_articles
from linkloom.llm.html_tokens import parse_page
from linkloom.llm.main_text import SlotStats, choose_slots
from linkloom.llm.wrappers import GROUP_OPEN, infer_wrappers
from tests.llm.corpus import prose, with_clashes
from tests.support import collect_by_key, collect_sorted, table

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Template placeholders: a menu, a static notice, a per-page advert, the article and reader comments.
TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{headline}</header>"
        "{body}<aside>{advert}</aside><footer>{notice}</footer></article>"
        "<section id=comments>{comments}</section></main><form><label>Mail</label></form>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div class=topNav>{menu}</div><div class=cookie-bar>"
        "{notice}</div><div class=post>{headline}<div class=post-body>{body}<span class=ad>{advert}"
        "</span></div></div><div class=sidebar>{advert}</div><div id=comments>{comments}</div>"
    ),
    "obscure": (
        "<div class=k1>{menu}</div><div class=k2><p>{notice}</p></div><div class=k3><div class=k4>"
        "{headline}{body}</div><div class=k5>{advert}</div><div class=k6>{comments}</div></div>"
    ),
    "bare": (
        "<div>{menu}</div><div>{advert}</div><div>{headline}{body}</div><div>{comments}</div>"
        "<div>{notice}</div>"
    ),
    "tabular": (
        "<table><tr><td colspan=3>{notice}<tr><td>{menu}<td>{headline}{body}<td>{advert}"
        "<tr><td>{comments}</table>"
    ),
    "flat": "{menu}<p>{notice}</p>{headline}{body}<p>{notice} Again.</p>",
}


def make_article(seed: int) -> tuple[str, str, list[str]]:
    """Return the headline HTML, body HTML and text blocks. Every fifth article is very short."""
    rng = random.Random(seed)
    blocks = [prose(seed, 5)]

    def add_block(num_words: int) -> str:
        blocks.append(f"{prose(rng.random(), num_words)} <&> é")
        first, *rest = escape(blocks[-1]).replace("é", "&eacute;").split()
        return f"\n <a href='/a>b'>{first}</a>\t<em>{'  '.join(rest)}</em> "

    builders = [
        lambda: f"<p>{add_block(40)}</p>",
        lambda: f"<p>{add_block(60)}<br>",
        lambda: f"<h2>{add_block(6)}</h2><p>{add_block(30)}</p>",
        lambda: f"<ul><li>{add_block(9)}<li>{add_block(9)}</ul>",
        lambda: f"<blockquote><p>{add_block(20)}</p></blockquote>",
        lambda: f"<table><tr><td>{add_block(8)}</td><td>{add_block(8)}</td></tr></table>",
    ]
    body = f"<p>{add_block(3 if seed % 5 == 0 else 50)}</p>"
    body += "".join(
        build() for build in rng.choices(builders, k=seed % 5 and rng.randrange(9))
    )
    return f"<h1>{blocks[0]}</h1>", body, blocks


def make_synthetic_page(template: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected main text."""
    rng, (headline, body, blocks) = random.Random(-seed), make_article(seed)
    links = (
        f"<li><a href=/{n}>{prose(n + seed, 2)}</a>" for n in range(rng.randint(1, 6))
    )
    comments = (
        f"<div><h4>{prose(n, 2)}</h4><p>{prose(rng.random(), 45)}</p></div>"
        for n in range(rng.randrange(7))
    )
    rendered = TEMPLATES[template].format(
        menu=f"<ul>{''.join(links)}</ul>",
        notice=prose(-1, 70),
        advert=rng.choice(["", prose(rng.random(), 25)]),
        headline=headline,
        body=body,
        comments="".join(comments),
    )
    head = "<title>T</title><style>p > a {}</style><script>say('<p>no</p>')</script><!-- <p>no -->"
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body>{rendered}</body>",
        "\n\n".join(blocks),
    )


def extract_block_texts(html: str) -> list[str]:
    return [text for _, text in parse_page(html).blocks]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "a < b <P>c<b>d</B> \n e<p>&lt;p>&nbsp;&amp;amp;&#233;",
            ["a < b", "cd e", "<p> &amp;é"],
        ),
        ("a<br>b<br> <br/>c<hr>d</div>e", ["a b", "c", "d", "e"]),
        ("<p title='x>y'>a<!-->b<script>'</p>'</script >c<a href='", ["abc"]),
        (
            "<div hidden><div>a</div>b</div>c<i style='DISPLAY: none'><i>d</i>e</i>",
            ["c"],
        ),
        (
            "<svg/>a<svg><svg></svg>b</svg><button>c</button><p><button>d</p>e",
            ["a", "e"],
        ),
        (f"a&#{'9' * 5000};&#{'0' * 5000}98;<!-- c", ["a\ufffdb"]),
        ("<div>" * 5000 + "a<p>b", ["a", "b"]),
    ],
    ids=range(7),
)
def test_parsing_matches_browser_behaviour(html, texts):
    assert extract_block_texts(html) == texts


def test_mismatches_become_optional_and_repeated_groups():
    def make_record(*parts: str) -> str:
        return f"<div><h3>a</h3><h4>b</h4><h5>c</h5>{''.join(parts)}</div>"

    pages = [
        f"<h1>A</h1><dl><dt>a<dd>b</dl>{make_record()}",
        f"<pre>new</pre><h1>B</h1><dl><dt>a<dd>b<dt>c<dd>d</dl>{make_record()}{make_record('<p>x')}",
        "<table><tr><td>another template",
    ]
    wrappers = infer_wrappers([parse_page(page).stream for page in pages])
    assert {page_index: str(wrapper) for page_index, wrapper in wrappers.items()} == {
        0: "( <pre #text > )? <h1 #text > <dl ( <dt #text > <dd #text > )+ > "
        "( <div <h3 #text > <h4 #text > <h5 #text > ( <p #text > )? > )+",
        2: "<table <tr <td #text > > >",
    }


def find_match_ends(term, tokens: list[str], starts: set[int]) -> set[int]:
    """Return the possible end positions of a match of ``term`` beginning at any of ``starts``."""

    def consume(token: str, positions: set[int]) -> set[int]:
        return {pos + 1 for pos in positions if tokens[pos : pos + 1] == [token]}

    def match_once(positions: set[int]) -> set[int]:
        if term.sources:
            return consume(term.label, positions)
        is_element = term.label not in ("", GROUP_OPEN)
        positions = consume(f"<{term.label}", positions) if is_element else positions
        for child in term.children:
            positions = (
                find_match_ends(child, tokens, positions) if positions else positions
            )
        return consume(">", positions) if is_element else positions

    ends = frontier = match_once(starts)
    while term.repeated and (frontier := match_once(frontier) - ends):
        ends = ends | frontier
    return ends | starts if term.optional else ends


def element_strategy(children):
    return st.tuples(st.sampled_from(["div", "section"]), children).map(
        lambda pair: [f"<{pair[0]}", *sum(pair[1], []), f"</{pair[0]}>"]
    )


ELEMENTS = st.recursive(
    element_strategy(st.just([["#text"]])),
    lambda child: element_strategy(st.lists(child, min_size=1, max_size=7)),
)


@settings(deadline=None, max_examples=150)
@given(st.lists(ELEMENTS, min_size=1, max_size=5))
def test_wrapper_matches_all_of_its_source_pages(pages):
    parsed_pages = [
        parse_page("".join(t + ">" * t[1:].isalpha() for t in page)) for page in pages
    ]
    wrappers = infer_wrappers([page.stream for page in parsed_pages]).values()
    wrapper_by_source = {
        source: w
        for w in wrappers
        for path in w.slot_paths()
        for source in path[-1].sources
    }
    assert set(wrapper_by_source) == {
        (n, slot) for n, page in enumerate(parsed_pages) for slot, _ in page.blocks
    }
    for page_index, page in enumerate(pages):
        tokens = [">" if token.startswith("</") else token for token in page]
        assert len(tokens) in find_match_ends(
            wrapper_by_source[page_index, 0], tokens, {0}
        )


HTML_FRAGMENTS = """<p> </p> <div> </div> <article> </article> <h1> </h1> <h2> <li> <td> <nav> </nav> <form>
    <header> </header> <section> <br> <a\thref=x> </a> <svg> <div\tclass=post> < word word word"""


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(re.split("[ \n]+", HTML_FRAGMENTS)), max_size=40),
    st.randoms(),
)
def test_choose_slots_classifies_every_slot_in_tag_soup(fragments, rng):
    page = parse_page("".join(fragments))
    slots = {slot for slot, _ in page.blocks}
    slot_stats = [
        SlotStats(*rng.choices([0, 1, 50], k=2), rng.random() < 0.3) for _ in slots
    ]
    assert len(choose_slots(page.stream, slot_stats)) == len(slots)


def make_synthetic_sites(pages_per_site: int) -> tuple[list[tuple], dict[int, str]]:
    sites = list(TEMPLATES) * pages_per_site
    pages = [make_synthetic_page(site, seed) for seed, site in enumerate(sites)]
    rows = [
        (n, f"https://{sites[n]}.example/{n}", html)
        for n, (html, _) in enumerate(pages)
    ]
    return rows, {n: text for n, (_, text) in enumerate(pages)}


def test_extracts_articles_with_or_without_semantic_markup():
    rows, expected = make_synthetic_sites(30)
    extraction = extract_articles(table(rows, PAGE_SCHEMA))
    assert collect_by_key(extraction.articles.drop("url")) == expected
    expected_counts = {f"{site}.example": 30 for site in TEMPLATES}
    assert (
        collect_by_key(extraction.wrappers.select("host", "pages")) == expected_counts
    )


def test_single_page_hosts_with_same_template_share_a_wrapper():
    pages = [make_synthetic_page("obscure", seed) for seed in range(60)]
    hosts = [f"lone{n:02}.example" for n in range(30)] + ["large.example"] * 30
    rows = [(n, f"https://{hosts[n]}/{n}", html) for n, (html, _) in enumerate(pages)]
    extraction = extract_articles(table(rows, PAGE_SCHEMA))
    assert collect_by_key(extraction.articles.drop("url")) == {
        n: text for n, (_, text) in enumerate(pages)
    }
    page_counts = collect_by_key(extraction.wrappers.select("host", "pages"))
    assert page_counts == {"lone00.example": 30, "large.example": 30}


def test_skewed_host_is_aligned_in_cohorts(as_if_large):
    rows, expected = make_synthetic_sites(50)
    rows += [(n, *rows[2][1:]) for n in range(1000, 1150)]
    extraction = extract_articles(table(rows, PAGE_SCHEMA), cohort_bytes=25_000)
    expected |= dict.fromkeys(range(1000, 1150), expected[2])
    assert collect_by_key(extraction.articles.drop("url")) == expected
    assert extraction.wrappers.count() > len(TEMPLATES)


def test_handles_nulls_duplicates_ties_and_very_long_pages():
    paragraphs = [prose(n, 30) for n in range(20_000)]
    single_page_sites = {
        site: make_synthetic_page(site, 1) for site in ("semantic", "named", "obscure")
    }
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "Only <i>text</i>.", "Only text."),
        (3, None, "Only <i>text</i>.", "Only text."),
        (4, "b", "<nav>Home</nav><article></article><div>Left over</div>", ""),
        (5, "c", "<div class=x><p>One</p></div><div class=y><p>Two</p></div>", "One"),
        (6, "d", "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        *((7, site, *page) for site, page in sorted(single_page_sites.items())),
        (None, "e", "<footer>All there is</footer>", ""),
    ]
    pages_df = with_clashes(table([case[:3] for case in cases], PAGE_SCHEMA))
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "layout", "blocks"], lit(1))
    )
    assert collect_sorted(extract_articles(pages_df).articles) == [
        (*case[:2], case[3]) for case in cases
    ]


def test_empty_input_returns_no_rows():
    extraction = extract_articles(table([], PAGE_SCHEMA))
    assert extraction.articles.collect() == extraction.wrappers.collect() == []


def test_extracts_article_element_text_from_typical_pages(spark, data_dir):
    def extract_with_regex(html: str) -> tuple[str, int]:
        article_html = re.sub(
            "<b>|<br>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        return text, len(text)

    dataset_dir = f"{data_dir}/sf0.01"
    pages = collect_by_key(
        queries.read_corpus_table(spark, dataset_dir, "pages").select("page_id", "html")
    )
    actual = collect_by_key(queries.article_texts(spark, dataset_dir).drop("url"))
    assert actual == {
        page_id: extract_with_regex(html) for page_id, html in pages.items()
    }
