import html
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tickvol.llm import queries
from tickvol.llm.html_blocks import Region, parse_page_blocks
from tickvol.llm.html_extraction import TemplateRules, extract_main_text
from tickvol.workspace import create_small_df

# All pages, hosts and reader comments in this module are synthetic.


def generate_paragraph(seed: int, n_words: int = 40) -> str:
    return " ".join(generate_text(seed, n_words).split())


def run_extraction(spark, rows, rules=TemplateRules()):
    pages = with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )
    return extract_main_text(pages, rules)


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a <b>b</b>c<br>d\n e<p>&lt;f&gt; &amp;amp; &#233;&#xE9;&nbsp;g",
            ["a bc d e", "<f> &amp; éé g"],
        ),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>x -->a",
            ["a"],
        ),
        ("<p title='a>b' x=\"c>d\">1 < 2 </nothing>e</p>tail", ["1 < 2 e", "tail"]),
        (
            "<p class=ad>buy<p>a<span class='share-bar'>like</span><button>go</button>b",
            ["ab"],
        ),
        ("<ul><li hidden>x<li>a<ul><li>b</ul>c</ul>", ["a", "b", "c"]),
        (
            "<div class='has-sidebar'><i><p>a</i>b</p></div><form><main>c</main>d</form>",
            ["ab", "c"],
        ),
        ("a<script>never closed", ["a"]),
        ("a" + "<x " * 50_000, ["a"]),
        ("<div>" * 20_000 + "a&#" + "9" * 5000 + ";", ["a�"]),
    ],
    ids=range(9),
)
def test_parses_visible_blocks(page, texts):
    assert [
        block.text
        for block in parse_page_blocks(page)
        if block.region > Region.FURNITURE
    ] == texts


@pytest.mark.parametrize("shard_bytes", [1 << 22, 60_000])
def test_detects_template_without_semantic_markup(spark, shard_bytes):
    def build_page(host, page_id, article):
        header = generate_paragraph(1000 + host, 12)
        footer = f"{generate_paragraph(2000 + host, 9)} visitor {page_id} {generate_paragraph(host, 8)}"
        return "".join(
            f"<div>{block}</div>" for block in ["Home", header, *article, footer, "Top"]
        )

    articles = [
        [f"Title {i}", generate_paragraph(10 + i), generate_paragraph(500 + i, 400)]
        for i in range(90)
    ]
    articles[6] = articles[3]
    # Template text from one host must be kept when an article on another host quotes it.
    articles[9] = [*articles[9], generate_paragraph(1001, 12), generate_paragraph(999)]
    rows = [
        (i, f"https://H{i % 3}.example:80/{i}", build_page(i % 3, i, article))
        for i, article in enumerate(articles)
    ]
    result = run_extraction(spark, rows, TemplateRules(shard_bytes=shard_bytes))
    expected = [(i, "\n".join(article), 0) for i, article in enumerate(articles)]
    assert_same_rows(result.select("page_id", "text", "n_marked_chars"), expected)


@pytest.mark.parametrize("shard_bytes", [1 << 22, 30_000, 5_000])
def test_template_coverage_matches_per_host_shingle_counts_at_any_shard_size(
    spark, shard_bytes
):
    # Passage k appears on k of a host's 100 pages, alone or with a few extra words. The template threshold is 5 pages.
    rng = random.Random(1)
    pages = [[generate_paragraph(100 + i, 60)] for i in range(103)]
    for k in range(2, 12):
        for i in rng.sample(range(100), k):
            pages[i].append(
                f"{generate_paragraph(k, 12)} {generate_paragraph(1000 * k + i, rng.choice([0, 3, 9]))}".strip()
            )
    pages[100] += [generate_paragraph(11, 12)]
    hosts = ["large"] * 100 + ["small"] * 3
    token_streams = [
        [
            (n, token)
            for n, block in enumerate(page)
            for token in ["<div>", *block.split()]
        ]
        for page in pages
    ]
    shingles = [
        [
            tuple(token for _, token in stream[pos : pos + 5])
            for pos in range(len(stream) - 4)
        ]
        for stream in token_streams
    ]
    page_counts = Counter(
        (host, shingle)
        for host, page_shingles in zip(hosts, shingles)
        for shingle in set(page_shingles)
    )

    def remove_template_blocks(host, page, stream, page_shingles):
        starts = [
            pos
            for pos, shingle in enumerate(page_shingles)
            if page_counts[host, shingle] >= {"large": 5, "small": 2}[host]
        ]
        covered = {pos + offset for pos in starts for offset in range(5)}
        n_covered = Counter(
            stream[pos][0] for pos in covered if stream[pos][1] != "<div>"
        )
        return "\n".join(
            block
            for index, block in enumerate(page)
            if n_covered[index] < 0.7 * len(block.split())
        )

    rows = [
        (i, hosts[i], "".join(f"<div>{block}</div>" for block in page))
        for i, page in enumerate(pages)
    ]
    result = run_extraction(spark, rows, TemplateRules(shard_bytes=shard_bytes))
    expected = [*map(remove_template_blocks, hosts, pages, token_streams, shingles)]
    assert sorted((row.page_id, row.text) for row in result.collect()) == [
        *enumerate(expected)
    ]
    assert (
        sum(generate_paragraph(4, 12) in text for text in expected)
        == 4
        > sum(generate_paragraph(5, 12) in text for text in expected)
    )
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        >= 2
    )


@pytest.mark.parametrize(
    "page",
    [
        "<p>Log in<div class='content-sidebar-wrap'><article>{}</article><div class='left-sidebar'>More</div></div>",
        "<article class='post comments-open'>{}<div class='comments-area'><article>First!</article></div></article>",
        "<form id='aspnetForm'><nav>Home</nav><article>{}<form>Your name</form></article></form>",
        "<form id='aspnetForm'><a href=/>Home</a><div>{}</div><div class='cookie-banner'>We use cookies</div></form>",
        "<div>{}</div><div id='comments'><article><h1>Me</h1><p>"
        + "I have more to say. " * 9
        + "</article></div>",
    ],
    ids=range(5),
)
def test_main_content_wrappers_are_not_boilerplate(page):
    blocks = [
        block
        for block in parse_page_blocks(page.format("<h2>Title</h2><p>The text."))
        if not block.only_links
    ]
    best_region = max(block.region for block in blocks)
    assert [
        block.text for block in blocks if block.region == best_region > Region.FURNITURE
    ] == ["Title", "The text."]


def test_keeps_article_text_with_boilerplate_like_ids_and_classes():
    page = """<article><h2 id="related-work">Related work</h2><section id="social-history"><p>Long ago.</section>
        <h2 id="navigation">Navigation</h2><p>See <a class="related">this study</a> now.<div class="ad">Buy</div>"""
    texts = [
        block.text
        for block in parse_page_blocks(page)
        if block.region == Region.ARTICLE
    ]
    assert texts == ["Related work", "Long ago.", "Navigation", "See this study now."]


def test_markup_separates_repeated_content_from_unique_boilerplate(spark):
    def build_page(page_id, body):
        return (
            f"<header>{generate_paragraph(page_id + 10)}</header><div class='ad'>{generate_paragraph(page_id + 20)}</div>"
            f"<article><header><h1>News {page_id}</h1></header><p>{body}<div>Tell your friends about this story</div>"
            f"<section id='comments'><article><p>{generate_paragraph(page_id + 30)}</article></section></article><p>{page_id}"
        )

    bodies = [generate_paragraph(1), generate_paragraph(1), generate_paragraph(2)]
    rows = [
        (i, f"http://a.example/{i}", build_page(i, body))
        for i, body in enumerate(bodies)
    ]
    expected = [(i, f"News {i}\n{body}") for i, body in enumerate(bodies)]
    assert_same_rows(run_extraction(spark, rows).select("page_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_paragraph(1, 700_000)
    duplicate_text = generate_paragraph(2)
    rows = [
        (1, None, "plain 😀"),
        (2, "::", None),
        (None, "", ""),
        (4, "http://long.example", f"<p>{long_text}"),
    ]
    rows += [(5, "http://twice.example", f"<div>{duplicate_text}</div>")] * 2
    texts = ["plain 😀", "", "", long_text, duplicate_text, duplicate_text]
    expected = [
        (page_id, url, text, len(text), 0, 0)
        for (page_id, url, _), text in zip(rows, texts)
    ]
    assert_same_rows(run_extraction(spark, rows), expected)
    assert run_extraction(spark, []).collect() == []


def get_articles_by_page(pages) -> dict[int, str]:
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    return {row.page_id: extract_article(row.html) for row in pages.collect()}


def test_page_texts_returns_article_text(spark, medium):
    expected = get_articles_by_page(queries.read(spark, medium, "pages"))
    assert_same_rows(
        queries.page_texts(spark, medium).select("page_id", "text"), expected.items()
    )


def test_kept_and_removed_chars_sum_to_visible_chars(spark, medium):
    result = (
        queries.page_texts(spark, medium)
        .join(queries.read(spark, medium, "pages"), "page_id")
        .collect()
    )
    for row in result:
        n_visible_chars = sum(len(block.text) for block in parse_page_blocks(row.html))
        assert (
            len(row.text.replace("\n", "")) + row.n_template_chars + row.n_marked_chars
            == n_visible_chars
        )
    assert any(row.n_template_chars for row in result) and any(
        row.n_marked_chars for row in result
    )
