import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_list, get_physical_plan
from tillroll.llm import extraction, queries
from tillroll.llm.hashing import hash_words
from tillroll.llm.suffix_array import compute_repeat_frequencies, build_suffix_array
from tillroll.sources.datasets import load

PAGES_SCHEMA = "page_id long, url string, html string"
TOKEN_STREAMS = st.lists(
    st.lists(st.integers(100, 102), max_size=25), min_size=1, max_size=5
)


def extract_texts(spark, pages: list[tuple[str, str]], **settings) -> list[str]:
    rows = [
        (page_id, f"https://{host}.example.com/{page_id}", page)
        for page_id, (host, page) in enumerate(pages)
    ]
    return collect_list(
        extraction.extract_main_texts(
            make_df(spark, PAGES_SCHEMA, rows), **settings
        ).orderBy("page_id"),
        "text",
    )


def make_non_semantic_page(paragraphs: list[str], page_id: int) -> str:
    """Build a page where no tag or class name distinguishes the menu, rotating ad and footer from the content."""
    menu = "".join(
        f"<li><a href='/'>{item}</a>" for item in ("Home", "News", "About us")
    )
    text = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    footer = f"{generate_text(20, -9)} page {page_id}"
    return f"<ul>{menu}</ul><div class=a>{generate_text(9, -1 - page_id % 3)}</div><div class=b>{text}</div><div>{footer}</div>"


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@given(
    st.lists(
        st.lists(st.sampled_from([b" ", b"a", b"\0", b"\xff", b"abcdefg"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = zip(texts, hash_words(texts), strict=True)
    pairs = {
        pair
        for text, hashes in hashed
        for pair in zip(text.split(), hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TOKEN_STREAMS, st.integers(1, 5))
def test_repeat_frequencies_match_brute_force(streams, length):
    def count_streams(ngram: list[int]) -> int:
        return (
            sum(bytes(ngram) in bytes(stream) for stream in streams)
            if len(ngram) == length
            else 1
        )

    def get_max_frequency(stream: list[int], pos: int) -> int:
        return max(
            count_streams(stream[start : start + length])
            for start in range(max(pos - length + 1, 0), pos + 1)
        )

    actual = compute_repeat_frequencies(
        [np.array(stream, np.uint64) for stream in streams], length
    )
    assert [freqs.tolist() for freqs in actual] == [
        [get_max_frequency(stream, pos) for pos in range(len(stream))]
        for stream in streams
    ]


@pytest.mark.parametrize("section_pages", [1000, 40])
def test_repeat_detection_removes_boilerplate_but_keeps_duplicates_and_quotes(
    spark, section_pages
):
    articles = [
        [generate_text(40, seed), "Yes.", generate_text(30, 1000 + seed)]
        for seed in range(10, 130)
    ]
    articles += [articles[0], articles[0], [generate_text(50, 5000), articles[1][0]]]
    pages = [
        ("one", make_non_semantic_page(article, i))
        for i, article in enumerate(articles)
    ]
    pages.append(("other", f"<p>{generate_text(20, -9)}</p>"))
    assert extract_texts(spark, pages, section_pages=section_pages) == [
        *map("\n".join, articles),
        generate_text(20, -9),
    ]


@pytest.mark.parametrize("section_pages", [1000, 20, 1])
def test_removes_ad_shared_by_two_pages_regardless_of_section(spark, section_pages):
    articles = [generate_text(40, seed) for seed in range(60)]
    template = "<div class=a>{}</div><div class=b>{}</div>"
    pages = [
        ("one", template.format(generate_text(12, 1000 + i // 2), article))
        for i, article in enumerate(articles)
    ]
    other_host_pages = [("other", pages[0][1]), ("other", "")]
    expected = [*articles, *articles, f"{generate_text(12, 1000)}\n{articles[0]}", ""]
    assert (
        extract_texts(
            spark, [*pages, *pages, *other_host_pages], section_pages=section_pages
        )
        == expected
    )


def test_removes_frequent_ad_from_duplicate_article_in_single_page_section(spark):
    articles = [generate_text(40, seed) for seed in range(50)]
    template = "<div class=a>{}</div><div class=b>{}</div>"
    pages = [
        ("one", template.format(generate_text(12, 1000 + i % 2), article))
        for i, article in enumerate(articles)
    ]
    pages += [
        ("one", template.format(generate_text(12, 1001), article))
        for article in articles[:10:2]
    ]
    assert extract_texts(spark, pages, section_pages=1) == articles + articles[:10:2]


def test_removes_line_shared_by_all_articles_with_small_sections(spark):
    template = "<article><p>{}</p><p>Sign up for our weekly letter today.</p></article>"
    articles = [generate_text(30, seed) for seed in range(10)]
    assert (
        extract_texts(
            spark,
            [("one", template.format(article)) for article in articles],
            section_bytes=500,
        )
        == articles
    )


def test_results_are_independent_of_section_size(spark):
    rng = random.Random(1)

    def generate_page() -> str:
        divs = "".join(
            f"<div class={'x' * n}>{generate_text(9, rng.randrange(n**3) + 200 * n)}</div>"
            for n in range(1, 5)
        )
        tag = rng.choice(["article", "div"])
        return f"{divs}<{tag}><p>{generate_text(20, rng.randrange(30))}<p>{generate_text(8, 5000)}</{tag}>"

    pages = [(f"https://host{i % 3}.example.com/", generate_page()) for i in range(120)]
    pages += [*rng.choices(pages[:20], k=60), (pages[0][0], None), (pages[0][0], "")]
    df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    expected = collect_multiset(extraction.extract_main_texts(df))
    for section_pages in (1, 15):
        assert (
            collect_multiset(
                extraction.extract_main_texts(df, section_pages=section_pages)
            )
            == expected
        )


def test_section_shuffle_overhead_for_unique_text_is_under_four_bytes_per_word(
    spark, shuffled
):
    pages = [("one", f"<p>{generate_text(2000, seed)}</p>") for seed in range(40)]
    baseline_bytes = shuffled(lambda: extract_texts(spark, pages))
    assert (
        shuffled(lambda: extract_texts(spark, pages, section_pages=10)) - baseline_bytes
        < 4 * 40 * 2000
    )


def test_pages_are_parsed_once(spark, samples, capsys):
    texts_df = queries.page_texts(spark, str(samples / "sf0.01"))
    texts_df.collect()
    assert (
        get_physical_plan(texts_df, capsys)
        .partition("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_removes_line_shared_by_all_articles_of_a_host(spark):
    template = "<article><p>{}</p><p>Sign up for our weekly letter today.</p></article>"
    articles = [generate_text(30, seed) for seed in range(10)]
    assert (
        extract_texts(
            spark, [("one", template.format(article)) for article in articles]
        )
        == articles
    )


def test_extracts_by_markup_for_single_page_hosts(spark):
    cases = {
        """<head><title>T</title><style>p{}</style><script>a="</p>"</script></head><body class=has-sidebar>
        <header>Site</header><nav>Menu</nav><div id=cookieNotice>Cookies</div>
        <article><header><h1>A &amp; B</h1></header>
        <p><b>One\n  t<i>w</i>o<span class=ad>Buy</span>&#33;<br><p>&lt;p&gt; caf&eacute;<!-- no --><aside>More</aside>
        <form>Name</form><ul><li>x<li>y</ul><section class=comments><article>Nice</article></section></article>
        <div>Stray</div><footer>End""": "A & B\nOne two!\n<p> café\nx\ny",
        "<form><div class=sidebar>Links</div><main>Inside<p hidden>no</p></main></form>": "Inside",
        "plain</div> text < 3 <![if x]> &#"
        + "9" * 5000
        + ";": "plain\ntext < 3 \ufffd",
        "<div>" * 5000 + "deep" + "</span>" * 5000: "deep",
        "<nav>Only a menu</nav>": "",
    }
    assert extract_texts(
        spark, [(f"host{i}", page) for i, page in enumerate(cases)]
    ) == list(cases.values())


def test_extracts_text_for_every_edge_case_row(spark):
    texts = [text for text in EDGE_CASE_TEXTS if "<" not in (text or "")]
    rows = [(page_id or None, None, text) for page_id, text in enumerate(texts)] * 2
    result_df = extraction.extract_main_texts(
        with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, rows), "host text blocks section sections"
        )
    )
    normalized = [
        (page_id, " ".join((text or "").split())) for page_id, _, text in rows
    ]
    assert collect_multiset(
        result_df, "page_id", "text", "n_chars"
    ) == collect_multiset((page_id, text, len(text)) for page_id, text in normalized)


def test_extracts_articles_from_sample_pages(spark, samples):
    def extract_article(page: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    data_dir = str(samples / "sf0.01")
    expected = [
        (row.page_id, row.url, extract_article(row.html))
        for row in load(spark, data_dir, "pages").collect()
    ]
    assert collect_multiset(
        queries.page_texts(spark, data_dir), "page_id", "url", "text"
    ) == collect_multiset(expected)
