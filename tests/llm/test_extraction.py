"""All pages in this module, including their malformed markup, are synthetic test data."""

import html
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import jobs
from martloom.llm.extraction import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    extract_main_text,
    learn_weights,
    extract_page_text,
)
from martloom.llm.page_tokens import TokenKind
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    get_physical_plan,
    generate_text,
    collect_records,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><p>{motto}</p></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}</article>
        <section id="comments">{comments}</section></main><aside><p>{side}</p></aside><footer>{legal}</footer>""",
    "labelled": """<div class="page has-sidebar"><div id="cookieNotice"><p>{motto}</p></div><div class="top-menu">{menu}
        </div><div class="col"><h2>{title}</h2>{body}</div><div class="comment-list">{comments}</div>
        <div class="sidebar">{side}</div><div class="site_footer">{legal}</div></div>""",
    "unlabelled": """<div class="c1">{motto}</div><div class="c2">{menu}</div><div class="c3"><h1>{title}</h1>{body}
        </div><div class="c4">{comments}</div><div class="c5">{menu}<p>{side}</p></div><div class="c6">{legal}</div>""",
    "table": """<TABLE><TR><TD COLSPAN=2>{motto}<TR><TD>{menu}<TD><H1>{title}</H1>{body}<TR><TD>{legal}</TABLE>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 9)
    paragraphs = [
        random_text(60, 90),
        *(random_text(1, 70) for _ in range(rng.randint(0, 6))),
    ]
    rng.shuffle(paragraphs)
    parts = {name: random_text(5, 25) for name in ("motto", "side", "legal")}
    parts["menu"] = (
        "<ul>"
        + "".join(f'<li><a href="/{n}">{random_text(1, 3)}</a>' for n in range(6))
        + "</ul>"
    )
    parts["comments"] = "".join(
        f"<div><div>{random_text(1, 2)}</div><p>{random_text(10, 60)}</p></div>"
        for _ in range(seed % 8)
    )
    page = LAYOUTS[layout].format(
        title=title, body="".join(f"<p>{text}</p>" for text in paragraphs), **parts
    )
    return page, " ".join(" ".join([title, *paragraphs]).split())


def extract_article_text(page: str) -> str:
    article = re.sub(
        "<[^>]*>", " ", page[page.index("<article>") : page.index("</article>")]
    )
    return " ".join(html.unescape(article).split())


def strip_semantic_markup(page: str) -> str:
    return re.sub(r"<(/?)(article|div|footer|nav)\b[^>]*>", r"<\1div>", page).replace(
        "h1>", "p>"
    )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    spans = [
        (start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop, -1, -1)
    ]
    assert find_max_subarray(scores) == max(
        spans, key=lambda span: sum(scores[slice(*span)])
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#x1F600;&#233;&eacute;&nbsp;\n\t c &amp;lt; 1 < 2",
            "a&b <p> 😀éé c &lt; 1 < 2",
        ),
        (
            "<article>un<b>break</b>able<br>two<p>three</p></p>four</article>",
            "unbreakable two three four",
        ),
        (
            '<title>t</title><style>p{}</style><p>a<script>x="</p>b"</script><!-- <p>c</p> --> d',
            "a d",
        ),
        (
            """<p title="a > b" x='>'>text <a href=/x/>ends in a link</a>""",
            "text ends in a link",
        ),
        (
            "<article><p>a</p><div class='ad-slot'>buy it now</div><form>mail us</form><p>b</article>",
            "a b",
        ),
        (
            "<article><header><h1>Title</h1></header><p>a<footer>share this</footer></article>",
            "Title a",
        ),
        (
            "<article><p>a<ul><li><a>x</a><li><a>y</a><li><a>z</a></ul><ul><li>b<li>c</ul></article>",
            "a b c",
        ),
        (
            "<p>a <span hidden>x</span><span style='DISPLAY: none'>y</span><button>z</button>b",
            "a b",
        ),
        (
            "<form><nav>menu</nav><div class='sidebar-left'><h1>Title</h1><p>a b c</div></form>",
            "Title a b c",
        ),
        ("<form><div class='page-with-sidebar'><p>" + "a " * 101, "a " * 100 + "a"),
        ("<nav>never closed<main><p>a b</main>", "a b"),
        ("<pre><span class='comment'># kept</span></pre>", "# kept"),
        (
            "<article><p>short</article><div class='comments'><article><p>"
            + "long " * 99,
            "short",
        ),
        (
            "<div><div class=p>a b c d e f g h i j k l m</div><div class=p>n</div></div>",
            "a b c d e f g h i j k l m n",
        ),
        ("<nav><a>one</a></nav><footer>all furniture</footer>", ""),
        ("<div><p>one two</p></div><div><p>six ten</p></div>", "one two"),
        (
            "<p>a<script><!-- write('<script>x</script>'); y --></script> b<script><!--</script> c",
            "a b c",
        ),
        ("<article><p>a<div hidden=until-found><p>b</div></article>", "a b"),
        ("no markup at all", "no markup at all"),
        ("<p>cut off in a <a href='", "cut off in a"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
    ],
    ids=lambda value: value[:30],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


ARTICLE_TEXT = " ".join(["word"] * 60)


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post author-ad comments-open'><h2>Title</h2><p>{}</article><footer>x</footer>",
        "<div class='content-sidebar-wrap'><div class=content><h2>Title</h2><p>{}</div><div class=sidebar>x</div>",
        "<div id='main-nav-wrapper'><nav>x</nav><article><h2>Title</h2><p>{}</article></div>",
        "<div class=header><a>never closed</a><div class=content><h1>Title</h1><p>{}</div>",
        "<div aria-hidden=true><h1>Title</h1><p>{}</div><div role=dialog>x</div>",
        "<main><h1>Title</h1><article><p>{}</article><div><p>x y z</div></main>",
        "<div><h1><a>Title</a></h1><div class=share>x</div><div class='entry-content'><p>{}</div></div>",
        "<div><h1>The site</h1><article><h2>Title</h2><p>{}</article></div>",
        "<article><h1>Title</h1><div class='overflow-hidden hidden md:block'><p>{}</div></article>",
    ],
    ids=lambda page: page[:40],
)
def test_keeps_title_and_body_despite_misleading_markup(page):
    assert extract_page_text(page.format(ARTICLE_TEXT)) == f"Title {ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<div aria-hidden='true'>{}</div>",
        "<div aria-label='Advertisement'>{}</div>",
        "<div data-ad-slot=12>{}</div>",
        "<h2 class='sr-only'>{}</h2>",
        "<ol class=commentlist><li><p>{}</ol>",
        "<div id=sitefooter><p>{}</div>",
        "<fieldset><label>{}</label><input></fieldset>",
        "<section><h2>2 Comments</h2><article><h3>Ann</h3><p>{}</article></section>",
        "<section id=related-posts><h2>Related posts</h2><p>{}</section>",
        "<aside><article><h2>Teaser</h2><p>{}</article></aside>",
        "<div class=sidebar><h2>About us</h2><p>{}</div>",
    ],
    ids=lambda page: page[:40],
)
def test_removes_boilerplate_with_or_without_enclosing_article(furniture):
    furniture = furniture.format("other " * 60)
    assert (
        extract_page_text(
            f"<article><h1>Title</h1>{furniture}<p>{ARTICLE_TEXT}</article>"
        )
        == f"Title {ARTICLE_TEXT}"
    )
    assert extract_page_text(furniture) == ""


@pytest.mark.parametrize("heading", ["Related work", "Setting cookies"])
def test_heading_slug_id_does_not_mark_section_as_boilerplate(heading):
    section = f"<section id={heading.lower().replace(' ', '-')}><h2>{heading}</h2><p>more</section>"
    assert (
        extract_page_text(f"<article><p>{ARTICLE_TEXT}{section}</article>")
        == f"{ARTICLE_TEXT} {heading} more"
    )


def test_long_unsegmented_text_outscores_short_paragraph():
    assert (
        extract_page_text(f"<div><p>a b c</p></div><div><p>{'文' * 200}</p></div>")
        == "文" * 200
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"& x",
                *"<p <td <a </a <h1 </div <div <article <main <!-- &#".split(),
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<article>a", "<a ", "<a x='", "<!--", "</b>", "<span><p>a", "<", "&a"],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "label", ["a" * 100_000 + "1a", "A" * 100_000 + "a", "a1" * 100_000], ids=len
)
def test_pathological_class_names_parse_in_linear_time(label):
    start_time = time.process_time()
    assert extract_page_text(f"<div class={label}>text</div>") == "text"
    assert time.process_time() - start_time < 1


@pytest.fixture(scope="module")
def weights(spark):
    labelled_pages = [
        generate_page(layout, seed) for layout in LAYOUTS for seed in range(40)
    ]
    return learn_weights(
        table(spark, labelled_pages, "html string, known string"), label="known"
    )


def test_learned_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert (weights[:, : TokenKind.INLINE] > 0).all() and (
        weights[:, TokenKind.INLINE :] < 0
    ).all()
    assert not np.allclose(weights, INITIAL_WEIGHTS)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_held_out_exact_match_rate_per_layout(weights, layout):
    pages = [generate_page(layout, seed) for seed in range(100, 200)]
    assert (
        np.mean([extract_page_text(page, weights) == text for page, text in pages])
        >= 0.97
    )


def test_learned_weights_generalize_to_pages_without_semantic_markup(spark, data_root):
    pages_df = jobs.read_corpus_table(spark, str(data_root / "sf0.1"), "pages")
    learned_weights = learn_weights(pages_df.filter("page_id % 2 = 0"))
    held_out = [
        row["html"] for row in collect_records(pages_df.filter("page_id % 2 = 1"))
    ]

    def compute_error_rate(weights: np.ndarray) -> float:
        text_pairs = [
            (
                extract_page_text(strip_semantic_markup(page), weights),
                extract_article_text(page),
            )
            for page in held_out
        ]
        word_counts = [
            (Counter(actual.split()), Counter(expected.split()))
            for actual, expected in text_pairs
        ]
        return sum((a - b + (b - a)).total() for a, b in word_counts) / sum(
            expected.total() for _, expected in word_counts
        )

    assert compute_error_rate(learned_weights) < min(
        0.002, compute_error_rate(INITIAL_WEIGHTS) / 2
    )


def test_weights_are_partition_independent_and_use_defaults_without_training_data(
    spark,
):
    pages_df = table(
        spark,
        [(generate_page("semantic", seed)[0],) for seed in range(60)] + [(None,)],
        "html string",
    )
    assert np.array_equal(
        learn_weights(pages_df, sample_size=20),
        learn_weights(pages_df.repartition(7), sample_size=20),
    )
    for unlabelled_rows in ([], [(None,), ("<p>unmarked",)]):
        assert np.array_equal(
            learn_weights(table(spark, unlabelled_rows, "html string")), INITIAL_WEIGHTS
        )


def test_extraction_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", " \n"),
        *[(3, "u", "<p>😀\x00")] * 2,
    ]
    rows.append((4, "u", "<article><p>" + long_text.replace("\n", "<p>")))
    pages_df = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    extracted_df = extract_main_text(pages_df, learn_weights(pages_df))
    actual = collect_records(extracted_df)
    expected = [
        (1, "", 0),
        (None, "", 0),
        (2, "", 0),
        *[(3, "😀\x00", 2)] * 2,
        (4, long_text.replace("\n", " "), len(long_text)),
    ]
    assert to_multiset(actual, "page_id", "text", "n_chars") == Counter(expected)
    assert_extra_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0), INITIAL_WEIGHTS).count() == 0


def test_job_extracts_article_element_text(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = collect_records(jobs.read_corpus_table(spark, data_dir, "pages"))
    expected = Counter(
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    )
    assert (
        to_multiset(jobs.run_text_extraction(spark, data_dir), "page_id", "url", "text")
        == expected
    )
