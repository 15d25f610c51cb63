"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

from pyspark.sql import functions as F

from loadwright.llm import jobs
from loadwright.llm.html_extraction import PathRatioSettings, extract_main_text
from tests.llm.corpora import documents, generate_prose
from tests.support import assert_same_multiset, make_df, physical_plan, read_rows

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "World news", "Sport", "About us")
)
LAYOUTS = [
    """<header><h1>The Site</h1><nav><ul>{menu}</ul></nav></header><div class="cookie-notice"><p>{aside}</div>
    <main><article><header><h1>{title}</h1><p>By someone</header>{body}<div class="shareBar">Share this.</div></article>
    <section id="comments"><h2>Replies</h2>{comments}</section></main>
    <aside><p>{aside}</aside><footer>{aside}</footer>""",
    """<body class="has-sidebar"><form><div id="top-menu"><ul>{menu}</ul></div><div class="wrap"><div class="c1">
    <h1><a href="/self">{title}</a></h1><div class="txt">{body}<div class="ad-slot"><p>{aside}</div></div></div></div>
    <div id="sidebar">Elsewhere.</div></form>""",
    """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}<ul class="x">{menu}</ul></div>
    <div><h3>More</h3><p>{aside}</div><div>All rights reserved.</div>""",
    """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td><p>{aside}<tr><td>All rights reserved.</table>
    <div class="commentList">{comments}</div><form><label>Your name?</label><input><button>Send</button></form>""",
]
CASES = {
    "plain text, no markup": "plain text, no markup",
    "<p>a &amp;lt; b &copy &#x1F600; &nope; 1 < 2 AT&T": "a &lt; b © 😀 &nope; 1 < 2 AT&T",
    f"&#0000000065; &#{'9' * 5000};": "A �",
    "<p> one\n\ttwo&nbsp;<b>th</b>ree<br>four <br> <br/>five</p><p> </p><P>six": "one two three four\n\nfive\n\nsix",
    "<title>T</title><script>'<p>x</p>'</script><style>p{}</style><p title='a>b'>kept<!-- <p>no -->.": "kept.",
    "<p>a<span hidden>b</span><svg><title>c</title></svg>d<p style='display: none'>e<p>f<![if x]>g": "ad\n\nfg",
    "</div></p><b><p>one</b> two</i><ul><li>three<li>four</ul><div>five</div>": "one two\n\nthree\n\nfour\n\nfive",
    "<article><p>Cut off.</p><a href='x": "Cut off.",
    "<article><p>Cut off.</p><!-- never <b>closed": "Cut off.",
    f"<nav><ul>{MENU}</ul></nav><div class=ad>Buy it, now!</div><footer>All rights reserved.</footer>": "",
    f"<ul>{MENU}</ul>": "",
    "": "",
    None: "",
}


def extract_texts(pages, settings=PathRatioSettings()):
    extracted_df = extract_main_text(
        make_df("page_id int, html string", *enumerate(pages)), settings
    )
    return [
        row.text for row in extracted_df.orderBy("page_id").select("text").collect()
    ]


def made_up_page(seed):
    rng = random.Random(seed)

    def generate_text(min_words, max_words):
        return " ".join(
            generate_prose(rng.random(), rng.randint(min_words, max_words)).split()
        )

    blocks = [generate_text(3, 8), generate_text(50, 120), generate_text(30, 90)]
    body = f"<p>{blocks[1]}<p>{blocks[2]}</p>"
    templates = [
        "<p><em>{}</em></p>",
        "<h2>{}</h2>",
        "<ul><li>{}<li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    templates += [
        "<table><tr><td>{}<td>{}</table>",
        '<p><a href="/x">{}</a></p>',
        '<div class="box"><p>{}</p></div>',
    ]
    for template in rng.choices(templates, k=rng.randrange(6)):
        texts = [generate_text(1, 12) for _ in range(template.count("{}"))]
        blocks = blocks + texts
        body = body + template.format(*texts)
    comments = "".join(
        f"<article><b>Reader</b><p>{generate_text(20, 200)}</article>"
        for _ in range(rng.randrange(20))
    )
    parts = {
        "menu": MENU,
        "title": blocks[0],
        "body": body,
        "aside": generate_text(5, 20),
        "comments": comments,
    }
    return LAYOUTS[seed % len(LAYOUTS)].format(**parts), "\n\n".join(blocks)


def expected_article_text(page):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                for block in blocks
            ),
        )
    )


def test_handles_entities_whitespace_and_malformed_markup():
    assert dict(zip(CASES, extract_texts(CASES), strict=True)) == CASES


def test_extracts_exact_article_text_from_all_layouts():
    pages, articles = zip(*map(made_up_page, range(200)), strict=True)
    assert extract_texts(pages) == list(articles)


def test_smoothing_keeps_short_blocks_and_punctuation_distinguishes_prose_from_lists():
    prose_only = "One, two, three, four, five, six. Seven!"
    page = f"<div><h2>Hi</h2><p>{prose_only}</div><div><p>one two three four five six seven</div>"
    assert extract_texts([page]) == [f"Hi\n\n{prose_only}"]
    assert extract_texts([page], PathRatioSettings(smoothing=0)) == [prose_only]
    tied_page = "<div><p>tied</div><div><p>also</div><div><p>not</div>"
    assert extract_texts([tied_page], PathRatioSettings(threshold=1)) == [
        "tied\n\nalso"
    ]


def test_long_and_deeply_nested_pages_are_not_truncated():
    lines = [f"Line {number}." for number in range(20_000)]
    pages = [
        "<p>".join(["", *lines]),
        "<article>" + "<div><b>".join(lines),
        "<p>" + "x" * 3_000_000,
    ]
    assert extract_texts(pages) == ["\n\n".join(lines)] * 2 + ["x" * 3_000_000]


def test_handles_extra_columns_duplicate_rows_invalid_bytes_and_empty_input():
    pages_df = documents([(None, "old"), (None, "old")]).withColumn(
        "html", F.lit(b"<p>a\xffb").cast("string")
    )
    extracted_df = extract_main_text(pages_df)
    assert sorted(extracted_df.columns) == sorted(pages_df.columns)
    assert_same_multiset(
        extracted_df.select("doc_id", "text", "kind").collect(),
        [(None, "a�b", "kind")] * 2,
    )
    assert "Exchange" not in physical_plan(extracted_df) and extract_texts([]) == []


def test_job_on_sample_corpus(spark, sample_corpus):
    expected = [
        (page["page_id"], page["url"], expected_article_text(page["html"]))
        for page in read_rows(sample_corpus, "pages")
    ]
    assert_same_multiset(
        jobs.page_texts(spark, sample_corpus).collect(),
        [(*row, len(row[-1])) for row in expected],
    )


def test_path_ratios_extract_most_sample_articles_without_semantic_markup(
    sample_corpus,
):
    pages = [page["html"] for page in read_rows(sample_corpus, "pages")]
    class_by_tag = {
        "<nav>": "x",
        '<div class="ad">': "y",
        "<article>": "z",
        "<footer>": "w",
    }
    generic_pages = [
        re.sub(
            "|".join(class_by_tag),
            lambda tag: f"<div class={class_by_tag[tag[0]]}>",
            page,
        )
        for page in pages
    ]
    generic_pages = [
        re.sub("</(nav|article|footer)>", "</div>", page) for page in generic_pages
    ]
    actual = extract_texts(
        generic_pages, PathRatioSettings(landmark=1, headline=1, furniture=1)
    )
    exact_match_rate = sum(
        text == expected_article_text(page)
        for text, page in zip(actual, pages, strict=True)
    ) / len(pages)
    assert exact_match_rate > 0.9
