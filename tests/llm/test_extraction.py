"""Tests for HTML block splitting, LSTM gradients and text extraction from unseen pages."""

import html
import random
import re

import numpy as np
import pytest

from orbitmart.llm.block_labeller import (
    Features,
    compute_gradients,
    init_weights,
    compute_logits,
)
from orbitmart.llm.extraction import extract_main_text, train_block_labeller
from orbitmart.llm.html_blocks import split_blocks
from orbitmart.llm.page_layouts import generate_synthetic_example
from orbitmart.llm.queries import main_text, read_corpus_table
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_edge_case_documents,
    generate_text,
)

ARTICLE = [
    generate_text("title", 6),
    generate_text("one", 60),
    generate_text("heading", 3),
    generate_text("two", 45),
    "Short.",
]
BODY = "<h1>{}</h1><p>{}</p>@<h2>{}</h2><p>{}<p>{}</p>".format(*ARTICLE)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Jobs</a></ul>"
USER_COMMENT = f"<b>Sam</b> wrote:<p>{generate_text('remark', 50)}</p>"

# Synthetic pages with layouts that do not appear in the sample pages.
LAYOUTS = [
    f"""<header><h1>The Daily Example</h1><nav>{MENU}</nav></header><main><article>
    {BODY.replace("@", f"<aside>{generate_text('aside', 30)}</aside>")}</article>
    <section id="comments"><h3>2 comments</h3><article>{USER_COMMENT}</article></section></main>
    <form><label>Your address</label><button>Send</button></form><footer><p>© Example</footer>""",
    f"""<body class="has-sidebar"><div id="cookieNotice"><p>{generate_text("notice", 35)}</p></div>
    <div class="top-menu">{MENU}</div><div class="wrapper"><div class="post-content">
    {BODY.replace("@", f"<div class='ad-slot'><p>{generate_text('advert', 25)}</p></div>")}</div>
    <div class="comment-list"><div class="comment">{USER_COMMENT}</div></div>
    <div id="sidebar"><p>{generate_text("sidebar", 40)}</p></div></div><div id="footer">Imprint</div>""",
    f"<div>{MENU}</div><div>{BODY.replace('@', '')}</div><div><a href='/p'>Privacy terms</a></div>",
    f"""<form method="post"><nav>{MENU}</nav><article>{BODY.replace("@", "")}</article>
    <footer>{generate_text("footer", 20)}</footer></form>""",
    f"""<form method="post"><div id="menu">{MENU}</div><div id="content">{BODY.replace("@", "")}
    </div><div class="comments">{USER_COMMENT}</div><div id="footer">Imprint</div></form>""",
    f"""<nav>{MENU}</nav><div class="layout--with-sidebar noAds">
    <article class="post has-comments tag-cookies category-social">{BODY.replace("@", "")}</article>
    <div class="comments">{USER_COMMENT}</div><div class="sidebar">{generate_text("sidebar", 40)}</div></div>""",
    f"""<table><tr><td class="nav">{MENU}<td class="content">{BODY.replace("@", "")}
    <td class="ads">{generate_text("advert", 25)}<tr><td class="footer">{generate_text("footer", 12)}</table>""",
    f"""<nav>{MENU}</nav><article>
    {BODY.replace("@", f"<form><p>{generate_text('form', 25)}</p><button>Send</button></form>")}
    <div class="comments">{USER_COMMENT}</div></article>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_folder):
    return train_block_labeller(
        read_corpus_table(spark, sample_folder, "pages"), sample_pages=40
    )


def article_by_hand(page):
    article_html = page.split("<article>")[1].split("</article>")[0]
    parts = (
        re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>f<hr>g", ["a bc d e", "f", "g"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&nbsp;&am 1 < 2", ["<b> &amp; é &am 1 < 2"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->a",
            ["a"],
        ),
        ("<a title='>' href=\"x>y\">a</a></div></p>b", ["ab"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span>d<svg><text>e</text></svg>f",
            ["bdf"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg/>d<script>e",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 20_000 + "a" + "</span>" * 20_000 + '<a b="' * 20_000, ["a"]),
    ],
    ids=["inline", "references", "unshown", "stray", "hidden", "unclosed", "hostile"],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_blocks_record_dom_path_and_link_density():
    first, second = split_blocks("<nav id='mainMenu'><li><b><a>ab</a>cd<li>e</nav>")
    assert first.marks == second.marks == ("nav", ".main", ".menu", "li", ">li")
    assert (first.link_share, second.link_share) == (0.5, 0)
    assert (first.route, second.route) == ("-0+2", "-1+1")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layout_rng = random.Random(0)
    pages, labels = zip(
        *(
            generate_synthetic_example(generate_text(0, 200).split(), layout_rng)
            for _ in range(3)
        )
    )
    features, labels = Features.of(pages), np.concatenate(labels)
    weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in init_weights(rng).items()
    }

    def compute_loss(overrides):
        logits = compute_logits(weights | overrides, features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, features, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_diff = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert loss_diff == pytest.approx(2 * np.sum(gradient * delta), rel=1e-4), name


def test_block_logit_depends_on_preceding_and_following_blocks(labeller):
    middle = f"<p>{generate_text('middle', 10)}</p>"
    pages = [middle, "<nav>menu</nav>" + middle, middle + "<footer>end</footer>"]
    logits = compute_logits(labeller, Features.of(list(map(split_blocks, pages))))
    assert len({logits[0], logits[2], logits[3]}) == 3


def test_extracts_text_from_unseen_layouts_and_held_out_pages(
    spark, sample_folder, labeller
):
    sample_pages = [
        row.html for row in read_corpus_table(spark, sample_folder, "pages").collect()
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(LAYOUTS + sample_pages)), "page_id int, html string"
    )
    texts = [
        row.text for row in sorted(extract_main_text(pages_df, labeller).collect())
    ]
    assert [text.split("\n") for text in texts[: len(LAYOUTS)]] == [ARTICLE] * len(
        LAYOUTS
    )
    assert texts[len(LAYOUTS) :] == list(map(article_by_hand, sample_pages))


def test_sample_page_extraction_matches_reference(spark, sample_folder):
    expected = [
        (page_id, url, article_by_hand(page), len(article_by_hand(page)))
        for page_id, url, page in read_corpus_table(
            spark, sample_folder, "pages"
        ).collect()
    ]
    assert sorted(
        row[:4] for row in main_text(spark, sample_folder).collect()
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    html_expr = "concat('<article><p>', replace(text, '\\n', '<p>')) AS html"
    pages_df, empty_df = (
        make_edge_case_documents(spark, *args).selectExpr("*", html_expr)
        for args in ([], [[]])
    )
    labeller = train_block_labeller(empty_df)
    rows = assert_preserves_other_columns(extract_main_text(pages_df, labeller))
    assert {(row.text, row.n_chars) for row in rows if row.doc_id in (1, 2, 3)} == {
        ("", 0)
    }
    assert [row.n_kept_blocks for row in rows if row.doc_id == 8] == [1200]
    assert extract_main_text(empty_df, labeller).count() == 0
