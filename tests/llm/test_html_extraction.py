"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelkin.llm import queries
from reelkin.llm.html_extraction import (
    best_stretch,
    extract_main_text,
    fit_page_model,
    label_by_markup,
    extract_page_text,
)
from reelkin.llm.tables import read_table
from reelkin.operators.frames import create_literal_df
from tests.llm.corpus import words
from tests.support import assert_same_rows, read_rows

FIRST_PARAGRAPH = "The first paragraph tells the whole story at some length, so that it is clearly prose."
SECOND_PARAGRAPH = (
    "The second paragraph goes on with that story, and is about as long as the first."
)
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = "<ul>" + "<li><a href='/'>Some link</a></li>" * 8 + "</ul>"
PAGES = {
    "semantic": (
        f"""<head><title>Site</title><style>p{{}}</style><script>if (a<b) w("</p>")</script></head>
        <header><h1>Site name</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header><h1>Title</h1></header>
        <p>{FIRST_PARAGRAPH}</p><aside>{SECOND_PARAGRAPH}</aside><div class="box ad-slot"><p>Buy this now</p></div><p>{SECOND_PARAGRAPH}</p>
        <footer>Filed under stories</footer></article><section id="comments"><article><p>{FIRST_PARAGRAPH * 9}</p></article>
        </section></main><form><label>Your name</label><textarea>Text</textarea></form><footer>{FIRST_PARAGRAPH}</footer>""",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "anonymous boxes": (
        f"<div><div>Site</div><div>{LINK_LIST_HTML}</div></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>{LINK_LIST_HTML}</div>By us",
        ARTICLE_TEXT,
    ),
    "wrapped in a form": (
        f"<body class=sidebar><form><nav>{LINK_LIST_HTML}<main><p>{FIRST_PARAGRAPH}</p></main></form>",
        FIRST_PARAGRAPH,
    ),
    "wrapped like a sidebar": (
        f"""<div class="content-sidebar-wrap"><div class="widget Blog"><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></div>
        <div class=sidebar><p>{FIRST_PARAGRAPH * 5}</p><article>A teaser</article></div></div>""",
        ARTICLE_TEXT,
    ),
    "plain boxes in a form": (
        f"<form><div>{LINK_LIST_HTML}</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><label>Find",
        ARTICLE_TEXT,
    ),
    "anchors named like zones": (
        f"<article><section id=social-impact><p>{FIRST_PARAGRAPH}</section><h2 id=related-work>Related</h2><p>{SECOND_PARAGRAPH}</article>",
        f"{FIRST_PARAGRAPH}\nRelated\n{SECOND_PARAGRAPH}",
    ),
    "a gallery": (
        f"<p>{FIRST_PARAGRAPH}</p>{'<div> <div><a href=x><img src=x></a></div> </div>' * 60}<p>{SECOND_PARAGRAPH}</p>",
        ARTICLE_TEXT,
    ),
    "comments in camel case": (
        f"<div><p>{FIRST_PARAGRAPH}</p><ol class=commentList><li>{SECOND_PARAGRAPH * 3}</ol></div>",
        FIRST_PARAGRAPH,
    ),
    "references and spaces": (
        "<p> Fish&nbsp;&amp;\n\t chips &lt;b&gt; un<B>eat</B>able &#233;&#x1F642; <a href='a>b'>here</a>, 1 < 2 </p>",
        "Fish & chips <b> uneatable é🙂 here, 1 < 2",
    ),
    "blocks": (
        f"<p>{FIRST_PARAGRAPH}<br>Next line</p><ul><li>One item<li>Two items</ul><blockquote>{SECOND_PARAGRAPH}</blockquote>",
        f"{FIRST_PARAGRAPH}\nNext line\nOne item\nTwo items\n{SECOND_PARAGRAPH}",
    ),
    "unseen": (
        f"<p>{FIRST_PARAGRAPH}<!-- <p>no</p> --></p><p hidden>no<p style='display: none'>no<p>{SECOND_PARAGRAPH}<script>no",
        ARTICLE_TEXT,
    ),
    "cut off": (f'</div></p><p>{FIRST_PARAGRAPH}</p><a href="', FIRST_PARAGRAPH),
    "a tie": ("<div><div>First</div></div><div><div>Second</div></div>", "First"),
    "only a menu": (
        f"<nav>{LINK_LIST_HTML}</nav><div class=cookie-notice>{FIRST_PARAGRAPH}</div>",
        "",
    ),
    "no markup": ("just text", "just text"),
    "deep and long": (
        "<div><b>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000 + "<a " * 20_000,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
}


@pytest.fixture(scope="module", params=["priors", "learnt"])
def model(request, spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    return fit_page_model(
        label_by_markup(pages_df if request.param == "learnt" else pages_df.limit(0))
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(model, name):
    page, expected = PAGES[name]
    assert extract_page_text(page, model) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[best_stretch(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )


def test_training_on_labelled_pages_corrects_priors(spark):
    rng, rows = random.Random(0), []
    for _ in range(220):
        teaser, *blocks = (" ".join(words(rng, n_words)) for n_words in (2, 30, 20))
        rows.append(
            (
                f"<table><tr><td>{teaser}</td></tr></table><p>{'<p>'.join(blocks)}",
                "\n".join(blocks),
            )
        )
    labelled_df = create_literal_df(
        spark,
        [*rows[:200], (None, "a"), ("<p>a", None)],
        "html string, main_text string",
    )
    prior_model = fit_page_model(labelled_df.limit(0))
    trained_model = fit_page_model(labelled_df)
    for page, main_text in rows[200:]:
        assert (
            extract_page_text(page, trained_model)
            == main_text
            != extract_page_text(page, prior_model)
        )


def test_mixed_layouts_require_max_subarray_and_trained_weights(spark, monkeypatch):
    layouts = [
        "<div><div>{0}</div></div><div><div>{1}</div></div><div><div>{0}</div></div>",
        "<table><tr><td>{0}</td></tr></table>{1}",
        "<div class=promo>{1}</div><div><div><div>{0}</div></div></div>",
        "{1}<dl><dt>{0}</dt></dl>",
    ]
    rng, rows = random.Random(1), []
    for layout in layouts * 60:
        boilerplate, *blocks = (
            " ".join(words(rng, n_words)) for n_words in (2, 30, 20)
        )
        rows.append(
            (
                layout.format(
                    boilerplate, "".join(f"<p>{block}</p>" for block in blocks)
                ),
                "\n".join(blocks),
            )
        )
    labelled_df = create_literal_df(spark, rows[:200], "html string, main_text string")
    prior_model = fit_page_model(labelled_df.limit(0))
    trained_model = fit_page_model(labelled_df)

    def count_correct(model) -> int:
        return sum(
            extract_page_text(page, model) == main_text
            for page, main_text in rows[200:]
        )

    assert count_correct(trained_model) == 40 and count_correct(prior_model) <= 10
    monkeypatch.setattr(
        "reelkin.llm.html_extraction.best_stretch", lambda scores: slice(None)
    )
    assert count_correct(trained_model) == 0


def generate_german_markup_pages(spark, n_pages: int, content_tag: str):
    """Generate labelled pages with German or misleading class and ID names, wrapping the main text in `content_tag`."""
    rng, rows = random.Random(content_tag), []
    for page_id in range(n_pages):
        advert, comment, *blocks = (
            " ".join(words(rng, n_words)) for n_words in (25, 90, 30, 20)
        )
        page = (
            f"<div class='kasten werbung'>{advert}</div><div class='kasten social-story'><{content_tag}><p>{blocks[0]}"
            f"<p>{blocks[1]}</{content_tag}></div><div class=kasten id=leserbrief-{page_id}><p>{comment}</div>"
        )
        rows.append((page_id, page, "\n".join(blocks)))
    return create_literal_df(spark, rows, "page_id long, html string, main_text string")


def test_learned_class_names_generalize_to_pages_without_article_tags(spark):
    model = fit_page_model(
        label_by_markup(generate_german_markup_pages(spark, 40, "article"))
    )
    assert model.names == {
        "werbung": True,
        "leserbrief-": True,
        "kasten": False,
        "social-story": False,
    }
    for _, page, main_text in generate_german_markup_pages(spark, 20, "div").collect():
        assert (
            extract_page_text(page, model)
            == main_text
            != extract_page_text(page, model._replace(names={}))
        )
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}<div class=Werbung>Jetzt kaufen</div><p>{SECOND_PARAGRAPH}",
            model,
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f"<div class=werbung><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article></div>",
            model,
        )
        == ARTICLE_TEXT
    )


def test_ignores_rare_class_names_and_respects_max_names(spark):
    assert fit_page_model(generate_german_markup_pages(spark, 9, "div")).names == {}
    assert (
        len(
            fit_page_model(
                generate_german_markup_pages(spark, 10, "div"), max_names=3
            ).names
        )
        == 3
    )


def test_labels_are_independent_of_class_names(spark):
    layout = f"<article><h1>Title</h1><div class={{0}}><p>{FIRST_PARAGRAPH}<div class={{1}}>Inset</div><p>{SECOND_PARAGRAPH}</div><nav>Next"
    rows = [
        (page_id, layout.format(*names))
        for page_id, names in enumerate([("body", "ad"), ("ad", "body"), ("x", "y")])
    ]
    labelled_df = label_by_markup(
        create_literal_df(
            spark, [*rows, (3, None), (4, "<p>Unmarked")], "page_id long, html string"
        )
    )
    assert_same_rows(
        labelled_df.drop("html"), [(f"Title\n{ARTICLE_TEXT}", "Inset")] * 3
    )


@pytest.mark.parametrize("n_comments", [1, 9])
def test_containers_inside_article_tags_keep_their_priors(spark, n_comments):
    page = (
        f"<article><p>{FIRST_PARAGRAPH}<div class=ad>Buy this now</div><p class=quote>So it goes.<p>{SECOND_PARAGRAPH}"
        f"<div class=comments>{'<p>A reader has this to say about the story.' * n_comments}</div></article>"
    )
    pages_df = create_literal_df(
        spark, [(page_id, page) for page_id in range(30)], "page_id long, html string"
    )
    model = fit_page_model(label_by_markup(pages_df))
    assert (
        model.names == {}
        and extract_page_text(page, model)
        == f"{FIRST_PARAGRAPH}\nSo it goes.\n{SECOND_PARAGRAPH}"
    )


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    extra_columns = dict.fromkeys(
        ["name", "seen", "kind", "unsure_text", "n_chars"], lit(7)
    )
    pages_df = generate_german_markup_pages(spark, 12, "article").withColumns(
        extra_columns
    )
    extracted_df = extract_main_text(
        pages_df, fit_page_model(label_by_markup(pages_df))
    )
    assert_same_rows(
        extracted_df,
        [
            tuple(row)
            for row in pages_df.drop("html").selectExpr("*", "main_text").collect()
        ],
    )


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    rows = [
        (1, "old", None),
        (2, None, ""),
        (None, "old", "<p>Text"),
        (None, "old", "<p>Text"),
    ]
    pages_df = create_literal_df(spark, rows, "page_id long, text string, html string")
    assert_same_rows(
        extract_main_text(pages_df, model),
        [(1, ""), (2, ""), (None, "Text"), (None, "Text")],
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_page_texts_query_returns_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
