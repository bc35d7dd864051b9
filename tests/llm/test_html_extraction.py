"""Tests for exact sum-product inference, model generalization and full article extraction. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import random_text, with_dirty_rows
from tests.support import create_df, collect_rows
from tillworks.llm.corpus import read_corpus_table
from tillworks.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    fit_content_model,
)
from tillworks.llm.html_trees import TEXT, parse_pages
from tillworks.llm.queries import page_texts
from tillworks.llm.tree_model import Forest, TreeModel

PAGES_SCHEMA = "page_id bigint, html string, main_text string"

LAYOUTS = [
    "<header><h1>{site}</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='ad'>{junk}</div><section id=comments><article><p>{comment}</article></section></article>"
    "<aside><h3>{site}</h3><p>{junk}</aside></main><footer><p>{junk}</footer>",
    "<div id=top>{links}</div><div class='cookie-notice'>{junk}<button>OK</button></div><div class='wrap has-sidebar'>"
    "<div class=post><h1>{title}</h1>{body}</div><div class=sideBar widget>{links}</div></div>"
    "<div class=commentList><div><p>{junk}</div></div><div id=footer>{junk}</div>",
    "<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<td><ul><li>{links}</ul></table></form><div>{site}</div>",
    "<div class=a><div class=b>{links}</div><div class=c><h1>{title}</h1>{body}</div>"
    "<div class=d><p>{junk}</div></div>",
    "<nav>{links}</nav><main><h1>{title}</h1><div>{body}</div><form><label>{junk}</label></form></main><p>{junk}",
]


def made_up_page(number: int) -> tuple[int, str, str]:
    rng = random.Random(number)
    title = random_text((number, "title"), 4)
    paragraphs = [random_text((number, n), rng.choice([2, 25, 60])) for n in range(5)]
    body = "<p>{}<p>{} <a href=x>more</a></p><h2>{}</h2><ul><li>{}<li>{}</ul>".format(
        *paragraphs
    )
    paragraphs[1] += " more"
    links = " ".join(f"<a href=/{n}>{random_text(n, 1)}</a>" for n in range(6))
    boilerplate = dict(
        site=random_text(number, 2),
        junk=random_text((number, "junk"), 12),
        comment=random_text((number, "comment"), 300),
    )
    page = LAYOUTS[number % len(LAYOUTS)].format(
        title=title, body=body, links=links, **boilerplate
    )
    return (
        number,
        f"<html><head><title>{title}</title></head><body>{page}",
        "\n\n".join([title, *paragraphs]),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    features = rng.normal(size=(9, 3))
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    labelings = np.array(list(product((0, 1), repeat=9)))
    children = np.flatnonzero(parents >= 0)
    edge_states = 2 * labelings[:, parents[children]] + labelings[:, children]
    probs = np.exp(
        labelings @ features @ model.weights
        + model.potentials.ravel()[edge_states].sum(axis=1)
    )
    probs /= probs.sum()

    marginals, edge_counts = model.marginals(Forest(parents, depths), features)
    assert marginals == pytest.approx(probs @ labelings)
    assert edge_counts.ravel() == pytest.approx(
        [probs @ (edge_states == state).sum(axis=1) for state in range(4)]
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp;lt; &#x1F600;&nbsp;&eacute;",
            ["ab c d", "e &lt; 😀 é"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></div></span>e", ["a", "b", "c", "d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- b --><![if x]>c<![CDATA[d]]>",
            ["ac"],
        ),
        ("<p hidden>a<p style='display: none'>b</p><p title='>'>1 < 2", ["1 < 2"]),
        ("<p>a<button>b</button><noscript><p>c</noscript>", ["a"]),
        ("<b>a<p>b</b> c</p>", ["a", "b c"]),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
    ],
)
def test_parses_text_blocks_from_malformed_and_edge_case_html(page, blocks):
    assert [node.text for node in parse_pages([page]) if node.tag == TEXT] == blocks


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    html_by_id = dict(
        collect_rows(read_corpus_table(spark, corpus_dir, "pages"), "page_id", "html")
    )
    extracted_rows = collect_rows(
        page_texts(spark, corpus_dir), "page_id", "text", "n_chars"
    )
    assert len(extracted_rows) == len(html_by_id)
    for page_id, text, n_chars in extracted_rows:
        fragments = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", html_by_id[page_id], re.DOTALL)[1],
        )
        assert text == "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        assert n_chars == len(text)


def test_model_trained_on_sample_pages_handles_other_layouts(spark, corpus_dir):
    model = fit_content_model(read_corpus_table(spark, corpus_dir, "pages"))
    extracted_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, map(made_up_page, range(50))), model
    )
    assert collect_rows(extracted_df.filter("text != main_text"), "page_id") == []


@pytest.mark.parametrize("label", ["main_text", None])
def test_training_from_zero_prior_generalizes_to_held_out_pages(spark, label):
    pages_df = create_df(spark, PAGES_SCHEMA, map(made_up_page, range(400)))
    zero_prior = TreeModel(PRIOR_MODEL.weights * 0, np.zeros((2, 2)))
    model = fit_content_model(
        pages_df.filter("page_id >= 100"),
        label=label,
        sample_pages=200,
        prior=zero_prior,
    )
    assert (
        extract_main_text(pages_df.filter("page_id < 100"), model)
        .filter("text = main_text")
        .count()
        >= 95
    )
    assert np.trace(model.potentials) > np.trace(model.potentials[::-1])


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = random_text("long", 50_000)
    expected = {
        None: "",
        "": "",
        "<nav><a href=x>Home</a></nav>": "",
        "<": "<",
        "plain text": "plain text",
    }
    expected |= {
        f"<article><p>{long_text}": long_text,
        f"<article>{'<div>' * 3000}deep": "deep",
    }
    expected |= {f"<article>{'<p></p>' * 500}<p>spaced": "spaced"}
    pages_df = with_dirty_rows(
        create_df(spark, PAGES_SCHEMA, enumerate(expected)), "page_id"
    )
    extracted_df = extract_main_text(pages_df, fit_content_model(pages_df))
    assert collect_rows(extracted_df.orderBy("page_id"), "html", "text") == list(
        expected.items()
    )
    assert fit_content_model(pages_df.limit(0)) is PRIOR_MODEL
    assert extract_main_text(pages_df.limit(0), PRIOR_MODEL).count() == 0
