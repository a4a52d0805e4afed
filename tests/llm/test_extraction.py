import html
import re
from itertools import product

import numpy as np
import pytest

from fleetlens.llm import cues
from fleetlens.llm.dom import parse_pages
from fleetlens.llm.extraction import extract_main_text, sum_product, train_content_model
from fleetlens.llm.layouts import generate_example_pages
from fleetlens.llm.queries import page_texts
from tests.llm.corpus import random_text, table, with_clashing_columns
from tests.support.tables import read_parquet_rows, values

PAGES = "page_id long, html string"
LABELLED = "html string, text string"
ONE = random_text(1, 60)
TWO = random_text(2, 45)
JUNK = random_text(3, 70)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nYes.\n{TWO}"
MENU_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Shop</a></ul>"
)
LAYOUTS = {
    "comments longer than the article": (
        f"<main><article>{BODY}<section id=comments>{200 * f'<article><p>{JUNK}</p></article>'}",
        TEXT,
    ),
    "furniture inside the article": (
        f"<article><div class='cookieNotice'>{JUNK}</div>{BODY}<aside><p>{JUNK}</aside>"
        f"<form><p>Your name<button>Send</button></form><p hidden>x<footer>Tags</footer></article>",
        TEXT,
    ),
    "named parts": (
        f"<div id=header>{MENU_HTML}</div><div class='page has-sidebar'><div class=post-body>"
        f"{BODY}</div><div class=sidebar><p>{JUNK}</div></div><div class=site-footer>© 2024</div>",
        TEXT,
    ),
    "no telling markup": (
        f"<div>{MENU_HTML}</div><div><div>{BODY}</div></div><div>© 2024 Us</div>",
        TEXT,
    ),
    "a form around the page": (
        f"<form><nav>{MENU_HTML}</nav><main>{BODY}</main><p>Imprint</form>",
        TEXT,
    ),
    "unmarked text beside the article": (
        f"<div><p>{JUNK}<p>{JUNK}</div><article>{BODY}</article>",
        TEXT,
    ),
    "lists, tables and links": (
        f"<article>{BODY}<ul><li>a<li><a href=x>b</a></ul>"
        f"<table>{300 * '<tr><td>1<td>2'}</table>end",
        TEXT + "\na\nb" + 300 * "\n1\n2" + "\nend",
    ),
    "references, white space and markup": (
        "<ARTICLE><P title='a>b'> x&nbsp;&lt;p&gt;\n\t&amp;amp; <B>un</b>cut<br>"
        "&#233;&#x1F4E6; 1 < 2"
        f"<!-- <p>no --><script>'</p>'</SCRIPT ><style>p{{}}</style>&#{5000 * '0'}33;</p>",
        "x <p> &amp; uncut é📦 1 < 2!",
    ),
    "nothing but furniture": (
        f"<title>T</title><nav>{MENU_HTML}</nav><footer>{JUNK}</footer>",
        "",
    ),
    "an article whose class names a topic": (
        f"<nav>{MENU_HTML}</nav><article class='post tag-social'>{BODY.replace('h1', 'h2')}</article>",
        TEXT,
    ),
    "sections whose ids name topics": (
        f"<article>{BODY}<section id=related-work><p>{JUNK}</section><div id=binary-search>"
        "<h2>Halving</h2><p>Go on.</div><section id=cookies><h2>Cookies</h2><p>Bake.</section>",
        f"{TEXT}\n{JUNK}\nHalving\nGo on.\nCookies\nBake.",
    ),
    "the article's own header": (
        f"<header><h1>Site</h1>{MENU_HTML}</header><article><header><h1>Title</h1><p>Lead</p></header>"
        f"<p>{ONE}</p></article>",
        f"Title\nLead\n{ONE}",
    ),
    "names within tables and code": (
        f"<article>{BODY}<table><tr class=header><th>Name<tr><td>Ada</table>"
        "<pre>x = 1 <span class=comment># one</span></pre></article>",
        f"{TEXT}\nName\nAda\nx = 1 # one",
    ),
    "furniture within a paragraph": (
        f"<article>{BODY}<p>One <span class=ad>Buy <span>this</span> now</span> two"
        "<a class=advert href=x>Sale</a>, <span hidden>x</span>three <i class=promo>open<p>Four",
        f"{TEXT}\nOne two, three\nFour",
    ),
    "comments under a heading": (
        f"<article>{BODY}<h2>3 Comments</h2>{3 * f'<h4>Ann</h4><p>{JUNK}</p>'}</article>",
        TEXT,
    ),
    "a bare list of links": (f"<article>{MENU_HTML}{BODY}{MENU_HTML}</article>", TEXT),
}


def article_text(page: str) -> str:
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    lines = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def extract_with_model(model, pages: list[str]) -> list[str]:
    forest = parse_pages(pages)
    return forest.joined(model.content_marginals(forest) > 0.5)


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_example_pages(spark))


@pytest.fixture(scope="module")
def untrained(spark):
    return train_content_model(table(spark, [], LABELLED))


def test_sum_product_matches_brute_force_marginals():
    forest = parse_pages(["<div><p>a</p>b</div>", "c"])
    rng = np.random.default_rng(1)
    nodes = np.arange(len(forest.parents))
    children = nodes[forest.parents != nodes]
    node_potentials = rng.normal(size=(len(nodes), 3))
    edge_potentials = rng.normal(size=(len(nodes), 3, 3))
    node_marginals = np.zeros_like(node_potentials)
    edge_marginals = np.zeros_like(edge_potentials)
    for states in map(np.array, product(range(3), repeat=len(nodes))):
        edges = children, states[forest.parents[children]], states[children]
        weight = np.exp(
            node_potentials[nodes, states].sum() + edge_potentials[edges].sum()
        )
        node_marginals[nodes, states] += weight
        np.add.at(edge_marginals, edges, weight)
    for actual, expected in zip(
        sum_product(forest, node_potentials, edge_potentials),
        (node_marginals, edge_marginals),
    ):
        assert actual == pytest.approx(expected / node_marginals[0].sum())


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    pages = read_parquet_rows(sample_data, "pages")
    expected = sorted(
        (page["page_id"], page["url"], article_text(page["html"])) for page in pages
    )
    result_df = page_texts(spark, sample_data)
    assert values(result_df, *result_df.columns) == [
        (*row, len(row[2])) for row in expected
    ]


def test_generalises_to_unseen_pages_without_semantic_markup(model, sample_data):
    pages = [
        page["html"]
        for page in read_parquet_rows(sample_data.with_name("sf0.1"), "pages")[-500:]
    ]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        np.mean(
            np.array(extract_with_model(model, stripped_pages), object)
            == list(map(article_text, pages))
        )
        > 0.9
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handles_layouts_missing_from_sample_data(model, layout):
    page, text = LAYOUTS[layout]
    assert extract_with_model(model, [page]) == [text]


def test_trained_model_beats_prior_and_rule_based_baseline(spark, model, untrained):
    def extract_with_rules(pages: list[str]) -> list[str]:
        forest = parse_pages(pages)
        boilerplate_cues = (
            cues.HEADER | cues.BESIDE | cues.CONTROL | cues.HIDDEN | cues.FURNITURE_NAME
        )
        has_content_cue = forest.within(
            forest.has(cues.ARTICLE | cues.MAIN | cues.CONTENT_NAME)
        )
        return forest.joined(
            has_content_cue
            & ~forest.within(forest.has(boilerplate_cues | cues.APPENDIX))
        )

    for test_set in (
        LAYOUTS.values(),
        generate_example_pages(spark, 200, seed=1).collect(),
    ):
        pages, texts = map(list, zip(*test_set))
        predictions = (
            extract_with_model(model, pages),
            extract_with_model(untrained, pages),
            extract_with_rules(pages),
        )
        accuracy, *baseline_accuracies = np.mean(
            np.array(predictions, object) == texts, axis=1
        )
        assert accuracy > 0.9 and accuracy > max(baseline_accuracies) + 0.2


def test_labels_override_markup_cues(spark, model):
    def make_example(seed):
        return (
            f"<main><p>{ONE}<aside class=ad>{random_text(seed, 9)}</aside>",
            f"{ONE}\n{random_text(seed, 9)}",
        )

    custom_model = train_content_model(
        table(spark, map(make_example, range(30)), LABELLED)
    )
    unseen_page, text = make_example(99)
    assert (
        extract_with_model(custom_model, [unseen_page])
        == [text]
        != extract_with_model(model, [unseen_page])
    )


def test_learns_main_content_from_labels(spark, untrained):
    def make_example(seed):
        return (
            f"<div><h2>{random_text(-seed, 4)}</h2><p>{random_text(seed, 40)}</div>",
            random_text(seed, 40),
        )

    labelled_df = table(
        spark, [*map(make_example, range(1, 30)), (None, "x"), ("x", None)], LABELLED
    )
    unseen_page, text = make_example(99)
    assert (
        extract_with_model(train_content_model(labelled_df), [unseen_page])
        == [text]
        != extract_with_model(untrained, [unseen_page])
    )


def test_handles_edge_case_rows(spark, model):
    # Some of these pages are intentionally malformed.
    rows = [
        (None, f"<article>{BODY}", TEXT),
        *2 * [(1, f"<article>{BODY}", TEXT)],
        (2, None, ""),
        (3, "", ""),
        (4, f"<article>{3000 * '<div>'}{BODY}{3000 * '</section>'}", TEXT),
        (5, f"<article>{5000 * BODY}", "\n".join(5000 * [TEXT])),
        (6, f"<![x]><article>{BODY}" + 50_000 * '<a href="', TEXT),
        (7, f"<article>{BODY}" + 50_000 * "<script><!--", TEXT),
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, "page_id long, html string, text string")
    )
    for trained_model in (model, train_content_model(pages_df, steps=2)):
        result_df = extract_main_text(pages_df, trained_model)
        assert result_df.columns == pages_df.columns
        assert values(result_df, "page_id", "text") == [
            (page_id, text) for page_id, _, text in rows
        ]
    assert extract_main_text(table(spark, [], PAGES), model).collect() == []
