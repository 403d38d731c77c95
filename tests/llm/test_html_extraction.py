import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.html_extraction import extract_main_text, fit_extractor
from tallyhouse.llm.html_tree import Page
from tallyhouse.llm.tree_model import TreeModel, Trees
from tests.llm.support import make_text, with_clashing_columns
from tests.support import rows, table


def made_up_page(seed: int, paragraphs: int = 4) -> tuple[str, str]:
    """Return a synthetic HTML page with non-semantic class names, and its expected main text."""
    rng = random.Random(seed)

    def make_paragraphs(max_count: int) -> list[str]:
        return [
            make_text(rng.randint(1, 40), rng.getrandbits(32))
            for _ in range(1 + seed % max_count)
        ]

    article = make_paragraphs(paragraphs)
    comments = make_paragraphs(5)
    sections = [
        f"<div class={class_name}><div><p>{'<p>'.join(blocks)}</div></div>"
        for class_name, blocks in (("alpha", article), ("beta", comments))
    ]
    rng.shuffle(sections)
    return f"<ul><li><a>Home</a></ul>{''.join(sections)}<footer>Imprint", "\n\n".join(
        article
    )


def make_pages(*records: tuple):
    return with_clashing_columns(
        table("page_id long, url string, html string", *records)
    )


@pytest.fixture(scope="module")
def extractor():
    labelled_pages = [*map(made_up_page, range(60)), (None, None)]
    return fit_extractor(table("html string, text string", *labelled_pages))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;lt; &#x41;<p>d", ["a bc &lt; A", "d"]),
        ('<title>t</title><script>s = "</p>"</script><!-- <p>c -->a<style>p{}', ["a"]),
        (
            '<P title="a>b">1 < 2<svg><text>icon</text></svg> ok</i></div></P>z',
            ["1 < 2 ok", "z"],
        ),
        ("a<br>b<br> <br>c<hr>d<svg/>e", ["a b", "c", "de"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p title='x hidden'>c<a href",
            ["c"],
        ),
        ("<div><button>OK</div><p>a<select><option>b</p><p>c", ["a", "c"]),
        (
            "<div>a<button><div>b</div>c</button><svg><svg/><svg>d</svg>e</svg> f</div>",
            ["a f"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span><input hidden><img style=display:none>e",
            ["ae"],
        ),
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [node.text for node in Page(markup).nodes if node.text] == blocks


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1])
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    children = np.arange(1, 6)
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        node_scores = model.feature_weights[range(7), states]
        weight = np.exp(node_scores.sum() + model.edge_weights[edge_states].sum())
        node_beliefs[range(7), states] += weight
        np.add.at(edge_beliefs, edge_states, weight)
    trees = Trees(parents, np.array([0, 1, 1, 2, 2, 3, 0]), np.arange(7), np.arange(8))
    for actual, unnormalized in zip(
        model.marginals(trees), (node_beliefs, edge_beliefs), strict=True
    ):
        assert actual == pytest.approx(unnormalized / node_beliefs[0].sum())


def test_classifies_similar_paragraphs_by_ancestors_on_unseen_pages(extractor):
    markups, texts = zip(*map(made_up_page, range(100, 160)), strict=True)
    assert extractor.main_texts(markups) == list(texts)


def test_handles_edge_case_rows(extractor):
    (short_html, text), (long_html, long_text) = made_up_page(7), made_up_page(
        2_999, paragraphs=3_000
    )
    nested_html = f"{short_html}</footer>{'<div>' * 3_000}"
    edge_cases = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_html),
        (4, "u", nested_html),
        *[(None, "u", short_html)] * 2,
    ]
    texts = ["", "", long_text, text, text, text]
    expected = [
        (*page[:2], text, len(text))
        for page, text in zip(edge_cases, texts, strict=True)
    ]
    assert rows(extract_main_text(make_pages(*edge_cases), extractor)) == expected
    assert rows(extract_main_text(make_pages(), extractor)) == []


def test_cli_trains_extractor_and_extracts_text(spark, tmp_path):
    markup, text = made_up_page(99)
    labelled_df = table("html string, text string", *map(made_up_page, range(30)))
    labelled_df.write.parquet(f"{tmp_path}/labelled_pages.parquet")
    make_pages((1, "u", markup)).write.parquet(f"{tmp_path}/pages.parquet")
    main(["page_texts", str(tmp_path), f"{tmp_path}/texts"])
    assert rows(spark.read.parquet(f"{tmp_path}/texts")) == [(1, "u", text, len(text))]


def test_training_sample_respects_byte_and_page_limits():
    labelled_df = table("html string, text string", *map(made_up_page, range(20)))
    byte_limited = fit_extractor(labelled_df, max_bytes=1)
    page_limited = fit_extractor(labelled_df, max_pages=1)
    assert (
        byte_limited.vocabulary
        == page_limited.vocabulary
        != fit_extractor(labelled_df).vocabulary
    )


def test_fit_raises_on_empty_training_set():
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(table("html string, text string"))
