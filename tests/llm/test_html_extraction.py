"""Tests for HTML parsing, exact inference and main text extraction on held-out pages."""

import re
from functools import cache
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.llm import dom, html_extraction, jobs
from gridlens.llm.dom_features import HINT_BITS, Forest, extract_hint_bits
from gridlens.llm.html_extraction import extract_main_text, train_extractor
from gridlens.llm.page_layouts import Layout
from gridlens.llm.tables import read_text_table
from gridlens.llm.tree_model import CONTENT, TreeModel
from tests.llm.handwritten_pages import PAGES
from tests.support import values


@pytest.fixture(scope="module")
def pages(spark, sample_dir):
    return read_text_table(spark, sample_dir, "pages")


@pytest.fixture(scope="module")
def model(pages):
    return train_extractor(pages.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a&amp;<b>b</B>\n\t c&nbsp;&#233;<p>&amp;lt;", ["a&b c é", "&lt;"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "<script>x='</p>'</script>a<!-- <p> -->b<style>p{}</style><title>t</title>",
            ["ab"],
        ),
        ("<a title='>' href=x>1 < 2</a><svg/> 3<svg><text>s</text></svg>", ["1 < 2 3"]),
        ("<ul><li>a<li>b</ul>c</div></p>d<!-- never closed", ["a", "b", "c", "d"]),
    ],
)
def test_parses_malformed_html_into_clean_blocks(html, blocks):
    assert [node.text for node in dom.parse(html) if node.text] == blocks


@pytest.mark.parametrize(
    "name, hint",
    [
        ("usercomments", "comments"),
        ("adbox", "furniture"),
        ("pageFooter", "furniture"),
        ("maincontent", "content"),
        ("inside", "named"),
        ("commentary", "named"),
        ("cookie-notice", "furniture"),
        ("side-effects", "doubtful"),
        ("ad-hoc", "doubtful"),
    ],
)
def test_extracts_hints_from_compound_class_names(name, hint):
    assert extract_hint_bits(f' class="{name}"') == HINT_BITS[hint] | HINT_BITS["named"]


MARKUP_TOKENS = [
    *"<>/\"'= x&!",
    "<p>",
    "</p>",
    "<td>",
    "<div",
    "</div>",
    "<a ",
    "<i id=x>",
    "</i>",
]


@given(st.lists(st.sampled_from(MARKUP_TOKENS)))
def test_arbitrary_markup_parses_to_valid_tree(tokens):
    nodes = dom.parse("".join(tokens))
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])
    assert np.isfinite(Forest([nodes]).features()).all()


def test_message_passing_matches_brute_force():
    forest = Forest([dom.parse("<div>a<p>b</div>"), dom.parse("c")])
    rng = np.random.default_rng(3)
    features = rng.normal(size=(forest.size, 3))
    edges = rng.normal(size=(3, 3))
    children = np.flatnonzero(forest.parent != np.arange(forest.size))
    marginals = np.zeros((forest.size, 3))
    pairs = np.zeros((3, 3))
    total = 0
    for labelling in product(np.eye(3), repeat=forest.size):
        states = np.array(labelling)
        transitions = states[forest.parent[children]].T @ states[children]
        weight = np.exp((features * states).sum() + (edges * transitions).sum())
        marginals = marginals + weight * states
        pairs = pairs + weight * transitions
        total = total + weight
    inferred = TreeModel(np.eye(3), edges).infer(forest, features)
    for actual, expected in zip(
        inferred, (marginals / total, pairs / total, np.log(total))
    ):
        assert actual == pytest.approx(expected)


def reference_main_text(model: TreeModel, html: str) -> str:
    """Extract one page's main text by recursive belief propagation, one message each way per edge."""
    nodes = dom.parse(html)
    node_scores = Forest([nodes]).features() @ model.node_weights
    neighbours = [[] for _ in nodes]
    for child, node in enumerate(nodes[1:], 1):
        neighbours[child].append(node.parent)
        neighbours[node.parent].append(child)

    def belief(idx: int, exclude: int | None = None) -> np.ndarray:
        return node_scores[idx] + sum(
            message(other, idx) for other in neighbours[idx] if other != exclude
        )

    @cache
    def message(sender: int, receiver: int) -> np.ndarray:
        edge = model.edge_weights if receiver < sender else model.edge_weights.T
        return np.logaddexp.reduce(edge + belief(sender, exclude=receiver), axis=1)

    def is_content(idx: int) -> bool:
        return np.exp(belief(idx)[CONTENT] - np.logaddexp.reduce(belief(idx))) >= 0.5

    blocks = []
    for idx, node in enumerate(nodes):
        if node.text and is_content(idx):
            boilerplate = [
                child
                for child in neighbours[idx]
                if child > idx and not is_content(child)
            ]
            blocks.append(
                dom.remove_inline_spans(node, [nodes[child] for child in boilerplate])
            )
    return "\n".join(filter(None, blocks))


def test_extraction_matches_recursive_reference(spark, pages, model):
    htmls = [html for (html,) in values(pages.limit(40), "html")]
    htmls += [
        None,
        "",
        "bare words",
        *(Layout(seed).html for seed in range(50_000, 50_120)),
    ]
    df = spark.createDataFrame(list(enumerate(htmls)), "page_id bigint, html string")
    expected = [reference_main_text(model, html or "") for html in htmls]
    assert values(extract_main_text(df, model), "page_id", "text") == list(
        enumerate(expected)
    )


def test_extracts_held_out_articles_with_and_without_semantic_markup(pages, model):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", html.split("<article>")[1].split("</article>")[0]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    held_out_df = pages.filter("page_id % 2 = 1").withColumn("original", F.col("html"))
    non_semantic_html = F.regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    for html, min_accuracy in [(F.col("html"), 1), (non_semantic_html, 0.95)]:
        extracted_df = extract_main_text(held_out_df.withColumn("html", html), model)
        rows = values(extracted_df, "original", "text")
        assert (
            np.mean([text == extract_article(original) for original, text in rows])
            >= min_accuracy
        )


def test_job_extracts_main_text_from_handwritten_pages(spark, pages, tmp_path):
    rows = [(-1, name, html) for name, (html, _) in PAGES.items()]
    handwritten_df = spark.createDataFrame(rows, pages.schema)
    pages.union(handwritten_df).write.parquet(f"{tmp_path}/pages.parquet")
    extracted_df = jobs.main_text(spark, str(tmp_path)).filter("page_id < 0")
    assert dict(values(extracted_df, "url", "text")) == {
        name: page[1] for name, page in PAGES.items()
    }


def test_precision_and_recall_on_held_out_layouts(spark, model):
    layouts = [
        (page.html, page.main_text) for page in map(Layout, range(20_000, 20_300))
    ]
    matched_chars = actual_chars = expected_chars = 0
    for row in extract_main_text(
        spark.createDataFrame(layouts, ["html", "main"]), model
    ).collect():
        actual = set(row.text.split("\n"))
        expected = set(row.main.split("\n"))
        matched_chars += sum(map(len, actual & expected))
        actual_chars = actual_chars + sum(map(len, actual))
        expected_chars = expected_chars + sum(map(len, expected))
    assert matched_chars / actual_chars > 0.96 and matched_chars / expected_chars > 0.96


def test_training_sample_respects_limits_with_oversized_and_duplicate_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "fit_extractor", list)
    size = F.when(F.col("id") % 100 < 70, 50_000).otherwise(900)
    html = F.concat((F.col("id") % 100).cast("string"), F.repeat(F.lit("x"), size))
    pages = spark.range(300).select(html.alias("html"))
    for max_pages, max_bytes, expected in [
        (20, 100_000, 20),
        (20, 10_000, 11),
        (50, 100_000, 30),
    ]:
        sample = train_extractor(pages, max_pages, max_bytes, n_layouts=0)
        assert len(set(sample)) == len(sample) == expected
        assert sum(len(html) for html, _ in sample) <= max_bytes


def test_training_uses_provided_labels(spark):
    rows = [(f"<p>skip {n}</p><ul><li>take {n}</ul>", f"take {n}") for n in range(20)]
    labelled_df = spark.createDataFrame(rows, "html string, main_text string")
    extracted_df = extract_main_text(
        labelled_df, train_extractor(labelled_df, max_pages=9, n_layouts=0)
    )
    assert values(extracted_df, "text") == values(labelled_df, "main_text")


def test_handles_edge_case_pages(spark, model, bystanders):
    long_html = (
        "<nav><a href=x>home</a></nav><article><h1>😀</h1>"
        + "<p>Some more words." * 30_000
    )
    htmls = [None, None, "", "<div>" * 3000, long_html]
    df = spark.createDataFrame([(html,) for html in htmls], "html string")
    extracted_df = extract_main_text(
        df.withColumns(bystanders | {"text": F.lit(0)}), model
    )
    assert set(bystanders) < set(extracted_df.columns)
    long_text = "😀" + "\nSome more words." * 30_000
    assert values(extracted_df, "text", "n_chars") == [("", 0)] * 4 + [
        (long_text, len(long_text))
    ]
    assert values(extract_main_text(df.limit(0), model)) == []


def test_keeps_all_text_without_labelled_pages(spark):
    unlabelled_df = spark.createDataFrame([("<p>a<p>b",), (None,)], "html string")
    for train_df in (unlabelled_df, unlabelled_df.limit(0)):
        extracted_df = extract_main_text(
            unlabelled_df, train_extractor(train_df, n_layouts=0)
        )
        assert values(extracted_df, "text") == [("",), ("a\nb",)]
