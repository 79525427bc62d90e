"""Main text extraction from web pages using a graphical model over the DOM tree."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import arrays, dom, tree_model
from gridlens.llm.columns import sanitize_utf8, null_to_empty, expand_struct
from gridlens.llm.dom_features import HINT_BITS, SUSPECT_BITS, Forest, extract_hint_bits
from gridlens.llm.page_layouts import Layout
from gridlens.llm.tree_model import TreeModel

EXTRACTED = "text string, n_chars bigint, confidence double"
SHARD_BYTES = 2 << 20
# Tags that always mark boilerplate, and semantic tags that declare the role of a page section.
FURNITURE_TAGS = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
SEMANTIC_TAGS = {"article", "aside", "footer", "header", "main", "nav"}


def train_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    max_bytes: int = 8 << 20,
    n_layouts: int = 1200,
) -> TreeModel:
    """Fit the model on ``n_layouts`` synthetic pages and a sample of ``pages``.

    Sampling is hash-based and limited to ``max_pages`` distinct pages and ``max_bytes`` in total.
    Pages larger than a tenth of ``max_bytes`` are skipped, and only sampled pages are collected to
    the driver. See ``fit_extractor`` for how the optional ``main_text`` column provides labels.
    """
    synthetic = [(page.html, page.main_text) for page in map(Layout, range(n_layouts))]
    return fit_extractor(_sample_pages(pages, max_pages, max_bytes) + synthetic)


def fit_extractor(examples: Sequence[tuple[str, str | None]]) -> TreeModel:
    """Fit the model on ``(html, main_text)`` pairs, where ``main_text`` has one block per line.

    If ``main_text`` is null, labels are derived from the markup, provided the page has exactly one
    ``article`` element. Every third page is stripped of semantic tags and attributes, so that the
    model also generalises to pages without them.

    If no page can be labelled, return a model that keeps all text.
    """
    trees, labels = [], []
    for index, (html, main_text) in enumerate(examples):
        nodes = dom.parse(html)
        if page_labels := (
            _label_from_markup(nodes)
            if main_text is None
            else _label_from_main_text(nodes, main_text)
        ):
            trees.append(_strip_semantic_markup(nodes) if index % 3 == 2 else nodes)
            labels += page_labels
    if not trees:
        return _build_keep_all_model()
    forest = Forest(trees)
    return tree_model.fit(
        forest, tree_model.derive_node_states(forest, np.array(labels))
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the main ``text`` from ``html`` and add ``n_chars`` and ``confidence``.

    Blocks, and the named inline spans within them, are kept if their marginal probability of being
    content is at least 0.5. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines in document order. A single ``br`` becomes a
    space and two end the block. ``confidence`` is the mean probability of the predicted labels,
    weighted by character count.

    A null page, or one without main text, yields an empty string. Rows are processed independently,
    without a shuffle or truncation. Existing columns with the output names are overwritten, and
    empty input returns no rows.
    """
    extract = partial(_extract_batch, model)
    return expand_struct(
        pages,
        arrays.sharded_arrow_column(
            extract, EXTRACTED, SHARD_BYTES, sanitize_utf8("html")
        ),
    )


def _extract_batch(model: TreeModel, htmls: pa.Array) -> pa.Array:
    forest = Forest([dom.parse(html) for html in htmls.to_pylist()])
    content_probs = model.infer(forest, forest.features())[0][:, tree_model.CONTENT]
    content_indices = np.flatnonzero((content_probs >= 0.5) & (forest.chars > 0))
    spans_to_remove = defaultdict(list)
    for index in np.flatnonzero((content_probs < 0.5) & forest.is_inline):
        spans_to_remove[forest.parent[index]].append(forest.nodes[index])
    blocks = [
        dom.remove_inline_spans(forest.nodes[index], spans_to_remove[index])
        for index in content_indices
    ]
    bounds = np.searchsorted(content_indices, forest.bounds)
    texts = [
        "\n".join(filter(None, blocks[start:stop]))
        for start, stop in zip(bounds, bounds[1:])
    ]
    expected_errors = np.add.reduceat(
        np.minimum(content_probs, 1 - content_probs) * forest.chars, forest.bounds[:-1]
    )
    confidence = 1 - expected_errors / np.add.reduceat(
        forest.chars, forest.bounds[:-1]
    ).clip(min=1)
    return arrays.struct_array(
        text=texts, n_chars=list(map(len, texts)), confidence=confidence
    )


def _sample_pages(
    pages: DataFrame, max_pages: int, max_bytes: int
) -> list[tuple[str, str | None]]:
    label = (
        F.col("main_text")
        if "main_text" in pages.columns
        else F.lit(None).cast("string")
    )
    examples = pages.select(
        sanitize_utf8("html").alias("html"), label.alias("main_text")
    )
    size = F.octet_length("html") + F.octet_length(null_to_empty("main_text"))
    examples = examples.withColumns({"draw": F.xxhash64("*"), "size": size}).filter(
        size <= max_bytes // 10
    )
    candidates = (
        examples.select("draw", "size").distinct().orderBy("draw").take(max_pages)
    )
    sample_size = np.searchsorted(
        np.cumsum([row["size"] for row in candidates]), max_bytes, "right"
    )
    if not sample_size:
        return []
    sample = (
        examples.filter(F.col("draw") <= candidates[sample_size - 1].draw)
        .distinct()
        .take(int(sample_size))
    )
    return [
        (row.html, row.main_text) for row in sorted(sample, key=lambda row: row.draw)
    ]


def _label_from_main_text(nodes: list[dom.Node], main_text: str) -> list[bool]:
    """Label a block as content if it matches a line of ``main_text``, either in full or after
    removing suspected boilerplate spans."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    suspect_spans, labels = defaultdict(set), []
    for node in nodes:
        if node.tag == dom.INLINE and extract_hint_bits(node.attributes) & SUSPECT_BITS:
            suspect_spans[node.parent].add(node)
    for index, node in enumerate(nodes):
        if node.tag == dom.INLINE:
            is_removed = (
                node in suspect_spans[node.parent]
                and nodes[node.parent].text not in lines
            )
            labels.append(labels[node.parent] and not is_removed)
        else:
            labels.append(
                node.text in lines
                or dom.remove_inline_spans(node, suspect_spans[index]) in lines
            )
    return labels


def _label_from_markup(nodes: list[dom.Node]) -> list[bool] | None:
    if sum(node.tag == "article" for node in nodes) != 1:
        return None
    in_article = [False]
    for node in nodes[1:]:
        is_boilerplate = (
            node.tag in FURNITURE_TAGS
            or extract_hint_bits(node.attributes) & SUSPECT_BITS
        )
        in_article.append(
            node.tag == "article" or (in_article[node.parent] and not is_boilerplate)
        )
    text_mask = (bool(node.text) or node.tag == dom.INLINE for node in nodes)
    return [
        is_inside and has_text for is_inside, has_text in zip(in_article, text_mask)
    ]


def _strip_semantic_markup(nodes: list[dom.Node]) -> list[dom.Node]:
    def strip_node(node: dom.Node) -> dom.Node:
        if (
            node.tag == dom.INLINE
            or extract_hint_bits(node.attributes) & HINT_BITS["hidden"]
        ):
            return node
        tag = "div" if node.tag in SEMANTIC_TAGS else node.tag
        return node._replace(tag=tag, attributes="class=x" if node.attributes else "")

    return [strip_node(node) for node in nodes]


def _build_keep_all_model() -> TreeModel:
    n_states = len(tree_model.STATES)
    node_weights = np.zeros((Forest([dom.parse("")]).features().shape[1], n_states))
    node_weights[:, tree_model.CONTENT] = 1
    return TreeModel(node_weights, np.zeros((n_states, n_states)))
