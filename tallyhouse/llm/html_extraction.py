"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

A node is labelled *content* if it is inside the article and contains article text, *frame* if it
is an ancestor of the article, and *boilerplate* otherwise. Parent-child potentials let the model
keep a short line in an article and drop a long paragraph in the comments section. There is no
allowlist or blocklist of tags or class names: their weights are learned from labelled pages.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.html_tree import TEXT_TAG, Page
from tallyhouse.llm.texts import slice_batches
from tallyhouse.llm.tree_model import TreeModel, Trees, fit_tree_model

BLOCK_SEPARATOR = "\n\n"
BOILERPLATE, FRAME, CONTENT = STATES = range(3)


@dataclass(frozen=True)
class Extractor:
    """A trained model and its feature vocabulary. Id 0 is reserved for unknown features."""

    vocabulary: dict[tuple, int]
    model: TreeModel

    @classmethod
    def fit(cls, html_docs: Sequence[str], main_texts: Sequence[str]) -> Self:
        """Train on pages and their ground-truth main texts, dropping features seen only once."""
        pages = [Page(markup) for markup in html_docs]
        features = [_extract_node_features(page) for page in pages]
        feature_counts = Counter(
            feature for page in features for node in page for feature in node
        )
        frequent_features = (
            feature for feature, count in feature_counts.items() if count > 1
        )
        vocabulary = {
            feature: index for index, feature in enumerate(frequent_features, start=1)
        }
        trees = _encode_trees(pages, features, vocabulary)
        shape = (len(vocabulary) + 1, len(STATES))
        labels = np.concatenate(list(map(_label_nodes, pages, main_texts)))
        return cls(vocabulary, fit_tree_model(trees, labels, shape))

    def main_texts(self, html_docs: Iterable[str]) -> list[str]:
        """Extract each page's main text by joining blocks with content probability above 0.5."""
        pages = [Page(markup) for markup in html_docs]
        marginals, _ = self.model.marginals(
            _encode_trees(pages, map(_extract_node_features, pages), self.vocabulary)
        )
        is_content = iter((marginals[:, CONTENT] > 0.5).tolist())
        return [
            BLOCK_SEPARATOR.join(
                node.text for node in page.nodes if next(is_content) and node.text
            )
            for page in pages
        ]


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, max_bytes: int = 32 << 20
) -> Extractor:
    """Train an extractor on ``html`` and ground-truth main ``text``, treating nulls as empty.

    Pages are sampled in hash order until ``max_pages`` or ``max_bytes`` is reached.
    """
    row_hash = xxhash64("html", "text")
    row_bytes = octet_length("html") + octet_length("text")
    sample = (
        labelled_pages.select("html", "text")
        .fillna("")
        .orderBy(row_hash)
        .limit(max_pages)
    )
    cumulative_window = (
        Window.partitionBy(lit(0))
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = sample.withColumn(
        "bytes_before", F.sum(row_bytes).over(cumulative_window) - row_bytes
    )
    rows = (
        sample.where(col("bytes_before") < max_bytes).select("html", "text").collect()
    )
    if not rows:
        raise ValueError("There is no labelled page to learn from.")
    return Extractor.fit(*zip(*rows, strict=True))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` per row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined in document order with a blank line. Null or empty HTML and pages without an article
    yield empty text. Long, deeply nested and malformed pages are parsed in full. Duplicate rows
    and null ids or URLs pass through. Extra columns are ignored; empty input gives empty output.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns=["html"]):
            texts = pa.array(
                extractor.main_texts(batch["html"].to_pylist()), batch["html"].type
            )
            yield batch.drop_columns("html").append_column("text", texts)

    markup = make_valid_utf8(coalesce("html", lit(""))).alias("html")
    inputs = pages.select(col("page_id").cast("long"), "url", markup)
    texts = inputs.mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("long"))


def _encode_trees(
    pages: Sequence[Page],
    features: Iterable[list[list[tuple]]],
    vocabulary: dict[tuple, int],
) -> Trees:
    node_counts = [len(page.nodes) for page in pages]
    nodes = [node for page in pages for node in page.nodes]
    node_features = [node for page in features for node in page]
    return Trees(
        np.array([node.parent for node in nodes])
        + np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts),
        np.array([node.depth for node in nodes]),
        np.array(
            [vocabulary.get(feature, 0) for node in node_features for feature in node]
        ),
        lengths_to_offsets([len(node) for node in node_features]),
    )


def _subtree_sums(page: Page, values: Iterable[int]) -> list[int]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.nodes[index].parent] += sums[index]
    return sums


def _label_nodes(page: Page, main_text: str) -> np.ndarray:
    """Return ground-truth labels. The article is the deepest element with all content blocks."""
    blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
    content_counts = np.array(
        _subtree_sums(page, (node.text in blocks for node in page.nodes))
    )
    labels = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    is_element = np.array([node.tag != TEXT_TAG for node in page.nodes])
    labels[
        np.flatnonzero(
            is_element & (content_counts > 0) & (content_counts == content_counts[0])
        )[:-1]
    ] = FRAME
    return labels


def _find_headline(page: Page) -> int:
    """Return the index of the text node most likely to be the headline, or 0 if there is none."""

    def score_heading(index: int) -> tuple[bool, bool, int]:
        node = page.nodes[index]
        return (
            node.text in page.title,
            page.nodes[node.parent].tag == "h1",
            len(node.text),
        )

    headings = (
        index
        for index, node in enumerate(page.nodes)
        if node.text
        and page.nodes[node.parent].tag in ("h1", "h2")
        and any(score_heading(index)[:2])
    )
    return max(headings, key=score_heading, default=0)


def _find_main_section(page: Page, headline: int, non_link_chars: list[int]) -> int:
    """Return the index of the headline's nearest ancestor with additional non-link text.

    Without a headline, fall back to the element with the most non-link text in child paragraphs.
    """
    if not headline:
        paragraph_chars = Counter()
        for node, size in zip(page.nodes, non_link_chars, strict=True):
            paragraph_chars[max(node.parent, 0)] += size * (node.tag == "p")
        return max(paragraph_chars, key=paragraph_chars.get)
    section = headline
    while section and non_link_chars[section] == non_link_chars[headline]:
        section = page.nodes[section].parent
    return section


def _relative_positions(page: Page, target: int) -> list[str]:
    """Classify each node as at, inside, around, before or after the ``target`` node."""
    contains_target = _subtree_sums(
        page, (index == target for index in range(len(page.nodes)))
    )
    positions: list[str] = []
    for index, node in enumerate(page.nodes):
        if index <= target:
            positions.append(
                "at"
                if index == target
                else "around" if contains_target[index] else "before"
            )
        else:
            positions.append(
                "inside" if positions[node.parent] in ("at", "inside") else "after"
            )
    return positions


def _extract_node_features(page: Page) -> list[list[tuple]]:
    """Extract tag, attribute token, text length, link density and position features per node."""
    nodes, headline = page.nodes, _find_headline(page)
    chars = _subtree_sums(page, (len(node.text) for node in nodes))
    non_link_chars = _subtree_sums(
        page, (len(node.text) - node.linked_chars for node in nodes)
    )
    headline_positions = _relative_positions(page, headline)
    section_positions = _relative_positions(
        page, _find_main_section(page, headline, non_link_chars)
    )
    sibling_group_chars = Counter()
    for node, size in zip(nodes, chars, strict=True):
        sibling_group_chars[node.parent, node.tag, node.names] += size

    features = [[("root", headline_positions[0], section_positions[0])]]
    for index, node in enumerate(nodes[1:], start=1):
        parent, size = nodes[node.parent], chars[index]
        if not size:
            features.append([("empty",)])
            continue
        position, parent_has_headline = headline_positions[index], headline_positions[
            node.parent
        ] in ("at", "around")
        tag_group = node.tag if node.tag in (TEXT_TAG, "p", "div") else "other"
        features.append(
            [
                ("tag", node.tag, position == "around"),
                ("under", parent.tag, parent_has_headline, node.tag),
                ("place", position, parent_has_headline, section_positions[index]),
                ("near headline", position, section_positions[index], node.tag),
                ("size", tag_group, size.bit_length() // 2),
                ("prose", tag_group, 4 * non_link_chars[index] // size),
                ("share of page", 5 * non_link_chars[index] // (non_link_chars[0] + 1)),
                ("share of parent", tag_group, 4 * size // chars[node.parent]),
                (
                    "share of its like",
                    tag_group,
                    bool(node.names),
                    4
                    * sibling_group_chars[node.parent, node.tag, node.names]
                    // chars[node.parent],
                ),
                *[("name", name, position == "around") for name in node.names],
                *[
                    ("parent's name", name, parent_has_headline)
                    for name in parent.names
                ],
            ]
        )
    return features
