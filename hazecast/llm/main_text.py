"""Main content extraction from web pages using a graphical model over the DOM tree.

Each node has one of three states, depending on the text in its subtree: all boilerplate (``FURNITURE``), all content,
or mixed. Parent-child potentials let a short line inherit the label of the surrounding article, and a long comment the
label of its thread. A text block is extracted if its marginal probability of being content exceeds a threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import split_batches_by_bytes
from hazecast.llm.dom import DomForest
from hazecast.llm.frames import limit_arrow_batch_size, text_or_empty
from hazecast.llm.page_features import N_EDGE_TYPES, N_FEATURES, extract_features
from hazecast.llm.tree_model import TreeModel, Trees

STATES = FURNITURE, MIXED, CONTENT = range(3)

_PAGES_PER_BATCH = 40


def _decode_strings(column: pa.Array) -> Iterator[str]:
    return (
        value.decode(errors="replace")
        for value in column.cast(pa.large_binary()).to_pylist()
    )


def _build_training_data(pages: pa.RecordBatch) -> tuple[Trees, np.ndarray]:
    """Build node features and labels.

    A text block is content if it occurs in the page's main text. An element's label is derived from its descendants.
    """
    forest = DomForest(_decode_strings(pages["html"]))
    reference_texts = [
        f" {' '.join(text.split())} " for text in _decode_strings(pages["main_text"])
    ]
    is_content = forest.is_text & [
        f" {text} " in reference_texts[page]
        for text, page in zip(forest.texts, forest.pages)
    ]
    n_content = forest.below(is_content)
    n_blocks = forest.below(forest.is_text)
    return extract_features(forest), np.select(
        [n_content == 0, n_content < n_blocks], [FURNITURE, MIXED], CONTENT
    )


def fit_content_model(labelled: DataFrame, max_pages: int = 2000) -> TreeModel:
    """Fit a content extraction model on pages with ``html`` and ``main_text`` columns. Nulls are treated as empty.

    Args:
        max_pages: Maximum number of training pages, sampled by a hash of their content. Training runs on the driver.
    """
    pages = labelled.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    sample = (
        pages.orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        raise ValueError("There are no labelled pages to learn from")
    initial_model = TreeModel(
        np.zeros((N_FEATURES, len(STATES))),
        np.zeros((N_EDGE_TYPES, len(STATES), len(STATES))),
    )
    return initial_model.fitted(
        [_build_training_data(batch) for batch in sample.to_batches(_PAGES_PER_BATCH)]
    )


def _predict_main_texts(
    pages: pa.Array, model: TreeModel, threshold: float
) -> list[str]:
    forest = DomForest(_decode_strings(pages))
    node_marginals, _ = model.marginals(extract_features(forest))
    content_nodes = np.flatnonzero(
        forest.is_text & (node_marginals[:, CONTENT] > threshold)
    )
    nodes_by_page = np.split(
        content_nodes, np.searchsorted(content_nodes, forest.roots[1:])
    )
    return [" ".join(forest.texts[node] for node in nodes) for nodes in nodes_by_page]


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each row's full ``html``. Requires no shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Pages that are null, empty or have no main content yield an empty string. Unclosed and unmatched tags are repaired.
    Duplicate rows are processed independently, and other columns are preserved.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        chunks = split_batches_by_bytes([pa.record_batch({"html": html})], "html")
        return pa.concat_arrays(
            [
                pa.array(
                    _predict_main_texts(chunk["html"], model, threshold), pa.string()
                )
                for chunk in chunks
            ]
        )

    return limit_arrow_batch_size(pages).withColumn(
        "text", main_text(text_or_empty("html"))
    )
