"""Main text extraction from web pages using a decision tree over a flat list of text blocks.

Following Kohlschütter et al., "Boilerplate detection using shallow text features", each block is
classified by the word count and link density of itself and its neighbours, plus a few markup
features. Only HTML parsing runs in Python; the features and the tree are evaluated as Spark
expressions, and pages are never shuffled.
"""

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.html_blocks import TextBlock, text_blocks
from blotter.llm.words import make_text_udf
from blotter.plans.workspace import cached

MAX_DEPTH = 10
MIN_LEAF_BLOCKS = 20

# Minimum information gain in bits. Splits below this only overfit the training pages.
_MIN_GAIN = 0.015
_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[py_type]
            for name, py_type in TextBlock.__annotations__.items()
        }
    )
)
# Each feature is an (offset, field) pair, with the offset relative to the block being classified.
_FEATURES = [
    *((0, name) for name in TextBlock._fields[1:]),
    *itertools.product((-1, 1), ("words", "link_density", "in_body", "divisions")),
]


class Split(NamedTuple):
    """An internal node of a fitted decision tree. Leaves are bools, where True means main text."""

    feature: int
    at_most: float
    then: "Split | bool"
    otherwise: "Split | bool"


def train_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_leaf_blocks: int = MIN_LEAF_BLOCKS,
) -> Split | bool:
    """Fit a decision tree on pages with ``html`` and expected main ``text``, one block per line."""
    blocks = col("blocks")
    lines = split(coalesce("text", lit("")), "\n")

    def build_example(block: Column, block_idx: Column) -> Column:
        features = array(
            *(_get_feature(blocks, block_idx, i) for i in range(len(_FEATURES)))
        )
        label = array_contains("lines", block.text).cast("int")
        return struct(features.alias("features"), label.alias("label"))

    examples = (
        labelled_pages.select(
            _parse_html_blocks().alias("blocks"), lines.alias("lines")
        )
        .select(inline(transform(blocks, build_example)))
        .withColumn("features", array_to_vector("features"))
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_blocks,
        minInfoGain=_MIN_GAIN,
        impurity="entropy",
        seed=0,
    )
    with cached(examples):
        if examples.isEmpty():
            raise ValueError("the labelled pages hold no text to learn from")
        return _parse_tree(
            iter(classifier.fit(examples).toDebugString.splitlines()[1:])
        )


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the ``text`` of blocks classified as main text.

    Blocks are joined with newlines, and whitespace within a block is collapsed. The text is empty
    if ``html`` is null or no block is kept. Rows are not deduplicated.
    """
    blocks = col("blocks")
    main_blocks = F.filter(
        blocks, lambda _, block_idx: _predict_block(tree, blocks, block_idx)
    )
    return pages.select("page_id", "url", _parse_html_blocks().alias("blocks")).select(
        "page_id", "url", array_join(main_blocks.text, "\n").alias("text")
    )


def _parse_html_blocks() -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(text_blocks, pages.to_pylist()), _BLOCK_LIST_TYPE)

    return make_text_udf(parse_batch, from_arrow_type(_BLOCK_LIST_TYPE).simpleString())(
        "html"
    )


def _get_feature(blocks: Column, block_idx: Column, feature_idx: int) -> Column:
    offset, name = _FEATURES[feature_idx]
    return zeroifnull(get(blocks, block_idx + offset)[name].cast("double"))


def _predict_block(node: Split | bool, blocks: Column, block_idx: Column) -> Column:
    if isinstance(node, bool):
        return lit(node)
    then, otherwise = (
        _predict_block(child, blocks, block_idx)
        for child in (node.then, node.otherwise)
    )
    return when(
        _get_feature(blocks, block_idx, node.feature) <= node.at_most, then
    ).otherwise(otherwise)


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse MLlib's ``toDebugString`` output, in which each "If" is followed by its two branches."""
    line = next(line for line in lines if "Else" not in line)
    if match := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        return Split(
            int(match[1]), float(match[2]), _parse_tree(lines), _parse_tree(lines)
        )
    return line.strip() == "Predict: 1.0"
