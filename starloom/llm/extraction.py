"""Main text extraction from web pages using shallow text features (based on Kohlschuetter, Fankhauser and Nejdl, 2010).

Each page is flattened into blocks (`html_blocks`). A decision tree classifies each block as content or boilerplate
from its word count and link density, those of its two neighbours, and the enclosing markup. The tree is evaluated as
a Spark expression and requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import per_text, text_or_empty
from starloom.llm.decision_tree import Tree, predict_tree, fit_tree
from starloom.llm.example_pages import generate_example_pages
from starloom.llm.html_blocks import BLOCK_FEATURES, extract_text_blocks
from starloom.operators.ranking import take_ordered

MAX_BLOCKS = 50_000
# Maps each feature name to (offset from the block being classified, source field).
FEATURES = {name: (0, name) for name in BLOCK_FEATURES} | {
    f"{side}_{name}": (offset, name)
    for side, offset in (("previous", -1), ("next", 1))
    for name in ("words", "link_density")
}


def train_block_tree(labelled_pages: DataFrame, max_blocks: int = MAX_BLOCKS) -> Tree:
    """Train a block classifier on pages with `html` and ground-truth `text`, sampling up to `max_blocks` by hash."""
    pages = labelled_pages.select(
        _html_blocks_column().alias("blocks"),
        F.split(text_or_empty(), "\n").alias("main_lines"),
    )

    def build_example(block: Column, index: Column) -> Column:
        is_main = (
            F.size(F.array_except(F.split(block["text"], "\n"), "main_lines")) == 0
        )
        features = [
            _get_block_feature(F.col("blocks"), index, name).alias(name)
            for name in FEATURES
        ]
        return F.struct(*features, is_main.alias("is_main"))

    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    sample = take_ordered(
        examples.withColumn("draw", F.xxhash64("*")), ["draw"], max_blocks
    ).toArrow()
    return fit_tree(
        {name: sample[name].to_numpy() for name in FEATURES},
        sample["is_main"].to_numpy(),
        "marking",
    )


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract each page's main `text` from its `html`. The default tree is trained on `generate_example_pages`.

    Character references are decoded and whitespace within a block is collapsed to a single space. Blocks, and lines
    separated by <br>, are joined with newlines in document order. Pages that are null, empty or have no main text
    yield an empty string. Rows are processed independently, so duplicates are preserved.
    """
    tree = (
        train_block_tree(generate_example_pages(pages.sparkSession))
        if tree is None
        else tree
    )
    parsed = pages.select(
        F.struct("*").alias("page"), _html_blocks_column().alias("blocks")
    )
    blocks = F.col("blocks")
    main_blocks = F.filter(
        blocks,
        lambda _, index: predict_tree(
            tree, lambda name: _get_block_feature(blocks, index, name)
        ),
    )
    extracted = parsed.select(
        "page", F.array_join(main_blocks["text"], "\n").alias("text")
    )
    return extracted.select(
        *[extracted["page"][name].alias(name) for name in pages.drop("text").columns],
        "text",
    )


def _get_block_feature(blocks: Column, index: Column, name: str) -> Column:
    """Return the named feature for the block at `index`. Features of out-of-range neighbours default to zero."""
    offset, source_field = FEATURES[name]
    return F.coalesce(F.get(blocks, index + offset)[source_field], F.lit(0.0))


def _html_blocks_column() -> Column:
    fields = ", ".join(f"{name}: double" for name in BLOCK_FEATURES)
    return per_text(
        _parse_block_lists, f"array<struct<text: string, {fields}>>", "html"
    )


def _parse_block_lists(pages: pa.Array) -> pa.Array:
    block_lists = [extract_text_blocks(html) for html in pages.to_pylist()]
    texts = pa.array(
        [block[0] for blocks in block_lists for block in blocks], pa.string()
    )
    features = np.array(
        [block[1:] for blocks in block_lists for block in blocks], float
    ).reshape(-1, len(BLOCK_FEATURES))
    values = pa.StructArray.from_arrays([texts, *features.T], ["text", *BLOCK_FEATURES])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, block_lists)]), values)
