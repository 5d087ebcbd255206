"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier scores each block with its log-odds of being content, which become its source or sink capacity.
Consecutive blocks, and blocks that share a parent in the DOM tree, are connected by edges with a cut penalty.
The minimum cut therefore keeps a short line inside an article and drops an isolated paragraph between menus.

HTML parsing and max flow run in Python. The costs, edges and output text are Spark expressions. Pages are processed
independently, so there is no shuffle and a large site does not become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from duesbook.llm.expressions import text_or_empty
from duesbook.llm.html_blocks import BLOCK_FIELDS, parse_blocks
from duesbook.llm.min_cut import solve_min_cut

PROSE_TAGS = ("p", "h1", "h2", "h3", "blockquote", "pre")
# Phrases that identify a short block as a notice or an advert.
NOTICE_PATTERN = (
    r"(?i)©|\b(?:copyright|all rights reserved|cookies?|privacy policy|terms of (?:use|service)|subscribe|newsletter"
    r"|sign (?:in|up)|log in|advertisement|sponsored|share (?:this|on)|follow us|powered by)\b"
)
MAX_NOTICE_CHARS = 300

_PAGES_PER_BATCH = 512
# Capacities are scaled to integers so that flow arithmetic is exact.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockModel:
    """Feature weights for a block's log-odds of being content, and penalties for cutting edges."""

    bias: float = -2.0
    per_doubling_of_length: float = 0.6
    max_for_length: float = 2.5
    link_share: float = -4.5
    parent_share: float = 2.0
    prose_tag: float = 0.7
    notice: float = -3.0
    furniture: float = -12.0
    # Weights by region type: unmarked, content-like name, main element, article element.
    regions: tuple[float, ...] = (0.0, 1.0, 2.0, 3.5)
    outside_best_region: float = -4.0
    # Cut penalties. ``adjacent`` is divided by half the tree distance between two consecutive blocks.
    adjacent: float = 1.5
    same_parent: float = 0.8

    def log_odds(self, block: Column) -> Column:
        num_chars = F.length(block["text"])
        weighted_flags = [
            (self.prose_tag, block["tag"].isin(*PROSE_TAGS)),
            (
                self.notice,
                (num_chars <= MAX_NOTICE_CHARS) & block["text"].rlike(NOTICE_PATTERN),
            ),
            (self.furniture, block["is_furniture"]),
            (
                self.outside_best_region,
                (block["region"] < block["best_region"]) & (block["tag"] != "h1"),
            ),
        ]
        return (
            sum(
                (weight * flag.cast("int") for weight, flag in weighted_flags),
                F.lit(self.bias),
            )
            + F.least(
                self.per_doubling_of_length * F.log2(1 + num_chars / 20),
                F.lit(self.max_for_length),
            )
            + self.link_share * block["link_share"]
            + self.parent_share * block["parent_share"]
            + F.lit(list(self.regions))[block["region"]]
        )

    def node(self, block: Column) -> Column:
        """Return a block's terminal capacity and its edges to the previous block and the previous sibling."""
        return F.struct(
            _to_capacity(self.log_odds(block)).alias("gain"),
            _to_capacity(self.adjacent / F.greatest(block["hops"] / 2, F.lit(1))).alias(
                "to_previous"
            ),
            block["previous_sibling"].alias("sibling"),
            _to_capacity(F.lit(self.same_parent)).alias("to_sibling"),
        )


def label_blocks(
    pages: DataFrame,
    model: BlockModel = BlockModel(),
    keep: tuple[str, ...] = ("page_id",),
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``keep`` columns, its parsed ``blocks`` and an ``is_content`` flag per block."""
    html_df = pages.select(
        F.struct(*keep).alias("page"), text_or_empty(html_col).alias("html")
    )
    blocks_type = ArrayType(StructType.fromDDL(BLOCK_FIELDS))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                blocks = pa.array(
                    [parse_blocks(html.as_py()) for html in chunk["html"]],
                    to_arrow_type(blocks_type),
                )
                yield pa.record_batch({"page": chunk["page"], "blocks": blocks})

    @F.arrow_udf("array<boolean>")
    def min_cut_udf(graphs: pa.Array) -> pa.Array:
        nodes = np.column_stack(
            [field.to_numpy() for field in graphs.flatten().flatten()]
        )
        nodes_by_page = np.split(nodes, graphs.value_lengths().to_numpy().cumsum())[:-1]
        return pa.array(
            [_label_by_min_cut(page.tolist()) for page in nodes_by_page],
            pa.list_(pa.bool_()),
        )

    parsed_df = html_df.mapInArrow(
        parse_batches, StructType([html_df.schema["page"]]).add("blocks", blocks_type)
    )
    return parsed_df.select(
        "page.*",
        "blocks",
        min_cut_udf(F.transform("blocks", model.node)).alias("is_content"),
    )


def extract_main_text(
    pages: DataFrame,
    model: BlockModel = BlockModel(),
    keep: tuple[str, ...] = ("page_id",),
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``keep`` columns and the ``text`` of its content blocks, in order, separated by blank lines.

    Character references are decoded, and whitespace and line breaks within a block collapse to single spaces. Scripts,
    styles, comments and hidden elements are excluded. A block is dropped if keeping and dropping it cost the same.

    Null or empty pages, and pages without content, yield an empty string. Long and malformed pages are parsed in full.
    Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input produces an empty result.
    """
    content = F.zip_with(
        "blocks.text", "is_content", lambda text, is_content: F.when(is_content, text)
    )
    return label_blocks(pages, model, keep, html_col).select(
        *keep, F.array_join(content, "\n\n").alias("text")
    )


def _to_capacity(cost: Column) -> Column:
    return F.rint(cost * _CAPACITY_SCALE).cast("int")


def _label_by_min_cut(nodes: list[list[int]]) -> list[bool]:
    edges = [
        (i - 1, i, to_previous) for i, (_, to_previous, _, _) in enumerate(nodes) if i
    ]
    edges += [
        (sibling, i, to_sibling)
        for i, (_, _, sibling, to_sibling) in enumerate(nodes)
        if sibling >= 0
    ]
    return solve_min_cut([node[0] for node in nodes], edges)
