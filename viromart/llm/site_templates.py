"""Main text extraction from web pages by removing site-wide boilerplate.

Each page is parsed once into text blocks and hashed element subtrees. Subtrees are counted per
host, and those that occur on many of a host's pages are treated as its template and removed. The
counts are partially aggregated before the shuffle and the join back to the pages can be split
across tasks, so a host may be of any size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    when,
)

from viromart.llm import texts as tx
from viromart.llm.html_outline import Outline, Subtree, parse_outline
from viromart.llm.main_text import select_article_blocks, guess_article_blocks
from viromart.operators.joins import lookup
from viromart.session import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

_INT_LIST_TYPE = pa.list_(pa.int32())
_PARSED_FIELDS = {
    "blocks": ("array<string>", pa.list_(pa.string())),
    "linked": ("array<int>", _INT_LIST_TYPE),
    "hashes": ("array<long>", pa.list_(pa.int64())),
    "firsts": ("array<int>", _INT_LIST_TYPE),
    "ends": ("array<int>", _INT_LIST_TYPE),
    "parts": ("array<int>", _INT_LIST_TYPE),
    "article_span": ("array<int>", _INT_LIST_TYPE),
    "article_digest": ("binary", pa.binary()),
}


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number and fraction of a host's pages that a subtree must be on to be a template."""

    pages: int
    share: float

    def is_reached(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages >= self.share * host_pages)


def extract_main_text(
    pages: DataFrame,
    around_article: TemplateThreshold = TemplateThreshold(pages=3, share=0.01),
    within_article: TemplateThreshold = TemplateThreshold(pages=5, share=0.6),
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_subtrees`` for every row.

    The text contains the article's blocks, one per line, with character references decoded and
    whitespace collapsed. It is empty if the HTML is null or has no article. Articles can
    legitimately share paragraphs, so the threshold for removing a subtree is higher within the
    article than around it. Pages with the same article, such as duplicate rows, are counted once.
    No template is removed from a page whose URL has no host.
    """
    parsed_df = materialize(
        pages.select(
            "page_id",
            "url",
            coalesce(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias(
                "host"
            ),
            _parse_html_column("html").alias("page"),
        )
    )
    templates_df = materialize(
        _find_site_templates(parsed_df, around_article, within_article)
    )
    around, within = (
        array_intersect(name, "page.hashes") for name in ("around", "within")
    )
    strip_templates_udf = arrow_udf(
        _strip_templates, "text string, template_subtrees long"
    )
    return (
        parsed_df.join(templates_df, "host", "left")
        .select(
            "page_id", "url", strip_templates_udf("page", around, within).alias("main")
        )
        .select(
            "page_id",
            "url",
            "main.text",
            length("main.text").cast("long").alias("n_chars"),
            "main.template_subtrees",
        )
    )


def _find_site_templates(
    parsed_df: DataFrame, around: TemplateThreshold, within: TemplateThreshold
) -> DataFrame:
    """Collect the template subtree hashes of each host.

    Each list's size is bounded by the host's mean subtrees per page divided by the threshold share.
    """
    distinct_pages_df = (
        parsed_df.where(col("host") != "")
        .groupBy("host", "page.article_digest")
        .agg(F.min(array_distinct("page.hashes")).alias("hashes"))
    )
    host_counts_df = distinct_pages_df.groupBy("host").agg(
        count("hashes").alias("host_pages")
    )
    repeated_subtrees_df = (
        distinct_pages_df.select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min(around.pages, within.pages))
    )

    def collect_hashes(threshold: TemplateThreshold) -> Column:
        is_template = threshold.is_reached(col("pages"), col("host_pages"))
        return collect_list(when(is_template, col("hash")))

    grouped_by_host = lookup(repeated_subtrees_df, host_counts_df, "host").groupBy(
        "host"
    )
    return grouped_by_host.agg(
        collect_hashes(around).alias("around"), collect_hashes(within).alias("within")
    )


def _parse_html_column(html_col: str) -> Column:
    arrow_type = pa.struct({name: dtype for name, (_, dtype) in _PARSED_FIELDS.items()})

    def parse_batch(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_parse_page(raw.decode(errors="replace")) for raw in raw_pages], arrow_type
        )

    spark_type = ", ".join(
        f"{name} {dtype}" for name, (dtype, _) in _PARSED_FIELDS.items()
    )
    return tx.map_texts(html_col, parse_batch, spark_type)


def _parse_page(html: str) -> tuple:
    outline = parse_outline(html)
    article_blocks = guess_article_blocks(outline)
    span = (article_blocks[0], article_blocks[-1] + 1) if article_blocks else (0, 0)
    text = "\n".join(outline.blocks[block] for block in article_blocks)
    subtree_columns = list(zip(*outline.subtrees)) or [()] * len(Subtree._fields)
    return (
        outline.blocks,
        outline.linked,
        *subtree_columns,
        span,
        hashlib.sha256(text.encode()).digest()[:16],
    )


def _strip_templates(pages: pa.Array, around: pa.Array, within: pa.Array) -> pa.Array:
    texts, removed_counts = [], []
    for row, around_hashes, within_hashes in zip(
        pages.to_pylist(), around.to_pylist(), within.to_pylist()
    ):
        subtrees = list(
            map(Subtree, row["hashes"], row["firsts"], row["ends"], row["parts"])
        )
        (start, end), around_hashes, within_hashes = (
            row["article_span"],
            set(around_hashes or ()),
            set(within_hashes or ()),
        )
        templates = [
            subtree
            for subtree in subtrees
            if subtree.hash
            in (
                within_hashes
                if subtree.first < end and start < subtree.end
                else around_hashes
            )
        ]
        article_blocks = select_article_blocks(
            Outline(row["blocks"], row["linked"], subtrees), templates
        )
        texts.append("\n".join(row["blocks"][block] for block in article_blocks))
        removed_counts.append(len(templates))
    return tx.make_struct_array(
        text=pa.array(texts, pa.string()), template_subtrees=np.array(removed_counts)
    )
