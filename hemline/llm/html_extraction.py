"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page without a shuffle and reduce it to its layout.
2. Align each host's distinct layouts with simple tree matching. Layouts are merged into wrappers
   hierarchically, in bounded batches, so a host with many layouts is spread across tasks.
3. Aggregate over all pages to profile each wrapper slot and identify its constant content.
4. Join each page to its slot profiles and remove the template content.
"""

from __future__ import annotations

import json
import zlib
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    length,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hemline.llm.dom import HEADINGS, parse_html
from hemline.llm.frames import broadcast_if_small, text_or_empty, with_positions
from hemline.llm.main_text import SlotProfile, extract_main_blocks, text_hash
from hemline.llm.page_layout import layout_of, deserialize_layout
from hemline.llm.tree_matching import merge, build_wrapper
from hemline.llm.union_find import find_roots, with_root
from hemline.operators.relational import find_hot_keys, lookup_join, union_all
from hemline.sources.workspace import materialize, materialize_result

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PAGE_ANALYSIS_SCHEMA = """page binary, shape string, n_parts int, body long, findings array<struct<place: int,
    is_block: boolean, hash: long, n_chars: int, link_chars: int, records: int>>"""
_MERGE_RESULT_SCHEMA = (
    "wrappers array<string>, links array<struct<node: long, parent: long>>"
)
# A slot's full content, or a single block, is template if it appears on more than this fraction of
# the slot's pages. The page count is smoothed by one so that small samples are weak evidence.
_CONTENT_SHARE, _BLOCK_SHARE = 0.5, 0.75


def extract_main_text(pages: DataFrame, wrappers_per_merge: int = 64) -> DataFrame:
    """Return ``page_id``, ``url``, the ``text`` extracted from ``html``, and ``n_chars`` per row.

    The text is the article's blocks in page order, with character references decoded and
    whitespace collapsed. Null or empty pages, and pages without an article, yield an empty string.
    Long and malformed pages are parsed in full. If a host has only one page, extraction relies on
    that page's markup and link density. Pages without a URL are treated as one host. Pages with
    the same body are counted once, regardless of title. Every row gets a result, including
    duplicates and rows with a null id. Ties between regions go to the first. Empty input gives
    empty output, and other columns are ignored.
    """
    analysis_type = StructType.fromDDL(_PAGE_ANALYSIS_SCHEMA)

    @arrow_udf(analysis_type)
    def analyse_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_analyse_page(html.as_py()) for html in htmls],
            to_arrow_type(analysis_type),
        )

    @arrow_udf("string")
    def extract_texts(compressed_pages: pa.Array, wrappers: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_page_text, compressed_pages.to_pylist(), wrappers.to_pylist()),
            pa.string(),
        )

    host = regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host")
    analysis = analyse_pages(text_or_empty("html")).alias("found")
    parsed = materialize(
        pages.select(col("page_id").cast("long"), "url", host, analysis)
        .select("page_id", "url", "host", "found.*")
        .withColumn("layout", xxhash64("host", "shape"))
    )
    wrappers = materialize_result(lambda: _induce_wrappers(parsed, wrappers_per_merge))
    wrappers = broadcast_if_small(wrappers, length("wrapper"))
    return (
        lookup_join(parsed, wrappers, "layout", hot=find_hot_keys(parsed, "layout"))
        .select("page_id", "url", extract_texts("page", "wrapper").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _induce_wrappers(parsed: DataFrame, wrappers_per_merge: int) -> DataFrame:
    """Return the ``wrapper`` for each ``layout``: a JSON array of slot profiles with positions."""
    layouts = materialize(
        parsed.select("host", "layout", "shape", "n_parts").distinct()
    )
    slot_roots = broadcast_if_small(
        find_roots(_build_slot_links(layouts, wrappers_per_merge))
    )

    def assign_slots(df: DataFrame) -> DataFrame:
        return with_root(
            df.withColumn("slot", expr("layout ^ place")), "slot", slot_roots
        )

    distinct_pages = parsed.groupBy("host", "body").agg(
        F.min(struct("layout", "findings")).alias("x")
    )
    observations = assign_slots(distinct_pages.select("x.layout", inline("x.findings")))
    positions = assign_slots(
        layouts.selectExpr("layout", "explode(sequence(0, n_parts - 1)) AS place")
    )
    wrapper_json = to_json(collect_list(struct("place", *SlotProfile._fields))).alias(
        "wrapper"
    )
    profiled = lookup_join(
        positions, _aggregate_slot_profiles(observations), "slot", how="inner"
    )
    return profiled.groupBy("layout").agg(wrapper_json)


def _build_slot_links(layouts: DataFrame, wrappers_per_merge: int) -> DataFrame:
    """Return edges from each merged slot (``node``) to the slot it was merged into (``parent``).

    Wrappers are sorted so that similar ones land in the same batch. A host is finished once all
    of its wrappers fit in one batch, or a round merges none of them.
    """
    merge_result_type = StructType.fromDDL(_MERGE_RESULT_SCHEMA)

    @arrow_udf(merge_result_type)
    def merge_batches(batches: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_wrapper_batch(batch.as_py()) for batch in batches],
            to_arrow_type(merge_result_type),
        )

    members = sort_array(collect_list(struct("shape", "layout")))
    wrappers = layouts.select("host", "shape", "layout")
    links = []
    while not links or not wrappers.isEmpty():
        merges = materialize(
            with_positions(wrappers, ["host"], ["shape"])
            .groupBy("host", expr(f"position div {wrappers_per_merge}"))
            .agg(merge_batches(members).alias("x"))
            .select("host", "x.*")
        )
        links.append(merges.select(inline("links")))
        needs_another_round = (F.count("*") > 1) & (F.sum(size("links")) > 0)
        pending_hosts = (
            merges.groupBy("host")
            .agg(needs_another_round.alias("goes_on"))
            .where("goes_on")
        )
        remaining = lookup_join(merges, pending_hosts, "host", how="left_semi")
        wrappers = materialize(
            remaining.selectExpr("host", "explode(wrappers) shape", "0L layout")
        )
    return union_all(links)


def _aggregate_slot_profiles(observations: DataFrame) -> DataFrame:
    """Compute the ``SlotProfile`` fields for each ``slot``."""
    is_block = col("is_block")
    n_pages = col("n_pages")
    totals = (
        observations.where(~is_block)
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_pages"),
            *(avg(name).alias(name) for name in ("n_chars", "link_chars")),
            (F.sum("records") > 0).alias("is_records"),
        )
    )
    repeated = (
        observations.groupBy("slot", "is_block", "hash")
        .agg(F.count("*").alias("n_same"), F.sum("n_chars").alias("same_chars"))
        .where("n_same > 1")
    )
    threshold = when(is_block, _BLOCK_SHARE).otherwise(_CONTENT_SHARE)
    conditions = {"constant_contents": ~is_block, "constant_blocks": is_block}
    chars_per_page = (
        F.sum(when(cond, col("same_chars") / n_pages)) for cond in conditions.values()
    )
    templates = (
        lookup_join(repeated, totals, "slot", how="inner")
        .where(col("n_same") > threshold * (n_pages + 1))
        .groupBy("slot")
        .agg(
            greatest(*chars_per_page).alias("constant_chars"),
            *(
                collect_list(when(cond, col("hash"))).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
    return totals.join(templates, "slot", "left")


def _analyse_page(html: str) -> tuple:
    """Return a ``_PAGE_ANALYSIS_SCHEMA`` row. ``body`` hashes the text found without a wrapper."""
    title, tree = parse_html(html)
    layout, observations = layout_of(tree), []
    parts = list(layout.walk())
    for position, part in enumerate(parts):
        if blocks := part.blocks:
            char_counts = sum(len(x.text) for x in blocks), sum(
                x.link_chars for x in blocks
            )
            observations.append(
                (position, False, text_hash(blocks), *char_counts, part.records)
            )
            lengths_by_hash = {text_hash([block]): len(block.text) for block in blocks}
            observations += [
                (position, True, *entry, 0, 0) for entry in lengths_by_hash.items()
            ]
    body_hash = text_hash(
        x for x in extract_main_blocks(title, layout, {}) if x.tag not in HEADINGS
    )
    page = zlib.compress(json.dumps([title, layout], ensure_ascii=False).encode(), 1)
    return page, json.dumps(layout.shape()), len(parts), body_hash, observations


def _merge_wrapper_batch(batch: list[dict]) -> tuple[list[str], list[tuple[int, int]]]:
    wrappers = [
        build_wrapper(
            json.loads(member["shape"]),
            (member["layout"] ^ position for position in count()),
        )
        for member in batch
    ]
    merged, slot_parents = merge(sorted(wrappers, key=lambda wrapper: -wrapper.size()))
    return [json.dumps(wrapper) for wrapper in merged], list(slot_parents.items())


def _extract_page_text(page: bytes, wrapper: str | None) -> str:
    title, layout = json.loads(zlib.decompress(page))
    profiles = {
        slot.pop("place"): SlotProfile(**slot) for slot in json.loads(wrapper or "[]")
    }
    return " ".join(
        block.text
        for block in extract_main_blocks(title, deserialize_layout(layout), profiles)
    )
