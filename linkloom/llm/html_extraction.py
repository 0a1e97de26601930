"""Main-text extraction from web pages, using wrappers inferred from each host's own pages.

1. Parse each page once into text blocks and a token stream with repeats collapsed.
2. Align each host's distinct streams (layouts) into wrappers. Hosts with too few pages to reveal
   a template are aligned together if their markup indicates the same theme.
3. Aggregate slot statistics over each wrapper's distinct pages, and mark the blocks that occur on
   nearly all of them as template blocks.
4. Derive a per-slot extraction rule for each layout, and join the pages to those rules.

Only layouts and block hashes are shuffled, so the cost of a skewed host, even one with a third of
all pages, is bounded by its number of layouts. Page text is shuffled only if the rules are too
large to broadcast.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from linkloom.functions.numeric import sum_where
from linkloom.llm.html_tokens import parse_page
from linkloom.llm.main_text import (
    EVERYTHING,
    VARYING,
    SlotStats,
    choose_slots,
    is_in_record,
)
from linkloom.llm.tasks import map_groups_batched, map_texts
from linkloom.llm.text import as_strings
from linkloom.llm.wrappers import infer_wrappers
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one, require_fraction

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Pattern for the label of an element with a class or id, and how many labels identify a theme.
_NAMED_LABEL = r"<([^ .]+\.[^ ]+)"
_NAMES_PER_THEME = 3
_SLICE_BYTES = 1 << 20
# Minimum size counted per layout when sizing cohorts. This also bounds the layouts per cohort.
_MIN_LAYOUT_BYTES = 1024

_BLOCK_TYPE = pa.struct({"slot": pa.int32(), "text": pa.string()})
_PAGE_TYPE = pa.struct({"stream": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})
_PAGE_DDL = "stream string, blocks array<struct<slot int, text string>>"
_FIELD_TYPE = pa.struct({"field": pa.int32(), "in_record": pa.bool_()})
_ALIGNED_SCHEMA = pa.schema(
    {"layout": pa.binary(), "wrapper": pa.binary(), "expression": pa.string()}
    | {"fields": pa.list_(_FIELD_TYPE)}
)
_ALIGNED_DDL = (
    "layout binary, wrapper binary, expression string, "
    "fields array<struct<field int, in_record boolean>>"
)


@dataclass(frozen=True)
class ExtractionResult:
    """Extracted ``articles`` ``(page_id, url, text)`` and ``wrappers`` ``(host, expression, pages)``.

    ``pages`` counts the distinct non-empty pages that a wrapper was inferred from. A wrapper shared
    by several small hosts is listed under the host that sorts first.
    """

    articles: DataFrame
    wrappers: DataFrame


def extract_articles(
    pages: DataFrame,
    template_share: float = 0.8,
    template_pages: int = 3,
    cohort_bytes: int = 1 << 19,
) -> ExtractionResult:
    """Extract the article text from the full ``html`` of each ``(page_id, url, html)`` row.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed. The
    remaining blocks are joined with blank lines in page order, with character references decoded
    and whitespace collapsed.

    A block belongs to the template if it occurs on at least ``template_share`` of its wrapper's
    distinct pages, and on at least ``template_pages`` pages. A host whose distinct streams exceed
    ``cohort_bytes`` is split into several cohorts, each with its own wrappers. Pages are not
    sampled. Hosts with fewer than ``template_pages`` pages share wrappers if their first three
    named elements match, as on sites built from the same theme. Otherwise, a host's only page is
    classified on its own.

    Null or empty HTML yields empty text, as does a page without an article. Malformed markup is
    parsed on a best-effort basis. Pages without a host are grouped as one host. Ties between
    candidate articles go to the first. Every input row produces an output row, even with a null or
    duplicate id, but duplicate pages count once in the statistics. Other columns are ignored, and
    empty input returns no rows.
    """
    require_fraction(template_share=template_share)
    require_at_least_one(template_pages=template_pages, cohort_bytes=cohort_bytes)
    parsed = materialize(_parse_pages(pages))
    with Scratch(pages.sparkSession) as scratch:
        outlines = parsed.select("host", "stream", "layout", _page_outline()).distinct()
        outlines = scratch.table("outlines", outlines)
        layouts = outlines.groupBy("host", "stream", "layout").agg(
            count("*").alias("pages")
        )
        layouts = scratch.table("layouts", layouts)
        layouts = scratch.table("families", _assign_families(layouts, template_pages))
        layouts = materialize(_align_layouts(layouts, cohort_bytes))
        layout_fields = layouts.select("layout", "wrapper", "fields.field")
        outlines = lookup_join(
            outlines.select("layout", "outline"), layout_fields, ["layout"]
        )
        templates = _find_template_blocks(
            outlines, layouts, template_share, template_pages
        )
        templates = scratch.table("templates", templates)
        choices = _classify_slots(layouts, _aggregate_field_stats(outlines, templates))
        rules = materialize(choices.join(templates, "wrapper").drop("wrapper"))
    wrappers = layouts.groupBy("wrapper").agg(
        F.min("host").alias("host"),
        F.max("expression").alias("expression"),
        F.sum("pages").alias("pages"),
    )
    joined = lookup_join(
        parsed.select("page_id", "url", "layout", "blocks"), rules, ["layout"], "left"
    )
    return ExtractionResult(
        joined.select("page_id", "url", _article_text()), wrappers.drop("wrapper")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(parse_page(html)) for html in as_strings(texts)], _PAGE_TYPE
        )

    host = regexp_extract(
        lower(coalesce(col("url").cast("string"), lit(""))), _HOST_PATTERN, 1
    )
    df = pages.select("page_id", "url", host.alias("host"), col("html").alias("text"))
    page = map_texts(df, parse_slice, _PAGE_DDL, _SLICE_BYTES).alias("page")
    layout = unhex(substring(sha2(concat_ws("/", "host", "page.stream"), 256), 1, 32))
    return df.select("page_id", "url", "host", page).select(
        "page_id", "url", "host", "page.*", layout.alias("layout")
    )


def _page_outline() -> Column:
    """Return a column with the slot, content hash and length of each block on a page."""

    def summarize_block(block: Column) -> Column:
        text_hash = xxhash64(block["text"])
        length = F.length(block["text"])
        return struct(
            block["slot"].alias("slot"),
            text_hash.alias("content"),
            length.alias("size"),
        )

    return transform("blocks", summarize_block).alias("outline")


def _assign_families(layouts: DataFrame, min_pages: int) -> DataFrame:
    """Add ``family``, the grouping key for alignment: the host, or the theme for a small host."""
    host_sizes = layouts.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    labels = array_distinct(regexp_extract_all("stream", lit(_NAMED_LABEL)))
    is_pooled = (col("host_pages") < min_pages) & (size(labels) >= _NAMES_PER_THEME)
    # Host names never contain a slash, so a theme key cannot collide with one.
    theme = array_join(F.slice(labels, 1, _NAMES_PER_THEME), "/")
    family = when(is_pooled, theme).otherwise(col("host")).alias("family")
    return lookup_join(layouts, host_sizes, ["host"]).select(*layouts.columns, family)


def _align_layouts(layouts: DataFrame, cohort_bytes: int) -> DataFrame:
    """Add each layout's ``wrapper`` and the wrapper ``fields`` that its slots map to.

    ``expression`` is set only on a wrapper's first layout. Layouts without slots are dropped.
    """
    total_bytes = F.sum(greatest(octet_length("stream"), lit(_MIN_LAYOUT_BYTES)))
    cohort_counts = layouts.groupBy("family").agg(
        ceil(total_bytes / cohort_bytes).alias("cohorts")
    )
    cohort = xxhash64("family", pmod(xxhash64("layout"), col("cohorts"))).alias(
        "cohort"
    )
    bucketed = lookup_join(layouts, cohort_counts, ["family"]).select(
        cohort, "layout", "stream", "pages"
    )
    order = [desc("pages"), "stream"]
    return layouts.join(
        map_groups_batched(bucketed, ["cohort"], order, _align_batch, _ALIGNED_DDL),
        "layout",
    )


def _align_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    rows = []
    for start, end in pairwise(offsets):
        layouts = batch["layout"][start:end].to_pylist()
        for first, wrapper in infer_wrappers(
            batch["stream"][start:end].to_pylist()
        ).items():
            fields_by_member: dict[int, dict] = {}
            for field_index, path in enumerate(wrapper.slot_paths()):
                field = field_index, is_in_record(path)
                for member, slot in path[-1].sources:
                    fields_by_member.setdefault(member, {})[slot] = field
            expressions = {min(fields_by_member, default=first): str(wrapper)}
            for member, fields in fields_by_member.items():
                sorted_fields = [field for _, field in sorted(fields.items())]
                values = (
                    layouts[member],
                    layouts[first],
                    expressions.get(member),
                    sorted_fields,
                )
                rows.append(dict(zip(_ALIGNED_SCHEMA.names, values)))
    return pa.RecordBatch.from_pylist(rows, _ALIGNED_SCHEMA)


def _find_template_blocks(
    outlines: DataFrame, layouts: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Return each wrapper's ``template``: the hashes of blocks found on nearly all of its pages.

    The collected list is therefore not much longer than a typical page's outline.
    """
    threshold = greatest(F.sum("pages") * min_share, lit(min_pages)).alias("needed")
    block_hashes = outlines.select(
        "wrapper", explode(array_distinct("outline.content")).alias("x")
    )
    recurring = (
        block_hashes.groupBy("wrapper", "x").count().filter(col("count") >= min_pages)
    )
    return (
        recurring.join(layouts.groupBy("wrapper").agg(threshold), "wrapper", "right")
        .groupBy("wrapper")
        .agg(expr("collect_list(x) FILTER (WHERE count >= needed) AS template"))
    )


def _aggregate_field_stats(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Count the characters in ``varying`` and ``fixed`` (template) blocks per wrapper and field."""
    blocks = lookup_join(outlines, templates, ["wrapper"]).select(
        "*", inline("outline")
    )
    is_fixed = array_contains("template", col("content"))
    return blocks.groupBy("wrapper", get("field", "slot").alias("field")).agg(
        sum_where(~is_fixed, "size").alias("varying"),
        sum_where(is_fixed, "size").alias("fixed"),
    )


def _classify_slots(layouts: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Return ``(layout, wrapper, choices)``, with one extraction choice per slot."""

    def classify_batch(streams: pa.Array, stats: pa.Array) -> pa.Array:
        slot_stats = (
            [SlotStats(**slot) for slot in slots] for slots in stats.to_pylist()
        )
        return pa.array(
            map(choose_slots, streams.to_pylist(), slot_stats), pa.list_(pa.int8())
        )

    slots = layouts.select(
        "layout", "wrapper", "pages", posexplode("fields").alias("slot", "at")
    )
    slots = slots.select("layout", "wrapper", "pages", "slot", "at.*")
    page_counts = slots.groupBy("wrapper", "field").agg(
        F.sum("pages").alias("filled_on")
    )
    means = (
        (col(name) / col("filled_on")).alias(name) for name in ("varying", "fixed")
    )
    slot = struct("slot", struct(*means, "in_record").alias("evidence"))
    choices = arrow_udf(classify_batch, "array<tinyint>")(
        "stream", "slots.evidence"
    ).alias("choices")
    return (
        slots.join(
            page_counts.join(field_stats, ["wrapper", "field"]), ["wrapper", "field"]
        )
        .groupBy("layout")
        .agg(sort_array(collect_list(slot)).alias("slots"))
        .join(layouts.select("layout", "wrapper", "stream"), "layout")
        .select("layout", "wrapper", choices)
    )


def _article_text() -> Column:
    def is_selected(block: Column) -> Column:
        choice = get("choices", block["slot"])
        is_varying = ~array_contains("template", xxhash64(block["text"]))
        return (choice == EVERYTHING) | ((choice == VARYING) & is_varying)

    return array_join(F.filter("blocks", is_selected)["text"], "\n\n").alias("text")
