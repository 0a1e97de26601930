"""Mix sources to target weights using weighted fair queueing (Demers et al., SIGCOMM 1989).

Each source is a queue of its shuffled documents. A document's virtual finish time is the source's
cumulative word count through that document, divided by the source's target. Sorting by finish time
interleaves the sources so that every prefix of the mix approximates the target proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    xxhash64,
)

from linkloom.functions.numeric import is_finite, or_zero
from linkloom.llm.identity import deduplicate_by_id
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import materialize
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one

# Prevents floating-point error from rounding an integer target down by one word.
_ROUNDING_FACTOR = 1 + 1e-14


@dataclass(frozen=True)
class MixResult:
    """``documents`` has one ``(doc_id, source, size, source_size, target)`` row per document.

    ``schedule`` has one ``(position, doc_id, epoch, start, size, finish_time, is_end)`` row per
    scheduled span: ``size`` words from word offset ``start``, with ``is_end`` set if the span ends
    the document. ``position`` is the 1-based training order, and ``epoch`` is the 0-based pass.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Mix ``(doc_id, text, source)`` according to the ``(source, weight)`` rows of ``weights``.

    A document's size is its word count, split on ASCII whitespace. A budget of ``budget_share``
    times the total size is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed by weight. Documents are scheduled by
    finish time until the next would exceed the budget. The document that crosses a source's target
    is split in two, so every source gets within one word of its target regardless of document
    length. Ties are broken by ``doc_id``, so the result is deterministic.

    Null is a valid source. Sources without a positive, finite weight get no budget, and duplicate
    weights are summed. Null and empty texts have size 0 and are never scheduled. Rows with a null
    id are dropped, and ids are deduplicated by keeping the greatest text. Other columns are
    ignored, and empty input gives an empty mix. High source cardinality and skew are safe because
    running totals are computed over row ranges, never partitioned by source.
    """
    require_at_least_one(max_epochs=max_epochs)
    if not budget_share >= 0:
        raise ValueError(f"budget_share must not be negative, got {budget_share}")
    size = regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    doc_sizes = materialize(
        deduplicate_by_id(documents, "doc_id", "text", "source").select(
            "doc_id",
            col("source").cast("string"),
            _source_key(),
            or_zero(size).cast("bigint").alias("size"),
        )
    )
    total_size = doc_sizes.agg(or_zero(F.sum("size"))).first()[0]
    budget = float(budget_share * total_size)
    sources = _compute_source_targets(
        doc_sizes, weights, total_size, budget, max_epochs
    )
    docs_with_targets = lookup_join(doc_sizes, sources, ["source_key"])

    queued = running_totals(
        docs_with_targets.filter("size > 0").drop("source", "source_key"),
        ["source_start", xxhash64(lit(seed), "doc_id"), "doc_id"],
        {"end": "size"},
    ).filter("target > 0")
    doc_epochs = queued.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    end_offset = col("epoch") * col("source_size") + col("end") - col("source_start")
    offset, size = end_offset - col("size"), col("size")
    split_at = least(
        size, greatest(floor(col("target") * _ROUNDING_FACTOR) - offset, lit(0))
    )
    span_structs = (
        struct(
            start.alias("start"),
            (end - start).alias("size"),
            (offset + end).alias("sent"),
        )
        for start, end in [(lit(0).cast("bigint"), split_at), (split_at, size)]
    )
    spans = doc_epochs.select(
        "doc_id", "epoch", "target", size.alias("all"), inline(array(*span_structs))
    )
    finish_exprs = ("sent / target AS finish_time", "start + size = `all` AS is_end")
    interleaved = running_totals(
        spans.filter("size > 0").selectExpr(
            "doc_id", "epoch", "start", "size", *finish_exprs
        ),
        ["finish_time", "doc_id", "epoch"],
        {"position": lit(1), "spent": "size"},
    )
    schedule = interleaved.filter(col("spent") <= budget * _ROUNDING_FACTOR)
    return MixResult(
        docs_with_targets.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select(
            "position", "doc_id", "epoch", "start", "size", "finish_time", "is_end"
        ),
    )


def truncate_to_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` to its first ``count`` words, preserving the original whitespace."""
    word_end_pattern = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return array_join(F.slice(split(text, word_end_pattern), 1, count.cast("int")), "")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin by code point, nulls last."""
    sources = documents.select(col("source").cast("string"), _source_key()).distinct()
    numbered = running_totals(sources, ["source_key"], {"number": lit(1)})
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves source order, with the null source last."""
    prefixed = concat(lit("0"), col("source").cast("string"))
    return coalesce(prefixed, lit("1")).alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_size: int,
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Return ``(source_key, source_size, target, source_start)`` for each source.

    ``source_start`` is the total size of the preceding sources. Sorted by descending size-to-weight
    ratio, the uncapped sources form a prefix and split by weight the budget left by the capped
    ones. Any other prefix underestimates the words per unit of weight, so the maximum rate over
    all prefixes is the correct one.
    """
    valid_weights = weights.select(_source_key(), col("weight").cast("double"))
    valid_weights = valid_weights.filter(is_finite("weight") & (col("weight") > 0))
    sources = materialize(
        doc_sizes.select("source_key", "size")
        .unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"), or_zero(F.sum("weight")).alias("weight")
        )
        .dropna(subset="source_size")
    )
    ratio_desc = try_divide("source_size", "weight").desc_nulls_first()
    ordered = running_totals(
        sources,
        [ratio_desc, "source_key"],
        {"size_so_far": "source_size", "sharing": "weight"},
    )
    capped_size = (lit(total_size) - col("size_so_far")) * max_epochs
    rate = (
        ordered.agg(F.max(try_divide(budget - capped_size, "sharing"))).first()[0]
        or 0.0
    )
    target = least(col("weight") * rate, col("source_size") * float(max_epochs))
    start = col("size_so_far") - col("source_size")
    return materialize(
        ordered.select(
            "source_key",
            "source_size",
            target.alias("target"),
            start.alias("source_start"),
        )
    )
