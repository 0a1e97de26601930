"""Fold assignment and size-limited sampling of labelled texts for classifier training."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    octet_length,
    xxhash64,
)

from linkloom.functions.numeric import uniform
from linkloom.plans.scratch import Scratch
from linkloom.plans.skew import lookup_join
from linkloom.validation import require_at_least_one, require_fraction

# A text counts as long if it exceeds this fraction of the sample's byte budget.
_LONG_TEXT_SHARE = 1 / 64


def fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text bytes of a training sample.

    To keep a few long texts from dominating the sample, together they get ``long_share`` of the
    byte budget, plus whatever the other texts leave unused.
    """

    max_rows: int = 20_000
    max_bytes: int = 12 << 20
    long_share: float = 0.25

    def __post_init__(self) -> None:
        require_at_least_one(max_rows=self.max_rows, max_bytes=self.max_bytes)
        require_fraction(long_share=self.long_share)


def text_summary() -> list[Column]:
    """Return ``text_key`` (hash) and ``text_bytes`` (size), which replace the text in sampling."""
    text = coalesce(col("text").cast("string"), lit(""))
    return [xxhash64(text).alias("text_key"), octet_length(text).alias("text_bytes")]


def sample_examples(
    documents: DataFrame, labelled: DataFrame, limits: SampleLimits, balanced: bool
) -> tuple[pa.Array, list]:
    """Sample full texts from ``documents`` with their labels, in random order, within ``limits``.

    ``labelled`` must have the ``text_summary`` columns and a ``label``. Examples are deduplicated,
    and the sample is deterministic given the texts and labels. A ``balanced`` sample has roughly
    the same number of examples per label, where enough are available.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        examples = labelled.select("text_key", "text_bytes", "label").distinct()
        candidates = _draw_sample(
            scratch.table("examples", examples), limits.max_rows, balanced
        )

    keys = []
    labels = []
    remaining_bytes = limits.max_bytes
    for example in _deprioritize_excess_long_texts(candidates, limits):
        if example.text_bytes <= remaining_bytes:
            keys.append(example.text_key)
            labels.append(example.label)
            remaining_bytes -= example.text_bytes
    if not keys:
        return pa.array([], pa.string()), []
    sampled_keys = pa.table({"text_key": pa.array(keys, pa.int64())})
    sampled_texts = (
        documents.select(*text_summary(), col("text").cast("string"))
        .join(broadcast(spark.createDataFrame(sampled_keys)), "text_key", "left_semi")
        .distinct()
        .toArrow()
    )
    indices = pc.index_in(
        sampled_keys["text_key"], sampled_texts["text_key"].combine_chunks()
    )
    return sampled_texts["text"].take(indices).combine_chunks().fill_null(""), labels


def shuffled_batches(
    indices: np.ndarray, batch_size: int, epochs: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of a sample's row indices, reshuffling every epoch.

    Features use several times more memory than their text, so trainers compute them per batch.
    """
    for _ in range(epochs):
        order = rng.permutation(indices)
        yield from (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        )


def _deprioritize_excess_long_texts(
    examples: list[Row], limits: SampleLimits
) -> list[Row]:
    preferred = []
    deferred = []
    long_text_budget = limits.long_share * limits.max_bytes
    for example in examples:
        if example.text_bytes <= _LONG_TEXT_SHARE * limits.max_bytes:
            preferred.append(example)
        elif example.text_bytes <= long_text_budget:
            preferred.append(example)
            long_text_budget -= example.text_bytes
        else:
            deferred.append(example)
    return preferred + deferred


def _draw_sample(examples: DataFrame, max_rows: int, balanced: bool) -> list[Row]:
    """Return up to ``max_rows`` examples in random order, interleaving labels if ``balanced``."""
    if balanced:
        label_counts = examples.groupBy("label").agg(count("*").alias("length"))
        # The ``max_rows`` largest classes suffice: with any more, the quota is still one per class.
        class_sizes = [
            row.length for row in label_counts.orderBy(desc("length")).take(max_rows)
        ]
        examples = lookup_join(examples, label_counts, ["label"])
    else:
        class_sizes = [examples.count()]
        examples = examples.withColumn("length", lit(class_sizes[0]))
    quota = bisect_left(
        range(max_rows),
        max_rows,
        key=lambda n: sum(min(n, size) for size in class_sizes),
    )
    # Pre-filter, with a wide margin for sampling variance. Otherwise every partition would send
    # its own top ``max_rows`` rows.
    approx_rank = uniform(0, "text_key") * col("length")
    return (
        examples.filter(approx_rank <= 2 * quota + 50)
        .orderBy(approx_rank, "text_key", "label")
        .take(max_rows)
    )
