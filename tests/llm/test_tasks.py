"""Test the helpers that process Arrow batches within Spark tasks."""

import numpy as np
import pyarrow as pa

from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.tasks import map_groups_batched
from linkloom.llm.text import Words, text_slices
from tests.llm.corpus import documents
from tests.support import collect_sorted, temporary_settings


def test_text_slices_batch_by_size_without_splitting_texts():
    slices = text_slices(pa.array(["ab", None, "cd", "a long one", "e"]), 4)
    assert [part.to_pylist() for part in slices] == [
        ["ab", "", "cd"],
        ["a long one"],
        ["e"],
    ]


def test_words_split_on_ascii_whitespace_only():
    words = Words.of(
        pa.array(["skipped", " a\tb\x0b\x0c a\r\n", "", " ", "c\xa0d\x1ce"])[1:]
    )
    assert words.distinct.take(words.codes).to_pylist() == [
        "a",
        "b",
        "a",
        "c\xa0d\x1ce",
    ]
    assert words.offsets.tolist() == [0, 3, 3, 3, 4]


def test_groups_are_not_split_at_batch_boundaries(spark):
    def compute_group_sizes(batch, offsets):
        return pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key", "id")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        group_sizes = collect_sorted(
            map_groups_batched(
                df, ["key"], ["id"], compute_group_sizes, "key bigint, size bigint"
            )
        )
    assert group_sizes == [(key, 2 * key + 1) for key in range(20)]


def test_deduplicate_keeps_one_row_per_id():
    docs_df = documents(
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert collect_sorted(deduplicate_by_id(docs_df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]
