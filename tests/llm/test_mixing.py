"""Test source mixing against hand-computed targets and fair queueing invariants."""

import heapq
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from linkloom.llm.mixing import cyclic_weights, truncate_to_words, mix_sources
from tests.llm.corpus import documents, with_clashes
from tests.support import collect_by_key, collect_sorted, table

WEIGHT_SCHEMA = "source string, weight double"

# 1,200 words from "big", 240 from "mid", 60 from the null source and 30 from "unweighted".
SOURCES = ["big"] * 400 + ["mid"] * 80 + [None] * 20 + ["unweighted"] * 10
ROWS = [(n, "word\t" * (1 + n % 5), None, source) for n, source in enumerate(SOURCES)]
ROWS += [
    (900, None, None, "big"),
    (901, " ", None, "blank"),
    (None, "no id", None, "big"),
    ROWS[4],
]


def run_mix_sources(docs_df, seed=0):
    weights = [
        ("big", 1),
        ("mid", 0.5),
        ("mid", 0.5),
        (None, 2),
        ("blank", 1),
        ("absent", 9),
    ]
    weights += [("unweighted", float("nan")), ("unweighted", None), ("unweighted", -1)]
    return mix_sources(
        docs_df,
        with_clashes(table(weights, WEIGHT_SCHEMA)),
        1.0,
        max_epochs=2,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mixed():
    return run_mix_sources(with_clashes(documents(ROWS)))


def test_redistributes_excess_until_no_target_exceeds_its_cap(mixed):
    # The budget is 1,530 words. The null source is capped at 120, which raises the target
    # for "mid" to 705, so it is in turn capped at 480.
    assert mixed.documents.count() == 512
    assert collect_by_key(
        mixed.documents.select("source", "source_size", "target").distinct()
    ) == {
        "big": (1200, pytest.approx(930)),
        "mid": (240, 480),
        None: (60, 120),
        "unweighted": (30, 0),
        "blank": (0, 0),
    }


def test_every_schedule_prefix_preserves_source_proportions(mixed):
    targets = {"big": 930, "mid": 480, None: 120}
    words_by_source = Counter()
    uses_by_doc = Counter()
    for expected_position, entry in enumerate(collect_sorted(mixed.schedule), 1):
        position, doc_id, epoch, start, size, finish_time, is_end = entry
        assert (position, epoch, start) == (expected_position, uses_by_doc[doc_id], 0)
        assert size == 1 + doc_id % 5 if is_end else finish_time == pytest.approx(1)
        uses_by_doc[doc_id] += 1
        words_by_source[SOURCES[doc_id]] += size
        assert finish_time == pytest.approx(
            words_by_source[SOURCES[doc_id]] / targets[SOURCES[doc_id]]
        )
        for source, target in targets.items():
            assert -1e-6 <= finish_time * target - words_by_source[source] <= 5 + 1e-6
    assert words_by_source == targets and max(uses_by_doc.values()) == 2


def test_schedule_matches_queue_simulation_with_long_documents():
    sizes = {n: 20_000 if n in (64, 8) else 100 + n for n in range(200)}
    docs_df = documents(
        [(n, "word " * size, None, "aab"[n % 3]) for n, size in sizes.items()]
    )
    mixed = mix_sources(
        docs_df, table([("a", 5), ("b", 2)], WEIGHT_SCHEMA), 1.5, max_epochs=2
    )
    shuffled_ids = [
        row.doc_id for row in docs_df.sort(xxhash64(lit(0), "doc_id")).collect()
    ]
    budget = 1.5 * sum(sizes.values())
    queues = []
    expected = []
    for source, target in [("a", budget * 5 / 7), ("b", budget * 2 / 7)]:
        queued_words, queue = 0, []
        for epoch, n in product(
            range(2), (n for n in shuffled_ids if "aab"[n % 3] == source)
        ):
            split_points = sorted(
                {0, min(max(int(target) - queued_words, 0), sizes[n]), sizes[n]}
            )
            queue += [
                ((queued_words + end) / target, n, epoch, start, end - start)
                for start, end in pairwise(split_points)
            ]
            queued_words += sizes[n]
        queues.append(queue)
    for _, *entry in heapq.merge(*queues):
        if (budget := budget - entry[-1]) < 0:
            break
        expected.append(tuple(entry))
    assert [entry[1:5] for entry in collect_sorted(mixed.schedule)] == expected
    assert 0 <= 1.5 * sum(sizes.values()) - sum(entry[-1] for entry in expected) < 2


def test_truncates_text_at_word_boundary():
    texts_df = table(
        [(n, " a\xa0b\t\n😀 c ") for n in (1, 2, 3)], "count int, text string"
    )
    truncated = collect_by_key(
        texts_df.select("count", truncate_to_words(col("text"), col("count")))
    )
    assert truncated == {1: " a\xa0b", 2: " a\xa0b\t\n😀", 3: " a\xa0b\t\n😀 c"}


def test_schedule_depends_on_seed_but_not_on_partitioning(mixed, as_if_large):
    schedule = collect_sorted(mixed.schedule)
    assert (
        collect_sorted(run_mix_sources(documents(ROWS[::-1]).repartition(5)).schedule)
        == schedule
    )
    assert collect_sorted(run_mix_sources(documents(ROWS), seed=1).schedule) != schedule


def test_budget_above_all_caps_schedules_every_document_in_full():
    docs_df = documents([(1, "word " * 200_000, None, "a"), (2, "word", None, "b")])
    schedule_df = mix_sources(
        docs_df, cyclic_weights(docs_df, [1]), 5, max_epochs=2
    ).schedule
    assert (
        collect_sorted(schedule_df.select("doc_id", "size"))
        == [(1, 200_000)] * 2 + [(2, 1)] * 2
    )


def test_cyclic_weights_order_sources_by_code_point_with_nulls_last():
    sources = ["", "B", "a", "\uffff", "😀", None]
    docs_df = documents([(0, "", None, source) for source in reversed(sources * 2)])
    assert collect_by_key(cyclic_weights(docs_df, [3, 1, 2, 7])) == dict(
        zip(sources, [3, 1, 2, 7, 3, 1])
    )


def test_empty_input_returns_no_rows():
    result = run_mix_sources(documents([]))
    assert result.documents.collect() == result.schedule.collect() == []
