"""Test the prefix trie against a dictionary-based reference implementation. All turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linkloom.llm import prefix_trie as module
from linkloom.llm.conversations import in_segments, concat_sha256_by_key
from linkloom.llm.perfect_hash import PerfectHash
from linkloom.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import with_clashes
from tests.llm.dialogues import (
    group_sorted_turns,
    make_dirty_turns,
    reference_trie,
    sha256,
    turn_table,
)
from tests.support import collect_by_key, collect_sorted, table, temporary_settings

WORDS = st.integers(0, 3) | st.integers(0, 2**64 - 1)


def assert_trie_matches_reference(rows, turnless=(), **options):
    sorted_turns = group_sorted_turns(
        rows, tie=lambda role, text: sha256(f"{len(role.encode())}:{role}{text}")
    )
    contents = {
        conv_id: [turn[1:] for turn in turns] for conv_id, turns in sorted_turns.items()
    }
    conversations_df = table(
        [(conv_id,) for conv_id in [*turnless, *turnless, None]], "conv_id bigint"
    )
    turns_df = with_clashes(turn_table(rows)).withColumns(
        dict.fromkeys(["high", "filled"], lit(1))
    )
    nodes = (
        build_prefix_trie(turns_df, conversations_df, **options)
        .with_end_digests()
        .drop("node")
        .collect()
    )
    expected = reference_trie(dict.fromkeys(turnless, []) | contents)
    assert len(nodes) == len(expected) and set(map(tuple, nodes)) == expected


@settings(deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS)))
def test_perfect_hash_is_minimal_and_order_independent(pairs):
    keys = np.array(pairs, np.uint64).reshape(-1, 2)
    slots = PerfectHash(keys).slots(keys).tolist()
    assert sorted(dict(zip(pairs, slots)).values()) == list(range(len(set(pairs))))
    assert PerfectHash(keys[::-1]).slots(keys).tolist() == slots


def test_perfect_hash_raises_on_unknown_key():
    keys = np.arange(2000, dtype=np.uint64).reshape(-1, 2)
    perfect_hash = PerfectHash(keys[:900])
    for unknown_key in keys[900:]:
        with pytest.raises(KeyError):
            perfect_hash.slots(unknown_key[None])


def test_small_trie_has_expected_nodes_and_ends():
    conversations = {
        4: ["héllo", "a"],
        2: ["héllo", "bb"],
        9: ["héllo", "bb"],
        7: ["héllo"],
        5: ["x"],
    }
    rows = [
        (c, n, "user", text)
        for c, texts in conversations.items()
        for n, text in enumerate(texts)
    ]
    trie = build_prefix_trie(turn_table(rows))
    assert collect_sorted(trie.nodes.drop("node")) == [
        (2, 0, None, 5, 2, 3, 20),
        (2, 1, 2, 4, 2, 2, 20),
        (2, 2, 2, 2, 0, 1, 2),
        (4, 2, 2, 1, 0, 1, 0),
        (5, 1, 2, 1, 0, 1, 0),
    ]
    ends_df = trie.ends.toDF("ending", "node").join(trie.nodes, "node")
    expected_ends = {4: (4, 2), 2: (2, 2), 9: (2, 2), 7: (2, 1), 5: (5, 1)}
    assert collect_by_key(ends_df.select("ending", "conv_id", "depth")) == expected_ends


def test_handles_nulls_ties_duplicates_long_texts_and_extreme_ids():
    long_text = "very long " * 300_000
    rows = make_dirty_turns(0, [n % 6 for n in range(40)]) + [
        (None, 0, "user", "Nobody's."),
        (2**63 - 1, 0, "user", long_text),
        (-(2**63), 0, "user", long_text),
        (100, 0, "user", long_text + "er"),
        (101, 0, "ab", "c"),
        (102, 0, "a", "bc"),
    ]
    assert_trie_matches_reference(rows, turnless=[100, 5000, 900, -900])


def test_handles_skewed_prefixes_and_long_conversations_across_small_shards(
    as_if_large,
):
    rng, conversations = random.Random(1), [["x"] * 40]
    for _ in range(40):
        shared_prefix = rng.choice(conversations)[: rng.randrange(30)]
        conversations.append(shared_prefix + rng.choices("xy", k=rng.randrange(9)))
    conversations = rng.sample([*conversations, *[conversations[3]] * 15], 56)
    rows = [
        (700 * c, n, "user", conversations[c][n])
        for c in range(len(conversations))
        for n in range(len(conversations[c]))
    ]
    assert_trie_matches_reference(rows, turnless=[3], shard_turns=40, segment_turns=3)


def test_empty_turns_produce_root_only_if_conversations_are_listed():
    assert_trie_matches_reference([])
    assert_trie_matches_reference([], turnless=[10, 9])


@pytest.mark.parametrize("shard_turns", [1000, 1])
def test_digest_collision_raises_instead_of_merging_prefixes(monkeypatch, shard_turns):
    def split_with_colliding_digests(fingerprints_df, order, fields, *args):
        constant_digest_cols = [
            lit(1).cast("bigint").alias(name) for name in ("high", "low")
        ]
        return in_segments(
            fingerprints_df, order, [*constant_digest_cols, *fields[2:]], *args
        )

    monkeypatch.setattr(module, "in_segments", split_with_colliding_digests)
    for other_conv_id in range(2, 5):
        with pytest.raises(Exception, match="another seed"):
            rows = [(1, 0, "user", "a"), (other_conv_id, 0, "user", "b")]
            build_prefix_trie(turn_table(rows), shard_turns=shard_turns)


def test_digest_spans_multiple_arrow_batches(spark):
    chunks_df = table(
        [(n % 3, -n, str(n)) for n in range(50)], "key bigint, place int, text string"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        digests = collect_by_key(concat_sha256_by_key(chunks_df, "key", "place", ", "))
    assert digests == {
        k: sha256(", ".join(map(str, range(k, 50, 3)[::-1]))) for k in range(3)
    }
