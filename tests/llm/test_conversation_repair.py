"""Test conversation repair against recursive and brute-force references.

All turns, including the malformed ones, are synthetic.
"""

import random
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linkloom.llm import repair_tables as tables
from linkloom.llm.arrays import lengths_to_offsets
from linkloom.llm.conversation_repair import repair_conversations
from linkloom.llm.repair_tables import EditCosts, block_tables
from tests.llm.corpus import with_clashes
from tests.llm.dialogues import (
    brute_force_repair,
    group_sorted_turns,
    make_dirty_turns,
    reference_faults,
    reference_repair,
    reference_report,
    sha256,
    turn_table,
)
from tests.support import collect_by_key, collect_sorted, table

SYMBOLS = range(tables.UNUSABLE + 1)
CUSTOM_COSTS = [
    EditCosts(1, 1, 1, 1),
    EditCosts(rerole=12, delete=11, insert=2, truncated=5),
]


def turns_for(symbols) -> list[tuple]:
    """Build turns whose roles and faults encode to the given symbols."""
    roles = ["system", "user", "assistant", "tool"]
    texts = ["Said {}.", "Cut {}", ""]
    return [(n, roles[s % 4], texts[s // 4].format(n)) for n, s in enumerate(symbols)]


def trace_repairs(sequences: list, costs: EditCosts) -> list[tuple[int, str]]:
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int8
    )
    end_vectors = np.full(len(sequences), tables.FINAL_VECTOR)
    start_states = np.full(len(sequences), tables.START)
    edit_codes, _, offsets, total_costs = block_tables(costs).trace(
        symbols,
        lengths_to_offsets(list(map(len, sequences))),
        end_vectors,
        start_states,
        np.ones(len(sequences), bool),
    )
    edit_scripts = [
        codes.tobytes().decode() for codes in np.split(edit_codes, offsets[1:-1])
    ]
    return list(zip(total_costs.tolist(), edit_scripts))


@pytest.mark.parametrize("costs", [EditCosts(), *CUSTOM_COSTS])
def test_lookup_tables_match_brute_force_search(costs):
    sequences = [
        sequence for length in range(3) for sequence in product(SYMBOLS, repeat=length)
    ]
    sequences += random.Random(0).sample(list(product(SYMBOLS, repeat=3)), 12)
    for turns, actual in zip(
        map(turns_for, sequences), trace_repairs(sequences, costs)
    ):
        role_initials = "".join(role[0] for _, role, _ in turns)
        assert actual == brute_force_repair(
            role_initials, reference_faults(turns), costs
        )


@pytest.mark.parametrize("costs", [EditCosts(), *CUSTOM_COSTS])
def test_tie_breaking_is_consistent_across_blocks(costs):
    rng = random.Random(1)
    sequences = [
        rng.choices([*SYMBOLS, 1, 1, 2], k=rng.randrange(30)) for _ in range(300)
    ]
    assert trace_repairs(sequences, costs) == [
        reference_repair(turns_for(seq), costs)[:2] for seq in sequences
    ]


def test_rejects_costs_that_would_inflate_lookup_tables():
    for cost in (0, 2.5, 13):
        with pytest.raises(ValueError, match="insert"):
            EditCosts(insert=cost)


def test_repair_matches_hand_computed_example():
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (1, "user", "Why?"),
        (2, "user", "Because."),
        (5, "assistant", " "),
        (6, "user", "Really!"),
    ]
    repair = repair_conversations(turn_table([(8, *turn) for turn in turns]))
    assert [row[3:] for row in collect_sorted(repair.edits())] == [
        ("K", 0, None, "system", "Be brief."),
        ("K", 1, None, "user", "Why?"),
        ("D", 1, "duplicate", "user", "Why?"),
        ("I", None, None, "assistant", ""),
        ("K", 2, None, "user", "Because."),
        ("D", 5, "blank", "assistant", " "),
        ("R", 6, None, "assistant", "Really!"),
    ]
    # The edit script KKDRDKI has the same cost but loses the lexicographic tie-break.
    digest = sha256(
        "system:Be brief.\nuser:Why?\nassistant:\nuser:Because.\nassistant:Really!"
    )
    assert collect_sorted(
        repair.report(table([(9,), (9,), (None,)], "conv_id bigint"))
    ) == [
        (8, 2, 1, 1, 0, 2, 14, "KKDIKDR", digest),
        (9, 0, 0, 0, 0, 0, 0, "", sha256("")),
    ]


def assert_repair_matches_reference(rows, costs=EditCosts(), **options):
    turns_df = with_clashes(turn_table(rows)).withColumns(
        dict.fromkeys(["faults", "cost"], lit(1))
    )
    repair = repair_conversations(turns_df, costs, **options)
    turns_by_conv = group_sorted_turns(rows)
    assert collect_by_key(repair.report()) == {
        c: reference_report(turns, costs) for c, turns in turns_by_conv.items()
    }
    output_turns = [
        (row[0], *row[-2:])
        for row in collect_sorted(repair.edits().filter("edit != 'D'"))
    ]
    assert output_turns == [
        (c, *t)
        for c in sorted(turns_by_conv)
        for t in reference_repair(turns_by_conv[c], costs)[2]
    ]
    indexed_turns = (
        (c, enumerate(turns)) for c, turns in groupby(output_turns, itemgetter(0))
    )
    assert collect_sorted(repair.turns()) == [
        (c, n, *t[1:]) for c, turns in indexed_turns for n, t in turns
    ]


def test_handles_nulls_ties_duplicates_and_long_texts():
    long_text = "very long. " * 300_000
    rows = make_dirty_turns(0, [n % 12 for n in range(150)]) + [
        (None, 0, "user", "Nobody's.")
    ]
    rows += [
        (500, n, "user", long_text + suffix) for n, suffix in enumerate(["", "er", ""])
    ]
    assert_repair_matches_reference(
        [
            *rows,
            (501, None, None, None),
            (502, -(2**62), "user", "A."),
            (502, 2**62, "a", "B."),
        ]
    )


@pytest.mark.parametrize(
    "segment_turns, costs", [(1, EditCosts()), (7, CUSTOM_COSTS[0])]
)
def test_repairs_long_conversations_in_segments(as_if_large, segment_turns, costs):
    blank_turns = [(99, n, "user", "") for n in range(20)]
    rows = make_dirty_turns(2, [300, 7, 14, 1, *range(20)]) + blank_turns
    assert_repair_matches_reference(rows, costs, segment_turns=segment_turns)


def test_gap_count_is_null_on_bigint_overflow():
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert collect_sorted(
        repair_conversations(turn_table(rows)).report().select("gaps")
    ) == [(None,)]


def test_empty_input_returns_no_rows():
    repair = repair_conversations(turn_table([]))
    assert (
        repair.report().collect()
        == repair.edits().collect()
        == repair.turns().collect()
        == []
    )
