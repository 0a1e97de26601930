"""Test the vector, matrix and block operators against hand-computed values."""

import math

import pytest

from linkloom.operators import matrix, vector
from linkloom.operators.blocks import Blocking
from linkloom.operators.edges import (
    filter_edges_by_nodes,
    get_latest_edges,
    sequence_edges,
)
from tests.odd_crawl import HIGHEST, LOWEST
from tests.support import (
    collect_by_key,
    edge_table,
    node_table,
    collect_sorted,
    table,
    vector_table,
)

A = [(0, 1, 1), (0, 2, 3), (1, 2, 2), (2, 0, 1), (2, 3, 1), (3, 0, 4)]
X = {0: 1, 1: -2, 2: 0, 3: 4}
Y = {1: 5, 3: -1, 4: 2}


@pytest.mark.parametrize(
    "operator, expected",
    [
        (vector.add, [1, 3, 0, 3, 2]),
        (vector.subtract, [1, -7, 0, 5, -2]),
        (vector.upsert, [1, 5, 0, -1, 2]),
    ],
)
def test_elementwise_operators_cover_union_of_ids(operator, expected):
    assert collect_by_key(operator(vector_table(X), vector_table(Y))) == dict(
        enumerate(expected)
    )


def test_scale_and_absolute_preserve_explicit_zeros():
    assert collect_by_key(vector.scale(vector_table(X), 0.5)) == {
        0: 0.5,
        1: -1,
        2: 0,
        3: 2,
    }
    assert collect_by_key(vector.absolute(vector_table(X))) == {0: 1, 1: 2, 2: 0, 3: 4}


def test_zero_nodes_include_explicit_zeros_and_missing_entries():
    assert collect_by_key(vector.zero_nodes(vector_table(X), node_table(range(5)))) == {
        2: 1,
        4: 1,
    }


def test_reductions():
    x, y = vector_table(X), vector_table(Y)
    assert collect_sorted(vector.dot(x, y)) == [(-14,)]
    assert collect_sorted(vector.l1_norm(x)) == [(4, 7)]
    assert collect_sorted(vector.distance(x, y)) == [(15, 7)]


def test_reductions_of_empty_vectors_are_zero():
    empty_df = vector_table({})
    assert collect_sorted(vector.dot(empty_df, vector_table(X))) == [(0,)]
    assert (
        collect_sorted(vector.l1_norm(empty_df))
        == collect_sorted(vector.distance(empty_df, empty_df))
        == [(0, 0)]
    )


def test_invalid_update_does_not_overwrite_earlier_weight():
    updates = [
        (seq, 0, 1, weight) for seq, weight in enumerate([2.0, 5.0, math.nan, None])
    ]
    log_df = table(
        [*updates, (5, None, 1, 1.0)],
        "seq bigint, src bigint, dst bigint, weight double",
    )
    assert collect_sorted(get_latest_edges(log_df)) == [(0, 1, 5)]


def test_filter_drops_edges_with_unknown_endpoints():
    node_ids = [LOWEST, -65, -1, 0, 63, 64, HIGHEST]
    unknown_ids = [None, LOWEST + 1, -64, -2, 1, 31, 127, 128, HIGHEST - 64]
    valid_edges = [(node, 0, 1) for node in node_ids]
    invalid_edges = [(node, 0) for node in unknown_ids] + [
        (0, node) for node in unknown_ids
    ]
    assert (
        collect_sorted(
            filter_edges_by_nodes(
                edge_table(valid_edges + invalid_edges), node_table(node_ids)
            )
        )
        == valid_edges
    )


def test_sequence_edges_link_consecutive_items_and_sum_signed_weights():
    events = [
        (1, 1, 5, 3.0),
        (1, 2, 6, 9.0),
        (2, 1, 5, -1.0),
        (2, 2, 6, 4.0),
        (2, 2, 6, 4.0),
    ]
    events = table(events, "basket int, line int, item bigint, amount double")
    edges_df = sequence_edges(events, "basket", ["line"], "item", "amount")
    assert collect_sorted(edges_df) == [(5, 6, 2), (6, 6, 4)]


def test_transpose_and_symmetrize():
    assert collect_sorted(matrix.transpose(edge_table(A))) == sorted(
        (j, i, w) for i, j, w in A
    )
    self_loop_df = edge_table([(0, 0, 1), (0, 1, 2), (1, 0, 3)])
    assert collect_sorted(matrix.symmetrize(self_loop_df)) == [
        (0, 0, 2),
        (0, 1, 5),
        (1, 0, 5),
    ]


def test_row_sums_are_absolute_and_transitions_preserve_signs():
    signed_df = edge_table([(0, 0, -1), (0, 1, 3), (0, 2, 0), (1, 0, 0)])
    assert collect_by_key(matrix.row_l1_sums(signed_df)) == {0: 4, 1: 0}
    assert collect_by_key(matrix.transitions(signed_df).select("dst", "prob")) == {
        0: -0.25,
        1: 0.75,
        2: 0,
    }
    assert collect_sorted(matrix.dangling_nodes(signed_df, node_table(range(3)))) == [
        (1,),
        (2,),
    ]


def test_divide_rows_drops_zero_divisor_rows_and_keeps_unmatched_rows():
    divided_df = matrix.divide_rows(edge_table([*A, (9, 0, 6)]), vector_table(X))
    assert collect_sorted(divided_df) == [
        (0, 1, 1),
        (0, 2, 3),
        (1, 2, -1),
        (3, 0, 1),
        (9, 0, 6),
    ]


def test_matrix_vector_products():
    a, x = edge_table(A), vector_table(X)
    assert collect_by_key(matrix.multiply(a, x)) == {0: -2, 1: 0, 2: 5, 3: 4}
    assert collect_by_key(matrix.multiply(a, x, transposed=True)) == {
        0: 16,
        1: 1,
        2: -1,
        3: 0,
    }
    expected_partials = [(0, 1, 1), (0, 2, -1), (1, 0, 16), (1, 3, 0)]
    assert collect_sorted(matrix.partial_products(a, x, 2)) == expected_partials


def test_tiles_contain_sorted_cells():
    assert collect_sorted(Blocking(2).tile(edge_table(reversed(A)))) == [
        (0, 0, [(0, 1, 1)]),
        (0, 1, [(0, 0, 3), (1, 0, 2)]),
        (1, 0, [(0, 0, 1), (1, 0, 4)]),
        (1, 1, [(0, 1, 1)]),
    ]


def test_unfold_and_densify_restore_node_ids_without_padding():
    blocks_df = table(
        [(0, [0.1, 0.2]), (1, [0.3, 0.4])], "block_id bigint, vals array<double>"
    )
    unfolded_df = vector.densify(Blocking(2).unfold(blocks_df), node_table(range(3)))
    assert collect_by_key(unfolded_df) == {0: 0.1, 1: 0.2, 2: 0.3}


@pytest.mark.parametrize("size", [1, 3, 64])
def test_blocking_is_exact_across_64_bit_id_range(size):
    blocking = Blocking(size)
    ids = [LOWEST, LOWEST + 1, -size - 1, -1, 0, 2**53 + 1, HIGHEST]
    entries = {node: index + 1.0 for index, node in enumerate(ids)}
    edges = sorted((src, dst, entries[src]) for src, dst in zip(ids, reversed(ids)))
    tiles_df = blocking.tile(edge_table(edges))
    blocks_df = blocking.fold(vector_table(entries))

    assert collect_sorted(blocking.untile(tiles_df)) == edges
    assert {len(block.vals) for block in blocks_df.collect()} == {size}
    assert collect_by_key(blocking.unfold(blocks_df).filter("value <> 0")) == entries
    product_df = blocking.unfold(blocking.multiply(tiles_df, blocks_df)).filter(
        "value <> 0"
    )
    assert collect_by_key(product_df) == {
        src: weight * entries[dst] for src, dst, weight in edges
    }


def test_rejects_block_size_below_one():
    with pytest.raises(ValueError, match="block_size"):
        Blocking(0)
