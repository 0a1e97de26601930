"""Test the two similarity joins and top-k search against brute-force references."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct

from linkloom.llm.embedding_dedup import find_near_duplicate_vectors, assign_cells
from linkloom.llm.jaccard_join import jaccard_join
from linkloom.llm.minhash import (
    MinHashFilter,
    similarity_tail_probability,
    pairwise_intersection_sizes,
    shingle_sets,
)
from linkloom.llm.top_k import quantize, top_k_search
from tests.llm.corpus import (
    documents,
    embedding_table,
    reference_link_summary,
    prose,
    with_clashes,
)
from tests.support import collect_by_key, collect_sorted, table

NAN, INF = float("nan"), float("inf")
SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>, weights array<bigint>"


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def make_similar_texts() -> dict:
    texts = [apply_random_edits(prose(1, 150), seed % 4, seed) for seed in range(70)]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 200, 8)]
    texts += [f"{prose(2, 60)} {prose(seed, seed)}" for seed in range(3, 30)]
    texts += [make_numbered_words(900, stop) for stop in (943, 944, 954)]
    texts += [
        prose(3, 30_000),
        apply_random_edits(prose(3, 30_000), 200, 0),
        prose(3, 20_000),
    ]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS ", "two"]
    texts += ["a " * count for count in (9, 5, 4)]
    return dict(enumerate(texts, start=-3))


def expected_clusters(texts: dict, threshold: float) -> dict:
    words = {n: (text or "").lower().split() for n, text in texts.items()}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for n, w in words.items()
    }

    def is_similar(a, b):
        return (
            words[a]
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        )

    return reference_link_summary(texts, is_similar)


def check_jaccard_join(threshold, **tiling):
    texts = make_similar_texts()
    rows = [*texts.items(), (0, texts[0]), (0, None), (None, texts[0])]
    result_df = jaccard_join(with_clashes(documents(rows)), threshold, **tiling)
    expected = expected_clusters(texts, threshold)
    assert collect_by_key(result_df.select("doc_id", "n_links", "class_id")) == expected
    assert result_df.filter("kept").count() == len(
        {min_id for _, min_id in expected.values()}
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_jaccard_join_matches_brute_force(threshold):
    check_jaccard_join(threshold)


def test_jaccard_join_is_unaffected_by_bucket_splitting(as_if_large):
    check_jaccard_join(0.8, block_rows=8, block_bytes=50_000)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash_filter = MinHashFilter(0.8, 1e-6)

    def count_retained_pairs(num_shared_shingles):
        starts = range(0, 300_000, 1000)
        texts = [
            make_numbered_words(s, s + size)
            for s in starts
            for size in (104, num_shared_shingles + 4)
        ]
        signatures = minhash_filter.signatures(shingle_sets(pa.array(texts), 5))
        left = np.arange(0, len(texts), 2)
        return len(
            minhash_filter.survivors(
                signatures, np.zeros(len(texts), int), left, left + 1
            )[0]
        )

    assert (count_retained_pairs(80), count_retained_pairs(40)) == (300, 0)


def test_posterior_matches_beta_distribution_tail():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    tail = density[similarity >= 0.8].sum() / density.sum()
    assert similarity_tail_probability(0.8, 20, 32) == pytest.approx(tail, rel=1e-6)


def test_intersection_sizes_are_exact_across_column_chunks():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(0, 9000, 12_000).astype(np.uint64)) for _ in range(4)
    ]
    intersection_sizes = pairwise_intersection_sizes(sets)
    for a, b in zip(*np.triu_indices(4, 1)):
        assert intersection_sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))


def make_random_vectors() -> dict:
    rng = np.random.default_rng(0)
    vectors = [*rng.normal(size=(150, 4)).tolist(), *rng.normal(3, 1, (60, 4)).tolist()]
    vectors += [vectors[0]] * 30 + [[x * 2.0**600 for x in vectors[1]]]
    vectors += [[3, 1, 0], [3, 0, 1], [3, -0.001, 1], [1], [2], [-1]]
    return dict(enumerate(vectors, start=-7))


def check_range_join(threshold, **tiling):
    vectors = make_random_vectors()
    scaled = {
        n: np.array(v) / 2.0 ** np.frexp(max(map(abs, v)))[1]
        for n, v in vectors.items()
    }

    def is_similar(a, b):
        a, b = scaled[a], scaled[b]
        return len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold

    invalid_vectors = dict(
        enumerate([None, None, [], [0, 0], [0, 0], [1, None], [NAN], [INF]], 1000)
    )
    rows = [
        *vectors.items(),
        *invalid_vectors.items(),
        (0, vectors[0]),
        (None, vectors[0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashes(embedding_table(rows)), threshold, **tiling
    )
    expected = reference_link_summary(vectors, is_similar) | {
        n: (0, n) for n in invalid_vectors
    }
    assert collect_by_key(result_df) == {
        n: (n_links, min_id, n == min_id) for n, (n_links, min_id) in expected.items()
    }


@pytest.mark.parametrize("threshold, cell_rows", [(0.9, 2048), (0.98, 5)])
def test_range_join_matches_brute_force(threshold, cell_rows):
    check_range_join(threshold, cell_rows=cell_rows)


def test_range_join_is_unaffected_by_cell_splitting(as_if_large):
    check_range_join(0.9, cell_rows=25, block_rows=12)


def test_vectors_probe_few_cells_when_radius_is_small():
    points = enumerate(np.random.default_rng(1).normal(size=(1000, 3)).tolist())
    assigned_df = assign_cells(
        embedding_table(points).toDF("id", "vector"), 0.999, cell_rows=25
    )
    num_cells, avg_probes = assigned_df.agg(
        count_distinct("home"), avg(F.size("visits"))
    ).first()
    assert num_cells == 40 and avg_probes < 0.5


@pytest.mark.parametrize("tiling", [{}, {"shard_rows": 7, "block_rows": 4}])
def test_top_k_matches_brute_force_with_many_ties(tiling):
    rng = random.Random(0)
    vectors = {
        n: rng.choices([-0.3, 0, 0, 0.2, 0.5], k=rng.randint(0, 4)) for n in range(70)
    }
    dirty_rows = [
        (100, None),
        (105, [1, None]),
        (110, [NAN]),
        (111, [INF]),
        (None, [1]),
        (5, vectors[5]),
    ]
    sparse_df = with_clashes(
        quantize(with_clashes(embedding_table([*vectors.items(), *dirty_rows])), 4)
    )

    def quantized_dot_product(a, b):
        return sum(
            math.floor(4 * x) * math.floor(4 * y)
            for x, y in zip(vectors[a], vectors[b])
        )

    def brute_force_top_k(query_id):
        hits = [
            (quantized_dot_product(query_id, n), n) for n in vectors if n != query_id
        ]
        ranked = sorted(hits, key=lambda hit: (-hit[0], hit[1]))[:3]
        return [(query_id, rank, n, score) for rank, (score, n) in enumerate(ranked, 1)]

    result_df = top_k_search(sparse_df.filter("vec_id % 5 = 0"), sparse_df, 3, **tiling)
    assert collect_sorted(result_df) == [
        hit for query_id in range(0, 70, 5) for hit in brute_force_top_k(query_id)
    ]


def test_top_k_handles_few_candidates_huge_weights_and_malformed_vectors():
    rows = [
        (1, [2**40], [2**40]),
        (2, [2**40], [-(2**40)]),
        (3, [2**40, 7], [2**22 + 1, 1]),
    ]
    rows += [(4, [1], None), (5, [1, 2], [1]), (6, [None], [1])]
    result_df = top_k_search(
        table(rows[:1], SPARSE_VECTOR_SCHEMA),
        table(rows, SPARSE_VECTOR_SCHEMA),
        9,
        exclude_self=False,
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 2**62 + 2**40),
        (1, 3, 2, -(2**63)),
    ]


def test_empty_input_returns_no_rows():
    assert jaccard_join(documents([])).collect() == []
    assert find_near_duplicate_vectors(embedding_table([])).collect() == []
    empty_df = table([], SPARSE_VECTOR_SCHEMA)
    single_row_df = table([(1, [1], [1])], SPARSE_VECTOR_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df, 1).collect()
        == top_k_search(single_row_df, empty_df, 1).collect()
        == []
    )


def test_jaccard_join_does_not_match_blank_texts():
    assert collect_sorted(jaccard_join(documents([(1, None), (2, "")]))) == [
        (1, 1, 0, True),
        (2, 2, 0, True),
    ]
