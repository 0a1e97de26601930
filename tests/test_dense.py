"""Test reports, scores and ranking variants on the edge-case crawl against a dense NumPy reference.

Expected values are computed from the raw rows, independently of the library and its SQL.
"""

import math
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from linkloom.queries import (
    files,
    learning,
    matrices,
    ranking,
    reports,
    scores,
    variants,
)
from tests.support import collect_sorted


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def transitions(weights: np.ndarray) -> np.ndarray:
    row_sums = np.abs(weights).sum(axis=1, keepdims=True)
    return weights / np.where(row_sums > 0, row_sums, 1)


def dense_pagerank(weights: np.ndarray, teleport=None, damping=0.85) -> np.ndarray:
    """Return the PageRank vector after ten power iterations."""
    ranks = teleport = (
        np.full(len(weights), 1 / len(weights)) if teleport is None else teleport
    )
    for _ in range(10):
        dangling_mass = ranks[~weights.any(axis=1)].sum()
        ranks = (
            damping * ranks @ transitions(weights)
            + (damping * dangling_mass + 1 - damping) * teleport
        )
    return ranks


class DenseCrawl:
    """Dense array representation of a crawl, with nodes indexed in ID order."""

    def __init__(self, crawl_dir: str):
        self.folder = crawl_dir
        self.pages = self.rows("graph_nodes", "id")
        self.ids, self.sites = [p.id for p in self.pages], np.array(
            [p.site_id for p in self.pages]
        )
        self.place = {node: index for index, node in enumerate(self.ids)}
        self.writes = [
            row
            for row in self.rows("graph_edges", "seq")
            if row.src in self.place and row.dst in self.place and is_finite(row.weight)
        ]
        latest_weights = np.full((len(self.ids), len(self.ids)), np.nan)
        for row in self.writes:
            latest_weights[self.place[row.src], self.place[row.dst]] = row.weight
        self.is_edge = ~np.isnan(latest_weights)
        self.graph = np.nan_to_num(latest_weights)
        self.links = self.graph.clip(min=0)
        self.visits = {
            self.place[row.id]: row.val
            for row in self.rows("vector_entries", "entry_id")
            if row.vector_name == "visits"
            and row.id in self.place
            and is_finite(row.val)
        }
        reviews = self.rows("node_reviews", "review_id")
        verdicts = {
            row.node_id: row.verdict
            for row in reviews
            if row.verdict in ("good", "spam")
        }
        labels = np.array([verdicts.get(node) for node in self.ids])
        self.good = labels == "good"
        self.spam = labels == "spam"
        self.members = {site: self.sites == site for site in set(self.sites) - {None}}

    def rows(self, table_name: str, sort_column: str) -> list:
        arrow_table = pq.read_table(f"{self.folder}/{table_name}.parquet").sort_by(
            sort_column
        )
        return [SimpleNamespace(**row) for row in arrow_table.to_pylist()]

    def best_first(self, scores: np.ndarray, mask=True) -> list[int]:
        indices = np.flatnonzero(np.broadcast_to(mask, len(scores)))
        return sorted(indices, key=lambda index: -round(len(scores) * scores[index], 6))

    def flows(self) -> np.ndarray:
        return 0.85 * transitions(self.links) * dense_pagerank(self.links)[:, None]

    def positive_visits(self) -> np.ndarray:
        return np.array(
            [max(self.visits.get(index, 0), 0) for index in range(len(self.ids))]
        )


@pytest.fixture(scope="module")
def crawl(odd_crawl):
    return DenseCrawl(odd_crawl)


@pytest.fixture
def check(spark, odd_crawl):
    def assert_query_matches(query, expected):
        expected = sorted(
            map(tuple, expected), key=lambda row: [(x is None, x) for x in row]
        )
        assert expected
        assert collect_sorted(query(spark, odd_crawl)) == [
            tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in expected
        ]

    return assert_query_matches


def test_graph_summary_and_node_degrees(crawl, check):
    is_edge = crawl.is_edge
    graph = crawl.graph
    total_rows = len(crawl.rows("graph_edges", "seq"))
    row_counts = [
        total_rows,
        total_rows - len(crawl.writes),
        len(crawl.writes) - is_edge.sum(),
    ]
    edge_masks = [is_edge, is_edge.diagonal(), is_edge & (graph == 0), graph < 0]
    node_masks = [
        ~graph.any(axis=1),
        ~is_edge.any(axis=0),
        ~(is_edge | is_edge.T).any(axis=0),
    ]
    summary = [
        *row_counts,
        *map(np.sum, edge_masks),
        len(graph),
        *map(np.sum, node_masks),
    ]
    check(reports.graph_summary, [summary])

    reciprocal_counts = (is_edge & is_edge.T).sum(axis=0) - is_edge.diagonal()
    referring_site_counts = [
        len(set(crawl.sites[in_edges]) - {None, own_site})
        for in_edges, own_site in zip(is_edge.T, crawl.sites)
    ]
    degrees = [
        matrix.sum(axis=axis) for matrix in (is_edge, np.abs(graph)) for axis in (1, 0)
    ]
    check(
        reports.node_degrees,
        zip(crawl.ids, *degrees, reciprocal_counts, referring_site_counts),
    )


def test_top_nodes_and_rank_positions(crawl, check):
    ranks = dense_pagerank(crawl.graph)
    ids = crawl.ids
    order = crawl.best_first(ranks)
    ranked_indices = list(enumerate(order, 1))
    in_degrees = crawl.is_edge.sum(axis=0)
    top_nodes = [
        (n, ids[i], crawl.pages[i].url, ranks[i], in_degrees[i])
        for n, i in ranked_indices
    ]
    check(reports.top_ranked_nodes, top_nodes)
    positions = [
        (ids[i], ranks[i], n, ranks[order[:n]].sum()) for n, i in ranked_indices
    ]
    check(reports.rank_positions, positions)
    top_nodes_by_site = [
        (site, n, ids[i], ranks[i], ranks[site_mask].sum())
        for site, site_mask in crawl.members.items()
        for n, i in enumerate(crawl.best_first(ranks, site_mask)[:3], 1)
    ]
    check(reports.site_top_nodes, top_nodes_by_site)


def test_rank_contributors_and_site_rank_flow(crawl, check):
    flows = crawl.flows()
    ranks = dense_pagerank(crawl.links)
    dangling_mass = 0.85 * ranks * ~crawl.links.any(axis=1)
    contributors = [
        (dst, n, crawl.ids[i], inflows[i], inflows[i] / inflows.sum())
        for dst, inflows in zip(crawl.ids, flows.T)
        for n, i in enumerate(crawl.best_first(inflows, inflows > 0)[:3], 1)
    ]
    check(reports.rank_contributors, contributors)
    site_flows = [
        (
            site,
            ranks @ mask,
            mask @ flows @ mask,
            ~mask @ flows @ mask,
            mask @ flows @ ~mask,
            dangling_mass @ mask,
        )
        for site, mask in crawl.members.items()
    ]
    check(reports.site_rank_flow, site_flows)


def test_rank_correlation(crawl, check):
    columns = [
        (len(crawl.ids) * dense_pagerank(crawl.links)).round(6),
        (crawl.links > 0).sum(axis=0),
    ]
    metrics = (
        pd.DataFrame(np.transpose(columns))
        .assign(visits=pd.Series(crawl.visits))
        .dropna()
    )
    rho = np.corrcoef(metrics.rank().T)
    check(reports.rank_correlation, [(len(metrics), rho[0, 2], rho[1, 2], rho[0, 1])])


def test_hits_eigenvector_and_katz_centrality(crawl, check):
    links = crawl.links
    ones = np.ones(len(crawl.ids))
    matrix_power = np.linalg.matrix_power
    authorities = matrix_power(links.T @ links, 9) @ links.T @ ones
    hubs = links @ authorities
    check(
        scores.hits_scores,
        zip(crawl.ids, hubs / hubs.sum(), authorities / authorities.sum()),
    )

    previous, current = (
        ones @ matrix_power(np.diag(ones) + links, steps) for steps in (19, 20)
    )
    eigenvalues = ones * (current.sum() / previous.sum() - 1)
    check(
        scores.eigenvector_centrality,
        zip(crawl.ids, current / current.sum(), eigenvalues),
    )

    katz_scores = sum(
        ones @ matrix_power(0.02 * (links > 0), length) for length in range(11)
    )
    check(scores.katz_centrality, zip(crawl.ids, katz_scores))


def test_absorbing_random_walk_scores(crawl, check):
    transition_matrix = transitions(crawl.links)
    matrix_power = np.linalg.matrix_power
    absorbing_matrix = transition_matrix + np.diag(~transition_matrix.any(axis=1))
    forecast = [
        (step, node, visitors)
        for step in range(1, 6)
        for node, visitors in zip(
            crawl.ids, crawl.positive_visits() @ matrix_power(absorbing_matrix, step)
        )
        if visitors > 0
    ]
    check(scores.traffic_forecast, forecast)
    is_labeled = crawl.good | crawl.spam
    absorption_probs = matrix_power(
        transition_matrix * ~is_labeled[:, None] + np.diag(is_labeled), 10
    )
    check(
        scores.spam_proximity,
        zip(crawl.ids, absorption_probs @ crawl.spam, absorption_probs @ crawl.good),
    )


def test_site_and_within_site_pagerank(crawl, check):
    membership = np.array(list(crawl.members.values()))
    cross_site_weights = (
        membership @ crawl.links @ membership.T * (1 - np.eye(len(membership)))
    )
    check(
        variants.site_pagerank,
        zip(crawl.members, membership.sum(axis=1), dense_pagerank(cross_site_weights)),
    )
    within_site_ranks = [
        (crawl.ids[i], site, rank)
        for site, site_mask in crawl.members.items()
        for i, rank in zip(
            np.flatnonzero(site_mask),
            dense_pagerank(crawl.links[np.ix_(site_mask, site_mask)]),
        )
    ]
    check(variants.within_site_pagerank, within_site_ranks)


def test_topic_pagerank_trust_rank_and_spam_removal(crawl, check):
    topic_weights = defaultdict(lambda: np.zeros(len(crawl.ids)))
    for row in crawl.rows("topic_targets", "topic"):
        if row.node_id in crawl.place and is_finite(row.weight) and row.weight > 0:
            topic_weights[row.topic][crawl.place[row.node_id]] += row.weight
    topic_ranks = [
        (topic, node, rank)
        for topic, weights in topic_weights.items()
        for node, rank in zip(
            crawl.ids, dense_pagerank(crawl.links, weights / weights.sum())
        )
        if rank > 0
    ]
    check(variants.topic_pagerank, topic_ranks)
    ranks = dense_pagerank(crawl.links)
    trust = dense_pagerank(crawl.links, crawl.good / crawl.good.sum())
    check(variants.trust_rank, zip(crawl.ids, ranks, trust, trust / ranks))
    ranks_without_spam = dense_pagerank(crawl.links * ~crawl.spam[:, None])
    check(
        variants.spam_removal_impact,
        zip(crawl.ids, crawl.spam, ranks, ranks_without_spam),
    )


def test_damping_fit(crawl, check):
    visit_shares = crawl.positive_visits() / crawl.positive_visits().sum()
    damping_percents = range(5, 100, 5)
    losses = np.array(
        [
            -visit_shares @ np.log(dense_pagerank(crawl.links, damping=n / 100))
            for n in damping_percents
        ]
    )
    check(learning.damping_fit, zip(damping_percents, losses, losses == losses.min()))


def test_single_pagerank_step_initialized_from_reading_times(crawl, check):
    minutes = np.zeros(len(crawl.ids))
    for block in crawl.rows("vector_blocks", "block_id"):
        for node, value in enumerate((block.vals or [])[:64], 64 * block.block_id):
            if node in crawl.place and is_finite(value):
                minutes[crawl.place[node]] = value
    old_ranks = minutes / np.abs(minutes).sum()
    is_dangling = ~crawl.graph.any(axis=1)
    teleport = (0.85 * old_ranks @ is_dangling + 0.15) / len(old_ranks)
    new_ranks = 0.85 * old_ranks @ transitions(crawl.graph) + teleport
    step_metrics = (
        teleport,
        np.abs(new_ranks - old_ranks).sum(),
        new_ranks @ is_dangling,
    )
    check(ranking.dangling_mass, [(old_ranks @ is_dangling,)])
    check(ranking.teleport_vector, [(node, teleport) for node in crawl.ids])
    check(
        ranking.pagerank_step,
        [(*row, *step_metrics) for row in zip(crawl.ids, old_ranks, new_ranks)],
    )


def test_transition_blocks(crawl, check):
    cells, row_sums = Counter(), Counter()
    for tile in crawl.rows("matrix_tiles", "block_row"):
        for row, col, weight in map(dict.values, filter(None, tile.cells or [])):
            if row in range(64) and col in range(64) and is_finite(weight):
                cells[tile.block_col, tile.block_row, col, row] += weight
    for key, weight in cells.items():
        row_sums[key[1::2]] += abs(weight)
    normalized_cells = [
        (*key, weight / row_sums[key[1::2]])
        for key, weight in cells.items()
        if row_sums[key[1::2]]
    ]
    check(matrices.transition_blocks, normalized_cells)


def test_text_file_round_trips(crawl, check):
    sorted_pages = sorted(
        crawl.pages, key=lambda page: (page.site_id is None, page.site_id, page.id)
    )
    new_ids = {page.id: n for n, page in enumerate(sorted_pages)}
    weights = {(row.src, row.dst): row.weight for row in crawl.writes}
    exported = [
        (new_ids[src], new_ids[dst], weight, src, dst)
        for (src, dst), weight in weights.items()
    ]
    check(files.graph_renumber_export, exported)

    lines, line_counts = [], Counter()
    for row in crawl.rows("edge_lines", "line_id"):
        line_counts[row.file_name] += 1
        text = (row.line_text or "").replace("\n", " ").replace("\ufeff", " \ufeff")
        lines.append((row.file_name, line_counts[row.file_name], text))
    check(files.edge_list_scan, lines)
