"""In-memory reference implementations of the graph algorithms, for small graphs."""

from collections import defaultdict

import numpy as np


class SmallGraph:
    """A graph built from node ids and ``(src, dst[, weight])`` edges. Weight defaults to 1."""

    def __init__(self, ids, edges):
        self.ids = sorted(ids)
        self.edges = [(*edge, 1.0)[:3] for edge in edges]
        self.successors = defaultdict(set)
        self.predecessors = defaultdict(set)
        for src, dst, _ in self.edges:
            self.successors[src].add(dst)
            self.predecessors[dst].add(src)

    @classmethod
    def collect(cls, nodes, edges) -> "SmallGraph":
        return cls([row.id for row in nodes.collect()], edges.collect())

    def matrix(self) -> np.ndarray:
        index = {node: i for i, node in enumerate(self.ids)}
        weights = np.zeros((len(index), len(index)))
        for src, dst, weight in self.edges:
            weights[index[src], index[dst]] = weight
        return weights

    def transitions(self) -> np.ndarray:
        weights = self.matrix()
        row_sums = np.abs(weights).sum(axis=1, keepdims=True)
        return np.divide(weights, row_sums, out=weights, where=row_sums > 0)

    def pagerank(self, steps: int = 200, damping: float = 0.85) -> dict:
        probs = self.transitions()
        dangling = ~probs.any(axis=1)
        ranks = np.full(len(probs), 1 / len(probs))
        for _ in range(steps):
            teleport = (damping * ranks[dangling].sum() + 1 - damping) / len(probs)
            ranks = damping * ranks @ probs + teleport
        return dict(zip(self.ids, ranks))

    def personalised(self, sources, damping: float = 0.85) -> dict:
        """Return the exact personalised PageRank of every node for each source."""
        restart_vectors = np.equal.outer(self.ids, sources).astype(float)
        visits = np.linalg.solve(
            np.eye(len(self.ids)) - damping * self.transitions().T, restart_vectors
        )
        scores = (visits / visits.sum(axis=0)).T
        return {
            source: dict(zip(self.ids, row)) for source, row in zip(sources, scores)
        }

    def hops(self, start, *adjacency_maps, limit: float = np.inf) -> dict:
        """Return the BFS distance from ``start`` to each node reachable via the adjacency maps."""
        distances, frontier, hop = {}, {start}, 0
        while frontier and hop <= limit:
            distances.update(dict.fromkeys(frontier, hop))
            reached = {
                neighbour
                for node in frontier
                for adjacency in adjacency_maps
                for neighbour in adjacency[node]
            }
            frontier, hop = reached - distances.keys(), hop + 1
        return distances

    def nearest(self, sources) -> dict:
        candidates = defaultdict(list)
        for source in sources:
            for node, hops in self.hops(source, self.successors).items():
                candidates[node].append((hops, source))
        return {node: min(candidates[node], default=(None, None)) for node in self.ids}

    def weak_components(self) -> dict:
        result = {}
        for node in self.ids:
            if node not in result:
                members = self.hops(node, self.successors, self.predecessors)
                result.update(dict.fromkeys(members, (node, len(members))))
        return result

    def strong_components(self) -> dict:
        result = {}
        for node in self.ids:
            if node not in result:
                reachable = self.hops(node, self.successors).keys()
                members = reachable & self.hops(node, self.predecessors).keys()
                is_trap = reachable == members and bool(self.successors[node])
                result.update(dict.fromkeys(members, (node, len(members), is_trap)))
        return result

    def peel(self) -> dict:
        result, remaining, iteration = {}, set(self.ids), 1
        while dead_ends := {
            node for node in remaining if not self.successors[node] & remaining
        }:
            result.update(dict.fromkeys(dead_ends, (iteration, 0)))
            remaining, iteration = remaining - dead_ends, iteration + 1
        return result | {
            node: (None, len(self.successors[node] & remaining)) for node in remaining
        }

    def neighbours(self) -> dict:
        return {n: (self.successors[n] | self.predecessors[n]) - {n} for n in self.ids}

    def cores(self) -> dict:
        result, remaining, core = {}, self.neighbours(), 0
        while remaining:
            node = min(remaining, key=lambda n: len(remaining[n]))
            result[node] = core = max(core, len(remaining[node]))
            for neighbour in remaining.pop(node):
                remaining[neighbour].remove(node)
        return result

    def modularity(self, community: dict) -> float:
        internal_weight, volumes = 0.0, defaultdict(float)
        for src, dst, weight in self.edges:
            if src != dst:
                internal_weight += 2 * weight * (community[src] == community[dst])
                volumes[community[src]] += weight
                volumes[community[dst]] += weight
        total = sum(volumes.values())
        return internal_weight / total - sum(
            (volume / total) ** 2 for volume in volumes.values()
        )


def l1_distance(x: dict, y: dict) -> float:
    assert x.keys() == y.keys()
    return sum(abs(x[key] - y[key]) for key in x)


def roc_auc(positives, negatives) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
