"""NumPy implementation of a per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so layer ``l`` contains the first ``len(layers[l])`` nodes and node 0 is the
entry point. Each layer is an adjacency array with a fixed number of neighbours per node, padded with -1. Insertion and
search process points in batches, so graph traversal is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from tablesync.llm.texts import mix64

_POINTS_PER_BATCH = 256
_EXPANDED_PER_STEP = 4


def assign_levels(ids: np.ndarray, links: int) -> np.ndarray:
    """Return each node's top layer, derived from a hash of its id so that a retried task builds the same graph."""
    uniform = ((mix64(~ids.view(np.uint64)) >> np.uint64(11)) + 1.0) / (1 << 53)
    return (-np.log(uniform) / np.log(links)).astype(np.int64)


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of unit vectors, with ``2 * links`` neighbours per node in the bottom layer and ``links`` above."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, points: np.ndarray, levels: np.ndarray, links: int, beam: int
    ) -> "Graph":
        """Build a graph from points sorted by descending level, in batches that are small relative to its current size."""
        sizes = [int((levels >= level).sum()) for level in range(levels[0] + 1)]
        layers = [
            np.full((size, links if level else 2 * links), -1, np.int32)
            for level, size in enumerate(sizes)
        ]
        graph = cls(points, layers)
        inserted = 1
        while inserted < len(points):
            batch = np.arange(
                inserted,
                min(inserted + min(inserted // 8 + 1, _POINTS_PER_BATCH), len(points)),
            )
            graph._insert(batch, beam)
            inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, offsets: np.ndarray, neighbours: np.ndarray, links: int
    ) -> "Graph":
        """Rebuild a graph from the output of :meth:`flat`."""
        levels = np.diff(offsets) // links - 2
        layer_indices = [
            offsets[:-1][levels >= level, None] + _neighbour_offsets(level, links)
            for level in range(levels[0] + 1)
        ]
        return cls(points, [neighbours[indices] for indices in layer_indices])

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and a flat array of neighbours, ordered by node and then by layer."""
        links = self.layers[0].shape[1] // 2
        lengths = np.zeros(len(self.points), np.int32)
        for layer in self.layers:
            lengths[: len(layer)] += layer.shape[1]
        offsets = np.cumulative_sum(lengths, include_initial=True, dtype=np.int32)
        neighbours = np.empty(offsets[-1], np.int32)
        for level, layer in enumerate(self.layers):
            neighbours[
                offsets[: len(layer), None] + _neighbour_offsets(level, links)
            ] = layer
        return offsets, neighbours

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their cosine similarities.

        Neighbours are sorted nearest first and padded with -1.
        """
        results = []
        for start in range(0, len(queries), _POINTS_PER_BATCH):
            batch = queries[start : start + _POINTS_PER_BATCH]
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nearest, _ = self._search_layer(layer, batch, nearest[:, 0], 1)
            results.append(
                self._search_layer(self.layers[0], batch, nearest[:, 0], beam)
            )
        nodes, scores = zip(*results)
        return np.concatenate(nodes), np.concatenate(scores)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            candidates, _ = self._search_layer(
                layer, self.points[batch], entry_points, beam if len(new_nodes) else 1
            )
            entry_points = candidates[:, 0]
            if len(new_nodes):
                layer[new_nodes] = self._choose(
                    new_nodes, candidates[: len(new_nodes)], layer.shape[1]
                )
                self._link_back(layer, new_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded nodes in each query's beam until none remain."""
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, 0] = entry_points
        scores = self._scores(queries, nodes)
        in_frontier = nodes >= 0
        # The extra last column is indexed by the -1 padding, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), np.int16)
        visited[np.arange(len(queries)), entry_points] = visited[:, -1] = -1

        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            row = active[:, None]
            expanded = np.argsort(~in_frontier[active], axis=1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            neighbours = np.where(
                in_frontier[row, expanded, None], layer[nodes[row, expanded]], -1
            ).reshape(len(active), -1)
            in_frontier[row, expanded] = False

            # Deduplicate new nodes reached more than once in this step: keep the occurrence whose tag was stored.
            visit_tags = np.arange(1, neighbours.shape[1] + 1, dtype=np.int16)
            was_unvisited = visited[row, neighbours] == 0
            visited[row, neighbours] = visit_tags
            neighbours[~was_unvisited | (visited[row, neighbours] != visit_tags)] = -1

            all_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_indices = np.argsort(-all_scores, axis=1)[:, :beam]
            scores[active] = np.take_along_axis(all_scores, top_indices, 1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], neighbours]), top_indices, 1
            )
            in_frontier[active] = np.take_along_axis(
                np.hstack([in_frontier[active], neighbours >= 0]), top_indices, 1
            )
        return nodes, scores

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring candidates closer to the node than to any already selected.

        Pruned candidates fill any remaining slots. This heuristic spreads neighbours in all directions and keeps dense
        clusters connected to the rest of the graph.
        """
        scores = self._scores(self.points[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.points[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree], 1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links by reselecting each target's neighbours from its existing links and nearest new nodes."""
        max_degree = layer.shape[1]
        rows, ranks = np.nonzero(layer[new_nodes] >= 0)
        order = np.lexsort((ranks, layer[new_nodes[rows], ranks]))
        link_sources = new_nodes[rows[order]]
        link_targets = layer[new_nodes[rows], ranks][order]
        targets, first_idx, target_idx = np.unique(
            link_targets, return_index=True, return_inverse=True
        )
        incoming_rank = np.arange(len(link_targets)) - first_idx[target_idx]
        incoming = np.full(
            (len(targets), min(incoming_rank.max() + 1, max_degree // 4 + 1)),
            -1,
            np.int32,
        )
        is_within_limit = incoming_rank < incoming.shape[1]
        incoming[target_idx[is_within_limit], incoming_rank[is_within_limit]] = (
            link_sources[is_within_limit]
        )
        for start in range(0, len(targets), _POINTS_PER_BATCH):
            batch = slice(start, start + _POINTS_PER_BATCH)
            candidates = np.hstack([layer[targets[batch]], incoming[batch]])
            layer[targets[batch]] = self._choose(targets[batch], candidates, max_degree)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, similarities, -np.inf)


def _neighbour_offsets(level: int, links: int) -> np.ndarray:
    """Return the offsets of a layer's neighbours within a node's slice of the flat array."""
    return np.arange((level + 1) * links if level else 0, (level + 2) * links)
