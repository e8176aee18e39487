"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and node 0 is
the entry point. All adjacency lists are stored in one flat array, padded with ``NO_NODE``. Searches
are vectorised across queries and nodes are inserted in batches, which keeps the loops in NumPy.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from civicgrid.llm.batches import enumerate_lists, find_run_offsets
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

NO_NODE = -1
BATCH_SIZE = 256

# A beam entry packs a distance, a node id and an "expanded" bit into an int64 sortable by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index of unit ``vectors``, with ``layer_sizes`` listed from the bottom layer up.

    A node has up to ``degree`` neighbours in an upper layer and twice as many in the bottom layer.
    """

    vectors: np.ndarray
    degree: int
    layer_sizes: list[int]
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph from ``vectors``, which must be shuffled as position determines level."""
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        neighbours = np.full(degree * (sum(sizes) + sizes[0]), NO_NODE, np.int32)
        graph = cls(vectors, degree, sizes, neighbours)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(n_inserted, min(n_inserted + BATCH_SIZE, len(vectors)))
            graph._insert(batch, beam)
            n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours for each unit query vector.

        Results are sorted by ascending distance and padded with ``NO_NODE``.
        """
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(
                level, queries, nearest[:, 0], 1 if level else beam
            )
        return nearest

    def layer(self, level: int) -> np.ndarray:
        """Return a view of a layer's adjacency lists, with one row per node."""
        sizes = self.layer_sizes
        offset = self.degree * (sum(sizes[:level]) + sizes[0]) if level else 0
        max_degree = self.degree if level else 2 * self.degree
        return self.neighbours[offset : offset + max_degree * sizes[level]].reshape(
            -1, max_degree
        )

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for level, size in reversed(list(enumerate(self.layer_sizes))):
            members = nodes[nodes < size]
            nearest = self._search_layer(
                level, self.vectors[nodes], entry_points, beam if len(members) else 1
            )
            entry_points = nearest[:, 0]
            if len(members):
                # Other nodes in this batch are not reachable yet, so add them as candidates.
                similarity = self.vectors[members] @ self.vectors[members].T
                np.fill_diagonal(similarity, -np.inf)
                peers = members[
                    np.argsort(-similarity, axis=1)[:, :-1][:, : 2 * self.degree]
                ]
                self._link(
                    self.layer(level),
                    members,
                    np.hstack([nearest[: len(members)], peers]),
                )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        links = self.layer(level)
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, 0] = self._entries(queries, entry_points)
        while len(active):
            entries = beams[active]
            rows = np.arange(len(active))
            best = (entries & 1).argmin(axis=1)
            entries[rows, best] |= 1
            neighbours = links[(entries[rows, best] & 0xFFFFFFFF) >> 1]
            row, column = (~visited[active[:, None], neighbours]).nonzero()
            query_ids = active[row]
            node_ids = neighbours[row, column]
            visited[query_ids, node_ids] = True
            candidates = np.full(neighbours.shape, _EMPTY_SLOT)
            candidates[row, column] = self._entries(
                queries.take(query_ids, axis=0), node_ids
            )
            entries = beams[active] = np.sort(np.hstack([entries, candidates]), axis=1)[
                :, :beam
            ]
            active = active[(entries & 1).min(axis=1) == 0]
        return np.where(beams == _EMPTY_SLOT, NO_NODE, (beams & 0xFFFFFFFF) >> 1)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = 2 - np.einsum("ij,ij->i", queries, self.vectors.take(nodes, axis=0))
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _link(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Add bidirectional links for new nodes and prune adjacency lists that overflow."""
        max_degree = links.shape[1]
        selected = self._diverse(nodes, candidates, self.degree)
        links[nodes, : selected.shape[1]] = selected

        has_backlink = (links[selected] == nodes[:, None, None]).any(axis=2)
        row, column = ((selected != NO_NODE) & ~has_backlink).nonzero()
        order = np.lexsort((column, selected[row, column]))
        sources = nodes[row[order]]
        targets = selected[row, column][order]
        offsets = find_run_offsets(targets)
        target_idx, slots = enumerate_lists(np.diff(offsets))
        targets = targets[offsets[:-1]]
        slots += (links[targets] != NO_NODE).sum(axis=1)[target_idx]
        merged = np.full(
            (len(targets), slots.max(initial=max_degree) + 1), NO_NODE, np.int32
        )
        merged[:, :max_degree] = links[targets]
        merged[target_idx, slots] = sources
        links[targets] = merged[:, :max_degree]

        # Prune below capacity, otherwise every later insertion would prune the same list again.
        degrees = (merged != NO_NODE).sum(axis=1)
        pruned_size = max_degree - self.degree // 4
        overflowing = np.argsort(degrees)[(degrees <= max_degree).sum() :]
        for start in range(0, len(overflowing), BATCH_SIZE):
            idx = overflowing[start : start + BATCH_SIZE]
            unpruned = merged[idx, : degrees[idx].max()]
            links[targets[idx], :pruned_size] = self._diverse(
                targets[idx], unpruned, pruned_size
            )
            links[targets[idx], pruned_size:] = NO_NODE

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` nearest candidates per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour are preferred.
        """
        similarity = np.einsum(
            "ijk,ik->ij", self.vectors[candidates], self.vectors[nodes]
        )
        similarity[candidates == NO_NODE] = -np.inf
        order = np.argsort(-similarity, axis=1)[:, : 3 * self.degree]
        candidates, similarity = (
            np.take_along_axis(a, order, 1) for a in (candidates, similarity)
        )
        vectors = self.vectors[candidates]
        is_diverse = vectors @ vectors.transpose(0, 2, 1) <= similarity[:, None, :]
        preferred = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            preferred[:, i + 1 :] &= is_diverse[:, i, i + 1 :] | ~preferred[:, i, None]
        order = np.argsort(~preferred, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, 1)
