"""The in-memory part of the vector index: balanced centroids and a proximity graph over them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_ROUNDS = 6
_NUM_NEIGHBOURS = 16
_NUM_RANDOM_LINKS = 3
_NUM_ENTRY_POINTS = 8
_MAX_CELLS_PER_BATCH = 1 << 21


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances. Fast, but subject to rounding error."""
    squared_norms = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)
    return np.maximum(squared_norms - 2 * x @ y.T, 0)


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of equal-sized clusters, using bisecting k-means with median splits."""
    if n_clusters == 1:
        return [sample.mean(axis=0)]
    n_left = n_clusters // 2
    split_index = len(sample) * n_left // n_clusters
    direction = rng.standard_normal(sample.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            sample[np.argpartition(sample @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return fit_balanced_centroids(left, n_left, rng) + fit_balanced_centroids(
        right, n_clusters - n_left, rng
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph over centroids, with its adjacency lists in `links`.

    Each centroid links to its nearest neighbours, a few random centroids and the next centroid by
    index. The last of these links form a ring, which guarantees that the graph is connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> CentroidGraph:
        """Cluster the distinct vectors of a non-empty sample and build the centroid graph."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        n = min(n_lists, len(sample))
        centroids = np.array(fit_balanced_centroids(sample, n, rng))
        degree = min(_NUM_NEIGHBOURS, n - 1)
        knn_links = [
            np.argpartition(squared_distances(batch, centroids), degree)[
                :, : degree + 1
            ].copy()
            for batch in np.array_split(centroids, 1 + n * n // _MAX_CELLS_PER_BATCH)
        ]
        ring_links = (np.arange(n)[:, None] + 1) % n
        random_links = rng.integers(n, size=(n, _NUM_RANDOM_LINKS))
        return cls(
            centroids, np.hstack([np.concatenate(knn_links), random_links, ring_links])
        )

    @property
    def vectors_at_once(self) -> int:
        """The maximum batch size for `search` that keeps memory usage bounded."""
        return max(1, _MAX_CELLS_PER_BATCH // self.links.size)

    def search(self, vectors: np.ndarray, beam: int, ratio: float = 1.0) -> np.ndarray:
        """Run a batched beam search and return the vector-to-centroid distance matrix.

        Each query expands its `beam` nearest centroids so far, plus any within `ratio` times the
        nearest distance. Centroids outside its final candidate set get a distance of infinity.
        """
        n = len(self.centroids)
        visited = np.zeros((len(vectors), n), bool)
        entry_points = np.unique(np.linspace(0, n - 1, _NUM_ENTRY_POINTS).astype(int))
        frontier = (np.arange(len(vectors))[:, None] * n + entry_points).ravel()
        candidates = np.empty(0, int)
        distances = np.empty(0)
        while frontier.size:
            visited.flat[frontier] = True
            n_previous = len(candidates)
            candidates = np.concatenate([candidates, frontier])
            distances = np.concatenate(
                [distances, self._distances(vectors, *np.divmod(frontier, n))]
            )
            order = np.lexsort((distances, candidates // n))
            query_ids = candidates[order] // n
            group_starts = np.searchsorted(query_ids, query_ids)
            within_ratio = distances[order] <= ratio * distances[order[group_starts]]
            selected = order[
                (np.arange(len(order)) - group_starts < beam) | within_ratio
            ]
            new_query_ids, new_centroid_ids = np.divmod(
                candidates[selected[selected >= n_previous]], n
            )
            candidates = candidates[selected]
            distances = distances[selected]
            neighbours = (
                new_query_ids[:, None] * n + self.links[new_centroid_ids]
            ).ravel()
            frontier = np.unique(neighbours[~visited.flat[neighbours]])
        distance_matrix = np.full(visited.shape, np.inf)
        distance_matrix.flat[candidates] = distances
        return distance_matrix

    def assign(
        self, vectors: np.ndarray, ratio: float, replicas: int
    ) -> tuple[np.ndarray, ...]:
        """Assign vectors to posting lists, returning parallel arrays of row and centroid indices.

        Each vector is assigned to its nearest list and replicated to lists within `ratio` times
        that distance. Lists close to one already assigned are skipped, as queries probe both.
        """
        distances = self.search(vectors, beam=replicas)
        nearest_ids = np.argsort(distances, axis=1, kind="stable")[:, :replicas]
        distances = np.take_along_axis(distances, nearest_ids, axis=1)
        is_assigned = distances <= ratio * distances[:, :1]
        nearest_centroids = self.centroids[nearest_ids]
        for rank in range(1, nearest_ids.shape[1]):
            centroid_distances = np.linalg.norm(
                nearest_centroids[:, :rank] - nearest_centroids[:, [rank]], axis=2
            )
            is_assigned[:, rank] &= ~(
                is_assigned[:, :rank] & (centroid_distances < distances[:, [rank]] / 2)
            ).any(axis=1)
        return np.nonzero(is_assigned)[0], nearest_ids[is_assigned]

    def _distances(
        self, vectors: np.ndarray, row_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        batch_size = max(1, _MAX_CELLS_PER_BATCH // vectors.shape[1])
        batch_distances = []
        for start in range(0, len(row_ids), batch_size):
            batch = slice(start, start + batch_size)
            diffs = vectors[row_ids[batch]] - self.centroids[centroid_ids[batch]]
            batch_distances.append(np.sqrt(np.einsum("ij,ij->i", diffs, diffs)))
        return np.concatenate(batch_distances)
