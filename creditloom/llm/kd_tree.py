"""KD-trees for batched top-k search over shards of integer vectors."""

from collections.abc import Iterable

import numpy as np

METRICS = ("inner_product", "euclidean")
MIN_SCORE = -(2**63)

_NO_ID = 2**63 - 1


class KdTree:
    """A KD-tree with tight bounding boxes and at most ``leaf_rows`` points per leaf.

    Nodes are split at the median of their widest dimension. Scores are inner products, or negated
    squared distances when ``metric`` is "euclidean".
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_rows: int
    ):
        order = np.argsort(ids, kind="stable")
        self._ranges = [(0, len(ids))]
        self._first_child = []
        boxes = []
        for start, stop in self._ranges:
            rows = order[start:stop]
            low = points[rows].min(axis=0)
            high = points[rows].max(axis=0)
            boxes.append((low, high))
            self._first_child.append(
                len(self._ranges) if len(rows) > leaf_rows else None
            )
            if len(rows) > leaf_rows:
                rows[:] = rows[
                    np.argsort(points[rows, np.argmax(high - low)], kind="stable")
                ]
                self._ranges += [
                    (start, (start + stop) // 2),
                    ((start + stop) // 2, stop),
                ]
        self._ids = ids[order]
        self._points = points[order]
        self._boxes = np.array(boxes)
        self._floats = self._points.astype(float)
        self._is_distance = metric == "euclidean"

    def improve(
        self, top_k: "_BestSoFar", query_ids: np.ndarray | None, queries: np.ndarray
    ) -> None:
        """Update ``top_k`` with this tree's points, excluding self-matches given ``query_ids``.

        Uses best-first search: each query expands the frontier node with the highest upper bound
        until all bounds are below its k-th score. Queries that reach the same leaf in an iteration
        are scored in one matrix multiplication.
        """
        frontier = np.full((len(queries), len(self._ranges)), MIN_SCORE)
        frontier[:, 0] = self._bounds(queries, 0)
        # Doubles multiply much faster than integers and are exact while sums stay below 2^53.
        max_dot = np.abs(queries).max(axis=0).astype(float) @ np.abs(
            self._boxes[0]
        ).max(axis=0)
        left, right = (
            (1.0 * queries, self._floats)
            if max_dot < 2**52
            else (queries, self._points)
        )
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            should_expand = (bounds > MIN_SCORE) & (bounds >= top_k.scores[active, -1])
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = MIN_SCORE
            for node in np.unique(nodes).tolist():
                rows = active[nodes == node]
                if (first_child := self._first_child[node]) is not None:
                    for child in (first_child, first_child + 1):
                        frontier[rows, child] = self._bounds(queries[rows], child)
                    continue
                leaf = slice(*self._ranges[node])
                scores = (left[rows] @ right[leaf].T).astype(np.int64)
                if self._is_distance:
                    sq_norms = np.square(self._points[leaf]).sum(axis=1)
                    scores = (
                        2 * scores
                        - sq_norms
                        - np.square(queries[rows]).sum(axis=1)[:, None]
                    )
                if query_ids is not None:
                    scores[query_ids[rows, None] == self._ids[leaf]] = MIN_SCORE
                top_k.offer(rows, self._ids[leaf], scores)

    def _bounds(self, queries: np.ndarray, node: int) -> np.ndarray:
        """Return each query's upper bound on scores within the bounding box of ``node``."""
        low, high = self._boxes[node]
        if self._is_distance:
            return -np.square(queries - queries.clip(low, high)).sum(axis=1)
        return np.maximum(queries * low, queries * high).sum(axis=1)


def search_trees(
    trees: Iterable[KdTree],
    query_ids: np.ndarray | None,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, point id and score of each query's top ``k`` points.

    Points scoring below the query's entry in ``min_scores`` are excluded. The k-th score found so
    far is used to prune the next tree.
    """
    top_k = _BestSoFar(min_scores, k)
    for tree in trees:
        tree.improve(top_k, query_ids, queries)
    rows, ranks = np.nonzero(np.arange(k) < top_k.found[:, None])
    return rows, top_k.ids[rows, ranks], top_k.scores[rows, ranks]


class _BestSoFar:
    """Each query's running top ``k``, with ties broken by id. Empty slots hold its minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, _NO_ID)
        self.found = np.zeros(len(min_scores), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate ``ids`` and their ``scores`` into the top k of the queries at ``rows``."""
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        qualifies = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        row_idx, point_idx = np.nonzero(qualifies & (scores > MIN_SCORE))
        if not len(row_idx):
            return
        updated_rows, counts = np.unique(rows[row_idx], return_counts=True)
        k = self.ids.shape[1]
        all_rows = np.append(rows[row_idx], np.repeat(updated_rows, k))
        all_ids = np.append(ids[point_idx], self.ids[updated_rows])
        all_scores = np.append(scores[row_idx, point_idx], self.scores[updated_rows])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_idx = order[
            np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            all_ids[top_idx],
            all_scores[top_idx],
        )
        self.found[updated_rows] += counts
