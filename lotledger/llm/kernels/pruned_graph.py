"""A navigable proximity graph over one shard's vectors, with batched construction and search.

``edges`` is an adjacency array with one row of neighbours per node. Unused slots are padded with the node's own id.
"""

import numpy as np

from lotledger.llm.kernels.arrays import segment_ids, concat_ranges, run_offsets

POINTS_PER_BATCH = 512

# Use multiple entry points so that a search does not get stuck in one dense cluster.
ENTRY_POINTS = 16

# Avoids division by zero when inverting a vector with a near-zero norm.
MIN_SQUARED_DISTANCE = 1e-12


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting vectors in batches of doubling size. The vectors must be in random order.

    A new point's neighbours are selected by pruning the nodes visited by a greedy search for it. Each neighbour then
    gets a reverse edge and is pruned again. A final edge from each node to the next keeps every node reachable.

    Pruning distances are computed after inversion in the unit sphere. This has no effect when all norms are equal.
    Otherwise it moves high-norm vectors, which dominate inner product search, close enough to link to each other.
    """
    inverted = points / np.maximum(
        (points**2).sum(axis=1, keepdims=True), MIN_SQUARED_DISTANCE
    )
    nodes = np.arange(len(points), dtype=np.int32)
    edges = np.repeat(nodes[:, None], degree, axis=1)
    num_inserted = 1
    while num_inserted < len(points):
        batch = nodes[num_inserted : num_inserted + min(num_inserted, POINTS_PER_BATCH)]
        visited = beam_search(points[:num_inserted], edges, points[batch], beam_width)
        edges[batch] = robust_prune(inverted, batch, visited, degree, alpha)

        sources, slots = np.nonzero(edges[batch] != batch[:, None])
        order = np.argsort(edges[batch[sources], slots], kind="stable")
        targets = edges[batch[sources], slots][order]
        sources = batch[sources][order]
        round_ids = concat_ranges(0, np.diff(run_offsets(targets))) // degree
        for in_round in (
            round_ids == round_id for round_id in range(round_ids.max(initial=-1) + 1)
        ):
            runs = run_offsets(targets[in_round])
            to_update = targets[in_round][runs[:-1]]
            candidates = np.repeat(to_update[:, None], np.diff(runs).max(), axis=1)
            candidates[segment_ids(runs), concat_ranges(0, np.diff(runs))] = sources[
                in_round
            ]
            edges[to_update] = robust_prune(
                inverted,
                to_update,
                np.hstack([edges[to_update], candidates]),
                degree,
                alpha,
            )
        num_inserted += len(batch)
    return np.column_stack([edges, np.roll(nodes, -1)])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidate_pool: np.ndarray,
    degree: int,
    alpha: float,
):
    """Select up to ``degree`` neighbours for each node from its candidate pool, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node, which diversifies edge
    directions. A second pass fills the remaining slots, relaxing that condition by the factor ``alpha``.
    """
    edges = np.repeat(nodes[:, None], degree, axis=1)
    candidate_pool = np.sort(candidate_pool, axis=1)
    is_candidate = (candidate_pool != nodes[:, None]) & (
        np.diff(candidate_pool, axis=1, prepend=-1) != 0
    )
    rows_by_count = np.argsort(is_candidate.sum(axis=1), kind="stable")
    for rows in np.array_split(rows_by_count, -(-len(nodes) // POINTS_PER_BATCH)):
        width = is_candidate[rows].sum(axis=1).max()
        slots = np.argsort(~is_candidate[rows], axis=1, kind="stable")[:, :width]
        candidates = candidate_pool[rows[:, None], slots]
        is_available = is_candidate[rows[:, None], slots]
        diffs = points[candidates] - points[nodes[rows], None]
        order = np.argsort(
            np.where(is_available, np.einsum("ijk,ijk->ij", diffs, diffs), np.inf),
            axis=1,
            kind="stable",
        )
        candidates = np.take_along_axis(candidates, order, 1)
        diffs = diffs[np.arange(len(rows))[:, None], order]
        gram = diffs @ diffs.transpose(0, 2, 1)
        sq_dists = gram.diagonal(axis1=1, axis2=2).copy()

        min_sq_dists = np.full(sq_dists.shape, np.inf, np.float32)
        num_selected = np.zeros(len(rows), np.intp)
        for factor in (1.0, alpha**2):
            for col in range(width):
                is_diverse = factor * min_sq_dists[:, col] > sq_dists[:, col]
                accepted = np.flatnonzero(
                    is_available[:, col] & is_diverse & (num_selected < degree)
                )
                edges[rows[accepted], num_selected[accepted]] = candidates[
                    accepted, col
                ]
                is_available[accepted, col] = False
                num_selected[accepted] += 1
                pair_sq_dists = (
                    sq_dists[accepted, col, None]
                    + sq_dists[accepted, col:]
                    - 2 * gram[accepted, col, col:]
                )
                min_sq_dists[accepted, col:] = np.minimum(
                    min_sq_dists[accepted, col:], pair_sq_dists
                )
    return edges


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the nodes each query expands until its top ``beam_width`` are all expanded. Rows contain duplicates."""
    entries = np.arange(min(ENTRY_POINTS, beam_width, len(points)))
    nodes, scores = np.zeros((len(queries), beam_width), np.int32), np.full(
        (len(queries), beam_width), -np.inf, np.float32
    )
    nodes[:, entries], scores[:, entries] = entries, queries @ points[entries].T
    is_pending, is_seen = scores > -np.inf, np.zeros((len(queries), len(points)), bool)
    is_seen[:, entries] = True

    active, expanded = np.arange(len(queries)), [nodes[:, 0]]
    while (has_pending := is_pending.any(axis=1)).any():
        if not has_pending.all():
            active, nodes, scores, is_pending = (
                state[has_pending] for state in (active, nodes, scores, is_pending)
            )
        rows = np.arange(len(active))
        best = np.where(is_pending, scores, -np.inf).argmax(axis=1)
        is_pending[rows, best] = False
        expanded.append(expanded[-1].copy())
        expanded[-1][active] = nodes[rows, best]

        neighbours = edges[nodes[rows, best]]
        is_new = ~is_seen[active[:, None], neighbours]
        query_ids = active[np.nonzero(is_new)[0]]
        new_nodes = neighbours[is_new]
        is_seen[query_ids, new_nodes] = True
        new_scores = np.full(neighbours.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", points.take(new_nodes, axis=0), queries.take(query_ids, axis=0)
        )

        scores = np.hstack([scores, new_scores])
        top_k = (
            np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:]
            + rows[:, None] * scores.shape[1]
        )
        nodes, is_pending = np.hstack([nodes, neighbours]).take(top_k), np.hstack(
            [is_pending, is_new]
        ).take(top_k)
        scores = scores.take(top_k)
    return np.column_stack(expanded)
