"""Building and searching the graph of one shard of unit vectors, inside a task.

A graph is a matrix with one row of neighbours per node, padded with the node itself.
"""

import numpy as np

_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 16_384
_NODE_BATCH_SIZE = 128


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The dot product of ``left[rows[k]]`` and ``right[columns[k]]`` for each k."""
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        some = slice(start, start + _PAIR_BATCH_SIZE)
        products[some] = np.einsum("ij,ij->i", left[rows[some]], right[columns[some]])
    return products


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Prune each node's nearest and some random nodes, then once more with the reversed edges."""
    count = len(vectors)
    closest = min(2 * degree, count - 1)
    chunks = np.array_split(vectors, -(-count // _QUERY_BATCH_SIZE))
    nearest = [
        np.argpartition(-chunk @ vectors.T, closest)[:, : closest + 1]
        for chunk in chunks
    ]
    distant = np.random.default_rng(0).integers(count, size=(count, degree // 2))
    graph = robust_prune(
        vectors, np.hstack([np.vstack(nearest), distant]), degree, alpha
    )

    # A hub is offered the nodes that value it most.
    sources = np.tile(np.arange(count), degree)
    reverse = edges_to_graph(count, graph.T.ravel(), sources)[:, :degree]
    return robust_prune(vectors, np.hstack([graph, reverse]), degree, alpha)


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Keep each closest candidate, and drop those ``alpha`` times closer to it than to the node."""
    graph = np.repeat(np.arange(len(vectors))[:, None], degree, axis=1)
    for start in range(0, len(vectors), _NODE_BATCH_SIZE):
        nodes = np.arange(start, min(start + _NODE_BATCH_SIZE, len(vectors)))
        rows, own = nodes - start, candidates[nodes]
        points = vectors[own]
        # For unit vectors, one minus the dot product is half the squared distance.
        between = alpha**2 * (1 - points @ points.transpose(0, 2, 1))
        distance = 1 - np.einsum("nd,ncd->nc", vectors[nodes], points)
        distance[own == nodes[:, None]] = np.inf
        for slot in range(degree):
            best = distance.argmin(axis=1)
            is_left = np.isfinite(distance[rows, best])
            graph[nodes[is_left], slot] = own[rows, best][is_left]
            distance[
                (between[rows, best] <= distance) | (own == own[rows, best, None])
            ] = np.inf
    return graph


def edges_to_graph(count: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Edges as a graph, each node's in the order given."""
    order = np.flatnonzero(sources != targets)
    order = order[np.argsort(sources[order], kind="stable")]
    slots = np.arange(len(order)) - np.searchsorted(sources[order], sources[order])
    graph = np.repeat(np.arange(count)[:, None], slots.max(initial=0) + 1, axis=1)
    graph[sources[order], slots] = targets[order]
    return graph


def range_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
    own_nodes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a query and a node within ``min_cosine`` that a greedy search reaches.

    A search starts at the medoid, and at the query's own node if it has one. It expands the best of
    the ``beam`` closest nodes seen until none is left. Nodes within range take no room in the beam
    and are all expanded, along edges of either direction, so the search grows with its result.
    """
    medoid = np.argmax(vectors @ vectors.mean(axis=0))
    starts = np.full((len(queries), 1), medoid)
    if own_nodes is not None:
        starts = np.column_stack([starts, own_nodes])
    is_edge = np.zeros((len(graph), len(graph)), bool)
    is_edge[np.arange(len(graph))[:, None], graph] = True
    is_edge |= is_edge.T

    found = []
    for first in range(0, len(queries), _QUERY_BATCH_SIZE):
        some = slice(first, first + _QUERY_BATCH_SIZE)
        cosines = _beam_search(
            graph, vectors, queries[some], starts[some], min_cosine, beam
        )
        query, node = _expand_range(
            is_edge, vectors, queries[some], cosines, min_cosine
        ).nonzero()
        found.append(np.stack([first + query, node]))
    return tuple(np.hstack(found))


def _beam_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """The cosine of each query with the nodes that its beam search sees; NaN for the others."""
    cosines = np.full((len(queries), len(vectors)), np.nan, np.float32)
    active, offered = np.arange(len(queries)), starts
    nodes = np.zeros((len(queries), beam), np.int64)
    scores, is_open = np.full(nodes.shape, -np.inf, np.float32), np.zeros(
        nodes.shape, bool
    )
    while len(active):
        is_new = np.isnan(cosines[active[:, None], offered])
        query = active[is_new.nonzero()[0]]
        node = offered[is_new]
        fresh = np.full(offered.shape, -np.inf, np.float32)
        fresh[is_new] = cosines[query, node] = paired_dot_products(
            queries, query, vectors, node
        )
        fresh[fresh >= min_cosine] = -np.inf

        merged = [np.hstack(both) for both in ((nodes, offered), (scores, fresh))]
        merged.append(np.hstack([is_open, np.isfinite(fresh)]))
        best = np.argsort(-merged[1], axis=1, kind="stable")[:, :beam]
        nodes, scores, is_open = (
            np.take_along_axis(part, best, axis=1) for part in merged
        )
        goes_on = is_open.any(axis=1)
        active, nodes, scores, is_open = (
            a[goes_on] for a in (active, nodes, scores, is_open)
        )
        expanded = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[expanded] = False
        offered = graph[nodes[expanded]]
    return cosines


def _expand_range(
    is_edge: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    cosines: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Whether each node is within range of each query, after expanding all that are."""
    is_expanded = np.zeros(cosines.shape, bool)
    while (frontier := (cosines >= min_cosine) & ~is_expanded).any():
        is_expanded |= frontier
        rows = np.flatnonzero(frontier.any(axis=1))
        columns = frontier.any(axis=0)
        paths = frontier[rows][:, columns].astype(np.float32) @ is_edge[columns].astype(
            np.float32
        )
        row, node = ((paths > 0) & np.isnan(cosines[rows])).nonzero()
        cosines[rows[row], node] = paired_dot_products(
            queries, rows[row], vectors, node
        )
    return is_expanded
