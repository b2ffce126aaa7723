"""Near-duplicate detection for embeddings using a single-layer proximity graph.

The approximate nearest neighbour (ANN) index follows Subramanya et al., "DiskANN":

1. Deduplicate the vectors and assign each to its few nearest clusters (*cells*). Split oversized
   cells into *shards*; every member of a cell is searched against all of its shards.
2. Build a robust-pruned graph per shard, then merge each vector's adjacency lists across shards.
3. Run a greedy range search for every vector in the shards of its cells. Verify candidates in
   double precision, and count each pair only in the first cell that both vectors share.
4. Compare all pairs exactly within each connected component, because a cluster of near-duplicates
   can span any number of cells.
5. Measure recall against brute-force link counts for an audit sample. If it is too low, rebuild
   the index with more overlap and search with a wider beam. If every attempt falls short, fall
   back to an exact all-pairs comparison.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.arrays import (
    flatten_list_array,
    lengths_to_row_indices,
    lookup_indices,
)
from blotter.llm.components import (
    LINK_SUMMARY_SCHEMA,
    find_component_roots,
    assign_components,
    summarise_links,
)
from blotter.llm.samples import bounded_sample
from blotter.llm.vector_graph import (
    edges_to_graph,
    build_graph,
    paired_dot_products,
    range_search,
)
from blotter.plans.frames import union_all
from blotter.plans.workspace import Store, stored, working_tables

MIN_COSINE = 0.9
MIN_RECALL = 0.95
AUDIT_EVERY = 50

# The search runs in single precision, so relax the threshold to allow for rounding error.
_SEARCH_SLACK = 1e-4
# Cross-shard queries have no entry node of their own in the graph; a wider beam compensates.
_CROSS_SHARD_BEAM_FACTOR = 4
_MAX_ATTEMPTS = 4
_KMEANS_ITERATIONS = 8
_AUDIT_QUERIES_PER_SCAN = 8192
_COSINE_BATCH_SIZE = 2**21
# Each vector dimension gets a separate range of cell IDs.
_CELLS_PER_DIMENSION = 2**32


class IndexSettings(NamedTuple):
    """Index build and search parameters. The clustering is fitted on ``sample_size`` vectors."""

    overlap: int = 4
    shard_size: int = 2048
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    sample_size: int = 20_000


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
    min_recall: float = MIN_RECALL,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Return ``n_links, component_id, kept, audited_recall`` for each ``vec_id, embedding`` row.

    Pairs below ``min_cosine`` are never linked. ``component_id`` is the smallest ID in the
    connected component, and that vector is marked ``kept``. Only vectors of the same dimension are
    compared. Null vectors, zero vectors and vectors with null or non-finite elements have no links.
    Duplicate rows link to each other.

    The audit queries every vector whose ID is divisible by ``audit_every``. Recall is the mean
    fraction of true links found per query, or null if the queries have no links. For n rows the
    audit costs O(n^2 / ``audit_every``), so increase ``audit_every`` as the table grows.

    Links within a component are exact, at a cost quadratic in the component size. If the index
    cannot reach ``min_recall``, the search falls back to an exact O(n^2) comparison.
    """
    with working_tables(embeddings.sparkSession, "embeddings") as store:
        vectors = _prepare_vectors(embeddings)
        nodes = store(
            vectors.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
                F.max(col("vec_id") % audit_every == 0).alias("is_audited"),
                first("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        ground_truth = _compute_ground_truth_links(nodes, min_cosine, store)
        for _ in range(_MAX_ATTEMPTS):
            ann_links = store(_run_ann_search(nodes, min_cosine, settings, store))
            summaries = store(
                _complete_component_links(
                    nodes, ann_links, min_cosine, settings.shard_size, store
                )
            )
            recall = _compute_recall(ground_truth, summaries)
            if recall is None or recall >= min_recall:
                break
            settings = settings._replace(
                overlap=2 * settings.overlap, beam=2 * settings.beam
            )
        else:
            nodes_by_dim = nodes.withColumn("group", size("vector"))
            summaries = store(
                _compare_all_pairs(nodes_by_dim, min_cosine, settings.shard_size, store)
            )
            recall = _compute_recall(ground_truth, summaries)

        node_metadata = nodes.select("digest", "node", "copies", "first_id")
        component_id = coalesce("component_id", "vec_id")
        return stored(
            vectors.join(
                assign_components(node_metadata, summaries, store), "digest", "left"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return every row with a ``digest`` of its ``vector``, which is null for invalid vectors."""
    vector = col("vector")
    df = embeddings.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b"))
    return df.withColumn("digest", when(is_valid, digest))


def _normalise_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = flatten_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, unit vectors)`` for each vector dimension in the column."""
    dims = pc.list_value_length(column).to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, _normalise_vectors(column.take(indices))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids and squared distances, up to a constant offset."""
    k, results = min(k, len(centroids)), []
    for batch in np.array_split(
        points, -(-len(points) * len(centroids) // _COSINE_BATCH_SIZE)
    ):
        distances = np.sum(centroids**2, axis=1) - 2 * batch @ centroids.T
        nearest = np.argpartition(distances, k - 1)[:, :k]
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.vstack, zip(*results)))


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _assign_cells(nodes: DataFrame, settings: IndexSettings) -> Column:
    """Return a column of each vector's cell IDs in ascending order.

    As in an inverted multi-index, a cell is a pair of centroids, one per half of the vector, so a
    few thousand centroids fitted on a sample define millions of cells. Each vector dimension has
    its own codebooks; a dimension missing from the sample gets a single cell.
    """
    sample = bounded_sample(nodes, col("digest.a"), settings.sample_size).toArrow()
    # Cell sizes are skewed, so target an average of half a shard per cell.
    n_cells = 2 * nodes.count() * settings.overlap / settings.shard_size
    codebooks = {}
    for dim, indices, points in _group_by_dimension(sample["vector"]):
        n_clusters = math.ceil(math.sqrt(n_cells * len(indices) / len(sample)))
        codebooks[dim] = [
            _fit_kmeans(half, n_clusters) for half in np.array_split(points, 2, axis=1)
        ]

    def assign_batch(vectors: pa.Array) -> pa.Array:
        row_order, cell_lists = [], []
        for dim, indices, points in _group_by_dimension(vectors):
            cells = np.full((len(indices), 1), dim * _CELLS_PER_DIMENSION)
            if dim in codebooks:
                cells = cells + _find_nearest_centroid_pairs(
                    points, codebooks[dim], settings.overlap
                )
            offsets = np.arange(len(indices) + 1) * cells.shape[1]
            row_order.append(indices)
            cell_lists.append(pa.ListArray.from_arrays(offsets, cells.ravel()))
        return pa.concat_arrays(cell_lists).take(np.concatenate(row_order).argsort())

    return arrow_udf(assign_batch, "array<long>")("vector")


def _find_nearest_centroid_pairs(
    points: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    """Return the IDs of each point's ``k`` nearest centroid pairs, sorted by ID."""
    halves = zip(np.array_split(points, 2, axis=1), codebooks)
    (rows, row_dists), (columns, column_dists) = (
        _find_nearest_centroids(*half, k) for half in halves
    )
    pair_ids = (rows[:, :, None] * len(codebooks[1]) + columns[:, None]).reshape(
        len(points), -1
    )
    distances = (row_dists[:, :, None] + column_dists[:, None]).reshape(len(points), -1)
    return np.sort(np.take_along_axis(pair_ids, distances.argsort()[:, :k], axis=1))


def _run_ann_search(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings, store: Store
) -> DataFrame:
    """Build the index, query it with every node and return ``LINK_SUMMARY_SCHEMA`` rows."""
    assigned_nodes = store(nodes.withColumn("cells", _assign_cells(nodes, settings)))
    n_shards = ceil(count("*") / settings.shard_size).alias("shards")
    shard_counts = store(
        assigned_nodes.select(explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(n_shards)
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        cell_members = df.withColumn("cell", explode("cells")).join(
            shard_counts, "cell"
        )
        return cell_members.withColumn("shard", pmod("digest.b", "shards"))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("digest")
        node_ids = shard["node"].to_numpy()
        vectors = _normalise_vectors(shard["vector"]).astype(np.float32)
        graph = build_graph(vectors, settings.degree, settings.alpha)
        return pa.table({"node": node_ids, "neighbours": list(node_ids[graph])})

    def search(table: pa.Table) -> pa.Table:
        return _search_shard(table, min_cosine, settings.beam)

    merged_graph = (
        assign_shards(assigned_nodes)
        .groupBy("cell", "shard")
        .applyInArrow(build_shard_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )
    # Each shard is queried by itself and by every earlier shard in its cell, one task per pair.
    shard_id = col("shard")
    query_shards = when(col("is_visitor"), array(shard_id)).otherwise(
        sequence(lit(0), shard_id)
    )
    return (
        assign_shards(assigned_nodes.join(merged_graph, "node"))
        .withColumn("searched", explode(sequence(shard_id, col("shards") - 1)))
        .withColumn("is_visitor", shard_id < col("searched"))
        .withColumn("asking", explode(query_shards))
        .groupBy("cell", "searched", "asking")
        .applyInArrow(search, LINK_SUMMARY_SCHEMA)
    )


def _search_shard(table: pa.Table, min_cosine: float, beam: int) -> pa.Table:
    """Summarise verified intra- or cross-shard links, skipping pairs that share an earlier cell."""
    table = table.sort_by([("is_visitor", "ascending"), ("digest", "ascending")])
    vectors = _normalise_vectors(table["vector"])
    left, right = _find_candidate_pairs(
        table, vectors.astype(np.float32), min_cosine - _SEARCH_SLACK, beam
    )

    cells = flatten_list_array(table["cells"])[0].reshape(len(table), -1)
    earlier_cells = np.where(cells < table["cell"][0].as_py(), cells, -1)
    for earlier, other in itertools.product(earlier_cells.T, cells.T):
        cells_differ = earlier[left] != other[right]
        left = left[cells_differ]
        right = right[cells_differ]
    is_link = paired_dot_products(vectors, left, vectors, right) >= min_cosine
    node_ids = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    return summarise_links(node_ids, copies, left[is_link], right[is_link])


def _find_candidate_pairs(
    table: pa.Table, vectors: np.ndarray, min_cosine: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search the merged graph restricted to one shard, whose rows must come first in ``table``."""
    n_members = len(table) - np.count_nonzero(table["is_visitor"].to_numpy())
    if table["searched"][0] == table["asking"][0]:
        query_rows = entry_nodes = np.arange(n_members)
    else:
        query_rows = np.arange(n_members, len(table))
        entry_nodes = None
        beam = _CROSS_SHARD_BEAM_FACTOR * beam

    is_candidate = np.zeros((len(table), n_members), bool)
    if n_members and len(query_rows):
        neighbours, offsets = flatten_list_array(table["neighbours"][:n_members])
        sources = lengths_to_row_indices(np.diff(offsets))
        targets = lookup_indices(table["node"][:n_members].to_numpy(), neighbours)
        graph = np.sort(
            edges_to_graph(n_members, sources[targets >= 0], targets[targets >= 0])
        )
        query, node = range_search(
            graph,
            vectors[:n_members],
            vectors[query_rows],
            min_cosine,
            beam,
            entry_nodes,
        )
        is_candidate[
            np.maximum(query_rows[query], node), np.minimum(query_rows[query], node)
        ] = True
    return np.tril(is_candidate, -1).nonzero()


def _complete_component_links(
    nodes: DataFrame,
    ann_links: DataFrame,
    min_cosine: float,
    shard_size: int,
    store: Store,
) -> DataFrame:
    """Return ``LINK_SUMMARY_SCHEMA`` rows for all links within each component of ``ann_links``."""
    linked = store(
        ann_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "copies"), "node")
        .join(find_component_roots(ann_links, store), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    # Most components are small and already cliques, so they need no further comparison.
    is_incomplete = (F.min(col("links") + col("copies")) < F.sum("copies")).alias(
        "has_gaps"
    )
    incomplete_roots = store(
        linked.groupBy("root").agg(is_incomplete).filter("has_gaps")
    )
    if incomplete_roots.isEmpty():
        return linked.select(ann_links.columns)
    groups = linked.join(incomplete_roots, "root", "left_semi").select(
        "node", col("root").alias("group")
    )
    exact_links = _compare_all_pairs(
        store(nodes.join(groups, "node")), min_cosine, shard_size, store
    )
    return (
        linked.join(incomplete_roots, "root", "left_anti")
        .select(ann_links.columns)
        .unionByName(exact_links)
    )


def _compare_all_pairs(
    nodes: DataFrame, min_cosine: float, shard_size: int, store: Store
) -> DataFrame:
    """Compute exact ``LINK_SUMMARY_SCHEMA`` rows per ``group``, one shard pair at a time."""
    shard_counts = store(
        nodes.groupBy("group").agg(ceil(count("*") / shard_size).alias("shards"))
    )

    def compare_shards(table: pa.Table) -> pa.Table:
        vectors = _normalise_vectors(table["vector"])
        shard_ids = table["shard"].to_numpy()
        low = table["low"][0].as_py()
        high = table["high"][0].as_py()
        low_rows = np.flatnonzero(shard_ids == low)
        high_rows = np.flatnonzero(shard_ids == high)
        is_link = vectors[low_rows] @ vectors[high_rows].T >= min_cosine
        left, right = (np.triu(is_link, 1) if low == high else is_link).nonzero()
        node_ids = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        return summarise_links(node_ids, copies, low_rows[left], high_rows[right])

    shard_pair = least("shard", "other").alias("low"), greatest("shard", "other").alias(
        "high"
    )
    return (
        nodes.join(shard_counts, "group")
        .withColumn("shard", pmod("digest.b", "shards"))
        .withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
        .select("group", *shard_pair, "shard", "node", "copies", "vector")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_shards, LINK_SUMMARY_SCHEMA)
    )


def _compute_ground_truth_links(
    nodes: DataFrame, min_cosine: float, store: Store
) -> DataFrame:
    """Count ``true_links`` for audited nodes by brute force, with one full scan per query bucket."""
    audited = nodes.filter("is_audited")
    n_scans = -(-audited.count() // _AUDIT_QUERIES_PER_SCAN)

    def scan_bucket(bucket: int) -> DataFrame:
        query_table = audited.filter(pmod("digest.b", lit(n_scans)) == bucket).toArrow()
        queries_by_dim = {
            dim: group for dim, *group in _group_by_dimension(query_table["vector"])
        }
        query_broadcast = nodes.sparkSession.sparkContext.broadcast(
            (query_table["node"].to_numpy(), queries_by_dim)
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, queries = query_broadcast.value
            links = np.zeros(len(query_ids))
            chunk_size = _COSINE_BATCH_SIZE // len(query_ids)
            for chunk in (
                b.slice(start, chunk_size)
                for b in batches
                for start in range(0, len(b), chunk_size)
            ):
                node_ids = chunk["node"].to_numpy()
                copies = chunk["copies"].to_numpy()
                for dim, rows, points in _group_by_dimension(chunk["vector"]):
                    if dim in queries:
                        query_rows, query_vectors = queries[dim]
                        is_not_self = query_ids[query_rows, None] != node_ids[rows]
                        query, row = (
                            (query_vectors @ points.T >= min_cosine) & is_not_self
                        ).nonzero()
                        links += np.bincount(
                            query_rows[query], copies[rows[row]], len(query_ids)
                        )
            yield pa.record_batch(
                {"node": query_ids[links > 0], "links": links[links > 0]}
            )

        corpus = nodes.select("node", "copies", "vector")
        counts = corpus.mapInArrow(count_links, "node long, links double").groupBy(
            "node"
        )
        totals = store(counts.agg(F.sum("links").alias("true_links")))
        query_broadcast.destroy()
        return totals

    empty_df = nodes.select("node", lit(0.0).alias("true_links")).limit(0)
    return union_all([empty_df, *map(scan_bucket, range(n_scans))])


def _compute_recall(ground_truth: DataFrame, summaries: DataFrame) -> float | None:
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    node_recall = zeroifnull("links") / col("true_links")
    return (
        ground_truth.join(link_counts, "node", "left").agg(avg(node_recall)).first()[0]
    )
