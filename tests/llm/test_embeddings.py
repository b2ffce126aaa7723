import math

import numpy as np
import pytest

from blotter.llm import queries
from blotter.llm.embeddings import IndexSettings, find_embedding_components
from blotter.llm.vector_graph import build_graph, range_search, robust_prune
from blotter.plans.frames import create_local_df
from tests.helpers import assert_same_rows, rows
from tests.llm.texts import connected_components


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - np.sum(noise * vectors, axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_test_vectors(count, cluster_size):
    """Generate random vectors, neighbours straddling the threshold, a chain and a dense cluster."""
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(count, 64)))
    neighbours = make_vectors_at_cosine(
        rng, base[: count // 3], rng.uniform(0.88, 0.94, (count // 3, 1))
    )
    chain = [base[-1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    return np.vstack(
        [
            base,
            neighbours,
            chain[1:],
            make_vectors_at_cosine(rng, base[[-2] * cluster_size], 0.97),
        ]
    )


def table(spark, vectors):
    schema = "vec_id long, embedding array<double>, node string, vector string"
    return create_local_df(spark, [(*row, "clash", "clash") for row in vectors], schema)


def measure_recall(spark, vectors, **options):
    result_df = find_embedding_components(
        table(spark, enumerate(vectors.tolist())), **options
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    result_df = result_df.orderBy("vec_id").toPandas()
    component_ids = np.array(
        connected_components(range(len(vectors)), zip(*adjacency.nonzero()))
    )
    degrees = adjacency.sum(axis=1)
    assert (result_df.n_links <= degrees).all() and (
        component_ids[result_df.component_id] == component_ids
    ).all()
    assert (result_df.kept == (result_df.vec_id == result_df.component_id)).all()
    return (result_df.n_links / degrees)[degrees > 0].mean(), result_df.audited_recall[
        0
    ]


def test_high_recall_with_no_false_positives(spark):
    recall, audited_recall = measure_recall(
        spark, make_test_vectors(3000, 600), settings=IndexSettings(shard_size=512)
    )
    assert recall > 0.97 and audited_recall >= 0.95


def test_audit_widens_low_recall_index(spark):
    settings = IndexSettings(overlap=1, shard_size=128)
    recall, audited_recall = measure_recall(
        spark, make_test_vectors(900, 5), settings=settings, audit_every=1
    )
    assert recall >= 0.95 and math.isclose(audited_recall, recall)


@pytest.mark.parametrize("cosine", [0.99, 0.95])
def test_cluster_spanning_many_cells_has_full_recall_without_retry(spark, cosine):
    rng = np.random.default_rng(3)
    background = normalize(rng.normal(size=(800, 64)))
    cluster = make_vectors_at_cosine(rng, background[[0] * 400], cosine)
    vectors = np.vstack([background, cluster, cluster[:5]])
    assert measure_recall(
        spark, vectors, settings=IndexSettings(shard_size=16), min_recall=0
    ) == (1, 1)


def test_brute_force_fallback_finds_edges_missed_by_index(spark):
    # Each cluster is so dense that its members' nearest cells all belong to that cluster.
    rng = np.random.default_rng(4)
    centroid = normalize(rng.normal(size=64))
    clusters = make_vectors_at_cosine(
        rng,
        np.array([centroid, make_vectors_at_cosine(rng, centroid, 0.95)] * 150),
        0.9999,
    ).tolist()
    vectors = enumerate(
        [*clusters, clusters[0], [1.0, 2.0], [1.0, 2.1], (-centroid).tolist()]
    )
    settings = IndexSettings(overlap=1, shard_size=16)
    result_df = find_embedding_components(table(spark, vectors), settings=settings)
    expected = [(i, 300, 0, i == 0) for i in range(301)]
    expected += [(301, 1, 301, True), (302, 1, 301, False), (303, 0, 303, True)]
    assert_same_rows(rows(result_df), [(*row, 1.0) for row in expected])


def test_invalid_vectors_are_isolated_and_duplicates_are_connected(spark):
    invalid = [None, [], [0, 0, 0], [1, None, 1], [1, math.nan, 1], [math.inf, 1, 1]]
    duplicates = [
        (20, [1, 2, 3]),
        (20, [1, 2, 3]),
        (None, [2, 4, 6]),
        (19, [1e300, 2e300, 3e300]),
    ]
    vectors = [
        *enumerate([*invalid, *invalid, [1, 2], [1, 2, 3, 0]]),
        *duplicates,
        (21, [-1, -2, -3]),
    ]
    expected = [(i, 0, i, True) for i in [*range(14), 21]]
    expected += [(vec_id, 3, 19, vec_id == 19) for vec_id, _ in duplicates]
    result_df = find_embedding_components(table(spark, vectors)).drop("audited_recall")
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("sample_size", [1, 1000])
def test_finds_neighbours_for_every_embedding_dimension(spark, sample_size):
    rng, vectors = np.random.default_rng(2), [[1.0], [2.0]]
    for dim in [48, 64, 64, 65] * 20:
        vector = normalize(rng.normal(size=dim))
        vectors += [vector.tolist(), make_vectors_at_cosine(rng, vector, 0.99).tolist()]
    settings = IndexSettings(shard_size=64, sample_size=sample_size)
    result_df = find_embedding_components(
        table(spark, enumerate(vectors)), settings=settings, audit_every=3
    )
    expected = [(i, 1, i - i % 2, i % 2 == 0, 1.0) for i in range(len(vectors))]
    assert_same_rows(rows(result_df), expected)


def test_empty_input_has_no_components(spark):
    assert rows(find_embedding_components(table(spark, []))) == []


def test_query_returns_one_row_per_vector(spark, tiny_dir):
    vectors_df = queries.read_corpus_table(spark, tiny_dir, "embeddings").select(
        "vec_id"
    )
    result_df = queries.embedding_duplicates(spark, tiny_dir).select("vec_id")
    assert_same_rows(rows(result_df), rows(vectors_df))


def test_robust_prune_drops_node_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = robust_prune(vectors, np.tile([0, 1, 1, 2, 3], (4, 1)), degree=3, alpha=1.2)
    assert graph[0].tolist() == [1, 3, 0]


def test_range_search_from_medoid_finds_near_neighbours():
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(1500, 64))).astype(np.float32)
    query_vectors = make_vectors_at_cosine(rng, vectors[:300], 0.91).astype(np.float32)
    query_ids, node_ids = range_search(
        build_graph(vectors, 16, 1.2), vectors, query_vectors, 0.9, beam=64
    )
    assert (query_ids == node_ids).all() and len(query_ids) >= 295
