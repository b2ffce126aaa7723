import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.components import find_component_roots
from blotter.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_similar_pairs,
)
from blotter.llm.prefix_filter import find_verified_pairs
from blotter.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from blotter.plans.frames import create_local_df
from blotter.plans.workspace import stored
from tests.helpers import assert_matches_sql, assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    connected_components,
    read_table_rows,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def all_links(sets, threshold=Fraction(3, 4)):
    return [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_clusters(corpus):
    ids = [doc_id for doc_id, _ in corpus]
    shingle_sets = [shingles(text) for _, text in corpus]
    edges = all_links(shingle_sets)
    degrees = Counter(itertools.chain(*edges))
    component_ids = connected_components(ids, edges)
    return [
        (ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(ids))
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near and exact duplicates, chained edits, a shared prefix and edge cases."""
    cluster = [
        apply_random_edits(generate_text(1, 90), seed, seed % 5) for seed in range(120)
    ]
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, seed: apply_random_edits(text, seed, 2),
        initial=generate_text(2, 99),
    )
    prefixed_texts = [
        generate_text(3, 60) + " " + generate_text(seed, seed % 30)
        for seed in range(100, 160)
    ]
    long_texts = [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 0, 200),
    ]
    texts = [
        *cluster,
        *edit_chain,
        *prefixed_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    corpus = list(enumerate(texts, -20))
    return (
        corpus
        + corpus[:3]
        + [(None, cluster[0]), (None, "alone"), (5, "an id used twice")]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_filter_has_no_false_negatives(sets, threshold):
    sets = sorted(sets, key=len)
    sizes = np.array([len(elements) for elements in sets])
    flat_elements = np.concatenate([sorted(elements) for elements in sets])
    pairs = find_verified_pairs(
        flat_elements, lengths_to_offsets(sizes), sizes, np.arange(len(sets)), threshold
    )
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in all_links(sets, threshold)]
    assert sorted(zip(pairs.smaller, pairs.larger, pairs.overlap)) == expected


def test_components_match_brute_force_across_many_tiles(spark, many_partitions):
    corpus = make_near_duplicate_corpus()
    docs = documents(spark, corpus, ["document", "node", "n_shingles", "block"])
    components = find_jaccard_components(docs, tile_sets=8).drop("document")
    assert_same_rows(rows(components), brute_force_clusters(corpus))


def test_query_matches_brute_force(spark, tiny_dir):
    corpus = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert_same_rows(
        rows(queries.near_duplicate_components(spark, tiny_dir)),
        brute_force_clusters(corpus),
    )


def test_query_matches_sql(spark, city_dir):
    components = queries.near_duplicate_components(spark, city_dir)
    assert_matches_sql(components, city_dir, NEAR_DUPLICATE_COMPONENTS)


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(
        spark, enumerate(["a b c d e f g", "a b c d e f g h", "a b c d e f"])
    )
    assert rows(find_similar_pairs(docs)) == [(0, 1, 0.75)]


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(1, 200)
    corpus = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (7, "other"),
        (8, None),
    ]
    docs = documents(
        spark, [*corpus, (9, None), (None, text)], ["row", "document", "a.b"]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows(deduplicated.select("doc_id", "text")), [*corpus[2:], (9, None)]
    )


def test_empty_table_has_no_components(spark):
    assert rows(find_jaccard_components(documents(spark, []))) == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="min_similarity"):
        find_jaccard_components(documents(spark, []), min_similarity=0)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)] + [
        (501, 500)
    ]
    roots = find_component_roots(
        create_local_df(spark, edges, "node long, root long"), stored
    )
    assert sorted(rows(roots)) == [(node, 0) for node in range(1, 300)] + [(501, 500)]
