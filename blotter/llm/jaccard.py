"""Exact Jaccard similarity join on word shingles using prefix filtering.

The filters follow Xiao et al., "Efficient similarity joins for near duplicate detection".

1. Count shingles across the corpus and sort each document's shingles by ascending frequency.
   Two similar sets must share one of their first few shingles, the *prefix*. Most prefixes
   contain only shingles unique to their document, so those documents are pruned.
2. Deduplicate the sets and partition them into *tiles* of bounded size, co-locating similar sets.
3. Join on prefix shingles to find the candidate tiles for each set.
4. Apply the length, positional and suffix filters in one task per tile pair, then verify the
   remaining candidates. Each pair of sets is compared in at most one task.

Shingles are compared by hash.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    broadcast,
    ceil,
    col,
    count,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    spark_partition_id,
    transform,
    xxhash64,
)

from blotter.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from blotter.llm.blocks import (
    Block,
    Buckets,
    count_keys,
    map_blocks_with_counts,
    lookup_global_counts,
    build_word_blocks,
)
from blotter.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from blotter.llm.documents import document_key, with_document_key
from blotter.llm.prefix_filter import SimilarPairs, prefix_lengths, find_verified_pairs
from blotter.llm.words import HASH_MULTIPLIER, TokenizedTexts
from blotter.plans.workspace import Store, stored, working_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
SETS_PER_TILE = 512

_SHINGLES_PER_TILE = 2**18
# A shingle's global sort key is its log frequency followed by this many hash bits.
_HASH_BITS = 55
_STEPS_PER_DOUBLING = 6
_SHINGLE_SET_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, n_shingles long, "
    "digest struct<sum: long, squares: long>, probed long, indexed long, shared array<long>"
)


def find_jaccard_components(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links, document`` for each row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_similarity``. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    is null only if all its IDs are null. A text shorter than ``shingle_words`` yields one shingle;
    a null or blank text yields none and has no links. Each row counts as a document, so duplicate
    rows link to each other.
    """

    def summarise_pairs(sets: pa.Table, pairs: SimilarPairs) -> pa.Table:
        node_ids = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        return summarise_links(node_ids, copies, pairs.larger, pairs.smaller)

    with working_tables(docs.sparkSession, "jaccard") as store:
        sets = _build_shingle_sets(docs, min_similarity, shingle_words, store)
        nodes = _assign_tiles(sets, tile_sets, store)
        summaries = store(
            _join_tiles(nodes, min_similarity, summarise_pairs, LINK_SUMMARY_SCHEMA)
        )
        nodes = nodes.select("digest", "node", "copies", "first_id")
        candidates = sets.where("probed > 0").join(
            assign_components(nodes, summaries, store), "digest"
        )
        singletons = sets.where("probed = 0").withColumns(
            {"component_id": col("document.doc_id"), "n_links": lit(0).cast("long")}
        )
        columns = (
            "document.doc_id",
            "n_shingles",
            "component_id",
            "n_links",
            "document",
        )
        return stored(candidates.select(*columns).union(singletons.select(*columns)))


def find_similar_pairs(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id, other_id, similarity`` for each similar pair of distinct shingle sets.

    Each set is identified by its smallest ``doc_id``. Output is quadratic in the size of a
    near-duplicate cluster, so use this for inspection and :func:`find_jaccard_components` for
    whole corpora.
    """

    def build_pair_table(sets: pa.Table, pairs: SimilarPairs) -> pa.Table:
        sizes = sets["n_shingles"].to_numpy()
        union_sizes = sizes[pairs.larger] + sizes[pairs.smaller] - pairs.overlap
        left = sets["first_id"].take(pairs.larger)
        right = sets["first_id"].take(pairs.smaller)
        return pa.table(
            {"a": left, "b": right, "similarity": pairs.overlap / union_sizes}
        )

    with working_tables(docs.sparkSession, "jaccard") as store:
        sets = _build_shingle_sets(docs, min_similarity, shingle_words, store)
        nodes = _assign_tiles(sets, tile_sets, store)
        pairs = _join_tiles(
            nodes, min_similarity, build_pair_table, "a long, b long, similarity double"
        )
        id_columns = least("a", "b").alias("doc_id"), greatest("a", "b").alias(
            "other_id"
        )
        return stored(pairs.select(*id_columns, "similarity"))


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest ID in each component, preserving all columns.

    Texts without words form singleton components and are kept. Rows with the same ID and text are
    deduplicated.
    """
    components = find_jaccard_components(docs, min_similarity, shingle_words)
    duplicates = components.where(~col("doc_id").eqNullSafe(col("component_id")))
    distinct_docs = with_document_key(docs).dropDuplicates(["document"])
    return distinct_docs.join(
        duplicates.select("document").distinct(), "document", "anti"
    ).select("row.*")


def _compute_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, and the count per text."""
    row_indices = lengths_to_row_indices(words.lengths)
    is_complete = (
        concat_ranges(1, words.lengths)
        >= np.minimum(words.lengths, shingle_words)[row_indices]
    )
    shingles = words.ngrams(shingle_words)[is_complete]
    row_indices = row_indices[is_complete]
    is_first = (
        ~pd.Series(shingles ^ row_indices.astype(np.uint64) * HASH_MULTIPLIER)
        .duplicated()
        .to_numpy()
    )
    return shingles[is_first], np.bincount(
        row_indices[is_first], minlength=len(words.lengths)
    )


def _build_shingle_sets(
    docs: DataFrame, min_similarity: float, shingle_words: int, store: Store
) -> DataFrame:
    """Return each document's ``shared`` shingles in global order and their count in each prefix.

    Shingles unique to a document sort before the shared ones. They can never match, so only their
    count is kept.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = _as_fraction(min_similarity)
    blocks = store(build_word_blocks(docs, document_key()))
    buckets = Buckets.for_blocks(blocks.count())

    def extract_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _compute_shingles(block.words, shingle_words)
        return shingles, np.ones((len(shingles), 1), bool)

    def build_sorted_sets(block: Block, global_counts: pa.Table) -> pa.Table:
        shingles, sizes = _compute_shingles(block.words, shingle_words)
        counts = lookup_global_counts(shingles, global_counts, buckets)
        n_unique = row_sums(counts == 1, sizes)
        probe_lengths, index_lengths = (
            np.maximum(n - n_unique, 0) for n in prefix_lengths(sizes, threshold)
        )

        keep_mask = (counts > 1) & np.repeat(probe_lengths > 0, sizes)
        log_counts = (np.log2(counts[keep_mask]) * _STEPS_PER_DOUBLING).astype(np.int64)
        shared = log_counts << _HASH_BITS | (
            shingles[keep_mask] >> 64 - _HASH_BITS
        ).astype(np.int64)
        offsets = lengths_to_offsets(row_sums(keep_mask, sizes))
        for i in np.flatnonzero(probe_lengths):
            shared[offsets[i] : offsets[i + 1]].sort()

        sums = [
            row_sums(term, sizes).view(np.int64)
            for term in (shingles, shingles * shingles)
        ]
        return pa.table(
            {
                "document": block.documents,
                "n_shingles": sizes,
                "digest": pa.StructArray.from_arrays(sums, ["sum", "squares"]),
                "probed": probe_lengths,
                "indexed": index_lengths,
                "shared": pa.ListArray.from_arrays(offsets, shared),
            }
        )

    global_counts = store(count_keys(blocks, buckets, extract_keys))
    return store(
        map_blocks_with_counts(
            blocks, global_counts, build_sorted_sets, _SHINGLE_SET_SCHEMA
        )
    )


def _assign_tiles(sets: DataFrame, tile_sets: int, store: Store) -> DataFrame:
    """Deduplicate the candidate sets and assign each a ``node`` ID and a ``tile``.

    Sets are sorted by the frequency of their last prefix shingle and by their minimum hash, both
    of which near-duplicates usually share. A tile is a contiguous range in that order; the larger
    the sets, the fewer per tile.
    """
    nodes = (
        sets.where("probed > 0")
        .groupBy("digest", "n_shingles", "probed", "indexed")
        .agg(
            count("*").alias("copies"),
            F.min("document.doc_id").alias("first_id"),
            first("shared").alias("shared"),
        )
    )
    prefix_frequency = shiftright(
        get("shared", col("probed").cast("int") - 1), _HASH_BITS
    )
    min_hash = array_min(transform("shared", lambda sort_key: sort_key % 2**_HASH_BITS))
    nodes = store(
        nodes.withColumns({"crowding": prefix_frequency, "least_hash": min_hash})
        .orderBy("crowding", "least_hash", "digest")
        .withColumns(
            {"part": spark_partition_id(), "node": monotonically_increasing_id()}
        )
    )
    # One offset per partition turns node IDs into consecutive indices, so tiles can span partitions.
    partition_stats = nodes.groupBy("part").agg(
        count("*").alias("sets"), F.max("node").alias("last")
    )
    offset = F.sum("sets").over(Window.orderBy("part")) - 1 - col("last")
    partition_offsets = broadcast(
        store(partition_stats.select("part", offset.alias("shift")))
    )

    capacity = F.pow(lit(2), floor(log2(_SHINGLES_PER_TILE / col("n_shingles"))))
    tile_size = least(ceil(capacity), lit(tile_sets))
    row_idx = col("node") + col("shift")
    return nodes.join(partition_offsets, "part").withColumn(
        "tile", xxhash64(tile_size, row_idx - row_idx % tile_size)
    )


def _join_tiles(
    nodes: DataFrame,
    min_similarity: float,
    build_output: Callable[[pa.Table, SimilarPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build_output`` to the candidate sets and verified pairs of each tile pair."""
    threshold = _as_fraction(min_similarity)
    size = col("n_shingles")
    prefix = posexplode(F.slice("shared", 1, col("probed").cast("int"))).alias(
        "at", "shingle"
    )
    postings = nodes.select("node", "tile", "n_shingles", "indexed", prefix).select(
        "shingle",
        "node",
        "tile",
        size,
        (col("at") < col("indexed")).alias("is_indexed"),
    )
    tile_stats = postings.groupBy("shingle", col("tile").alias("other_tile")).agg(
        count("*").alias("sets"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.max("is_indexed").alias("any_indexed"),
    )
    tile_pair = array_sort(array("tile", "other_tile")).alias("tiles")
    candidates = (
        postings.join(tile_stats, "shingle")
        .where((col("tile") != col("other_tile")) | (col("sets") > 1))
        .where(col("is_indexed") | col("any_indexed"))
        .where(col("largest") * threshold.denominator >= size * threshold.numerator)
        .where(size * threshold.denominator >= col("smallest") * threshold.numerator)
        .select("node", tile_pair)
        .distinct()
    )

    def compare_tiles(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("n_shingles")
        left_tile, right_tile = sets["tiles"][0].as_py()
        join_sides = sets["node" if left_tile == right_tile else "tile"].to_numpy()
        shared, offsets = flatten_list_array(sets["shared"])
        sizes = sets["n_shingles"].to_numpy()
        return build_output(
            sets, find_verified_pairs(shared, offsets, sizes, join_sides, threshold)
        )

    members = nodes.select("node", "tile", "n_shingles", "copies", "first_id", "shared")
    return (
        candidates.join(members, "node")
        .groupBy("tiles")
        .applyInArrow(compare_tiles, schema)
    )


def _as_fraction(similarity: float) -> Fraction:
    return Fraction(similarity).limit_denominator(10_000)
