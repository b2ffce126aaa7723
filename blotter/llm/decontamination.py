"""Detect benchmark contamination in documents, including fragmented and reordered matches.

Overlap is measured with Wise's greedy string tiling: the longest common word sequences are marked
first, no word is marked twice, and an item counts as leaked if the tiles cover enough of it.

1. A *seed* is an n-gram of ``min_match`` words. A size-capped Bloom filter of the benchmark's seeds
   reduces each document to the few words that may belong to a shared seed.
2. Those seeds are joined with the benchmark's to find candidate pairs with enough shared seeds.
3. Each candidate pair is tiled using rolling Karp-Rabin hashes.

Words are alphanumeric sequences, and matching ignores case, punctuation and line breaks.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from blotter.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from blotter.llm.documents import document_key, with_document_key
from blotter.llm.words import HASH_MULTIPLIER, make_text_udf, plain_words
from blotter.plans.workspace import Store, stored, working_tables

MIN_MATCH = 4
MIN_COVERAGE = 0.5
MIN_WORDS = 10

# Seeds in more items than this are common phrases, joined only when needed to avoid missing a leak.
_COMMON_SEED_ITEM_THRESHOLD = 8
_BLOOM_BITS_PER_SEED = 512
_MAX_BLOOM_BITS = 2**29
_BLOOM_NUM_HASHES = 2
_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"


class Tile(NamedTuple):
    """A matching word sequence, with its start positions in a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return one row per ``document`` and leaked ``item_id``, with ``coverage`` and ``tiles``.

    Tiles must cover at least ``min_coverage`` of the item and at least ``min_words`` words (or the
    whole item, if shorter). Texts and items that are null or shorter than ``min_match`` words never
    match. Duplicate rows count once.
    """
    item_length = size("item_words")
    required_words = greatest(
        ceil(item_length * min_coverage), least(item_length, lit(min_words))
    )
    with working_tables(docs.sparkSession, "decontamination") as store:
        items = store(
            benchmark.select("item_id", "text")
            .distinct()
            .select("item_id", _extract_candidate_seeds(min_match).alias("found"))
            .select("item_id", col("found.words").alias("item_words"), "found.seeds")
            .withColumns(
                {"item": monotonically_increasing_id(), "needed": required_words}
            )
        )
        candidate_seeds = _extract_candidate_seeds(
            min_match, _build_seed_bloom_filter(items)
        )
        candidate_docs = store(
            docs.select(document_key(), candidate_seeds.alias("found"))
            .select("document", "found.*")
            .filter(size("seeds") > 0)
            .dropDuplicates(["document"])
        )
        candidate_pairs = (
            candidate_docs.select(
                "document", explode(array_distinct("seeds")).alias("seed")
            )
            .join(store(_select_join_seeds(items, min_match, store)), "seed")
            .groupBy("document", "item", "needed_seeds")
            .agg(F.sum("occurrences").alias("shared_seeds"))
            .filter(col("shared_seeds") >= col("needed_seeds"))
        )
        covered_words = aggregate(
            "tiles.length", lit(0).cast("long"), lambda acc, x: acc + x
        )
        return stored(
            candidate_pairs.join(items.drop("seeds"), "item")
            .join(candidate_docs.drop("seeds"), "document")
            .withColumn("tiles", _compute_tiles(min_match))
            .filter(covered_words >= col("needed"))
            .select(
                "document",
                "item_id",
                (covered_words / item_length).alias("coverage"),
                "tiles",
            )
        )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag and leaked item count from :func:`find_leaks` output.

    Includes the highest-coverage item with its coverage and tiles, breaking ties by smallest id.
    """
    leak = struct("item_id", "coverage", "tiles")
    leak_summary = leaks.groupBy("document").agg(
        count("*").alias("n_items"),
        min_by(leak, struct(-col("coverage"), "item_id")).alias("leak"),
    )
    return (
        docs.select(document_key())
        .join(stored(leak_summary), "document", "left")
        .select(
            "document.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "leak.*",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all input columns."""
    return with_document_key(docs).join(leaks, "document", "anti").select("row.*")


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two arrays of word hashes, breaking length ties by earliest position in the item.

    Each pass halves the search length and finds the maximal matches of at least that length.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = 2 * max(min(len(item), len(text)), min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        heap = sorted(
            _find_maximal_matches(
                item, text, item_unmarked, text_unmarked, search_length
            )
        )
        while heap:
            neg_len, item_pos, text_pos = heapq.heappop(heap)
            spans = (
                item_unmarked[item_pos : item_pos - neg_len],
                text_unmarked[text_pos : text_pos - neg_len],
            )
            is_unmarked = spans[0] & spans[1]
            if is_unmarked.all():
                spans[0][:] = spans[1][:] = False
                tiles.append(Tile(item_pos, text_pos, -neg_len))
                continue
            # The match overlaps an existing tile, so requeue unmarked segments that are long enough.
            boundaries = np.flatnonzero(
                np.diff(is_unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(boundaries[::2], boundaries[1::2]):
                if stop - start >= search_length:
                    heapq.heappush(
                        heap, (start - stop, item_pos + start, text_pos + start)
                    )
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) for unmarked matches of at least ``search_length``."""

    def is_match(item_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return in_bounds and item_unmarked[item_pos] & text_unmarked[text_pos] & (
            item[item_pos] == text[text_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_pos, window_hash in _rolling_hashes(item, item_unmarked, search_length):
        starts_by_hash[window_hash].append(item_pos)
    for text_pos, window_hash in (
        _rolling_hashes(text, text_unmarked, search_length) if starts_by_hash else ()
    ):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if not is_match(item_pos - 1, text_pos - 1):
                length = 0
                while is_match(item_pos + length, text_pos + length):
                    length += 1
                if length >= search_length:
                    yield -length, item_pos, text_pos


def _rolling_hashes(
    words: np.ndarray, is_unmarked: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Return the start and Karp-Rabin hash of each unmarked window, computed from prefix sums."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    prefix_sums = np.insert(
        np.cumsum(words * np.cumprod(np.full(len(words), inverse))), 0, 0
    )
    unmarked_cumsum = lengths_to_offsets(is_unmarked)
    starts = np.flatnonzero(unmarked_cumsum[width:] - unmarked_cumsum[:-width] == width)
    powers = np.cumprod(np.full(len(words), HASH_MULTIPLIER))[starts]
    return zip(
        starts.tolist(),
        ((prefix_sums[starts + width] - prefix_sums[starts]) * powers).tolist(),
    )


def _compute_tiles(min_match: int) -> Column:
    def tile_batch(items: pa.Array, texts: pa.Array, positions: pa.Array) -> pa.Array:
        results = []
        for row in zip(items, texts, positions):
            item, text, position = (scalar.values.to_numpy() for scalar in row)
            # Insert a non-matching sentinel for each filtered-out span so tiles cannot cross it.
            gaps = np.flatnonzero(np.diff(position) > 1) + 1
            text, position = (
                np.insert(text, gaps, 0),
                np.insert(position, gaps, -1).tolist(),
            )
            tiles = greedy_string_tiling(
                item.view(np.uint64), text.view(np.uint64), min_match
            )
            results.append(
                sorted(t._replace(doc_start=position[t.doc_start]) for t in tiles)
            )
        return pa.array(
            results, pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        )

    return arrow_udf(tile_batch, _TILES_SCHEMA).asNondeterministic()(
        "item_words", "words", "positions"
    )


def _build_seed_bloom_filter(items: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the items' seeds, capped at 64 MB.

    Saturating the filter only increases the false positive rate.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    num_bits = min(
        2 ** ((seeds.count() + 1) * _BLOOM_BITS_PER_SEED).bit_length(), _MAX_BLOOM_BITS
    )
    probes = (
        shiftrightunsigned("seed", 32 * probe) for probe in range(_BLOOM_NUM_HASHES)
    )
    bitmasks = (
        seeds.select(
            explode(array(*(p.bitwiseAND(num_bits - 1) for p in probes))).alias("bit")
        )
        .groupBy(expr("int(bit div 64)").alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["mask"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _extract_candidate_seeds(
    min_match: int, bloom_filter: Broadcast | None = None
) -> Column:
    """Extract ``seeds`` that pass the optional filter, with their ``words`` and ``positions``."""

    def extract_seeds(texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        positions = concat_ranges(0, words.lengths)
        seeds = words.ngrams(min_match)
        ends = np.flatnonzero(positions >= min_match - 1)
        for probe in range(_BLOOM_NUM_HASHES if bloom_filter else 0):
            bit = seeds[ends] >> 32 * probe & 64 * len(bloom_filter.value) - 1
            ends = ends[bloom_filter.value[bit >> 6] >> (bit & 63) & 1 == 1]
        in_seed = np.zeros(len(seeds), bool)
        in_seed[ends[:, None] - np.arange(min_match)] = True

        word_offsets = lengths_to_offsets(row_sums(in_seed, words.lengths))
        columns = {
            "seeds": (
                np.searchsorted(ends, lengths_to_offsets(words.lengths)),
                seeds[ends],
            ),
            "words": (word_offsets, words.vocabulary[words.codes[in_seed]]),
            "positions": (word_offsets, positions[in_seed]),
        }
        arrays = [
            pa.ListArray.from_arrays(offsets, values.view(np.int64))
            for offsets, values in columns.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(columns))

    fields = "seeds: array<long>, words: array<long>, positions: array<long>"
    return make_text_udf(extract_seeds, f"struct<{fields}>")("text")


def _select_join_seeds(items: DataFrame, min_match: int, store: Store) -> DataFrame:
    """Select each item's join seeds and the number of seed occurrences a document must share.

    Tiles covering n words contain at least k = ceil(n / min_match) seeds. Up to k - 1 occurrences of
    an item's common seeds can therefore be pruned, most frequent first, without missing a leak.
    """
    required_seeds = ceil(col("needed") / min_match).alias("needed_seeds")
    seeds = (
        items.select("item", required_seeds, explode("seeds").alias("seed"))
        .groupBy("item", "needed_seeds", "seed")
        .agg(count("*").alias("occurrences"))
    )
    common_seeds = store(
        seeds.groupBy("seed").count().filter(col("count") > _COMMON_SEED_ITEM_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    running_total = F.sum("occurrences").over(
        item_window.orderBy(desc("count"), "seed")
    )
    pruned_count = when(
        col("count").isNotNull() & (running_total < col("needed_seeds")), running_total
    )
    adjusted_threshold = col("needed_seeds") - zeroifnull(
        F.max("spared").over(item_window)
    )
    return (
        seeds.join(common_seeds, "seed", "left")
        .withColumn("spared", pruned_count)
        .withColumn("needed_seeds", adjusted_threshold)
        .filter(col("spared").isNull())
        .select("seed", "item", "occurrences", "needed_seeds")
    )
