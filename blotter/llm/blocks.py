"""Corpus-wide n-gram counting, with lookup of the global counts for each text's n-grams.

Shuffling one row per n-gram would move ten times the corpus size. Instead, texts are grouped into
*blocks* of about a million words. Each block pre-aggregates its n-grams and partitions the distinct
keys into *buckets*, sending one packed request row per bucket. Each bucket sums the counts and
responds with only the totals, in request order. An n-gram therefore costs one entry per block,
regardless of its frequency.

There are about as many buckets as blocks. With millions of blocks, an all-to-all exchange would put
a single n-gram in each row, and a hot key would send millions of rows to its bucket. Above
``MAX_FAN_OUT`` blocks, counting therefore uses tree aggregation: a bucket merges the requests from
several blocks and forwards them to the next level. Two levels are enough for 300 TB.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from blotter.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    slice_by_bytes,
)
from blotter.llm.words import TokenizedTexts, tokenize_on_whitespace

BLOCK_BYTES = 5 * 1024 * 1024
MAX_FAN_OUT = 8192

# Counts are encoded as one byte. This sentinel means the count is in the "large" column instead.
_COUNT_OVERFLOW_MARKER = 255
_REQUEST_SCHEMA = "block long, bucket long, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = (
    "block long, bucket long, distinct array<long>, small binary, large binary"
)


class Block(NamedTuple):
    """A batch of tokenized texts, with one identifying metadata struct per text."""

    documents: pa.StructArray
    words: TokenizedTexts


class Buckets(NamedTuple):
    """Aggregation tree shape: the fan-out of each block or bucket, and the number of levels.

    A bucket id has ``levels`` digits in base ``fan_out``. Each level replaces one digit of the
    sender's id with the key's digit, so all counts for a key reach the same final-level bucket.
    """

    fan_out: int
    levels: int

    @classmethod
    def for_blocks(cls, num_blocks: int) -> "Buckets":
        """Return the shallowest tree in which a bucket is about the size of a block."""
        levels = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= num_blocks)
        return cls(max(math.ceil(num_blocks ** (1 / levels)), 1), levels)


def build_word_blocks(
    docs: DataFrame, metadata: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize the ``text`` column into one row per block, with each text's ``metadata`` struct.

    Blocks depend on the order in which rows are read, so materialize them before use.
    """
    rows = docs.select(metadata.alias("about"), "text")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], block_bytes):
                words = tokenize_on_whitespace(batch["text"][row_slice])
                offsets = [0, len(words.lengths)]
                yield pa.record_batch(
                    {
                        "documents": pa.ListArray.from_arrays(
                            offsets, batch["about"][row_slice]
                        ),
                        "lengths": pa.ListArray.from_arrays(offsets, words.lengths),
                        "vocabulary": [words.vocabulary.tobytes()],
                        "codes": [_compress_codes(words.codes)],
                    }
                )

    meta_type = rows.schema["about"].dataType.simpleString()
    schema = f"documents array<{meta_type}>, lengths array<long>, vocabulary binary, codes binary"
    return rows.mapInArrow(encode_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def count_keys(
    blocks: DataFrame,
    buckets: Buckets,
    key_func: Callable[[Block], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Count 64-bit keys across all blocks and return responses for :func:`lookup_global_counts`.

    ``key_func`` returns a block's keys and a boolean matrix with one column per tally (an
    independent counter), marking the occurrences it includes. Summing the ``distinct`` arrays gives
    the number of distinct keys in each tally.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield _build_requests(
                row["block"][0].as_py(), *key_func(_decode_block(row)), buckets, 0
            )

    return _resolve_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), buckets, 0
    )


def map_blocks_with_counts(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with their count responses and apply ``func`` to each pair."""

    def apply(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(_decode_block(block), block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def lookup_global_counts(
    keys: np.ndarray, responses: pa.Table, buckets: Buckets, tally: int = 0
) -> np.ndarray:
    """Return the corpus-wide count of each key that a block passed to :func:`count_keys`."""
    return (
        _lookup_level_counts(keys, responses, buckets, 0, tally)
        if len(keys)
        else np.zeros(0, np.int64)
    )


def _resolve_requests(requests: DataFrame, buckets: Buckets, level: int) -> DataFrame:
    """Compute the responses for one level of buckets, recursing until the final level."""

    def aggregate_counts(group: pa.Table) -> pa.Table:
        keys, offsets = flatten_binary_array(group["keys"], np.uint64)
        codes, _ = pd.factorize(keys)
        totals = _sum_by_code(codes, _decode_counts(group).reshape(len(keys), -1))
        return _build_responses(
            group, totals[codes], offsets, np.count_nonzero(totals, axis=0)
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        keys, _ = flatten_binary_array(group["keys"], np.uint64)
        counts = _decode_counts(group).reshape(len(keys), -1)
        return pa.table(
            _build_requests(
                group["bucket"][0].as_py(), keys, counts, buckets, level + 1
            )
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        keys, offsets = flatten_binary_array(group["keys"], np.uint64)
        totals = _lookup_level_counts(keys, responses, buckets, level + 1, slice(None))
        distinct_counts = flatten_list_array(responses["distinct"])[0].reshape(
            -1, totals.shape[1]
        )
        return _build_responses(group, totals, offsets, distinct_counts.sum(axis=0))

    by_bucket = requests.groupBy("bucket")
    if level + 1 == buckets.levels:
        return by_bucket.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
    next_responses = _resolve_requests(
        by_bucket.applyInArrow(forward_requests, _REQUEST_SCHEMA), buckets, level + 1
    )
    return by_bucket.cogroup(next_responses.groupBy("block")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, buckets: Buckets, level: int
) -> pa.RecordBatch:
    """Build one request row per target bucket. The sender is a block or a previous-level bucket."""
    codes, unique_keys, order, digits = _partition_keys(keys, buckets, level)
    target_digits, starts = np.unique(digits, return_index=True)
    offsets = np.append(starts, len(digits))
    stride = buckets.fan_out**level
    # Block ids are sparse, so hash them to distribute them evenly across bucket ids.
    sender_hash = xxhash.xxh3_64_intdigest(sender_id.to_bytes(8, "little"))
    base_id = sender_id if level else sender_hash % buckets.fan_out**buckets.levels
    return pa.record_batch(
        {
            "block": np.full(len(target_digits), sender_id, np.int64),
            "bucket": base_id
            + (target_digits.astype(np.int64) - base_id // stride % buckets.fan_out)
            * stride,
            "keys": to_binary_array(unique_keys[order], offsets),
            **_encode_counts(_sum_by_code(codes, counts)[order], offsets),
        }
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, distinct: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "distinct": [distinct.tolist()] + [None] * (len(requests) - 1),
            **_encode_counts(totals, offsets),
        }
    )


def _lookup_level_counts(
    keys: np.ndarray,
    responses: pa.Table,
    buckets: Buckets,
    level: int,
    tallies: int | slice,
) -> np.ndarray:
    codes, unique_keys, order, _ = _partition_keys(keys, buckets, level)
    counts = _decode_counts(responses.sort_by("bucket")).reshape(len(unique_keys), -1)[
        :, tallies
    ]
    totals = np.empty(counts.shape, np.int64)
    totals[order] = counts
    return totals[codes]


def _partition_keys(
    keys: np.ndarray, buckets: Buckets, level: int
) -> tuple[np.ndarray, ...]:
    codes, unique_keys = pd.factorize(keys)
    digits = (
        unique_keys // np.uint64(buckets.fan_out**level) % np.uint64(buckets.fan_out)
    )
    digits = digits.astype(np.min_scalar_type(buckets.fan_out))
    order = np.argsort(digits, kind="stable")
    return codes, unique_keys, order, digits[order]


def _sum_by_code(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(codes, tally) for tally in counts.T], axis=1).astype(
        np.int64
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    overflow_offsets = np.searchsorted(overflow_indices, offsets * counts.shape[1])
    return {
        "small": to_binary_array(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            counts.reshape(-1)[overflow_indices], overflow_offsets
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = flatten_binary_array(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = flatten_binary_array(
        rows["large"], np.int64
    )[0]
    return counts


def _compress_codes(codes: np.ndarray) -> bytes:
    """Byte-shuffle and compress the codes. Shuffling greatly improves the compression ratio."""
    return zstandard.compress(
        codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decode_block(row: pa.Table | pa.RecordBatch) -> Block:
    byte_planes = np.frombuffer(zstandard.decompress(row["codes"][0].as_py()), np.uint8)
    codes = np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<i4")
    vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
    lengths = row["lengths"][0].values.to_numpy()
    return Block(row["documents"][0].values, TokenizedTexts(vocabulary, codes, lengths))
