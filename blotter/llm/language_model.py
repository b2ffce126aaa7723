"""Score texts with an n-gram language model of the corpus, smoothed by deleted interpolation.

As in Jelinek-Mercer smoothing, a token's probability is a mixture of a uniform distribution and
the maximum-likelihood estimates of each n-gram order. The interpolation weights depend on a
*bucket*: the length of the longest observed context, and the base-2 logarithm of its count.

To fit the weights, a holdout subset of the training texts is excluded from the counts, and
expectation-maximisation (EM) maximises its likelihood. Scoring then uses the full training counts.
The model is never collected on one machine; each block of texts looks up the counts it needs.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    from_json,
    inline,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from blotter.functions.measures import total
from blotter.llm.arrays import lengths_to_offsets, row_sums
from blotter.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Buckets,
    count_keys,
    map_blocks_with_counts,
    lookup_global_counts,
    build_word_blocks,
)
from blotter.llm.words import HASH_MULTIPLIER, TokenizedTexts
from blotter.plans.frames import union_all
from blotter.plans.workspace import stored, working_tables

ORDER = 3
HOLDOUT_ONE_IN = 10

# Each n-gram is counted over two subsets: all training texts, and those outside the EM holdout.
_COUNT_SUBSETS = ("trains", "retained")
_COUNT_BUCKETS = 64
_END_OF_TEXT = HASH_MULTIPLIER
_MAX_ITERATIONS = 100
# EM has converged when an iteration improves the per-token log-likelihood by at most this much.
_CONVERGENCE_TOLERANCE = 1e-4
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _SubsetStats(NamedTuple):
    column: int
    texts: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    deleted_one_in: int = HOLDOUT_ONE_IN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    A text's tokens are its words plus an end-of-text token, so a null or blank text has one token.
    The result has ``doc_id, held_out, n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (the training set size), ``score`` (log10 probability) and ``perplexity``.
    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.

    All out-of-vocabulary words share one token. Duplicate rows are counted and scored separately.
    With no training texts every score is 0, and with an empty EM holdout the weights stay uniform.
    """
    is_train = ~coalesce(held_out, lit(False))
    is_retained = is_train & (pmod(xxhash64("doc_id"), lit(deleted_one_in)) > 0)
    metadata = struct(
        col("doc_id").cast("long").alias("doc_id"),
        is_train.alias("trains"),
        is_retained.alias("retained"),
    )
    with working_tables(docs.sparkSession, "language-model") as store:
        blocks = store(build_word_blocks(docs, metadata, block_bytes))
        buckets = Buckets.for_blocks(blocks.count())
        # Count one order at a time so that only one n-gram shuffle is on disk at once.
        counts_by_order = [
            store(_count_ngrams(blocks, buckets, n)) for n in range(1, order + 1)
        ]
        train_stats, retained_stats = _compute_subset_stats(blocks, counts_by_order[0])
        ngram_counts = union_all(counts_by_order).drop("distinct")

        events = store(
            _build_holdout_events(blocks, ngram_counts, buckets, retained_stats, order)
        )
        weights = fit_interpolation_weights(events, order)
        scores = stored(
            _score_blocks(blocks, ngram_counts, buckets, train_stats, weights)
        )
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


def fit_interpolation_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit each bucket's interpolation weights by EM over rows of ``bucket, p0, p1, ...``.

    Each iteration runs one aggregation. Every usable mixture component gets a pseudocount of one
    token so that its weight never drops to zero.
    """
    orders = np.arange(order + 1)
    pseudocounts = (orders <= np.repeat(orders, _COUNT_BUCKETS)[:, None]).astype(float)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    log_lik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        weights_col = from_json(
            lit(json.dumps(weights.tolist())), "array<array<double>>"
        )
        terms = {
            f"p{n}": weights_col[col("bucket")][n] * col(f"p{n}")
            for n in range(order + 1)
        }
        bucket_stats = (
            events.withColumns(terms)
            .withColumn("mixed", sum(map(col, terms)))
            .groupBy("bucket")
            .agg(
                F.count("*").alias("tokens"),
                F.sum(log("mixed")).alias("likelihood"),
                array(*(F.sum(col(term) / col("mixed")) for term in terms)).alias(
                    "credit"
                ),
            )
            .collect()
        )
        expected_counts = pseudocounts.copy()
        for row in bucket_stats:
            expected_counts[row.bucket] += row.credit
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_lik = log_lik
        log_lik = sum(row.likelihood for row in bucket_stats)
        if log_lik - prev_log_lik <= _CONVERGENCE_TOLERANCE * sum(
            row.tokens for row in bucket_stats
        ):
            break
    return weights


def _append_end_tokens(words: TokenizedTexts) -> TokenizedTexts:
    codes = np.insert(
        words.codes, lengths_to_offsets(words.lengths)[1:], len(words.vocabulary)
    )
    return TokenizedTexts(
        np.append(words.vocabulary, _END_OF_TEXT), codes, words.lengths + 1
    )


def _get_subset_flags(block: Block) -> np.ndarray:
    """Return a boolean membership matrix with one row per text and one column per subset."""
    columns = [
        block.documents.field(name).to_numpy(zero_copy_only=False)
        for name in _COUNT_SUBSETS
    ]
    return np.stack(columns, axis=1)


def _count_ngrams(blocks: DataFrame, buckets: Buckets, order: int) -> DataFrame:
    def extract_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        tokens = _append_end_tokens(block.words)
        return tokens.ngrams(order), np.repeat(
            _get_subset_flags(block), tokens.lengths, axis=0
        )

    return count_keys(blocks, buckets, extract_keys).withColumn("width", lit(order))


def _compute_subset_stats(
    blocks: DataFrame, word_counts: DataFrame
) -> list[_SubsetStats]:
    texts = blocks.select(inline(arrays_zip("documents", "lengths")))
    subset_flags = [col("documents")[name] for name in _COUNT_SUBSETS]
    sizes = texts.agg(
        *(
            array(count_if(flag), total(col("lengths") + 1, flag))
            for flag in subset_flags
        )
    ).first()
    columns = range(len(_COUNT_SUBSETS))
    vocab_sizes = word_counts.agg(*(total(col("distinct")[i]) for i in columns)).first()
    return [_SubsetStats(i, *sizes[i], vocab_sizes[i]) for i in columns]


def _lookup_ngram_counts(
    tokens: TokenizedTexts,
    count_table: pa.Table,
    buckets: Buckets,
    stats: _SubsetStats,
    order: int,
) -> list[np.ndarray]:
    """Return, for each order, the count of the n-gram ending at each token."""
    return [
        lookup_global_counts(
            tokens.ngrams(n),
            count_table.filter(pc.field("width") == n),
            buckets,
            stats.column,
        )
        for n in range(1, order + 1)
    ]


def _iter_context_counts(
    tokens: TokenizedTexts, counts: list[np.ndarray], stats: _SubsetStats
) -> Iterator[np.ndarray]:
    """Yield, for each order, the count of each token's context (the preceding (n-1)-gram)."""
    yield np.full(len(tokens.codes), stats.tokens)
    for lower_order_counts in counts[:-1]:
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[lengths_to_offsets(tokens.lengths)[:-1]] = stats.texts
        yield context_counts


def _estimate_probabilities(
    tokens: TokenizedTexts, counts: list[np.ndarray], stats: _SubsetStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform and each n-gram model."""
    bucket = np.zeros(len(tokens.codes), np.int32)
    estimates = [np.full(len(bucket), 1 / (stats.vocabulary + 1))]
    for n, (count, context_count) in enumerate(
        zip(counts, _iter_context_counts(tokens, counts, stats)), 1
    ):
        bucket = np.where(
            context_count > 0, n * _COUNT_BUCKETS + np.frexp(context_count)[1], bucket
        )
        estimates.append(count / np.maximum(context_count, 1))
    return bucket, estimates


def _build_holdout_events(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    buckets: Buckets,
    stats: _SubsetStats,
    order: int,
) -> DataFrame:
    probability_cols = [f"p{n}" for n in range(order + 1)]

    def build_block_events(block: Block, count_table: pa.Table) -> pa.Table:
        tokens, (is_train, is_retained) = (
            _append_end_tokens(block.words),
            _get_subset_flags(block).T,
        )
        counts = _lookup_ngram_counts(tokens, count_table, buckets, stats, order)
        bucket, estimates = _estimate_probabilities(tokens, counts, stats)
        is_em_holdout = np.repeat(is_train & ~is_retained, tokens.lengths)
        columns = [estimate[is_em_holdout].astype(np.float32) for estimate in estimates]
        return pa.table(
            [bucket[is_em_holdout], *columns], ["bucket", *probability_cols]
        )

    schema = ", ".join(["bucket int", *(f"{name} float" for name in probability_cols)])
    return map_blocks_with_counts(blocks, ngram_counts, build_block_events, schema)


def _score_blocks(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    buckets: Buckets,
    stats: _SubsetStats,
    weights: np.ndarray,
) -> DataFrame:
    def score_block(block: Block, count_table: pa.Table) -> pa.Table:
        tokens = _append_end_tokens(block.words)
        counts = _lookup_ngram_counts(
            tokens, count_table, buckets, stats, weights.shape[1] - 1
        )
        bucket, estimates = _estimate_probabilities(tokens, counts, stats)
        interpolated = sum(
            weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        baseline = (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
        return pa.table(
            {
                "doc_id": block.documents.field("doc_id"),
                "held_out": pc.invert(block.documents.field("trains")),
                "n_tokens": tokens.lengths,
                "n_known": row_sums(counts[0] > 0, tokens.lengths),
                "train_tokens": np.full(len(tokens.lengths), stats.tokens),
                "base_score": row_sums(np.log10(baseline), tokens.lengths),
                "score": row_sums(np.log10(interpolated), tokens.lengths),
            }
        )

    return map_blocks_with_counts(blocks, ngram_counts, score_block, _SCORE_SCHEMA)
