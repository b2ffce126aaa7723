from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from blotter.llm import blocks
from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.blocks import (
    Buckets,
    count_keys,
    map_blocks_with_counts,
    lookup_global_counts,
    build_word_blocks,
)
from blotter.llm.jaccard import find_jaccard_components
from blotter.llm.language_model import score_texts
from blotter.plans.workspace import stored
from tests.helpers import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

TEXTS = [
    *(apply_random_edits(generate_text(seed // 2, 150), seed, 2) for seed in range(60)),
    "a " * 900,
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "buckets", [Buckets(7, 1), Buckets(4, 2), Buckets(3, 3)], ids=str
)
def test_word_counts_are_correct_for_any_number_of_levels(spark, buckets):
    def extract_keys(block):
        is_even = (
            block.documents.field("doc_id").to_numpy().repeat(block.words.lengths) % 2
            == 0
        )
        return block.words.ngrams(1), np.column_stack([np.ones_like(is_even), is_even])

    def lookup_even_doc_counts(block, counts):
        totals = lookup_global_counts(block.words.ngrams(1), counts, buckets, tally=1)
        totals = pa.ListArray.from_arrays(
            lengths_to_offsets(block.words.lengths), totals
        )
        return pa.table({"doc_id": block.documents.field("doc_id"), "totals": totals})

    docs = documents(spark, enumerate(TEXTS))
    blocks_df = stored(build_word_blocks(docs, struct("doc_id"), block_bytes=2000))
    counts_df = stored(count_keys(blocks_df, buckets, extract_keys))
    result_df = map_blocks_with_counts(
        blocks_df, counts_df, lookup_even_doc_counts, "doc_id long, totals array<long>"
    )

    words = [(text or "").encode().lower().split() for text in TEXTS]
    all_counts, even_counts = (
        Counter(sum(subset, [])) for subset in (words, words[::2])
    )
    assert dict(result_df.collect()) == {
        doc_id: [even_counts[w] for w in doc_words]
        for doc_id, doc_words in enumerate(words)
    }
    distinct_counts_df = counts_df.agg(*(F.sum(col("distinct")[i]) for i in (0, 1)))
    assert rows(distinct_counts_df) == [(len(all_counts), len(even_counts))]


def test_multi_level_results_match_single_level(spark, monkeypatch):
    def run_operators():
        docs = documents(spark, enumerate(TEXTS)).repartition(4, "doc_id")
        return rows(find_jaccard_components(docs)), rows(
            score_texts(docs, col("doc_id") % 7 == 0)
        )

    single_level_results = run_operators()
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 2)
    for actual, expected in zip(run_operators(), single_level_results):
        assert_same_rows(actual, expected, tolerance=1e-9)


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, (1, 1)), (8192, (8192, 1)), (8193, (91, 2)), (2 * 10**7, (4473, 2))],
)
def test_fan_out_is_bounded(count, expected):
    assert Buckets.for_blocks(count) == expected
