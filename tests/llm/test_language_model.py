import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from blotter.llm import queries
from blotter.llm.language_model import score_texts
from tests.helpers import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

START, END = "start", "end"


def extract_trigrams(text):
    tokens = [START, START, *(text or "").encode().lower().split(), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class NgramCounts:
    def __init__(self, texts):
        ngrams = [
            trigram[-n:]
            for text in texts
            for trigram in extract_trigrams(text)
            for n in (1, 2, 3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, trigram):
        ngrams = [trigram[-n:] for n in (1, 2, 3) if self.contexts[trigram[-n:-1]]]
        bucket = len(ngrams), self.contexts[ngrams[-1][:-1]].bit_length()
        mle_probs = [self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams]
        return bucket, [1 / (self.vocabulary + 1), *mle_probs]


def mixture_terms(weights, bucket, estimates):
    uniform_weights = [1 / len(estimates)] * len(estimates)
    return [
        weight * estimate
        for weight, estimate in zip(weights.get(bucket, uniform_weights), estimates)
    ]


def expectation_maximisation(observations):
    weights, log_likelihood = {}, -math.inf
    while True:
        expected_counts = defaultdict(Counter)
        prev_log_likelihood = log_likelihood
        log_likelihood = 0
        for bucket, estimates in observations:
            terms = mixture_terms(weights, bucket, estimates)
            log_likelihood += math.log(sum(terms))
            expected_counts[bucket].update(
                {i: term / sum(terms) for i, term in enumerate(terms)}
            )
        for bucket, counts in expected_counts.items():
            weights[bucket] = [
                (count + 1) / (counts.total() + len(counts))
                for count in counts.values()
            ]
        if log_likelihood - prev_log_likelihood <= 1e-4 * len(observations):
            return weights


def test_scores_match_python_reference_model(spark, many_partitions):
    texts = [
        apply_random_edits(generate_text(seed % 25, 80, 300), seed, 20)
        for seed in range(150)
    ]
    corpus = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 700]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    docs = documents(spark, corpus, ["about", "held_out", "score", "block"])
    is_validation = dict(
        rows(docs.select("doc_id", pmod(xxhash64("doc_id"), lit(4)) == 0))
    )
    is_held_out = {
        doc_id: doc_id is not None and doc_id % 7 == 2 for doc_id, _ in corpus
    }
    training_docs = [
        (doc_id, text) for doc_id, text in corpus if not is_held_out[doc_id]
    ]

    retained_counts = NgramCounts(
        text for doc_id, text in training_docs if not is_validation[doc_id]
    )
    weights = expectation_maximisation(
        [
            retained_counts.estimates(trigram)
            for doc_id, text in training_docs
            if is_validation[doc_id]
            for trigram in extract_trigrams(text)
        ]
    )
    counts = NgramCounts(text for _, text in training_docs)
    expected = []
    for doc_id, text in corpus:
        unigram_counts, total_tokens = [
            counts.grams[trigram[-1:]] for trigram in extract_trigrams(text)
        ], counts.contexts[()]
        base_score = sum(
            math.log10((n + 1) / (total_tokens + counts.vocabulary + 1))
            for n in unigram_counts
        )
        score = sum(
            math.log10(sum(mixture_terms(weights, *counts.estimates(trigram))))
            for trigram in extract_trigrams(text)
        )
        num_known = sum(n > 0 for n in unigram_counts)
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                len(unigram_counts),
                num_known,
                total_tokens,
                base_score,
                score,
            )
        )

    scores = score_texts(
        docs, col("doc_id") % 7 == 2, deleted_one_in=4, block_bytes=9000
    )
    assert_same_rows(rows(scores.drop("perplexity")), expected, tolerance=1e-6)


def test_text_probabilities_sum_to_one(spark):
    training_texts = ["a", "a", "", "a a", "", "a", ""] * 9
    bit_strings = (format(n, "b")[1:] for n in range(1, 2**13))
    possible_texts = [
        " ".join(bits).replace("0", "a").replace("1", "unknown") for bits in bit_strings
    ]
    docs = documents(spark, enumerate(training_texts + possible_texts))
    scores = score_texts(docs, col("doc_id") >= len(training_texts), deleted_one_in=2)
    probability_mass = sum(10**row.score for row in scores.filter("held_out").collect())
    assert 0.99 < probability_mass <= 1


def test_model_beats_unigram_baseline_on_held_out_documents(spark, tiny_dir):
    scores = queries.language_model_scores(spark, tiny_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in scores
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


@pytest.mark.parametrize("corpus", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, corpus):
    scores = score_texts(documents(spark, corpus), lit(True))
    assert rows(scores.select("n_known", "base_score", "score")) == [(0, 0, 0)] * len(
        corpus
    )
