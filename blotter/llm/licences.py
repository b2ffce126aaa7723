"""Detect licence notices in documents at the paragraph level.

Logistic regression on binary word n-gram features predicts the licence family. It is trained on
noisy copies of the templates embedded in corpus paragraphs, with an ``unknown`` class for all other
text. Held-out examples calibrate its confidence and the odds of that class. A prediction is
*confirmed* if the paragraph also contains most of the bigrams of one of the family's templates.

A paragraph ends at a blank line, or at a line break after the end of a sentence.
"""

import itertools
import random
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from blotter.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    row_sums,
)
from blotter.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from blotter.llm.linear import (
    Sparse,
    build_count_matrix,
    fit_logistic,
    log_loss,
    softmax,
)
from blotter.llm.samples import bounded_sample
from blotter.llm.words import TokenizedTexts, make_text_udf, plain_words

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2000
EXAMPLES_PER_FAMILY = 200
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

_PARAGRAPH_BREAK_PATTERN = r"""\n(?:(?<=[.!?:]["')\r ]{0,3}\n)\s*|\s*\n)"""
_L2_PENALTY = 0.1
_HOLDOUT_ONE_IN = 5
_WORD_DROPOUT_RATE = 0.05
_FINDINGS_SCHEMA = "array<struct<paragraph long, family string, probability double, similarity double>>"


class LicenceModel(NamedTuple):
    """A calibrated licence classifier, with bigram features normalised per template."""

    families: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    template_families: np.ndarray
    template_pairs: Sparse

    def classify(
        self, paragraphs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each paragraph's predicted family, its probability and best template similarity."""
        features = _ngram_presence_features(plain_words(paragraphs), self.ngrams)
        probabilities = softmax(features.times(self.weights) + self.intercepts)
        family = probabilities.argmax(axis=1)
        similarity = np.zeros(len(paragraphs))
        offsets = np.searchsorted(features.rows, np.arange(len(paragraphs) + 1))
        for i in np.flatnonzero(family):
            feature_vector = np.zeros((len(self.ngrams), 1))
            feature_vector[features.columns[offsets[i] : offsets[i + 1]]] = 1
            containment = self.template_pairs.times(feature_vector)
            similarity[i] = containment[self.template_families == family[i]].max()
        return family, probabilities.max(axis=1), similarity.round(6)


def sample_background_paragraphs(
    docs: DataFrame, max_docs: int = BACKGROUND_PARAGRAPHS
) -> list[str]:
    """Sample up to ``max_docs`` documents and one paragraph from each, deterministically by hash."""
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), xxhash64("doc_id", "text"), max_docs
    )
    paragraphs = split(_unwrap_paragraphs(make_valid_utf8("text")), "\n")
    paragraph = get(paragraphs, pmod(F.hash("text"), size(paragraphs)))
    return [row[0] for row in sampled_docs.select(paragraph).collect() if row[0]]


def train_licence_model(
    background: Sequence[str],
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    examples_per_family: int = EXAMPLES_PER_FAMILY,
) -> LicenceModel:
    """Fit and calibrate the model on ``(family, notice)`` pairs.

    ``background`` paragraphs are labelled ``unknown``; those that resemble a template are dropped.
    """
    families = (UNKNOWN, *dict.fromkeys(family for family, _ in templates))
    template_families = np.array([families.index(family) for family, _ in templates])
    notices = plain_words(pa.array([notice for _, notice in templates]))
    ngrams = pd.unique(np.concatenate([notices.ngrams(n) for n in (1, 2, 3)]))
    bigrams = _bigram_features(notices, ngrams)

    dense_bigrams = np.zeros(bigrams.shape)
    dense_bigrams[bigrams.rows, bigrams.columns] = bigrams.values
    background_features = _ngram_presence_features(
        plain_words(pa.array(background, pa.string())), ngrams
    )
    similarity = background_features.times(dense_bigrams.T)
    negatives = list(
        itertools.compress(background, similarity.max(axis=1) < MIN_SIMILARITY)
    )
    examples = _generate_examples(templates, families, negatives, examples_per_family)

    def encode_examples(subset: list[tuple[int, str]]) -> tuple[Sparse, np.ndarray]:
        labels, texts = zip(*subset)
        return _ngram_presence_features(plain_words(pa.array(texts)), ngrams), np.array(
            labels
        )

    holdout_size = len(examples) // _HOLDOUT_ONE_IN
    weights, intercepts = fit_logistic(
        *encode_examples(examples[holdout_size:]), len(families), _L2_PENALTY
    )
    features, labels = encode_examples(examples[:holdout_size])
    scale, shift = _fit_calibration(features.times(weights) + intercepts, labels)
    calibrated_params = scale * weights, scale * intercepts + shift
    return LicenceModel(
        families, ngrams, *calibrated_params, template_families, bigrams
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``licence``, confirmed ``families`` and ``findings``.

    A finding is a paragraph (zero-indexed) assigned to a family with at least ``min_probability``.
    ``licence`` is the most probable confirmed family, with ties going to the name that sorts last,
    or ``unknown`` if there is none, as for null or empty text. Rows are not deduplicated.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        paragraphs = pc.split_pattern(texts.fill_null(""), "\n")
        paragraph_counts = pc.list_value_length(paragraphs).to_numpy()
        family, probability, similarity = model.classify(paragraphs.flatten())
        is_finding = (family > 0) & (probability >= min_probability)
        findings = {
            "paragraph": concat_ranges(0, paragraph_counts)[is_finding],
            "family": pa.array(model.families).take(family[is_finding]),
            "probability": probability[is_finding],
            "similarity": similarity[is_finding],
        }
        offsets = lengths_to_offsets(row_sums(is_finding, paragraph_counts))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(findings).to_struct_array()
        )

    findings = transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed", finding.similarity >= min_similarity
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    best_match = array_max(
        transform(
            confirmed,
            lambda finding: struct(finding.probability, finding.family.alias("name")),
        )
    )
    return (
        docs.select(
            "doc_id",
            make_text_udf(scan_batch, _FINDINGS_SCHEMA)(
                _unwrap_paragraphs("text")
            ).alias("findings"),
        )
        .withColumn("findings", findings)
        .select(
            "doc_id",
            coalesce(best_match["name"], lit(UNKNOWN)).alias("licence"),
            array_sort(array_distinct(confirmed.family)).alias("families"),
            "findings",
        )
    )


def _unwrap_paragraphs(text: Column | str) -> Column:
    """Join wrapped lines so that each paragraph is on one line."""
    paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
    unwrapped = transform(
        paragraphs, lambda paragraph: replace(paragraph, lit("\n"), lit(" "))
    )
    return array_join(unwrapped, "\n")


def _ngram_presence_features(words: TokenizedTexts, ngrams: np.ndarray) -> Sparse:
    """Build a binary matrix of the known unigrams, bigrams and trigrams in each text."""
    columns = np.full((len(words.codes), 3), -1)
    columns[:, 0] = lookup_indices(ngrams, words.vocabulary)[words.codes]
    for n in (2, 3):
        # An n-gram can only be in the vocabulary if its (n-1)-gram suffix is.
        has_known_suffix = columns[:, n - 2] >= 0
        columns[has_known_suffix, n - 1] = lookup_indices(
            ngrams, words.ngrams(n)[has_known_suffix]
        )
    counts = build_count_matrix(columns.ravel(), 3 * words.lengths, len(ngrams))
    return counts._replace(values=np.ones(len(counts.rows)))


def _bigram_features(words: TokenizedTexts, ngrams: np.ndarray) -> Sparse:
    columns = np.where(
        concat_ranges(0, words.lengths) > 0, lookup_indices(ngrams, words.ngrams(2)), -1
    )
    bigrams = build_count_matrix(columns, words.lengths, len(ngrams))
    return bigrams._replace(values=1 / np.bincount(bigrams.rows)[bigrams.rows])


def _generate_examples(
    templates: Sequence[tuple[str, str]],
    families: Sequence[str],
    negatives: list[str],
    examples_per_family: int,
) -> list[tuple[int, str]]:
    """Generate shuffled ``(label, paragraph)`` examples from augmented notices and negatives."""
    rng = random.Random(0)

    def augment(notice: str) -> str:
        words = notice.split()
        dropped_indices = rng.sample(
            range(len(words)), round(len(words) * _WORD_DROPOUT_RATE)
        )
        context = [
            rng.choice(negatives) if negatives and rng.random() < 0.3 else ""
            for _ in "ab"
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in dropped_indices
        ]
        return " ".join([context[0], *remaining_words, context[1]])

    examples = [(0, paragraph) for paragraph in ["", *negatives]]
    for label, family in enumerate(families):
        notices = (
            [notice for name, notice in templates if name == family]
            if label
            else HARD_NEGATIVES
        )
        examples += [
            (label, augment(notices[i % len(notices)]))
            for i in range(examples_per_family)
        ]
    # Add random words from notices as negatives, since isolated keywords do not declare a licence.
    for words in (
        notice.split()
        for _, notice in rng.choices(templates, k=2 * examples_per_family)
    ):
        examples.append((0, " x ".join(rng.sample(words, min(len(words), 3) - 1))))
    rng.shuffle(examples)
    return examples


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and shift (relative to ``unknown``) that minimise log loss.

    Labels are smoothed as in Platt scaling; otherwise perfectly separable examples would push the
    scale towards infinity.
    """
    smoothing = 1 / (len(labels) + 2)

    def loss(params: tuple[float, float]) -> float:
        probabilities = softmax(params[0] * logits + params[1])
        smoothing_loss = -np.log(probabilities + np.finfo(float).tiny).sum()
        return log_loss(probabilities, labels) + smoothing * smoothing_loss

    return min(
        itertools.product(np.geomspace(0.25, 4, 13), np.linspace(-4, 4, 17)), key=loss
    )
