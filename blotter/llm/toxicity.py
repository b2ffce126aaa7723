"""Per-category toxicity scoring with a chain of linear classifiers.

Each category's logistic regression takes a text's words and word stems as features, along with the
probabilities of the preceding categories (Read et al., "Classifier chains for multi-label
classification"). Training uses out-of-fold probabilities, so later models learn how reliable
earlier ones are on unseen texts rather than on their own training data.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from blotter.functions.measures import place, total
from blotter.functions.names import quote_identifier
from blotter.llm.arrays import (
    flatten_list_array,
    lengths_to_row_indices,
    lookup_indices,
)
from blotter.llm.linear import Sparse, build_count_matrix, fit_logistic, softmax
from blotter.llm.samples import bounded_sample
from blotter.llm.words import hash_strings, make_text_udf, plain_words
from blotter.plans.workspace import working_tables

MAX_EXAMPLES = 20_000
NUM_FOLDS = 4
MAX_WORDS = 500
# Keywords used to categorise texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "fool",
        "dumb",
        "loser",
        "clown",
        "imbecile",
    ),
    "contempt": (
        "trash",
        "garbage",
        "scum",
        "vermin",
        "worthless",
        "disgusting",
        "pathetic",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_LENGTH = 5
_L2_PENALTY = 0.01
# Minimum likelihood-ratio statistic for a word to be selected as a feature (p-value of about 0.001).
_SIGNIFICANCE_THRESHOLD = 10.8
# Minimum ratio of a word's frequency in positive texts to that in negative texts. Without it, very
# common words would reach significance in large samples despite a negligible effect size.
_MIN_LIFT = 2
# Logit for a category with no positive training examples.
_ALWAYS_NEGATIVE_LOGIT = -20.0


class ToxicityChain(NamedTuple):
    """A fitted classifier chain. Column ``c`` of the weights corresponds to category ``c``."""

    categories: tuple[str, ...]
    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each category for each text."""
        word_logits = (
            _compute_term_weights(texts, self.words).weights.times(self.word_weights)
            + self.intercepts
        )
        probabilities = np.zeros(word_logits.shape)
        for i in range(len(self.categories)):
            logits = word_logits[:, i] + probabilities @ self.chain_weights[:, i]
            probabilities[:, i] = softmax(logits[:, None])[:, 1]
        return probabilities


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts by a hash of ``doc_id``.

    Duplicate labels resolve to their maximum. Label rows that are all null or have no matching
    document are dropped.
    """
    label_cols = [quote_identifier(name) for name in categories]
    valid_labels = (
        labels.where(coalesce(*label_cols).isNotNull())
        .groupBy("doc_id")
        .agg(
            *(
                F.max(col(c).cast("int")).alias(name)
                for c, name in zip(label_cols, categories)
            )
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = bounded_sample(valid_labels, xxhash64("doc_id"), max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))


def with_weak_labels(
    examples: DataFrame,
    label_col: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Add per-category weak labels to examples that only have a binary toxicity label.

    A text is positive for a category only if it is toxic and contains one of its keywords.
    """
    is_toxic = col(quote_identifier(label_col)) > 0
    text = coalesce("text", lit(""))
    patterns = {
        name: rf"(?iu)\b(?:{'|'.join(words)})\b" for name, words in keywords.items()
    }
    return examples.withColumns(
        {
            name: (is_toxic & text.rlike(pattern)).cast("int")
            for name, pattern in patterns.items()
        }
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    num_folds: int = NUM_FOLDS,
    max_words: int = MAX_WORDS,
) -> ToxicityChain:
    """Fit the chain on the output of :func:`labelled_examples`, in the order of ``categories``.

    Feature selection runs in Spark and keeps each model's ``max_words`` most predictive words. Only
    the term weights of those words are collected to the driver. A null label excludes the text from
    that category only. Duplicate texts are assigned to the same fold.
    """
    label_exprs = (
        (col(quote_identifier(name)).cast("int") > 0).cast("int") for name in categories
    )
    # The last category feeds no later model, so it needs no out-of-fold predictions.
    specs = [
        _FitSpec(i, fold)
        for i in range(len(categories) - 1)
        for fold in range(num_folds)
    ]
    specs += [_FitSpec(i) for i in range(len(categories))]
    with working_tables(examples.sparkSession, "toxicity") as materialize:
        sample_df = materialize(
            examples.select(
                "text",
                pmod(xxhash64("text"), lit(num_folds)).alias("fold"),
                array(*(coalesce(label, lit(-1)) for label in label_exprs)).alias(
                    "labels"
                ),
                transform(
                    _term_weights_column(), lambda entry: entry.dropFields("weight")
                ).alias("words"),
            )
        )
        selected_words = _select_predictive_words(sample_df, specs, max_words)
        vocabulary = np.unique(np.concatenate(list(selected_words.values())))
        term_weights = transform(
            _term_weights_column(vocabulary), lambda entry: entry.dropFields("mentions")
        )
        features_df = sample_df.select(xxhash64("text"), "fold", "labels", term_weights)
        table = (
            features_df.toDF("order", "fold", "labels", "entries")
            .toArrow()
            .sort_by("order")
        )

    entries = pc.list_flatten(table["entries"])
    lengths = pc.list_value_length(table["entries"])
    words, weights = (column.to_numpy() for column in entries.flatten())
    shape = len(table), len(vocabulary)
    features = Sparse(
        lengths_to_row_indices(lengths.to_numpy()),
        lookup_indices(vocabulary, words),
        weights,
        shape,
    )
    labels = flatten_list_array(table["labels"])[0].reshape(-1, len(categories))

    models, out_of_fold = [], np.zeros(labels.shape)
    for spec in sorted(specs):
        is_held_out = table["fold"].to_numpy() == spec.left_out
        chain_features = out_of_fold * (np.arange(len(categories)) < spec.category)
        train_labels = np.where(is_held_out, -1, labels[:, spec.category])
        model = _fit_category_model(
            features,
            lookup_indices(vocabulary, selected_words[spec]),
            chain_features,
            train_labels,
        )
        out_of_fold[is_held_out, spec.category] = model.fitted[is_held_out]
        if spec == _FitSpec(spec.category):
            models.append(model)
    word_weights, *other_weights, _ = (np.array(field).T for field in zip(*models))
    is_used = word_weights.any(axis=1)
    return ToxicityChain(
        tuple(categories), vocabulary[is_used], word_weights[is_used], *other_weights
    )


def toxicity_probabilities(chain: ToxicityChain, text: Column | str = "text") -> Column:
    """Return a struct column of per-category probabilities. Null text is treated as empty."""

    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts).T.copy()), chain.categories
        )

    fields = ", ".join(f"{quote_identifier(name)}: double" for name in chain.categories)
    return make_text_udf(predict, f"struct<{fields}>")(text)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``*_probability`` column per category and ``is_toxic`` for each row.

    A row is toxic if the probability of the last category, which is conditioned on all the others,
    exceeds ``threshold``.
    """
    scores = col("scores")
    return docs.select("doc_id", toxicity_probabilities(chain).alias("scores")).select(
        "doc_id",
        *(scores[name].alias(f"{name}_probability") for name in chain.categories),
        (scores[chain.categories[-1]] > threshold).alias("is_toxic"),
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, keeping all columns."""
    return docs.where(toxicity_probabilities(chain)[chain.categories[-1]] <= threshold)


class _FitSpec(NamedTuple):
    category: int
    left_out: int = -1


class _CategoryModel(NamedTuple):
    word_weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float
    fitted: np.ndarray


class _TermWeights(NamedTuple):
    vocabulary: np.ndarray
    weights: Sparse
    mentions: np.ndarray


def _compute_term_weights(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> _TermWeights:
    """Compute weights for the words and stems in ``vocabulary`` (default: all terms in ``texts``).

    A weight is the square root of the count per 100 words, so text length alone does not raise the
    score. ``mentions`` is the square root of the raw count, rounded up, so a repeat within a text
    counts for less than an occurrence in another text.
    """
    tokens = plain_words(texts)
    stem_hashes = ~hash_strings(
        pc.utf8_slice_codeunits(tokens.spellings, 0, _STEM_LENGTH)
    )
    term_hashes = (
        np.column_stack([tokens.vocabulary, stem_hashes]).ravel().view(np.int64)
    )
    vocabulary = pd.unique(term_hashes) if vocabulary is None else vocabulary
    columns = (
        lookup_indices(vocabulary, term_hashes).reshape(-1, 2)[tokens.codes].ravel()
    )
    counts = build_count_matrix(columns, 2 * tokens.lengths, len(vocabulary))
    weights = np.sqrt(100 * counts.values / tokens.lengths[counts.rows])
    mentions = np.ceil(np.sqrt(counts.values)).astype(np.int32)
    return _TermWeights(vocabulary, counts._replace(values=weights), mentions)


def _term_weights_column(vocabulary: np.ndarray | None = None) -> Column:
    """Apply :func:`_compute_term_weights` to the ``text`` column.

    Each row gets an array of (``word``, ``weight``, ``mentions``) structs.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        words, weights, mentions = _compute_term_weights(texts, vocabulary)
        entries = {
            "word": words[weights.columns],
            "weight": weights.values,
            "mentions": mentions,
        }
        offsets = np.searchsorted(weights.rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(entries).to_struct_array()
        )

    return make_text_udf(
        compute_weights, "array<struct<word: long, weight: double, mentions: int>>"
    )("text")


def _fit_category_model(
    word_features: Sparse,
    selected_indices: np.ndarray,
    chain_features: np.ndarray,
    labels: np.ndarray,
) -> _CategoryModel:
    """Fit one category's model on the rows whose label is not -1, then score all rows."""
    (num_texts, num_categories), word_weights = chain_features.shape, np.zeros(
        word_features.shape[1]
    )
    if not (labels == 1).any():
        return _CategoryModel(
            word_weights,
            np.zeros(num_categories),
            _ALWAYS_NEGATIVE_LOGIT,
            np.zeros(num_texts),
        )

    columns = lookup_indices(selected_indices, np.arange(word_features.shape[1]))[
        word_features.columns
    ]
    is_selected, (rows, categories) = columns >= 0, np.nonzero(chain_features)
    features = Sparse(
        np.concatenate([word_features.rows[is_selected], rows]),
        np.concatenate([num_categories + columns[is_selected], categories]),
        np.concatenate(
            [word_features.values[is_selected], chain_features[rows, categories]]
        ),
        (num_texts, num_categories + len(selected_indices)),
    )
    is_labelled = labels >= 0
    is_train_entry = is_labelled[features.rows]
    train_row_indices = np.cumsum(is_labelled) - 1
    train_features = Sparse(
        train_row_indices[features.rows[is_train_entry]],
        features.columns[is_train_entry],
        features.values[is_train_entry],
        (is_labelled.sum(), features.shape[1]),
    )
    weights, intercept = fit_logistic(
        train_features, labels[is_labelled], 2, _L2_PENALTY
    )
    word_weights[selected_indices] = weights[num_categories:, 0]
    probabilities = softmax(features.times(weights) + intercept)[:, 1]
    return _CategoryModel(
        word_weights, weights[:num_categories, 0], intercept[0], probabilities
    )


def _select_predictive_words(
    sample_df: DataFrame, specs: list[_FitSpec], max_words: int
) -> dict[_FitSpec, np.ndarray]:
    """For each fit spec, select the words most overrepresented in positive texts, by G-test."""

    def sum_mentions(spec: _FitSpec, label: int) -> Column:
        is_train = col("fold") != spec.left_out
        return total("mentions", is_train & (col("labels")[spec.category] == label))

    classes = {"positive": 1, "negative": 0}.items()
    class_counts = array(
        *(
            struct(*(sum_mentions(s, y).alias(name) for name, y in classes))
            for s in specs
        )
    )
    mentions_per_text = aggregate("words.mentions", lit(0), lambda acc, x: acc + x)
    class_totals = (
        sample_df.withColumn("mentions", mentions_per_text).agg(class_counts).first()[0]
    )
    prior = lit([pos / max(pos + neg, 1) for pos, neg in class_totals])[col("fit")]
    positive = col("tally.positive")
    negative = col("tally.negative")

    def g_test_term(count: Column, expected_rate: Column) -> Column:
        return zeroifnull(
            count * log(try_divide(count, (positive + negative) * expected_rate))
        )

    top_words = (
        sample_df.select("fold", "labels", inline("words"))
        .groupBy("word")
        .agg(class_counts.alias("tallies"))
        .select("word", posexplode("tallies").alias("fit", "tally"))
        .where(positive * (1 - prior) > _MIN_LIFT * negative * prior)
        .withColumn(
            "evidence",
            2 * (g_test_term(positive, prior) + g_test_term(negative, 1 - prior)),
        )
        .where(col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        .select(
            "fit",
            "word",
            place(desc("evidence"), "word", within=["fit"]).alias("place"),
        )
        .where(col("place") <= max_words)
        .toArrow()
    )
    spec_indices = top_words["fit"].to_numpy()
    words = top_words["word"].to_numpy()
    return {spec: np.sort(words[spec_indices == i]) for i, spec in enumerate(specs)}
