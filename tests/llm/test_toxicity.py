import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries, toxicity
from blotter.llm.linear import Sparse, fit_logistic, softmax
from blotter.plans.frames import create_local_df
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

CATEGORIES = ["rude", "menacing", "toxic"]
LABEL_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


def made_up(seed):
    """Generate a synthetic text and its labels, using two invented words as toxic terms."""
    rude, menacing = seed % 5 == 0, seed % 7 == 0
    text = (
        generate_text(seed, 40 + seed % 90)
        + " Grobnik!" * rude
        + " “smashle”" * menacing
    )
    return text, (int(rude), int(menacing), int(rude or menacing))


@pytest.fixture(scope="module")
def chain(spark):
    docs = documents(
        spark, [(seed, made_up(seed)[0]) for seed in range(400)], ["toxic", "words"]
    )
    labels = [(seed, *made_up(seed)[1]) for seed in range(399)]
    labels += [
        labels[0],
        (399, None, 1, 1),
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (1, *[None] * 3),
    ]
    labels = create_local_df(spark, labels, LABEL_SCHEMA)
    examples = toxicity.labelled_examples(docs, labels, CATEGORIES)
    return toxicity.train_chain(examples, CATEGORIES)


def test_predicts_each_category_on_unseen_texts(chain):
    texts, labels = zip(*map(made_up, range(1000, 1300)))
    assert np.mean((chain.predict(pa.array(texts)) > 0.5) == labels) > 0.995


def test_category_depends_only_on_earlier_categories(chain):
    assert (chain.chain_weights[:2, 2] > 0).all()
    assert not np.tril(chain.chain_weights).any()


def test_overfitted_classifier_gets_low_chain_weight(spark):
    # Each distinct text is a unique word, so a model can fit the training set but cannot generalise.
    examples = [(f"only{n}", n % 4 == 0, n % 4 == 0) for n in range(200)] * 10
    examples = create_local_df(
        spark, examples, "text string, first boolean, second boolean"
    )
    model = toxicity.train_chain(examples, ["first", "second"])
    assert abs(model.chain_weights[0, 1]) < 0.25 * model.word_weights[:, 1].min()


def test_edge_cases_are_not_flagged_and_columns_are_preserved(spark, chain):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (3, "one"),
        (50, made_up(35)[0]),
    ]
    docs = documents(spark, corpus, ["scores", "is_toxic"])
    assert rows(
        toxicity.score_toxicity(docs, chain).where("is_toxic").select("doc_id")
    ) == [(50,)]
    assert rows(toxicity.drop_toxic(docs, chain)) == rows(docs)[:-1]
    assert rows(toxicity.score_toxicity(documents(spark, []), chain)) == []


def test_model_trained_without_labels_drops_no_documents(spark):
    docs = documents(spark, [(1, made_up(0)[0])])
    examples = toxicity.labelled_examples(
        docs, create_local_df(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert (
        toxicity.drop_toxic(docs, toxicity.train_chain(examples, CATEGORIES)).count()
        == 1
    )


def test_training_sample_is_capped_at_max_examples(spark):
    docs = documents(spark, [(n % 50, "text") for n in range(200)])
    labels = create_local_df(spark, [(n, 0, 0, 0) for n in range(500)], LABEL_SCHEMA)
    assert (
        toxicity.labelled_examples(docs, labels, CATEGORIES, max_examples=20).count()
        == 20
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, city_dir):
    docs, labels = (
        queries.read_corpus_table(spark, city_dir, name)
        for name in ("documents", "labels")
    )
    examples = toxicity.labelled_examples(
        docs, labels.where("doc_id % 4 > 0"), ["toxic"]
    )
    examples = toxicity.with_weak_labels(examples, "toxic")
    model = toxicity.train_chain(examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"])
    predictions = dict(
        rows(toxicity.score_toxicity(docs, model).select("doc_id", "is_toxic"))
    )
    held_out = [
        row for row in read_table_rows(city_dir, "labels") if row["doc_id"] % 4 == 0
    ]
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["toxic"]]) > 0.9
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["toxic"]])
        < 0.01
    )


def test_small_training_set_achieves_high_recall(spark, city_dir):
    docs, labels = (
        queries.read_corpus_table(spark, city_dir, name)
        for name in ("documents", "labels")
    )
    examples = toxicity.labelled_examples(docs, labels, ["toxic"], max_examples=400)
    predictions = toxicity.score_toxicity(
        docs, toxicity.train_chain(examples, ["toxic"])
    )
    held_out = (
        labels.join(examples, "doc_id", "anti").join(predictions, "doc_id").toPandas()
    )
    flag_rate_by_label = held_out.groupby("toxic").is_toxic.mean()
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01


def test_logistic_fit_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 6))
    labels = rng.integers(3, size=300)
    features = Sparse(*dense.nonzero(), dense.ravel(), dense.shape)
    weights, intercepts = fit_logistic(features, labels, classes=3, penalty=2)
    residuals = (softmax(dense @ weights + intercepts) - np.eye(3)[labels])[:, 1:]
    assert np.abs(dense.T @ residuals + 2 * weights).max() < 0.2
    assert np.abs(residuals.sum(axis=0)).max() < 0.2
