import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blotter.models import explain
from blotter.models.learners import (
    LEARNERS,
    Boosted,
    ClassifierForest,
    Forest,
    Logistic,
    Tree,
)
from blotter.models.model import ArrestModel
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators.features import FEATURES, SOURCE_COLUMNS, Feature
from blotter.operators.prepare import complete_incidents
from blotter.operators.sampling import split_incidents
from blotter.plans.frames import create_local_df
from blotter.queries import modelling as queries
from blotter.queries.descriptive_sql import FEATURE_GINI_GAIN
from blotter.queries.modelling_sql import FEATURE_VECTORS, TYPE_RATE_BASELINE
from blotter.queries.shared_sql import COMPLETE_INCIDENTS
from blotter.sources.tables import read_table
from tests import logistic
from tests.helpers import (
    assert_same_rows,
    by_query_name,
    pairwise_auc,
    rows,
    fetch_sql_rows,
)

FAST_LEARNERS = {
    "logistic": Logistic(),
    "one-hot": Logistic(one_hot=True),
    "forest": Forest(trees=5),
    "classifier-forest": ClassifierForest(trees=5),
    "boosted": Boosted(trees=2),
}
parametrize_learners = pytest.mark.parametrize(
    "learner", FAST_LEARNERS.values(), ids=FAST_LEARNERS
)


def load_split_vectors(data_dir, split_name):
    """Return the IDs, features and labels of the given split, excluding skipped rows."""
    split_rows = [
        row for row in fetch_sql_rows(data_dir, FEATURE_VECTORS) if row[1] == split_name
    ]
    ids, _, features, labels = zip(*split_rows)
    return ids, np.array(features), labels


def profiles(spark, *counts):
    feature_schema = (
        "event_hour int, primary_type string, district int, domestic_text string"
    )
    return create_local_df(spark, counts, f"{feature_schema}, label int, records long")


@pytest.fixture(params=["town", "odd"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    "query",
    [queries.logistic_arrest_scores, queries.onehot_logistic_scores],
    ids=by_query_name,
)
def test_logistic_scores_match_row_level_fit(spark, filled_dir, query):
    _, train, train_labels = load_split_vectors(filled_dir, "train")
    ids, test, labels = load_split_vectors(filled_dir, "test")
    if query is queries.onehot_logistic_scores:
        types = np.unique(train[:, 1])
        train, test = (
            np.hstack([x[:, [0, 2, 3]], x[:, [1]] == types]) for x in (train, test)
        )
    probabilities = logistic.predict_probabilities(
        logistic.fit(train, train_labels)[0], test
    )
    expected = [
        (key, y, float(p), int(p > 0.5))
        for key, y, p in zip(ids, labels, probabilities)
    ]
    assert_same_rows(rows(query(spark, filled_dir)), expected, tolerance=1e-6)


def test_logistic_coefficients_minimise_objective(spark, filled_dir):
    coefs, objective = logistic.fit(*load_split_vectors(filled_dir, "train")[1:])
    names = ("intercept", "hour", "type_index", "district", "domestic_index")
    expected = [
        (name, coef, math.exp(coef), objective) for name, coef in zip(names, coefs)
    ]
    assert_same_rows(
        rows(queries.logistic_coefficients(spark, filled_dir)), expected, 1e-6
    )


@pytest.mark.parametrize(
    "query",
    [queries.forest_arrest_scores, queries.boosted_arrest_scores],
    ids=by_query_name,
)
def test_tree_ensembles_match_baseline_on_held_out_rows(spark, town_dir, query):
    scores = query(spark, town_dir).collect()
    ids, _, labels = load_split_vectors(town_dir, "test")
    assert sorted(row[:2] for row in scores) == sorted(zip(ids, labels))
    assert all(0 <= row.probability <= 1 for row in scores)
    assert all(row.prediction == (row.probability > 0.5) for row in scores)
    baseline_auc = fetch_sql_rows(town_dir, TYPE_RATE_BASELINE)[0][-1]
    assert (
        pairwise_auc((row.label, row.probability) for row in scores)
        >= baseline_auc - 0.02
    )
    assert abs(statistics.mean(row.probability - row.label for row in scores)) < 0.05


@pytest.mark.parametrize(
    "learner", [Forest(trees=10), Boosted(trees=3)], ids=["forest", "boosted"]
)
def test_lookup_scores_match_row_level_scores_on_edge_cases(spark, odd_dir, learner):
    train, test = train_and_test(
        split_incidents(read_table(spark, odd_dir, "incidents"))
    )
    model = learner.fit(TrainingSet.of(count_profiles(train)))
    row_scores = model.score(test).filter("status = 'scored'").drop("status")
    lookup_scores = model.score_known(test, count_profiles(test)).select(
        row_scores.columns
    )
    assert_same_rows(rows(lookup_scores), rows(row_scores))
    assert (
        lookup_scores.count()
        == len(load_split_vectors(odd_dir, "test")[0])
        < test.count()
    )
    assert pairwise_auc(rows(lookup_scores.select("label", "probability"))) > 0.6


def test_boosting_on_profiles_equals_boosting_on_rows(spark, tiny_dir):
    complete = complete_incidents(read_table(spark, tiny_dir, "incidents"))
    training = TrainingSet.of(count_profiles(complete))
    assert training.profile_count < training.rows
    actual = Boosted(trees=3, max_depth=3).fit(training).score(complete)
    encoded = training.feature_stages().transform(complete)
    reference = (
        GBTClassifier(maxIter=3, maxDepth=3, maxBins=64).fit(encoded).transform(encoded)
    )
    expected = [
        (key, float(p[1]))
        for key, p in rows(reference.select("incident_id", "probability"))
    ]
    assert_same_rows(rows(actual.select("incident_id", "probability")), expected)


def test_tree_finds_type_split_with_lowest_gini_impurity(spark):
    rng = random.Random(4)
    outcomes = {
        name: (rng.randrange(1, 900), rng.randrange(1, 300)) for name in "ABCDEFGH"
    }
    counts = [
        (1, name, 1, "false", y, n[y]) for name, n in outcomes.items() for y in (0, 1)
    ]

    def gini_impurity(left):
        children = (
            np.sum([outcomes[t] for t in types], axis=0)
            for types in (left, {*outcomes} - left)
        )
        return sum(2 * n_neg * n_pos / (n_neg + n_pos) for n_neg, n_pos in children)

    stump = Tree(max_depth=1).fit(TrainingSet.of(profiles(spark, *counts)))
    rates = {
        row[1]: row.probability
        for row in stump.score(profiles(spark, *counts)).collect()
    }
    fitted_split = {name for name in rates if rates[name] == rates["A"]}
    splits = (
        set(left)
        for size in range(1, 8)
        for left in itertools.combinations(outcomes, size)
    )
    assert gini_impurity(fitted_split) == pytest.approx(min(map(gini_impurity, splits)))


def test_larger_profiles_split_into_more_bootstrap_examples(spark):
    counts = profiles(spark, *((i, "A", 1, "false", 0, 100**i) for i in range(4)))
    examples = Forest().examples(TrainingSet.of(counts)).groupBy("event_hour")
    counts_and_weights = sorted(rows(examples.agg(count("*"), F.sum("weight"))))
    assert counts_and_weights == [(i, 10**i, 100**i) for i in range(4)]


def test_forest_is_independent_of_input_partitioning(spark, town_dir, many_partitions):
    complete = complete_incidents(read_table(spark, town_dir, "incidents"))
    first, second = (
        Forest(trees=3).fit(TrainingSet.of(count_profiles(df))).predictor.toDebugString
        for df in (complete, complete.repartition(5))
    )
    assert first.splitlines()[1:] == second.splitlines()[1:]


def test_forest_preserves_arrest_rate_of_dominant_profile(spark):
    dominant = [
        (1, "THEFT", 1, "false", 0, 9 * 10**11),
        (1, "THEFT", 1, "false", 1, 10**11),
    ]
    counts = profiles(spark, *dominant, (2, "DRUGS", 2, "true", 1, 10**11))
    scored = Forest(trees=20).fit(TrainingSet.of(counts)).score(counts)
    assert [row.probability for row in scored.collect()] == pytest.approx(
        [0.1, 0.1, 1], abs=0.01
    )


@parametrize_learners
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_row_predicts_its_label(spark, learner, label):
    single_row_df = profiles(spark, (3, "", 1, "false", label, 1))
    row = learner.fit(TrainingSet.of(single_row_df)).score(single_row_df).first()
    assert row.prediction == label
    assert isinstance(learner, Boosted) or row.probability == label


@parametrize_learners
def test_save_load_round_trip_preserves_scores(spark, tmp_path, learner):
    known = [
        (hour, "AB"[hour % 2], 1, "false", int(hour > 4), hour + 1) for hour in range(9)
    ]
    unseen = [(1, "NEW", 1, "false", 0, 1), (1, "A", 1, "true", 0, 1)]
    unscorable = [*unseen, (None, "NEW", 1, None, 0, 1)]
    model = learner.fit(TrainingSet.of(profiles(spark, *known)))
    model.save(spark, str(tmp_path))
    loaded = ArrestModel.load(spark, str(tmp_path))
    scores = loaded.score(profiles(spark, *known, *unscorable)).collect()
    assert scores == model.score(profiles(spark, *known, *unscorable)).collect()
    assert (loaded.train_rows, loaded.train_rate) == (45, 30 / 45)
    assert [row.status for row in scores] == ["scored"] * 9 + [
        "unseen",
        "unseen",
        "incomplete",
    ]
    assert [row[-2:] for row in scores[9:]] == [(None, None)] * 3


def test_custom_features_are_saved_with_model(spark, tmp_path):
    features = [
        Feature("place_index", "place", categorical=True),
        Feature("age", "age"),
    ]
    counts = [("PARK", 1, 1, 9), ("HOME", 1, 0, 5), (None, 1, 0, 99)]
    population = create_local_df(
        spark, counts, "place string, age int, label int, records long"
    )
    Tree().fit(TrainingSet.of(population, features)).save(spark, str(tmp_path))
    loaded = ArrestModel.load(spark, str(tmp_path))
    assert [row.probability for row in loaded.score(population).collect()] == [
        1,
        0,
        None,
    ]
    assert (
        explain.feature_names(loaded) == ["place_index", "age"]
        and loaded.train_rows == 14
    )
    with pytest.raises(ValueError, match="categorical"):
        TrainingSet.of(population, FEATURES[:1])


def test_max_bins_covers_all_offence_types(spark):
    counts = profiles(spark, *((1, f"T{i}", 1, "false", i % 2, 5) for i in range(150)))
    scored = Boosted(trees=1).fit(TrainingSet.of(counts)).score(counts)
    assert all(row.prediction == row.label for row in scored.collect())


def test_constant_features_have_zero_coefficient_and_importance(spark):
    counts = profiles(
        spark, *((hour, "A", 7, "true", int(hour > 5), 3) for hour in range(12))
    )
    training = TrainingSet.of(counts)
    coefs = {
        row.term: row.coefficient for row in explain.logistic_terms(training).collect()
    }
    assert (
        coefs["hour"]
        > 0
        == coefs["type_index"]
        == coefs["district"]
        == coefs["domestic_index"]
    )
    assert rows(explain.feature_importances(spark, Forest(trees=10).fit(training))) == [
        ("hour", 1.0, 1),
        ("type_index", 0.0, 2),
        ("district", 0.0, 3),
        ("domestic_index", 0.0, 4),
    ]


def test_offence_type_is_most_important_forest_feature(spark, town_dir):
    importances = (
        queries.forest_feature_importances(spark, town_dir).sort("place").collect()
    )
    assert importances[0].feature == "type_index" and importances[0].importance > 0.5
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_each_incident_matches_exactly_one_rule(spark, filled_dir):
    rules = queries.arrest_rule_tree(spark, filled_dir).sort("leaf_id").collect()
    assert [rule.leaf_id for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 32
    labels_by_leaf = {rule.leaf_id: [] for rule in rules}
    columns = "event_hour, district, primary_type, domestic, label"
    statement = f"SELECT {columns} FROM {COMPLETE_INCIDENTS}"
    for hour, district, offence, domestic, label in fetch_sql_rows(
        filled_dir, statement
    ):
        [matched_rule] = [
            rule
            for rule in rules
            if rule.hour_min <= hour <= rule.hour_max
            and rule.district_min <= district <= rule.district_max
            and offence in rule.type_values
            and domestic in rule.domestic_values
        ]
        labels_by_leaf[matched_rule.leaf_id].append(label)
    assert_same_rows(
        [(rule.leaf_id, rule.records, rule.arrest_rate) for rule in rules],
        [
            (leaf, len(labels), statistics.fmean(labels))
            for leaf, labels in labels_by_leaf.items()
        ],
    )
    impurity = statistics.fmean(
        [2 * rule.arrest_rate * (1 - rule.arrest_rate) for rule in rules],
        [rule.records for rule in rules],
    )
    impurity_by_feature = {
        row[0]: row[3] for row in fetch_sql_rows(filled_dir, FEATURE_GINI_GAIN)
    }
    assert impurity <= impurity_by_feature["primary_type"] + 0.005


def test_contributions_equal_exact_shapley_values(spark):
    grid = itertools.product((1, 20), "ABC", (1, 2), ("true", "false"))
    counts = [(*values, i % 3 % 2, i + 1) for i, values in enumerate(grid) if i % 5]
    model = Logistic().fit(TrainingSet.of(profiles(spark, *counts)))
    population = model.score(profiles(spark, *counts)).collect()

    def conditional_mean(row, subset):
        matches = [
            other
            for other in population
            if all(other[key] == row[key] for key in subset)
        ]
        return statistics.fmean(
            [m.probability for m in matches], [m.records for m in matches]
        )

    explanations = explain.contributions(model, profiles(spark, *counts)).collect()
    assert len(explanations) == len(counts)
    for row in explanations:
        for column, contribution in zip(SOURCE_COLUMNS, row[-4:]):
            subsets = [
                order[: order.index(column)]
                for order in itertools.permutations(SOURCE_COLUMNS)
            ]
            gains = [
                conditional_mean(row, [*s, column]) - conditional_mean(row, s)
                for s in subsets
            ]
            assert contribution == pytest.approx(statistics.fmean(gains), abs=1e-12)


def test_explanations_sum_to_forest_scores(spark, odd_dir):
    explanations = queries.prediction_explanations(spark, odd_dir)
    reconstructed_score = sum(col(name) for name in explanations.columns[-5:])
    assert_same_rows(
        rows(explanations.select("incident_id", "label", reconstructed_score)),
        rows(queries.forest_arrest_scores(spark, odd_dir).drop("prediction")),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.logistic_arrest_scores,
        queries.onehot_logistic_scores,
        queries.forest_arrest_scores,
        queries.boosted_arrest_scores,
        queries.logistic_coefficients,
        queries.arrest_rule_tree,
        queries.prediction_explanations,
    ],
    ids=by_query_name,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_empty_input_returns_zero_importances(spark, empty_dir):
    importances = queries.forest_feature_importances(spark, empty_dir).collect()
    assert [row.importance for row in importances] == [0] * 4


def test_default_learners_use_documented_hyperparameters():
    logistic_model, forest, boosted = LEARNERS.values()
    assert (logistic_model.regularisation, logistic_model.max_iterations) == (0.01, 100)
    assert (forest.trees, forest.max_depth, forest.min_bins, forest.seed) == (
        100,
        5,
        64,
        42,
    )
    assert (boosted.trees, boosted.max_depth, boosted.min_bins, boosted.seed) == (
        50,
        5,
        64,
        42,
    )
