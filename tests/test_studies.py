import math
import statistics
from collections import defaultdict, namedtuple

import pytest
from pyspark.sql.functions import col, lit, when

from blotter.functions.buckets import hash_bucket
from blotter.models import studies
from blotter.models.learners import Boosted, Forest
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators.features import Feature
from blotter.operators.sampling import split_incidents
from blotter.queries import modelling as queries
from blotter.queries.shared_sql import COMPLETE_INCIDENTS, SAMPLE_BUCKET
from blotter.sources.tables import read_table
from tests.helpers import pairwise_auc, rows, fetch_sql_rows

Case = namedtuple(
    "Case", "hour type_index district domestic_index label side year bucket"
)


def load_cases(data_dir):
    columns = (
        "event_hour, primary_type, district, domestic, label, split_name, report_year"
    )
    records = fetch_sql_rows(
        data_dir, f"SELECT {columns}, {SAMPLE_BUCKET} FROM {COMPLETE_INCIDENTS}"
    )
    return [Case(*row) for row in records]


def load_train_test_split(data_dir):
    cases = load_cases(data_dir)
    return (
        [case for case in cases if case.side == split_name]
        for split_name in ("train", "test")
    )


def filter_scorable(train, test):
    seen_types = {case.type_index for case in train}
    seen_domestic = {case.domestic_index for case in train}
    return [
        case
        for case in test
        if case.type_index in seen_types and case.domestic_index in seen_domestic
    ]


def rate_baseline_auc(train, test, feature="type_index"):
    labels_by_value = defaultdict(list)
    for case in train:
        labels_by_value[getattr(case, feature)].append(case.label)
    rates = {
        value: sum(labels) / len(labels) for value, labels in labels_by_value.items()
    }
    overall_rate = sum(case.label for case in train) / len(train)
    scorable = filter_scorable(train, test)
    return pairwise_auc(
        (case.label, rates.get(getattr(case, feature), overall_rate))
        for case in scorable
    )


def test_cross_validation_tests_only_params_with_best_mean_auc(spark, town_dir):
    cv_results = queries.forest_cross_validation(spark, town_dir).collect()
    assert sorted(row[:2] for row in cv_results) == [
        (n, d) for n in (50, 100) for d in (3, 5, 8)
    ]
    baseline_auc = rate_baseline_auc(*load_train_test_split(town_dir))
    best = min(
        cv_results, key=lambda row: (-row.mean_auc, row.max_depth, row.tree_count)
    )
    assert best.test_auc >= baseline_auc - 0.02
    for row in cv_results:
        assert len(set(row.fold_aucs)) == 3
        assert row.mean_auc == pytest.approx(statistics.fmean(row.fold_aucs))
        assert row.mean_auc >= baseline_auc - 0.06
        assert row.is_best == (row is best) == (row.test_auc is not None)


def test_fold_auc_matches_forest_trained_on_other_folds(spark, odd_dir):
    split_df = split_incidents(read_table(spark, odd_dir, "incidents"))
    smallest_forest_result = min(
        studies.cross_validate(split_df, [2, 4], [1, 3]).collect()
    )
    train_df = train_and_test(split_df)[0]
    in_fold = hash_bucket("incident_id", salt="fold") % 3 == 1
    forest = Forest(trees=2, max_depth=1).fit(
        TrainingSet.of(count_profiles(train_df.filter(~in_fold)))
    )
    scored_df = forest.score(train_df.filter(in_fold)).filter("status = 'scored'")
    assert smallest_forest_result.fold_aucs[1] == pytest.approx(
        pairwise_auc(rows(scored_df["label", "probability"]))
    )


def test_cross_validation_does_not_leak_test_labels(spark, odd_dir):
    split_df = split_incidents(read_table(spark, odd_dir, "incidents"))
    train_df, test_df = train_and_test(split_df)
    flipped_df = train_df.unionByName(test_df.withColumn("label", 1 - test_df.label))
    original_result, flipped_result = (
        studies.cross_validate(df, [3], [2]).first() for df in (split_df, flipped_df)
    )
    assert original_result.fold_aucs == flipped_result.fold_aucs
    assert original_result.test_auc == pytest.approx(1 - flipped_result.test_auc)


def test_sample_size_curve_reports_row_counts_and_reaches_baseline(spark, town_dir):
    all_train, test = load_train_test_split(town_dir)
    curve = sorted(rows(queries.sample_size_curve(spark, town_dir)))
    assert [row[0] for row in curve] == [1, 5, 25, 100]
    for pct, n_train, n_scored, n_skipped, auc in curve:
        train = [case for case in all_train if case.bucket < 100 * pct]
        assert (n_train, n_scored) == (len(train), len(filter_scorable(train, test)))
        assert n_scored + n_skipped == len(test)
        assert auc >= (
            rate_baseline_auc(train, test) - 0.02 if n_train >= 4000 else 0.5
        )


@pytest.mark.parametrize("folder", ["town_dir", "odd_dir"])
def test_backtest_trains_only_on_earlier_years(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dated_cases = [case for case in load_cases(data_dir) if case.year is not None]
    yearly_results = sorted(rows(queries.yearly_backtest(spark, data_dir)))
    assert [row[0] for row in yearly_results] == sorted(
        {case.year for case in dated_cases}
    )[1:]
    for year, n_train, n_scored, n_skipped, baseline_auc, auc in yearly_results:
        train = [case for case in dated_cases if case.year < year]
        test = [case for case in dated_cases if case.year == year]
        assert (n_train, n_scored) == (len(train), len(filter_scorable(train, test)))
        assert n_scored + n_skipped == len(test)
        assert baseline_auc == pytest.approx(rate_baseline_auc(train, test))
        assert n_train < 5000 or n_scored < 2000 or auc >= baseline_auc - 0.02


def test_dropping_offence_type_causes_largest_auc_loss(spark, town_dir):
    train, test = load_train_test_split(town_dir)
    auc_by_feature = {
        feature: rate_baseline_auc(train, test, feature) for feature in Case._fields[:4]
    }
    ablation_df = queries.feature_ablation(spark, town_dir)
    results = {row.dropped_feature: row for row in ablation_df.collect()}
    assert set(results) == {"none", *auc_by_feature}
    for dropped, row in results.items():
        best_remaining_auc = max(
            auc for feature, auc in auc_by_feature.items() if feature != dropped
        )
        assert row.n_scored == len(filter_scorable(train, test))
        assert row.single_feature_auc == pytest.approx(best_remaining_auc)
        assert row.auc >= best_remaining_auc - 0.03
        assert row.auc_loss == results["none"].auc - row.auc
    assert (
        max(results.values(), key=lambda row: row.auc_loss).dropped_feature
        == "type_index"
    )


def test_studies_account_for_all_edge_case_rows(spark, odd_dir):
    all_train, test = load_train_test_split(odd_dir)
    for pct, *counts, _ in rows(queries.sample_size_curve(spark, odd_dir)):
        train = [case for case in all_train if case.bucket < 100 * pct]
        n_scored = len(filter_scorable(train, test))
        assert counts == [len(train), n_scored, len(test) - n_scored]
    auc_by_feature = {
        feature: rate_baseline_auc(all_train, test, feature)
        for feature in Case._fields[:4]
    }
    for dropped, n_scored, best_remaining_auc, _, _ in rows(
        queries.feature_ablation(spark, odd_dir)
    ):
        assert n_scored == len(filter_scorable(all_train, test))
        assert best_remaining_auc == pytest.approx(
            max(auc_by_feature[name] for name in auc_by_feature if name != dropped)
        )


def test_predictive_feature_improves_auc_and_constant_feature_does_not(spark, odd_dir):
    split_df = split_incidents(read_table(spark, odd_dir, "incidents"))
    leaked_label = when(col("district") == 1, col("label").cast("string"))
    split_df = split_df.withColumns({"hint": leaked_label, "same": lit("always")})
    candidates = [
        Feature(f"{name}_index", name, categorical=True) for name in ("hint", "same")
    ]
    trials_df = studies.feature_trials(
        split_df, candidates, Forest(trees=10, profiles_per_task=50)
    )
    predictive, baseline, constant = sorted(trials_df.collect())
    train, test = load_train_test_split(odd_dir)
    splits_with_feature = (
        [case for case in cases if case.district == 1] for cases in (train, test)
    )
    assert (
        predictive.n_scored
        == len(filter_scorable(*splits_with_feature))
        == len(test) - predictive.n_skipped
    )
    assert (
        baseline.n_scored == predictive.n_scored
        and baseline.auc_gain == constant.auc_gain == 0
    )
    assert predictive.auc == 1 and predictive.auc_gain == 1 - baseline.auc > 0


def test_added_features_are_evaluated_on_full_test_set(spark, town_dir):
    train, test = load_train_test_split(town_dir)
    trials = {
        row[0]: row for row in queries.added_feature_gain(spark, town_dir).collect()
    }
    assert set(trials) == {"none", "location_index", "weekday"}
    for row in trials.values():
        assert row.n_scored + row.n_skipped == len(test)
        assert row.auc >= rate_baseline_auc(train, test) - 0.02
        assert row.auc_gain == row.auc - trials["none"].auc


def test_boosting_curve_matches_models_with_same_tree_count(spark, odd_dir):
    split_df = split_incidents(read_table(spark, odd_dir, "incidents"))
    curve = (
        studies.boosting_curve(split_df, Boosted(trees=4)).sort("round_no").collect()
    )
    assert [row.round_no for row in curve] == [1, 2, 3, 4]
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda r: r.test_log_loss)
    ]
    training_set = TrainingSet.of(count_profiles(train_and_test(split_df)[0]))
    for point in curve[0], curve[3]:
        scored_df = (
            Boosted(trees=point.round_no)
            .fit(training_set)
            .score(split_df)
            .filter("status = 'scored'")
        )
        train, test = (
            rows(df.select("label", "probability")) for df in train_and_test(scored_df)
        )
        log_losses = [
            statistics.fmean(
                -math.log(p if label else 1 - p) for label, p in split_rows
            )
            for split_rows in (train, test)
        ]
        assert point[1:6] == pytest.approx(
            (len(train), len(test), *log_losses, pairwise_auc(test))
        )


def test_fifty_boosting_rounds_reduce_train_loss_and_reach_baseline(spark, town_dir):
    curve = queries.boosting_round_curve(spark, town_dir).sort("round_no").collect()
    assert len(curve) == 50 and sum(row.is_best for row in curve) == 1
    assert curve[-1].train_log_loss < curve[0].train_log_loss
    assert (
        curve[-1].test_auc >= rate_baseline_auc(*load_train_test_split(town_dir)) - 0.02
    )


def test_studies_preserve_output_shape_on_empty_input(spark, empty_dir):
    assert rows(queries.yearly_backtest(spark, empty_dir)) == []
    sample_curve_df = queries.sample_size_curve(spark, empty_dir)
    assert {row[1:] for row in rows(sample_curve_df)} == {(0, 0, 0, None)}
    assert [row[1:] for row in rows(queries.feature_ablation(spark, empty_dir))] == [
        (0, None, None, None)
    ] * 5
    cv_results_df = queries.forest_cross_validation(spark, empty_dir)
    assert cv_results_df.count() == 6
    assert rows(cv_results_df.filter("is_best")) == [
        (50, 3, [None] * 3, None, True, None)
    ]
    boosting_curve_df = queries.boosting_round_curve(spark, empty_dir)
    assert boosting_curve_df.count() == 50
    assert rows(boosting_curve_df.filter("is_best")) == [
        (1, 0, 0, None, None, None, True)
    ]
