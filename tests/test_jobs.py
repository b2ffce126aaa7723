import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from blotter.jobs.classifiers import run_classifiers
from blotter.jobs.handover import publish_forest_model
from blotter.jobs.report import republish_report, run_report
from blotter.jobs.study import run_study
from blotter.models.learners import Boosted, Forest, Logistic
from blotter.models.model import ArrestModel
from blotter.operators.compare import LEADERBOARD_METRICS
from blotter.operators.report import SECTIONS
from blotter.queries import end_to_end as queries
from blotter.queries import end_to_end_sql as sql
from blotter.queries.descriptive_sql import YEARLY_TREND_SERIES
from blotter.queries.exports import csv_read_typed
from blotter.queries.modelling_sql import TYPE_RATE_BASELINE
from blotter.queries.preparation_sql import STAGE_ROW_COUNTS
from blotter.queries.shared_sql import (
    COMPLETE_INCIDENTS,
    EXPORT_RECORDS,
    IS_COMPLETE,
    SAMPLE_BUCKET,
)
from blotter.sources.results import read_result
from blotter.sources.synthetic import generate_incidents
from blotter.sources.tables import read_table
from blotter.sources.versioned import VersionedFolder
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    rows,
    fetch_sql_rows,
)
from tests.tables import make_dataframe, make_incident

FAST_LEARNERS = {
    "logistic": Logistic(),
    "forest": Forest(trees=10),
    "boosted": Boosted(trees=3),
}


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.incident_report_job(spark, data_dir), data_dir, sql.EXPORT_REPORT
    )


def test_report_rerun_replaces_all_tables(
    spark, odd_dir, tiny_dir, tmp_path, stop_before_publishing
):
    incidents = read_table(spark, odd_dir, "incidents")
    run_report(read_table(spark, tiny_dir, "incidents"), tmp_path)
    with stop_before_publishing(1):
        run_report(incidents, tmp_path)
    report = run_report(incidents, tmp_path)

    assert_matches_sql(report, odd_dir, sql.HISTORY_REPORT)
    for section in SECTIONS:
        expected = report.filter(col("section") == section).drop("section")
        assert_same_rows(rows(read_result(spark, tmp_path, section)), rows(expected))
    observed_years = [
        row[:2] for row in fetch_sql_rows(odd_dir, YEARLY_TREND_SERIES) if row[1]
    ]
    assert_same_rows(
        rows(read_result(spark, tmp_path, "yearly_series")), observed_years
    )
    [(record_count, schema)] = rows(read_result(spark, tmp_path, "input"))
    assert (
        record_count
        == incidents.count()
        == spark.sql("SELECT * FROM incident_records").count()
    )
    assert "arrest:boolean" in schema


def test_jobs_do_not_gap_fill_to_outlier_year(spark, tmp_path):
    incidents = make_dataframe(
        spark, "incidents", [make_incident(1), make_incident(2, report_year=2**31 - 1)]
    )
    for job in run_report, run_study:
        job(incidents, tmp_path)
        series = sorted(rows(read_result(spark, tmp_path, "yearly_series")))
        assert series == [(2023, 1), (2**31 - 1, 1)]


def test_both_report_editions_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.report_republish_job(spark, data_dir), data_dir, sql.REPORT_EDITIONS
    )


def test_interrupted_republish_keeps_previous_edition(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    tables = [
        read_table(spark, odd_dir, name) for name in ("incidents", "incident_feed")
    ]
    with stop_before_publishing(4):
        republish_report(*tables, tmp_path / "table", tmp_path / "report")
    [overall] = read_result(spark, tmp_path / "report", "overall").collect()
    assert overall.records == tables[0].distinct().count()
    editions = republish_report(*tables, tmp_path / "table", tmp_path / "report")
    assert_matches_sql(editions, odd_dir, sql.REPORT_EDITIONS)


def test_score_table_is_complete_and_matches_saved_forest(spark, town_dir, tmp_path):
    scores = publish_forest_model(read_table(spark, town_dir, "incidents"), tmp_path)
    lookup = {row[:4]: row for row in scores.collect()}
    columns = "event_hour, primary_type, district, domestic, label, split_name"
    records = fetch_sql_rows(town_dir, f"SELECT {columns} FROM {COMPLETE_INCIDENTS}")
    train_counts = Counter(record[:4] for record in records if record[5] == "train")
    assert set(lookup) == set(
        itertools.product(range(24), *map(set, list(zip(*train_counts))[1:]))
    )
    assert all(row.train_records == train_counts[key] for key, row in lookup.items())

    holdout = [
        (r[4], lookup[r[:4]].probability)
        for r in records
        if r[5] == "test" and r[:4] in lookup
    ]
    assert (
        pairwise_auc(holdout)
        >= fetch_sql_rows(town_dir, TYPE_RATE_BASELINE)[0][-1] - 0.05
    )
    assert abs(sum(probability - label for label, probability in holdout)) < 0.05 * len(
        holdout
    )
    metrics = read_result(spark, tmp_path, "metrics").first()
    assert metrics.auc == pytest.approx(pairwise_auc(holdout), abs=0.001)

    saved_model = ArrestModel.load(
        spark, f"{VersionedFolder(spark, tmp_path).current()}/model"
    )
    assert saved_model.predictor.getImpurity() == "gini"
    features = scores.selectExpr(
        *scores.columns[:3], "string(domestic) AS domestic_text"
    )
    rescored = saved_model.score(features).select(
        *scores.columns[:3], "probability", "prediction"
    )
    assert Counter(rows(rescored)) == Counter(rows(scores.select(rescored.columns)))


def test_score_table_is_empty_without_training_rows(spark, empty_dir):
    assert rows(queries.classifier_forest_job(spark, empty_dir)) == []


def test_classifier_job_reconciles_row_counts_and_approaches_baseline_auc(
    spark, city_dir
):
    baseline_scores = fetch_sql_rows(
        city_dir,
        f"""SELECT arrest::INT, avg(arrest::INT) OVER (PARTITION BY primary_type)
            FROM {EXPORT_RECORDS} WHERE {IS_COMPLETE}""",
    )
    models = {
        row.model_name: row
        for row in queries.arrest_model_job(spark, city_dir).collect()
    }
    assert set(models) == {"logistic", "forest", "boosted"}
    [(n_complete, n_sample, n_train, n_test)] = {row[1:5] for row in models.values()}
    assert n_complete == len(baseline_scores) and n_train + n_test == n_sample
    assert abs(n_sample - 0.05 * n_complete) <= 5 * math.sqrt(0.05 * 0.95 * n_complete)
    assert abs(n_train - 0.8 * n_sample) <= 5 * math.sqrt(0.8 * 0.2 * n_sample)
    for row in models.values():
        assert row.tn + row.fp + row.fn + row.tp + row.n_skipped == n_test
        assert (
            row.accuracy
            == row.weighted_recall
            == (row.tn + row.tp) / (n_test - row.n_skipped)
        )
        assert row.is_best == (row.auc == max(other.auc for other in models.values()))
    assert (
        min(models["forest"].auc, models["boosted"].auc)
        >= pairwise_auc(baseline_scores) - 0.08
    )


def test_classifier_job_accounts_for_malformed_and_duplicate_records(
    spark, odd_dir, tmp_path
):
    [(n_complete,)] = fetch_sql_rows(
        odd_dir, f"SELECT count(*) FROM {EXPORT_RECORDS} WHERE {IS_COMPLETE}"
    )
    models = run_classifiers(
        csv_read_typed(spark, odd_dir), tmp_path, 1.0, FAST_LEARNERS
    )
    for row in models.collect():
        assert row.n_complete == row.n_sample == row.n_train + row.n_test == n_complete
        assert row.tn + row.fp + row.fn + row.tp + row.n_skipped == row.n_test
    assert models.filter("is_best AND auc > 0.6").count() == 1


def test_classifier_job_is_deterministic_and_writes_results(spark, tmp_path):
    incidents = generate_incidents(spark, 8000)
    first, second = (
        run_classifiers(df, tmp_path, 0.5, FAST_LEARNERS)
        for df in (incidents, incidents.repartition(3))
    )
    assert_same_rows(
        *(rows(models.drop("train_seconds")) for models in (first, second))
    )

    models = {row.model_name: row for row in second.collect()}
    assert (
        models["logistic"].auc < 0.8 < min(models["forest"].auc, models["boosted"].auc)
    )
    assert_same_rows(
        rows(read_result(spark, tmp_path, "comparison")),
        [
            (metric, *(models[name][metric] for name in FAST_LEARNERS))
            for metric in LEADERBOARD_METRICS
        ],
    )
    importances = read_result(spark, tmp_path, "importances").collect()
    assert [row.place for row in importances] == [1, 2, 3, 4]
    assert importances[0].feature == "type_index"


def test_best_model_defaults_to_first_on_empty_input(spark, empty_dir):
    models = queries.arrest_model_job(spark, empty_dir)
    assert models.count() == 3
    assert rows(models.filter("is_best")) == [("logistic", *[0] * 9, *[None] * 5, True)]


def assert_study(study, data_dir):
    report = study.filter(col("section").isin(*SECTIONS) & col("model_value").isNull())
    assert_matches_sql(report.drop("model_value"), data_dir, sql.HISTORY_REPORT)

    def collect_section(name):
        section_rows = study.filter(col("section") == name).sort("place").collect()
        assert [row.place for row in section_rows] == list(
            range(1, len(section_rows) + 1)
        )
        assert {row[3:6] for row in section_rows} == {(None, None, None)}
        return {row.item: row.model_value for row in section_rows}

    n_scored, n_arrests = {
        row[0]: row[1:] for row in fetch_sql_rows(data_dir, STAGE_ROW_COUNTS)
    }["scored"]
    for metrics in map(collect_section, FAST_LEARNERS):
        assert " ".join(metrics) == (
            "tn fp fn tp accuracy weighted_f1 weighted_precision weighted_recall auc"
        )
        assert metrics["fn"] + metrics["tp"] == n_arrests
        assert metrics["tn"] + metrics["fp"] == n_scored - n_arrests
    importances = collect_section("importance")
    assert list(importances) == ["hour", "type_index", "district", "domestic_index"]
    assert sum(importances.values()) == pytest.approx(1 if n_scored else 0)


@pytest.mark.parametrize("folder", ["town_dir", "empty_dir"])
def test_study_contains_report_and_model_sections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_study(queries.full_study_job(spark, data_dir), data_dir)


def test_study_auc_approaches_type_rate_baseline(spark, city_dir):
    baseline_scores = fetch_sql_rows(
        city_dir,
        f"""SELECT label,
                   avg(label) FILTER (split_name = 'train') OVER (PARTITION BY primary_type) AS rate
            FROM {COMPLETE_INCIDENTS} WHERE {SAMPLE_BUCKET} < 500
            QUALIFY split_name = 'test' AND rate IS NOT NULL""",
    )
    study = queries.full_study_job(spark, city_dir)
    aucs = dict(rows(study.filter("item = 'auc'").select("section", "model_value")))
    assert len(baseline_scores) >= 2000
    assert min(aucs["forest"], aucs["boosted"]) >= pairwise_auc(baseline_scores) - 0.03


def test_study_writes_row_counts_feature_preview_and_best_model(
    spark, odd_dir, tmp_path
):
    incidents = read_table(spark, odd_dir, "incidents")
    assert_study(run_study(incidents, tmp_path, learners=FAST_LEARNERS), odd_dir)
    counts = rows(read_result(spark, tmp_path, "row_counts"))
    assert len(counts) == 4
    assert set(counts) < {row[:2] for row in fetch_sql_rows(odd_dir, STAGE_ROW_COUNTS)}
    preview = read_result(spark, tmp_path, "feature_preview").collect()
    assert [row.features for row in preview] == [
        [row.event_hour, row.type_index, row.district, row.domestic_index]
        for row in preview
    ]
    assert len(preview) == 5
    models = read_result(spark, tmp_path, "models")
    assert models.filter("is_best AND train_seconds > 0").count() == 1


def test_study_samples_incidents_with_null_ids(spark, tmp_path):
    incidents = generate_incidents(spark, 4000).withColumn(
        "incident_id", lit(None).cast("long")
    )
    run_study(incidents, tmp_path, learners={"forest": Forest(trees=2)})
    assert 140 < dict(rows(read_result(spark, tmp_path, "row_counts")))["sample"] < 260
