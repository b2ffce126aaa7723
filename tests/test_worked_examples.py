"""Test queries on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import date

import pytest

from blotter.queries import descriptive, evaluation, exports, preparation
from tests.helpers import assert_same_rows, rows
from tests.tables import (
    to_csv_line,
    export_lines,
    make_incident,
    make_message,
    write_tables,
)

NEXT_DAY = "01/06/2023 01:00:00 AM"
YEAR_BEFORE = "01/05/2022 11:00:00 PM"
# Of these IDs, only 20 and 29 fall in the deterministic sample.
INCIDENTS = [
    make_incident(1),
    make_incident(1),
    make_incident(20, arrest=True, district=2),
    make_incident(
        29, arrest=True, primary_type="DRUGS ", date_text=NEXT_DAY, block_address="B"
    ),
    make_incident(
        3, domestic=True, date_text=YEAR_BEFORE, report_year=2022, block_address="C"
    ),
    make_incident(4, arrest=None, date_text="soon", district=99, block_address=None),
]
FEED = [
    make_message(1, 7, primary_type="NEW"),
    make_message(1, 7, primary_type="NEW"),
    make_message(2, 8),
]
# (run_id, record_id, arrest_label, score, district). A score above 0.5 predicts an arrest.
SCORES = [
    (1, 1, 1, 0.9, 1),
    (1, 2, 0, 0.6, 1),
    (1, 3, 1, 0.6, 1),
    (1, 4, 0, 0.2, 2),
    (2, 1, 1, 0.4, 1),
    (2, 2, 0, 0.7, 1),
    (2, 5, 0, 0.1, 1),
    (3, 8, 1, 0.1, 1),
    (3, 9, 0, 0.2, 1),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    score_columns = ("run_id", "record_id", "arrest_label", "score", "district")
    locations = ("SCHOOL, YARD", "STREET", "STREET", None)
    lines = [
        to_csv_line(make_incident(1, location_description=location))
        for location in locations
    ]
    model_names = {1: "forest", 2: "forest", 3: "boosted"}
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        incidents=INCIDENTS,
        incident_feed=FEED,
        scored_records=[
            dict(zip(score_columns, row), prediction=float(row[3] > 0.5))
            for row in SCORES
        ],
        model_runs=[
            {
                "run_id": run_id,
                "submission": "a",
                "model_name": name,
                "train_seconds": 1.0,
            }
            for run_id, name in model_names.items()
        ],
        export_lines=export_lines(1, lines),
    )
    return lambda query, condition="true": rows(
        query(spark, data_dir).filter(condition)
    )


def test_hourly_profile(answer):
    assert_same_rows(
        answer(descriptive.hourly_arrest_profile),
        [
            (False, 23, 3, 3, 1, 1 / 3, 0.6),
            (False, 1, 1, 1, 1, 1.0, 0.2),
            (False, None, 1, 0, 0, None, 0.2),
            (True, 23, 1, 1, 0, 0.0, 1.0),
        ],
    )


def test_cube_subtotals(answer):
    assert_same_rows(
        answer(descriptive.arrest_rate_cube, "rolled_up IN (6, 15)"),
        [
            (6, "THEFT", None, None, 2023, 4, 3, 1, 1 / 3),
            (6, "THEFT", None, None, 2022, 1, 1, 0, 0.0),
            (6, "DRUGS ", None, None, 2023, 1, 1, 1, 1.0),
            (15, None, None, None, None, 6, 5, 2, 0.4),
        ],
    )


def test_type_mix(answer):
    assert_same_rows(
        answer(descriptive.type_mix_by_year),
        [
            (2022, "THEFT", 1, 1.0, 0.0, None, None),
            (2023, "THEFT", 4, 0.8, 1 / 3, 1.0, 0.0),
            (2023, "DRUGS ", 1, 0.2, 1.0, 0.0, None),
        ],
    )


def test_gini_gain(answer):
    # The five complete rows have two arrests. Hour 23 and type THEFT each have one arrest in four rows.
    parent_gini = 2 * 0.4 * 0.6
    best_split_gini = 0.8 * 2 * 0.25 * 0.75
    weak_split_gini = 0.8 * 0.5
    assert_same_rows(
        answer(descriptive.feature_gini_gain),
        [
            ("hour", 2, parent_gini, best_split_gini, 1),
            ("primary_type", 2, parent_gini, best_split_gini, 2),
            ("district", 2, parent_gini, best_split_gini, 3),
            ("domestic", 2, parent_gini, weak_split_gini, 4),
            ("report_year", 2, parent_gini, weak_split_gini, 5),
            ("location_description", 1, parent_gini, parent_gini, 6),
        ],
    )


def test_adjusted_arrest_rate(answer):
    # Expected arrests per incident: 1/3 for THEFT in 2023 and 1 for DRUGS.
    assert_same_rows(
        answer(descriptive.district_adjusted_arrest_rate),
        [(1, 4, 1, 5 / 3, 0.6), (2, 1, 1, 1 / 3, 3.0)],
    )


def test_daily_spikes(answer):
    assert_same_rows(
        answer(descriptive.daily_district_spikes),
        [
            (1, date(2022, 1, 5), 1, 0.0, None),
            (1, date(2023, 1, 5), 2, 0.0, None),
            (1, date(2023, 1, 6), 1, 2 / 28, 14.0),
            (2, date(2023, 1, 5), 1, 0.0, None),
        ],
    )


def test_block_concentration(answer):
    assert_same_rows(
        answer(descriptive.block_concentration),
        [
            ("001XX MAIN", 3, 1, 1 / 3, 0.6),
            ("B", 1, 2, 2 / 3, 0.8),
            ("C", 1, 3, 1.0, 1.0),
        ],
    )


def test_drift(answer):
    history_shares = (5.5 / 7.5, 1.5 / 7.5, 0.5 / 7.5)
    feed_shares = (1.5 / 3.5, 0.5 / 3.5, 1.5 / 3.5)
    expected_psi = sum(
        (f - h) * math.log(f / h) for h, f in zip(history_shares, feed_shares)
    )
    drift = answer(preparation.feature_drift, "feature = 'primary_type'")
    assert_same_rows(drift, [("primary_type", 3, 1, expected_psi)])


def test_rule_checks(answer):
    assert_same_rows(
        answer(preparation.incident_rule_checks),
        [
            ("bad_date", 1, 4),
            ("year_mismatch", 0, None),
            ("district_range", 1, 4),
            ("padded_type", 1, 29),
            ("repeated_id", 1, 1),
        ],
    )


def test_sample_balance(answer):
    assert_same_rows(
        answer(preparation.sample_balance_report),
        [
            ("THEFT", 5, 1, 5 / 6, 0.5, 0.25, 1.0),
            ("DRUGS ", 1, 1, 1 / 6, 0.5, 1.0, 1.0),
        ],
    )


def test_threshold_sweep(answer):
    assert_same_rows(
        answer(
            evaluation.threshold_sweep,
            "run_id = 1 AND threshold_pct IN (19, 20, 60, 90)",
        ),
        [
            (1, 19, 0, 2, 0, 2, 2 / 3, False),
            (1, 20, 1, 1, 0, 2, 0.8, True),
            (1, 60, 2, 0, 1, 1, 2 / 3, False),
            (1, 90, 2, 0, 2, 0, 0.0, False),
        ],
    )


def test_slice_metrics(answer):
    assert_same_rows(
        answer(evaluation.slice_metrics, "run_id = 1"),
        [
            (1, "primary_type", None, 1, 1, 0, 2, 0.5, 0.0, 0.875),
            (1, "district", "1", 0, 1, 0, 2, 1.0, 0.0, 0.75),
            (1, "district", "2", 1, 0, 0, 0, 0.0, None, None),
        ],
    )


def test_calibration(answer):
    assert_same_rows(
        answer(evaluation.score_calibration, "run_id = 1"),
        [
            (1, 2, 1, 0.2, 0.0, 0.04),
            (1, 6, 2, 0.6, 0.5, 0.26),
            (1, 9, 1, 0.9, 1.0, 0.01),
        ],
    )


def test_gains_group_tied_scores(answer):
    assert_same_rows(
        answer(evaluation.score_gains, "run_id = 1 AND top_pct >= 25"),
        [(1, 25, 0.9, 1, 1, 0.5, 2.0), (1, 50, 0.6, 3, 2, 1.0, 4 / 3)],
    )


def test_roc_curve(answer):
    assert_same_rows(
        answer(evaluation.roc_curve, "run_id = 1"),
        [
            (1, 0.9, 1, 0, 0.5, 0.0, 1.0),
            (1, 0.6, 2, 1, 1.0, 0.5, 2 / 3),
            (1, 0.2, 2, 2, 1.0, 1.0, 0.5),
        ],
    )


def test_run_agreement(answer):
    assert_same_rows(
        answer(evaluation.run_agreement), [(1, 2, "forest", 2, 2, 1, 1, 0.5)]
    )


def test_auc_significance_includes_runs_without_overlap_with_best_run(answer):
    assert_same_rows(
        answer(evaluation.auc_lead_significance),
        [(2, 1, 2, 0.0, 1.0, None, None), (3, 1, 0, None, None, None, None)],
    )


def test_naive_split(answer):
    assert_same_rows(
        answer(exports.naive_split_reconcile),
        [
            ('"SCHOOL', 1, None, -1, "naive_only"),
            ("SCHOOL, YARD", None, 1, 1, "parsed_only"),
            ("STREET", 2, 2, 0, "equal"),
        ],
    )
