from collections import defaultdict
from statistics import fmean

import pytest

from blotter.jobs.production import ModelStore, retrain, train_model
from blotter.models.learners import Forest
from blotter.queries import modelling as queries
from blotter.queries.modelling_sql import INDEXED_MESSAGES
from blotter.queries.shared_sql import (
    COMPLETE_INCIDENTS,
    CURRENT_INCIDENTS,
    EVENT_TIME,
    IS_COMPLETE,
    MESSAGES,
    SPLIT_BUCKET,
)
from tests.helpers import assert_same_rows, pairwise_auc, fetch_sql_rows
from tests.tables import make_dataframe, make_incident, make_message

SMALL_FOREST = Forest(trees=10)

MESSAGE_STATUS_SQL = f"""
SELECT message_id, incident_id,
       CASE WHEN event_time IS NULL OR district IS NULL OR status = 'missing' THEN 'incomplete'
            WHEN status = 'unseen' THEN 'unseen' ELSE 'scored' END,
       arrest::INT, (SELECT avg(label) FROM {COMPLETE_INCIDENTS} AS past
                     WHERE split_name = 'train' AND past.primary_type = messages.primary_type)
FROM {MESSAGES} AS messages JOIN ({INDEXED_MESSAGES}) USING (message_id, incident_id)
"""

CURRENT_CASES_SQL = f"""
SELECT primary_type, domestic, {SPLIT_BUCKET} < 8000, message_id IS NOT NULL, arrest::INT
FROM (SELECT *, {EVENT_TIME} AS event_time FROM {CURRENT_INCIDENTS}) WHERE {IS_COMPLETE}
"""


def test_each_message_is_scored_once_or_has_skip_reason(spark, data_dir):
    scores = queries.saved_model_feed_scoring(spark, data_dir).collect()
    expected = fetch_sql_rows(data_dir, MESSAGE_STATUS_SQL)
    assert_same_rows([row[:3] for row in scores], [row[:3] for row in expected])
    for row in scores:
        if row.status == "scored":
            assert 0 <= row.probability <= 1 and row.prediction == (
                row.probability > 0.5
            )
        else:
            assert row.probability is None and row.prediction is None

    probabilities = {row.message_id: row.probability for row in scores}
    eval_rows = [
        (y, probabilities[key], rate)
        for key, _, status, y, rate in expected
        if status == "scored"
    ]
    if len(eval_rows) >= 2000:
        baseline_auc = pairwise_auc((label, rate) for label, _, rate in eval_rows)
        assert pairwise_auc(row[:2] for row in eval_rows) >= baseline_auc - 0.02


def test_champion_and_challenger_are_evaluated_on_same_corrected_rows(spark, data_dir):
    history_sql = f"SELECT primary_type, domestic FROM {COMPLETE_INCIDENTS} WHERE split_name = 'train'"
    current = fetch_sql_rows(data_dir, CURRENT_CASES_SQL)
    eval_rows = [row for row in current if not row[2] and row[3]]
    challenger, champion = sorted(
        queries.retrain_and_promote(spark, data_dir).collect()
    )
    for result, train in (
        (champion, fetch_sql_rows(data_dir, history_sql)),
        (challenger, [row for row in current if row[2]]),
    ):
        types, domestic_flags = {row[0] for row in train}, {row[1] for row in train}
        n_unseen = sum(
            row[0] not in types or row[1] not in domestic_flags for row in eval_rows
        )
        assert result[1:4] == (len(train), len(eval_rows), n_unseen)
        assert result.auc > 0.5 if eval_rows else result.auc is None
    should_promote = bool(eval_rows) and challenger.auc > champion.auc
    assert (champion.is_promoted, challenger.is_promoted) == (
        not should_promote,
        should_promote,
    )


def test_champion_and_challenger_aucs_approach_type_rate_baselines(spark, city_dir):
    current = fetch_sql_rows(city_dir, CURRENT_CASES_SQL)
    history_sql = f"SELECT primary_type, label FROM {COMPLETE_INCIDENTS} WHERE split_name = 'train'"
    eval_rows = [row for row in current if not row[2] and row[3]]
    corrected_train = [row for row in current if row[2]]
    train_sets = {
        "champion": fetch_sql_rows(city_dir, history_sql),
        "challenger": corrected_train,
    }
    for result in queries.retrain_and_promote(spark, city_dir).collect():
        train, labels_by_type = train_sets[result.contender], defaultdict(list)
        for offence, *_, label in train:
            labels_by_type[offence].append(label)
        rates = {offence: fmean(labels) for offence, labels in labels_by_type.items()}
        base_rate = fmean(row[-1] for row in train)
        baseline_auc = pairwise_auc(
            (label, rates.get(offence, base_rate)) for offence, *_, label in eval_rows
        )
        assert result.auc >= baseline_auc - 0.03


@pytest.fixture
def history(spark):
    records = (
        make_incident(key, primary_type="AB"[key % 2], arrest=key % 2 == 0)
        for key in range(100)
    )
    return make_dataframe(spark, "incidents", records)


def make_incident_feed(spark, arrested_type):
    offences = ((key, "AB"[key % 2]) for key in range(1000, 1400))
    records = (
        make_message(key, key, primary_type=offence, arrest=offence == arrested_type)
        for key, offence in offences
    )
    return make_dataframe(spark, "incident_feed", records)


def test_better_challenger_replaces_champion_atomically(
    spark, history, tmp_path, stop_before_publishing
):
    store = ModelStore(spark, tmp_path)
    feed = make_incident_feed(spark, arrested_type="B")
    champion = train_model(history, SMALL_FOREST)
    store.release(champion)
    with stop_before_publishing(1):
        retrain(history, feed, store, SMALL_FOREST)
    assert store.load().train_rows == champion.train_rows

    promoted = retrain(history, feed, store, SMALL_FOREST).filter("is_promoted").first()
    assert (promoted.contender, promoted.auc) == ("challenger", 1.0)
    assert store.load().train_rows == promoted.n_train > champion.train_rows


def test_challenger_with_equal_auc_is_not_promoted(spark, history, tmp_path):
    store = ModelStore(spark, tmp_path)
    comparison = retrain(
        history, make_incident_feed(spark, arrested_type="A"), store, SMALL_FOREST
    )
    assert {row.auc for row in comparison.collect()} == {1.0}
    promoted = comparison.filter("is_promoted").first()
    assert (
        promoted.contender == "champion" and store.load().train_rows == promoted.n_train
    )
