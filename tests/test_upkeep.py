from pathlib import Path

import pytest

from blotter.jobs import corrections, loading
from blotter.jobs.migration import reconcile_legacy
from blotter.operators.reconcile import reconcile
from blotter.operators.revisions import arrest_delays, newest_versions, outcome_changes
from blotter.plans.frames import create_local_df
from blotter.queries import upkeep as queries
from blotter.queries import upkeep_sql as sql
from blotter.sources import versioned
from blotter.sources.results import publish_results, read_result
from blotter.sources.tables import read_table
from blotter.sources.upserts import UpsertTable, id_range_partition
from blotter.sources.versioned import VersionedFolder
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    by_query_name,
    get_physical_plan,
    rows,
)
from tests.tables import make_dataframe, make_incident, make_message


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.publish_by_year, sql.PUBLISHED_COUNTS),
        (queries.merge_feed_into_incidents, sql.MERGED_INCIDENTS),
        (queries.incremental_report_refresh, sql.CURRENT_SUMMARY),
        (queries.arrest_status_changes, sql.ARREST_STATUS_CHANGES),
        (queries.arrest_delay_curve, sql.ARREST_DELAY_CURVE),
        (queries.legacy_reconcile_job, sql.LEGACY_COMPARISON),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture
def history_and_feed(spark, odd_dir):
    return read_table(spark, odd_dir, "incidents"), read_table(
        spark, odd_dir, "incident_feed"
    )


def test_results_are_replaced_atomically(spark, tmp_path, stop_before_publishing):
    def publish(n_rows):
        publish_results(
            spark, tmp_path, {"a": spark.range(n_rows), "b": spark.range(n_rows)}
        )

    def get_row_counts():
        return [read_result(spark, tmp_path, name).count() for name in "ab"]

    (tmp_path / "notes.txt").write_text("not the job's")
    with pytest.raises(FileNotFoundError):
        get_row_counts()
    publish(1)
    first_version_path = VersionedFolder(spark, tmp_path).current()
    with stop_before_publishing(1):
        publish(2)
    assert get_row_counts() == [1, 1]
    publish(3)
    assert get_row_counts() == [3, 3]
    assert first_version_path in VersionedFolder(spark, tmp_path).superseded()
    assert (tmp_path / "notes.txt").exists() and Path(first_version_path).exists()


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"), VersionedFolder(
        spark, tmp_path
    ).publish("../x"):
        pass


def test_republish_year_overwrites_only_target_partition(spark, tmp_path):
    def make_incidents_df(*years, offence):
        records = (
            make_incident(0, report_year=year, primary_type=offence) for year in years
        )
        return make_dataframe(spark, "incidents", records)

    loading.publish_incidents(
        make_incidents_df(2020, 2021, 2021, 2022, None, offence="OLD"), tmp_path
    )
    table = loading.get_published_table(spark, tmp_path)
    assert len(list(Path(table.folder.current()).glob("year=*"))) == 4
    for year in (2021, 2021, 2022, 2030):
        loading.republish_year(
            make_incidents_df(2020, 2021, 2030, None, offence="NEW"), tmp_path, year
        )
    assert_same_rows(
        rows(
            table.read().select(
                "report_year", "primary_type", "event_hour", "domestic_text"
            )
        ),
        [
            (2020, "OLD", 23, "false"),
            (2021, "NEW", 23, "false"),
            (2030, "NEW", 23, "false"),
            (None, "OLD", 23, "false"),
        ],
    )
    loading.republish_year(make_incidents_df(None, offence="NEW"), tmp_path, None)
    assert rows(table.read().filter("report_year IS NULL").select("primary_type")) == [
        ("NEW",)
    ]


def test_published_table_is_queryable_with_sql(spark, tiny_dir):
    queries.publish_by_year(spark, tiny_dir)
    published_count = spark.sql("SELECT count(*) FROM published_incidents").first()[0]
    assert published_count == read_table(spark, tiny_dir, "incidents").count()


def test_interrupted_merge_leaves_table_readable_and_completes_on_retry(
    spark, odd_dir, history_and_feed, tmp_path, stop_before_publishing
):
    with stop_before_publishing(2):
        corrections.merge_feed(*history_and_feed, tmp_path)
    table = corrections.incident_table(spark, tmp_path)
    assert table.read().count() == history_and_feed[0].distinct().count()
    for _ in range(2):
        merged_df = corrections.merge_feed(*history_and_feed, tmp_path)
        assert_matches_sql(merged_df.drop("updated_at"), odd_dir, sql.MERGED_INCIDENTS)
    assert len(table.folder.versions()) == 2


def test_upsert_ignores_stale_version_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, ["incident_id"], newest_versions, max_batches=1
    )
    messages = [
        make_message(1, 7, 1),
        make_message(2, 7, 9, arrest=None),
        make_message(3, 8),
        make_message(4, 7, 5),
    ]
    for message in messages:
        table.upsert(
            make_dataframe(spark, "incident_feed", [message]),
            f"m{message['message_id']}",
        )
    assert len(table.folder.live()) == 2
    assert sorted(rows(table.read().select("message_id", "arrest"))) == [
        (2, None),
        (3, False),
    ]


def test_small_batches_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = UpsertTable(
        spark, tmp_path, ["incident_id"], newest_versions, max_batches=2
    )
    table.upsert(
        make_dataframe(
            spark, "incident_feed", [make_message(key, key) for key in range(5000)]
        ),
        "base",
    )
    base_path = table.folder.current()
    for minute in (3, 1, 2):
        table.upsert(
            make_dataframe(spark, "incident_feed", [make_message(-minute, 7, minute)]),
            f"m{minute}",
        )
    assert [version.label for version in table.folder.live()] == [
        "base",
        "compacted",
        "m2",
    ]
    assert table.folder.current() == base_path and len(table.folder.superseded()) == 2
    latest_message_ids = dict(rows(table.read().select("incident_id", "message_id")))
    assert latest_message_ids == {key: key for key in range(5000)} | {
        7: -3
    } and table.has("m1")


def test_batch_lookup_prunes_id_range_partitions(spark, tmp_path):
    table = UpsertTable(
        spark,
        tmp_path,
        ["incident_id"],
        newest_versions,
        id_range_partition("incident_id"),
    )
    table.upsert(
        make_dataframe(
            spark, "incident_feed", [make_message(i, i << 22) for i in range(3)]
        ),
        "base",
    )
    # Corrupt the other partitions so the read fails unless they are pruned.
    for file in tmp_path.glob("*/part=[02]/*.parquet"):
        file.write_text("not Parquet")
    matched_df = table.matching(
        make_dataframe(spark, "incident_feed", [make_message(9, 1 << 22)])
    )
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(matched_df)
    assert rows(matched_df.select("message_id")) == [(1,)]


def test_marker_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    def amend(folder, label):
        with folder.amend(label):
            pass

    cached_folder = VersionedFolder(spark, tmp_path)
    list_calls = []
    amend(cached_folder, "first")
    list_names = versioned.list_names
    monkeypatch.setattr(
        versioned,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    amend(cached_folder, "second")
    assert (
        cached_folder.has("first") and len(cached_folder.live()) == 2 and not list_calls
    )
    amend(VersionedFolder(spark, tmp_path), "theirs")
    assert [version.label for version in cached_folder.live()] == [
        "first",
        "second",
        "theirs",
    ]


def test_merge_uses_shuffle_when_changes_exceed_broadcast_threshold(
    spark, odd_dir, history_and_feed, tmp_path
):
    corrections.merge_feed(*history_and_feed, tmp_path)
    merged_df = corrections.incident_table(spark, tmp_path).read(max_broadcast_bytes=0)
    assert "Broadcast" not in get_physical_plan(merged_df)
    assert_matches_sql(merged_df.drop("updated_at"), odd_dir, sql.MERGED_INCIDENTS)


@pytest.mark.parametrize("write", [2, 5, 6])
def test_interrupted_refresh_resumes_from_last_commit(
    spark, odd_dir, history_and_feed, tmp_path, stop_before_publishing, write
):
    with stop_before_publishing(write):
        corrections.refresh_report(*history_and_feed, tmp_path)
    summary_df = corrections.refresh_report(*history_and_feed, tmp_path)
    assert_matches_sql(summary_df, odd_dir, sql.CURRENT_SUMMARY)
    expected_version_count = 1 + 4  # One for the history, plus one per feed month.
    assert (
        len(VersionedFolder(spark, tmp_path / "summary").versions())
        == expected_version_count
    )


def test_refresh_includes_messages_added_to_month_after_interruption(
    spark, odd_dir, history_and_feed, tmp_path, stop_before_publishing
):
    history_df, feed_df = history_and_feed
    with stop_before_publishing(6):
        corrections.refresh_report(
            history_df, feed_df.filter("message_id < 300"), tmp_path
        )
    summary_df = corrections.refresh_report(history_df, feed_df, tmp_path)
    assert_matches_sql(summary_df, odd_dir, sql.CURRENT_SUMMARY)


def test_summary_drops_group_emptied_by_correction(spark, tmp_path):
    summary = corrections.OutcomeSummary(spark, tmp_path, ["primary_type"])
    correction_df = make_dataframe(
        spark, "incident_feed", [make_message(2, 7, 1, primary_type=None, arrest=True)]
    )
    summary.apply(
        {"first": make_dataframe(spark, "incident_feed", [make_message(1, 7)])}
    )
    for label in ("second", "second", "second-again"):
        summary.apply({label: correction_df})
        assert rows(summary.read()) == [(None, 1, 1, 1, 1.0)]


def test_incident_outcome_changes_are_numbered_across_partitions(
    spark, many_partitions
):
    outcomes = [(i // 3) % 2 == 0 or 150 < i < 330 for i in range(400)]
    versions = [
        make_message(i, 7, arrest=outcome) for i, outcome in enumerate(outcomes)
    ]
    feed_df = make_dataframe(spark, "incident_feed", versions)
    changes_df = outcome_changes(
        make_dataframe(spark, "incidents", [make_incident(7)]), feed_df
    )
    expected_ids = [
        i
        for i, (old, new) in enumerate(zip([False, *outcomes], outcomes))
        if old != new
    ]
    assert sorted(rows(changes_df.select("change_no", "message_id"))) == list(
        enumerate(expected_ids, 1)
    )


def test_arrest_delays_treat_recent_incidents_as_censored(spark):
    minutes_per_day = 24 * 60
    immediate_arrest = make_message(1, 1, arrest=True)
    no_arrest = make_message(2, 2)
    delayed_arrest = make_message(3, 3), make_message(
        4, 3, 2 * minutes_per_day, arrest=True
    )
    recent = make_message(5, 4, 5 * minutes_per_day)
    correction = make_message(6, 9, minutes_per_day, arrest=True)
    messages = [immediate_arrest, no_arrest, *delayed_arrest, recent, correction]
    history_df = make_dataframe(spark, "incidents", [make_incident(9)])
    assert sorted(
        rows(
            arrest_delays(history_df, make_dataframe(spark, "incident_feed", messages))
        )
    ) == [
        (0, 4, 1, 0.25),
        (1, 2, 0, 0.25),
        (2, 2, 1, 0.625),
        (3, 1, 0, 0.625),
        (4, 1, 0, 0.625),
        (5, 1, 0, 0.625),
    ]


def test_reconcile_classifies_all_difference_types(spark):
    old_df = create_local_df(
        spark, [("a", 2), ("a", 2), (None, 1), ("gone", None)], "k string, n long"
    )
    new_df = create_local_df(
        spark, [("a", 5), (None, 1), ("fresh", 3)], "k string, n long"
    )
    assert_same_rows(
        rows(reconcile(old_df, new_df, ["k"], "n")),
        [
            ("a", 4, 5, 1, 0.25, "differs"),
            (None, 1, 1, 0, 0.0, "equal"),
            ("gone", 0, None, 0, None, "old_only"),
            ("fresh", None, 3, 3, None, "new_only"),
        ],
    )


def test_legacy_reconciliation_counts_keys_per_status(
    spark, odd_dir, history_and_feed, tmp_path
):
    legacy_counts_df = read_table(spark, odd_dir, "legacy_tallies")
    comparison_df = reconcile_legacy(legacy_counts_df, history_and_feed[0], tmp_path)
    assert_same_rows(
        rows(read_result(spark, tmp_path, "status_counts")),
        rows(comparison_df.groupBy("report", "status").count()),
    )
