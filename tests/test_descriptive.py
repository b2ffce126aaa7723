from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from blotter.operators import explore, places, rates
from blotter.queries import descriptive as queries
from blotter.queries import descriptive_sql as sql
from blotter.sources.tables import read_table, register_temp_view
from tests.helpers import assert_matches_sql, by_query_name, get_physical_plan, rows
from tests.tables import date_text, make_dataframe, make_incident


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.type_distribution, sql.TYPE_DISTRIBUTION),
        (queries.location_hotspots_sql, sql.LOCATION_HOTSPOTS),
        (queries.block_hotspots, sql.BLOCK_HOTSPOTS),
        (queries.yearly_counts, sql.YEARLY_COUNTS),
        (queries.yearly_trend_series, sql.YEARLY_TREND_SERIES),
        (queries.overall_arrest_rate, sql.OVERALL_ARREST_RATE),
        (queries.arrest_rate_by_type, sql.ARREST_RATE_BY_TYPE),
        (queries.hourly_arrest_profile, sql.HOURLY_ARREST_PROFILE),
        (queries.arrest_rate_cube, sql.ARREST_RATE_CUBE),
        (queries.type_mix_by_year, sql.TYPE_MIX_BY_YEAR),
        (queries.arrest_rate_regimes, sql.ARREST_RATE_REGIMES),
        (queries.feature_gini_gain, sql.FEATURE_GINI_GAIN),
        (queries.district_adjusted_arrest_rate, sql.DISTRICT_ADJUSTED_ARREST_RATE),
        (queries.district_block_hotspots, sql.DISTRICT_BLOCK_HOTSPOTS),
        (queries.block_concentration, sql.BLOCK_CONCENTRATION),
        (queries.repeat_block_incidents, sql.REPEAT_BLOCK_INCIDENTS),
        (queries.daily_district_spikes, sql.DAILY_DISTRICT_SPIKES),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_operators_accept_special_characters_in_column_names(spark):
    values = [
        ("a", True),
        ("b", None),
        ("b", False),
        (None, True),
        (None, True),
        (None, False),
    ]
    key = "Kind of `place`. {x}"
    df = spark.createDataFrame(values, [key, "Solved?"])
    register_temp_view(df, "odd view")
    assert rows(explore.hotspots(df, key, k=1)) == [("b", 2, 1)]
    assert rows(explore.hotspots_sql(spark, "odd view", key, k=1)) == [("b", 2, 1)]
    assert rows(explore.category_distribution(df, key, k=1)) == [(None, 3, 0.5, 1)]
    non_null_distribution = explore.category_distribution(
        df, key, k=1, keep_null_keys=False
    )
    assert rows(non_null_distribution) == [("b", 2, 2 / 3, 1)]
    top_category = explore.rate_by_category(df, key, "Solved?", min_records=2, k=1)
    assert rows(top_category) == [(None, 3, 3, 2, 2 / 3, 1)]


def test_null_outcomes_count_in_overall_rate_but_not_per_type(spark):
    df = make_dataframe(
        spark,
        "incidents",
        [make_incident(1, arrest=True), make_incident(2, arrest=None)],
    )
    assert explore.overall_rate(df).first().arrest_rate_pct == 50
    assert (
        explore.overall_rate(df, null_outcome="ignore").first().arrest_rate_pct == 100
    )
    assert (
        explore.rate_by_category(df, "primary_type", min_records=2).first().arrest_rate
        == 1
    )
    with pytest.raises(ValueError, match="null_outcome"):
        explore.overall_rate(df, null_outcome="positive")


def test_regime_split_ties_resolve_to_lowest_threshold(spark):
    arrest_counts = {"RARELY": 1, "SOMETIMES": 4, "OFTEN": 7}
    records = [
        make_incident(i, primary_type=offence, arrest=i < count)
        for offence, count in arrest_counts.items()
        for i in range(10)
    ]
    regimes = rates.rate_regimes(
        make_dataframe(spark, "incidents", records), min_records=1
    )
    assert sorted(rows(regimes.select("primary_type", "regime", "regime_rate"))) == [
        ("OFTEN", "high", 0.55),
        ("RARELY", "low", 0.1),
        ("SOMETIMES", "high", 0.55),
    ]


def test_identical_rates_form_single_low_regime(spark):
    df = make_dataframe(
        spark, "incidents", [make_incident(1), make_incident(2, primary_type="DRUGS")]
    )
    assert {row.regime for row in rates.rate_regimes(df, min_records=1).collect()} == {
        "low"
    }


@pytest.mark.parametrize(
    "busy_share", [1.0, 0.001], ids=["no block busy", "all blocks busy"]
)
class TestRepeatHits:
    def test_skewed_and_unskewed_paths_match_sql(
        self, spark, odd_dir, many_partitions, busy_share
    ):
        repeat_stats = places.repeat_incident_stats(
            read_table(spark, odd_dir, "incidents"), busy_share
        )
        assert_matches_sql(repeat_stats, odd_dir, sql.REPEAT_BLOCK_INCIDENTS)

    def test_week_window_boundary_has_second_precision(
        self, spark, many_partitions, busy_share
    ):
        start = datetime(2021, 3, 10)
        week = places.WEEK_SECONDS
        offsets = [0, 0, 1, week, week + 1, 10 * week]
        records = [
            make_incident(i, date_text=date_text(start + timedelta(seconds=offset)))
            for i, offset in enumerate(offsets)
        ]
        repeat_stats = places.repeat_incident_stats(
            make_dataframe(spark, "incidents", records * 2), busy_share
        )
        assert [row[3:] for row in sorted(rows(repeat_stats))] == [
            (None, 0),
            (None, 0),
            (1, 2),
            (week - 1, 3),
            (1, 2),
            (9 * week - 1, 0),
        ]


def test_hotspots_plan_prunes_columns_and_avoids_full_sort(spark, tiny_dir):
    plan = get_physical_plan(queries.location_hotspots_sql(spark, tiny_dir))
    assert "ReadSchema: struct<location_description:string>" in plan
    assert "PushedFilters: [IsNotNull(location_description)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_block_ranking_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "10, Partial" in get_physical_plan(
        queries.district_block_hotspots(spark, tiny_dir)
    )


def test_trend_series_fills_large_gap_across_partitions(spark):
    records = (make_incident(0, report_year=year) for year in (1, 2, 2, 10_000_002))
    series = explore.trend_series(make_dataframe(spark, "incidents", records))
    partition_counts = rows(series.groupBy(spark_partition_id()).count())
    assert (
        len(partition_counts) > 4
        and sum(count for _, count in partition_counts) == 10_000_002
    )
    assert sorted(rows(series.filter("delta IS DISTINCT FROM 0"))) == [
        (1, 1, None, None),
        (2, 2, 1, 1.0),
        (3, 0, -2, -1.0),
        (10_000_002, 1, 1, None),
    ]
