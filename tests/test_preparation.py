import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from blotter.functions import dates
from blotter.operators import prepare, sampling, spellings
from blotter.queries import preparation as queries
from blotter.queries import preparation_sql as sql
from blotter.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    by_query_name,
    get_physical_plan,
    rows,
    fetch_sql_rows,
)
from tests.tables import INVALID_DATES, EDGE_CASE_DATES, make_dataframe, make_incident


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.derive_model_columns, sql.MODEL_COLUMNS),
        (queries.drop_incomplete_incidents, sql.COMPLETE_MODEL_ROWS),
        (queries.missing_value_audit, sql.MISSING_VALUE_AUDIT),
        (queries.incident_rule_checks, sql.INCIDENT_RULE_CHECKS),
        (queries.category_spelling_variants, sql.SPELLING_VARIANTS),
        (queries.feature_drift, sql.FEATURE_DRIFT),
        (queries.keyed_sample, sql.KEYED_SAMPLE),
        (queries.train_test_split, sql.TRAIN_TEST_SPLIT),
        (queries.stage_row_counts, sql.STAGE_ROW_COUNTS),
        (queries.sample_balance_report, sql.SAMPLE_BALANCE_REPORT),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def parse_timestamps(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    timestamp = dates.from_epoch_seconds(
        dates.to_epoch_seconds(dates.event_time("text"))
    )
    date_parts = (
        dates.event_hour("text"),
        dates.event_date("text"),
        dates.event_year("text"),
    )
    return rows(df.select(timestamp, *date_parts))


def test_timestamp_parsing_matches_strptime(spark):
    def parse_with_strptime(text):
        try:
            parsed = datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None, None, None, None
        return parsed, parsed.hour, parsed.date(), parsed.year

    days = [f"{month:02}/{day:02}/2023" for month in range(14) for day in range(33)]
    days += [f"02/29/{year}" for year in range(1590, 2410)]
    texts = [f"{day} 11:05:09 PM" for day in days] + EDGE_CASE_DATES
    texts += [
        f"01/05/2023 {hour:02}:05:00 {am_pm}"
        for hour in range(14)
        for am_pm in ("AM", "pm")
    ]
    assert parse_timestamps(spark, texts) == [
        parse_with_strptime(text) for text in texts
    ]


def test_malformed_dates_parse_to_null(spark):
    texts = [None, *INVALID_DATES, EDGE_CASE_DATES[0] + "\n"]
    assert set(parse_timestamps(spark, texts)) == {(None, None, None, None)}


def test_existing_model_column_is_not_overwritten(spark):
    df = make_dataframe(spark, "incidents", [make_incident(1)]).withColumn(
        "domestic_text", lit("given")
    )
    row = prepare.with_model_columns(df).first()
    assert (row.domestic_text, row.event_hour, row.label) == ("given", 23, 0)


def test_spellings_are_normalised_to_most_frequent_variant(spark):
    variants = [
        "caf\u00e9 ban",
        "CAFE\u0301 BAN",
        " CAF\u00c9 \u00a0BAN",
        *["CAF\u00c9 BAN"] * 2,
    ]
    others = ["CAFE BAN", "CAF\u00c9BAN", None]
    records = [
        make_incident(key, primary_type=text)
        for key, text in enumerate(variants + others)
    ]
    merged = spellings.merge_spellings(
        make_dataframe(spark, "incidents", records), ["primary_type"]
    )
    assert [row.asDict() for row in sorted(merged.collect())] == [
        make_incident(key, primary_type=text)
        for key, text in enumerate([variants[-1]] * 5 + others)
    ]


def test_cleaning_pushes_down_filters_and_avoids_shuffle(spark, tiny_dir):
    plan = get_physical_plan(queries.drop_incomplete_incidents(spark, tiny_dir))
    assert (
        "IsNotNull(district)" in plan
        and "description" not in plan
        and "Exchange" not in plan
    )


def test_bernoulli_sample_is_deterministic_and_selects_five_percent(spark, data_dir):
    population = read_table(spark, data_dir, "incidents").collect()
    sample = queries.bernoulli_sample(spark, data_dir).collect()
    assert sample == queries.bernoulli_sample(spark, data_dir).collect()
    assert not Counter(sample) - Counter(population)
    for column in ("primary_type", "district", "report_year"):
        sample_counts = Counter(row[column] for row in sample)
        for value, size in Counter(row[column] for row in population).items():
            assert (
                abs(sample_counts[value] - 0.05 * size)
                <= 5 * math.sqrt(0.0475 * size) + 3
            )


def test_random_split_is_deterministic_and_holds_out_twenty_percent(spark, data_dir):
    split = rows(queries.random_train_test_split(spark, data_dir))
    assert split == rows(queries.random_train_test_split(spark, data_dir))
    complete = fetch_sql_rows(data_dir, sql.TRAIN_TEST_SPLIT)
    assert Counter(row[::2] for row in split) == Counter(row[::2] for row in complete)
    split_counts = Counter(split_name for _, split_name, _ in split)
    assert split_counts["train"] + split_counts["test"] == len(split)
    assert abs(split_counts["test"] - 0.2 * len(split)) <= 5 * math.sqrt(
        0.16 * len(split)
    )


def test_hash_sample_and_split_are_independent_of_partitioning_and_each_other(
    spark, town_dir
):
    ids = read_table(spark, town_dir, "incidents").select("incident_id")
    samples = [
        sorted(
            rows(sampling.hash_split(sampling.hash_sample(ids.repartition(partitions))))
        )
        for partitions in (1, 4, 8)
    ]
    assert samples[0] == samples[1] == samples[2]
    assert (
        0.75
        < sum(split_name == "train" for _, split_name in samples[0]) / len(samples[0])
        < 0.85
    )
    larger_sample = {key for (key,) in rows(sampling.hash_sample(ids, fraction=0.2))}
    assert {key for key, _ in samples[0]} < larger_sample


def test_hash_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        sampling.hash_sample(spark.range(1), ["id"], fraction=5)


def test_split_counts_samples_at_row_level_regardless_of_partitioning(spark):
    counts = spark.range(4).selectExpr(
        "nullif(id, 0) AS value", "1 + id * 1000000 AS records"
    )
    sampled = rows(sampling.split_counts(counts))
    assert Counter(sampled) == Counter(
        rows(sampling.split_counts(counts.repartition(3)))
    )
    assert sum(count for *_, count in sampled) == 6_000_004
    split_counts = {
        split_name: count for value, split_name, count in sampled if value == 1
    }
    assert split_counts == pytest.approx(
        {"train": 40_000, "test": 10_000, None: 950_000}, rel=0.05
    )
