import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql.functions import col, when

from blotter.operators import score_estimates, sketches
from blotter.plans.frames import create_local_df
from blotter.plans.skew import frequent_values
from blotter.queries import estimates as queries
from blotter.queries.evaluation_sql import EXACT_AUC
from blotter.queries.shared_sql import HAS_VALID_LABEL_AND_SCORE
from blotter.schema import INCIDENT_SCHEMA
from blotter.sources.tables import read_table
from tests.helpers import assert_same_rows, pairwise_auc, rows, fetch_sql_rows


def assert_close_count(estimate, exact, slack):
    assert abs(estimate - exact) <= (max(0.05 * exact, slack) if exact else 0)


def group_by_run(data_dir, columns, condition):
    groups = defaultdict(list)
    statement = f"SELECT run_id, {columns} FROM scored_records WHERE {condition}"
    for run_id, *values in fetch_sql_rows(data_dir, statement):
        groups[run_id].append(values)
    return groups


def delong_standard_error(labels_and_scores):
    scores_by_class = [
        sorted(score for label, score in labels_and_scores if label == y)
        for y in (0, 1)
    ]
    variance = 0
    for scores, other in (scores_by_class, scores_by_class[::-1]):
        placements = [
            (bisect_left(other, s) + bisect_right(other, s)) / 2 / len(other)
            for s in scores
        ]
        variance += statistics.variance(placements) / len(scores)
    return math.sqrt(variance)


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact = [
        (run, n_pos + n_neg, auc)
        for run, n_pos, n_neg, auc in fetch_sql_rows(data_dir, EXACT_AUC)
    ]
    assert_same_rows(rows(queries.approx_auc(spark, data_dir)), exact, tolerance=0.0012)


def test_approx_auc_handles_clustered_and_tied_scores_across_partitions(spark):
    rng = random.Random(2)
    transforms = {
        "crowded": lambda u: 0.5 + u * 1e-11,
        "tied": lambda u: max(u, 0.9),
        "wide": math.log,
    }
    scores = [rng.random() for _ in range(30_000)]
    labels = [int(rng.random() < score**6) for score in scores]
    records = [
        (name, y, f(u))
        for name, f in transforms.items()
        for y, u in zip(labels, scores)
    ]
    scored = create_local_df(
        spark, records, "run string, label int, score double"
    ).repartition(5)
    expected = [
        (run, 30_000, pairwise_auc(zip(labels, map(f, scores))))
        for run, f in transforms.items()
    ]
    assert_same_rows(
        rows(score_estimates.estimated_auc(scored, ["run"])), expected, 0.0012
    )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    runs = group_by_run(data_dir, "score", "NOT isnan(score)")
    estimates = sorted(rows(queries.approx_score_quantiles(spark, data_dir)))
    percentiles = queries.CUT_OFF_PERCENTS
    assert [row[:2] for row in estimates] == list(product(sorted(runs), percentiles))
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for run_id, pct, n, estimate in estimates:
        scores = sorted(score for (score,) in runs[run_id])
        assert n == len(scores) and estimate in scores
        assert bisect_left(scores, estimate) <= (pct / 100 + 0.001) * n + 1
        assert bisect_right(scores, estimate) >= (pct / 100 - 0.001) * n - 1


def test_bootstrap_reports_exact_auc_and_is_deterministic(spark, data_dir):
    intervals = rows(queries.bootstrap_auc_interval(spark, data_dir))
    exact = [(row[0], row[3]) for row in fetch_sql_rows(data_dir, EXACT_AUC)]
    assert_same_rows([row[:2] for row in intervals], exact)
    for _, auc, low, high in intervals:
        assert (
            (low, high) == (None, None) if auc is None else 0 <= low <= auc <= high <= 1
        )
    assert_same_rows(rows(queries.bootstrap_auc_interval(spark, data_dir)), intervals)


def test_bootstrap_interval_is_close_to_delong_interval(spark, city_dir):
    runs = group_by_run(city_dir, "arrest_label, score", HAS_VALID_LABEL_AND_SCORE)
    intervals = rows(
        queries.bootstrap_auc_interval(spark, city_dir).filter("auc IS NOT NULL")
    )
    assert intervals
    for run_id, auc, low, high in intervals:
        standard_error = delong_standard_error(runs[run_id])
        assert abs(low - (auc - 1.96 * standard_error)) <= standard_error
        assert abs(high - (auc + 1.96 * standard_error)) <= standard_error


def test_column_cardinality_is_within_five_percent(spark, data_dir):
    estimates = rows(queries.approx_column_cardinality(spark, data_dir))
    assert [name for name, _, _ in estimates] == INCIDENT_SCHEMA.names
    for name, non_null_count, estimate in estimates:
        [exact] = fetch_sql_rows(
            data_dir, f"SELECT count({name}), count(DISTINCT {name}) FROM incidents"
        )
        assert non_null_count == exact[0]
        assert_close_count(estimate, exact[1], slack=2)


def test_cardinality_is_unaffected_by_duplicates_and_row_order(spark, town_dir):
    incidents = read_table(spark, town_dir, "incidents")
    baseline, with_duplicates = (
        rows(sketches.column_cardinality(df).drop("filled_count"))
        for df in (incidents, incidents.union(incidents).repartition(5))
    )
    assert baseline == with_duplicates


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = create_local_df(spark, [("", None)], "blank string, absent string")
    assert rows(sketches.column_cardinality(df)) == [("blank", 1, 1), ("absent", 0, 0)]


def test_distinct_blocks_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    statement = """
        SELECT CASE grouping(primary_type, report_year)
               WHEN 0 THEN 'type_year' WHEN 1 THEN 'type' ELSE 'all' END,
               primary_type, report_year, count(*),
               count(DISTINCT block_address), count(DISTINCT case_number)
        FROM incidents GROUP BY ROLLUP (primary_type, report_year) HAVING count(*) > 0
    """
    exact = {row[:4]: row[4:] for row in fetch_sql_rows(data_dir, statement)}
    estimates = rows(queries.approx_distinct_blocks(spark, data_dir))
    assert Counter(row[:4] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        for estimate, count in zip(row[4:], exact[row[:4]]):
            assert_close_count(estimate, count, slack=3)


def assert_hot_blocks(spark, data_dir):
    statement = (
        "SELECT block_address, count(*) FROM incidents WHERE block_address IS NOT NULL"
    )
    exact = Counter(
        dict(fetch_sql_rows(data_dir, f"{statement} GROUP BY block_address"))
    )
    n = exact.total()
    hot_blocks = rows(queries.approx_hot_blocks(spark, data_dir))
    assert {block for block in exact if exact[block] > 0.001 * n} <= {
        row[0] for row in hot_blocks
    }
    for block, estimate, total in hot_blocks:
        assert total == n and exact[block] >= 0.0005 * n
        assert 0 <= estimate - exact[block] <= 0.0005 * n


def test_finds_all_hot_blocks(spark, data_dir):
    assert_hot_blocks(spark, data_dir)


def test_finds_all_hot_blocks_when_cardinality_exceeds_sketch_capacity(spark, city_dir):
    assert_hot_blocks(spark, city_dir)


def test_finds_values_just_above_frequency_threshold_in_any_position(spark):
    row_id = col("id")
    value = (
        when(row_id % 995 == 0, -1)
        .when(row_id < 205, -2)
        .when(row_id > 199_794, -3)
        .otherwise(row_id)
    )
    values = spark.range(0, 200_000, 1, 7).select(value.alias("value"))
    assert {row.value for row in frequent_values(values, "value", 0.001).collect()} == {
        -1,
        -2,
        -3,
    }
