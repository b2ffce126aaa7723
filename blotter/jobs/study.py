"""End-to-end study: report on all incidents and train the models on a hash-based sample."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from blotter.functions.buckets import SAMPLE_FRACTION
from blotter.functions.measures import position_in, total
from blotter.jobs.classifiers import build_model_tables
from blotter.jobs.report import build_report_tables
from blotter.models.learners import LEARNERS, Learner
from blotter.models.training import count_profiles, train_and_test
from blotter.operators.evaluate import CONFUSION_CELLS, METRICS
from blotter.operators.features import (
    FEATURES,
    SOURCE_COLUMNS,
    feature_preview,
    build_vocabulary,
)
from blotter.operators.prepare import REQUIRED_COLUMNS, complete_incidents
from blotter.operators.sampling import hash_sample, hash_split
from blotter.plans.frames import create_local_df, union_all
from blotter.plans.overlap import map_concurrently
from blotter.plans.workspace import cached, checkpoint_summary
from blotter.sources.results import publish_results, read_result

log = logging.getLogger(__name__)

_MODEL_METRICS = (*CONFUSION_CELLS, *METRICS, "auc")


def run_study(
    incidents: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Publish the report and model tables, ``row_counts``, ``feature_preview`` and ``study``.

    Returns ``study``, which contains the report rows followed by one section per model and one
    for the random forest's feature importances.
    """
    spark = incidents.sparkSession
    with cached(_sample_and_split(incidents, fraction)) as sample:
        profiles = count_profiles(sample, "split_name")
        builders = (
            lambda: build_model_tables(profiles, learners),
            lambda: build_report_tables(incidents),
            lambda: _build_feature_preview(sample, profiles),
        )
        models, report, preview = map_concurrently(
            spark, lambda build: build(), builders
        )
    model_sections = _build_model_sections(models["models"], models["importances"])
    tables = {
        **report,
        **models,
        "feature_preview": preview,
        "row_counts": _count_rows_by_stage(report["input"].first().records, profiles),
        "study": union_all([report["report"], model_sections]),
    }
    publish_results(spark, output, tables)
    return read_result(spark, output, "study")


def _sample_and_split(incidents: DataFrame, fraction: float) -> DataFrame:
    # CSV records may lack an id. Fall back to a content hash, as null keys would share one bucket.
    key = coalesce("incident_id", xxhash64(*REQUIRED_COLUMNS))
    keyed = complete_incidents(incidents).withColumn("key", key)
    split = hash_split(hash_sample(keyed, ["key"], fraction), ["key"])
    return split.select("incident_id", *SOURCE_COLUMNS, "label", "split_name")


def _build_feature_preview(sample: DataFrame, profiles: DataFrame) -> DataFrame:
    vocabulary = build_vocabulary(train_and_test(profiles)[0], weight="records")
    return checkpoint_summary(feature_preview(train_and_test(sample)[0], vocabulary))


def _count_rows_by_stage(full_count: int, profiles: DataFrame) -> DataFrame:
    count_exprs = (
        total("records", col("split_name") == split) for split in ("train", "test")
    )
    n_train, n_test = profiles.agg(*count_exprs).first()
    row_counts = {
        "full": full_count,
        "sample": n_train + n_test,
        "train": n_train,
        "test": n_test,
    }
    log.info("row counts: %s", row_counts)
    return create_local_df(
        profiles.sparkSession, row_counts.items(), "stage string, records long"
    )


def _build_model_sections(models: DataFrame, importances: DataFrame) -> DataFrame:
    wide_df = models.select(
        "model_name", *(col(name).cast("double") for name in _MODEL_METRICS)
    )
    metrics = wide_df.unpivot("model_name", list(_MODEL_METRICS), "item", "model_value")
    sections = (
        (metrics.withColumnRenamed("model_name", "section"), _MODEL_METRICS),
        (
            importances.select(
                lit("importance").alias("section"),
                col("feature").alias("item"),
                col("importance").alias("model_value"),
            ),
            [feature.name for feature in FEATURES],
        ),
    )
    return union_all(
        df.withColumn("place", position_in(items, "item").cast("int"))
        for df, items in sections
    )
