"""Check that query results are independent of input partitioning and Spark session configuration."""

import pytest

from blotter.llm import queries
from blotter.sources.tables import table_path
from tests.helpers import assert_same_rows, by_query_name, rows, settings

NON_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="module")
def scattered_dir(spark, tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        df = queries.read_corpus_table(spark, tiny_dir, name)
        df.repartition(7).write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.embedding_duplicates,
        queries.document_shards,
        queries.document_licences,
        queries.language_model_scores,
    ],
    ids=by_query_name,
)
def test_results_are_independent_of_partitioning_and_session_config(
    spark, tiny_dir, scattered_dir, query
):
    baseline = rows(query(spark, tiny_dir))
    with settings(spark, NON_DEFAULT_CONF):
        assert_same_rows(rows(query(spark, scattered_dir)), baseline, tolerance=1e-6)
