import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array

from blotter.models.learners import Logistic
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators import features
from blotter.operators.prepare import with_model_columns
from blotter.operators.sampling import split_incidents
from blotter.queries import modelling as queries
from blotter.queries import modelling_sql as sql
from blotter.sources.tables import read_table
from tests.helpers import assert_matches_sql, by_query_name, rows
from tests.tables import make_dataframe, make_incident


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.category_vocabulary, sql.CATEGORY_VOCABULARY),
        (queries.feature_vectors, sql.FEATURE_VECTORS),
        (queries.feature_preview, sql.FEATURE_PREVIEW),
        (queries.index_feed_records, sql.INDEXED_MESSAGES),
        (queries.type_rate_baseline, sql.TYPE_RATE_BASELINE),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def make_incidents_with_types(spark, *types):
    records = (
        make_incident(i, primary_type=offence) for i, offence in enumerate(types)
    )
    return with_model_columns(make_dataframe(spark, "incidents", records))


def test_indexes_and_vectors_match_mllib_stages(spark, tiny_dir):
    split_df = split_incidents(read_table(spark, tiny_dir, "incidents"))
    train_df, _ = train_and_test(split_df)
    training_set = TrainingSet.of(count_profiles(train_df))
    indexer = StringIndexer(
        inputCols=["primary_type", "domestic_text"], outputCols=["a", "b"]
    )
    assert training_set.categories == [
        list(labels) for labels in indexer.fit(train_df).labelsArray
    ]
    encoded = training_set.feature_stages().transform(split_df)
    encoded = encoded.withColumn("features", vector_to_array("features"))
    vectors = encoded.select("incident_id", "split_name", "features", "label")
    assert_matches_sql(vectors, tiny_dir, sql.FEATURE_VECTORS)


def test_unknown_categories_are_skipped_kept_or_rejected(spark):
    vocabulary = features.build_vocabulary(
        make_incidents_with_types(spark, "B", "B", "A", None)
    )

    def get_indexed_rows(mode):
        df = features.apply_index(
            make_incidents_with_types(spark, "A", "NEW", None), vocabulary, invalid=mode
        )
        return sorted(
            rows(df.select("incident_id", "type_index", features.index_status()))
        )

    assert get_indexed_rows("skip") == [(0, 1, "indexed")]
    assert get_indexed_rows("keep") == [
        (0, 1, "indexed"),
        (1, None, "unseen"),
        (2, None, "missing"),
    ]
    with pytest.raises(SparkRuntimeException, match="unknown primary_type"):
        get_indexed_rows("error")
    with pytest.raises(ValueError, match="invalid"):
        get_indexed_rows("guess")


def test_model_fits_high_cardinality_categorical_feature(spark):
    counts = spark.range(100_002).selectExpr(
        "int(id % 24) AS event_hour",
        "string(id div 2) AS primary_type",
        "1 AS district",
        "string(id % 2 = 0) AS domestic_text",
        "int(id % 24 > 17) AS label",
        "1L AS records",
    )
    training_set = TrainingSet.of(counts)
    assert (training_set.rows, *map(len, training_set.categories)) == (
        100_002,
        50_001,
        2,
    )
    assert Logistic(max_iterations=5).fit(training_set).predictor.coefficients[0] > 0
