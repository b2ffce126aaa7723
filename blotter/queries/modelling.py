"""Queries for feature engineering, arrest prediction and model experiments.

Unless noted otherwise, each query uses all complete incidents, split 80/20 by incident ID, and
skips test rows whose offence type or domestic value is unseen in the training set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import weekday

from blotter.functions.dates import extract_date
from blotter.jobs.production import ModelStore, retrain, score_feed, train_model
from blotter.models import explain, studies
from blotter.models.learners import Boosted, Forest, Learner, Logistic
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators import features
from blotter.operators.prepare import complete_incidents, with_model_columns
from blotter.operators.sampling import split_incidents
from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpoint_summary, scratch_folder
from blotter.queries.inputs import read_history_and_feed
from blotter.sources.tables import read_table

UNUSED_FEATURES = (
    features.Feature("location_index", "location_description", categorical=True),
    features.Feature("weekday", "weekday"),
)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and training set frequency of each offence type and domestic value."""
    return _build_train_vocabulary(spark, data_dir).replace(
        "domestic_text", "domestic", ["feature"]
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled ``[hour, type index, district, domestic index]`` vector per incident."""
    indexed_df = features.apply_index(
        _read_split_incidents(spark, data_dir), _build_train_vocabulary(spark, data_dir)
    )
    vectors = features.with_feature_vector(indexed_df)
    return vectors.select("incident_id", "split_name", "features", "label")


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values, indexes and feature vectors for the first five training incidents."""
    train_df, _ = train_and_test(_read_split_incidents(spark, data_dir))
    return features.feature_preview(train_df, _build_train_vocabulary(spark, data_dir))


def index_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories of each distinct feed message and flag those that cannot be scored."""
    feed = with_model_columns(read_table(spark, data_dir, "incident_feed"))
    messages = feed.select(
        "message_id", "incident_id", "primary_type", "domestic_text"
    ).distinct()
    indexed_df = features.apply_index(
        messages, _build_train_vocabulary(spark, data_dir), invalid="keep"
    )
    status = features.index_status().alias("status")
    return indexed_df.select(
        "message_id", "incident_id", "type_index", "domestic_index", status
    )


def type_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that uses only the arrest rate per offence type."""
    return studies.rate_baseline(_read_split_incidents(spark, data_dir))


def logistic_arrest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with regularised logistic regression."""
    return _score_test_set(spark, data_dir, Logistic())


def forest_arrest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest of 100 trees."""
    return _score_test_set(spark, data_dir, Forest())


def boosted_arrest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with 50 gradient-boosted trees."""
    return _score_test_set(spark, data_dir, Boosted())


def onehot_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with logistic regression, one-hot encoding the offence type."""
    return _score_test_set(spark, data_dir, Logistic(one_hot=True))


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four features by random forest feature importance."""
    model = train_model(read_table(spark, data_dir, "incidents"), Forest())
    return explain.feature_importances(spark, model)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients and odds ratios."""
    train_df, _ = train_and_test(_read_split_incidents(spark, data_dir))
    return explain.logistic_terms(TrainingSet.of(count_profiles(train_df)))


def saved_model_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deduplicated feed with a saved and reloaded random forest."""
    scratch_dir = scratch_folder(spark, "production")
    store = ModelStore(spark, f"{scratch_dir}/model")
    store.release(train_model(read_table(spark, data_dir, "incidents"), Forest()))
    return score_feed(
        read_table(spark, data_dir, "incident_feed"), store, f"{scratch_dir}/scores"
    )


def arrest_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all complete incidents and return its rules with arrest rates."""
    complete_df = complete_incidents(read_table(spark, data_dir, "incidents"))
    return explain.tree_rules(TrainingSet.of(count_profiles(complete_df)))


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six random forest configurations (3 folds), with test AUC for the best."""
    return studies.cross_validate(_read_split_incidents(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model after each boosting iteration to inform early stopping."""
    return studies.boosting_curve(_read_split_incidents(spark, data_dir))


def sample_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test AUC for random forests fit on 1%, 5%, 25% and 100% of the training set."""
    return studies.sample_size_curve(_read_split_incidents(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC per year for a random forest fit on all complete incidents from prior years."""
    return studies.backtest(
        complete_incidents(read_table(spark, data_dir, "incidents"))
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in test AUC when the random forest is retrained without each feature."""
    return studies.ablation(_read_split_incidents(spark, data_dir))


def added_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the random forest's test AUC gain from adding either location type or weekday."""
    split_df = _read_split_incidents(spark, data_dir).fillna(
        "", ["location_description"]
    )
    enriched_df = split_df.withColumn("weekday", weekday(extract_date("date_text")))
    return studies.feature_trials(enriched_df, UNUSED_FEATURES)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production random forest to one retrained with the feed and select one."""
    store = ModelStore(spark, scratch_folder(spark, "model"))
    return retrain(*read_history_and_feed(spark, data_dir), store)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each random forest test score into the mean score and feature contributions."""
    split_df = _read_split_incidents(spark, data_dir)
    profiles = count_profiles(split_df, "split_name")
    model = Forest().fit(TrainingSet.of(train_and_test(profiles)[0]))
    contributions = checkpoint_summary(explain.contributions(model, profiles))
    test_df = train_and_test(split_df)[1].select(
        "incident_id", "label", *features.SOURCE_COLUMNS
    )
    joined_df = lookup_join(test_df, contributions, features.SOURCE_COLUMNS)
    return joined_df.select("incident_id", "label", *contributions.columns)


def _read_split_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_incidents(read_table(spark, data_dir, "incidents"))


def _build_train_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_vocabulary(
        train_and_test(_read_split_incidents(spark, data_dir))[0]
    )


def _score_test_set(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    split_df = _read_split_incidents(spark, data_dir)
    train_profiles, test_profiles = train_and_test(
        count_profiles(split_df, "split_name")
    )
    model = learner.fit(TrainingSet.of(train_profiles))
    scored_df = model.score_known(train_and_test(split_df)[1], test_profiles)
    return scored_df.select("incident_id", "label", "probability", "prediction")
