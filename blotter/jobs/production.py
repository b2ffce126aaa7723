"""Production model lifecycle: release, batch scoring and champion/challenger retraining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from blotter.functions.measures import total
from blotter.models.learners import Forest, Learner
from blotter.models.model import ArrestModel
from blotter.models.studies import score_profiles
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators import roc
from blotter.operators.features import SOURCE_COLUMNS
from blotter.operators.prepare import REQUIRED_COLUMNS, with_model_columns
from blotter.operators.revisions import as_versions, newest_versions
from blotter.operators.sampling import split_incidents
from blotter.plans.frames import create_local_df, union_all
from blotter.plans.overlap import map_concurrently
from blotter.plans.workspace import checkpoint_summary
from blotter.sources.results import publish_results, read_result
from blotter.sources.versioned import VersionedFolder


class ModelStore:
    """Versioned production model storage. An interrupted release keeps the previous model live."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def has_model(self) -> bool:
        """Return whether any model has been released."""
        return bool(self.folder.live())

    def release(self, model: ArrestModel, label: str = "model") -> None:
        """Publish the model and its indexes as the version returned by :meth:`load`."""
        with self.folder.publish(label) as path:
            model.save(self.spark, path)

    def load(self) -> ArrestModel:
        """Load the most recently released model."""
        return ArrestModel.load(self.spark, self.folder.current())

    def load_or_train(self, incidents: DataFrame, learner: Learner) -> ArrestModel:
        """Load the released model, or train one on ``incidents`` and release it if none exists."""
        if self.has_model():
            return self.load()
        model = train_model(incidents, learner)
        self.release(model)
        return model


def train_model(incidents: DataFrame, learner: Learner) -> ArrestModel:
    """Fit the learner on the full training split of the complete incidents."""
    train, _ = train_and_test(split_incidents(incidents))
    return learner.fit(TrainingSet.of(count_profiles(train)))


def prepare_scoring_input(feed: DataFrame) -> DataFrame:
    """Select each message's id and feature columns for scoring, excluding the label."""
    return with_model_columns(feed).select("message_id", "incident_id", *SOURCE_COLUMNS)


def score_feed(feed: DataFrame, store: ModelStore, output: str) -> DataFrame:
    """Score each distinct message with the released model, then publish and return ``scores``."""
    scores = (
        store.load().score(prepare_scoring_input(feed).distinct()).drop(*SOURCE_COLUMNS)
    )
    publish_results(store.spark, output, {"scores": scores})
    return read_result(store.spark, output, "scores")


def retrain(
    incidents: DataFrame,
    feed: DataFrame,
    store: ModelStore,
    learner: Learner = Forest(),
) -> DataFrame:
    """Train a challenger on the corrected history, and release it if it beats the champion's AUC.

    The champion is the released model. Both are evaluated on test incidents whose latest version
    came from the feed. For unseen categories, a model falls back to its training arrest rate.
    """
    history = as_versions(incidents.select("incident_id", *REQUIRED_COLUMNS))
    current = newest_versions(history.unionByName(feed.select(history.columns)))
    from_feed = col("message_id").isNotNull().alias("from_feed")
    train, test = train_and_test(
        count_profiles(split_incidents(current), "split_name", from_feed)
    )
    trainers = {
        "champion": lambda: store.load_or_train(incidents, learner),
        "challenger": lambda: learner.fit(TrainingSet.of(train)),
    }
    models = dict(
        zip(
            trainers,
            map_concurrently(store.spark, lambda fit: fit(), trainers.values()),
        )
    )
    evaluation = checkpoint_summary(
        _evaluate_challenger(models, test.filter("from_feed"))
    )
    if evaluation.filter("is_promoted").first().contender == "challenger":
        store.release(models["challenger"], "challenger")
    return evaluation


def _evaluate_challenger(models: dict[str, ArrestModel], test: DataFrame) -> DataFrame:
    scores = union_all(
        score_profiles(model, test, contender=name).withColumn(
            "score", coalesce("score", lit(model.train_rate))
        )
        for name, model in models.items()
    )
    is_fallback = col("status") != "scored"
    count_exprs = {
        "n_judged": total("records"),
        "n_fallback": total("records", is_fallback),
    }
    measures = [expr.alias(name) for name, expr in count_exprs.items()]
    metrics = roc.auc(scores, ["contender"], "records", measures)
    train_sizes = [(name, model.train_rows) for name, model in models.items()]
    contenders = create_local_df(
        test.sparkSession, train_sizes, "contender string, n_train long"
    )

    champion_auc, challenger_auc = (
        F.max(when(col("contender") == name, col("auc"))).over(Window.partitionBy())
        for name in ("champion", "challenger")
    )
    winner = when(challenger_auc > champion_auc, "challenger").otherwise("champion")
    is_promoted = (col("contender") == winner).alias("is_promoted")
    results = contenders.join(metrics, "contender", "left").fillna(0, list(count_exprs))
    return results.select(*contenders.columns, *count_exprs, "auc", is_promoted)
