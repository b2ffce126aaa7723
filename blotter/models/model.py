"""Scoring and persistence for fitted arrest models."""

from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel, PredictionModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from blotter.operators.features import Feature, categorical, source_columns
from blotter.operators.prepare import has_values
from blotter.plans.frames import create_local_df
from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpoint_summary

# Output column of the final stage: the arrest probability, or a vector of class probabilities.
PROBABILITY_COL = "_chance"
DECISION_THRESHOLD = 0.5

_TRAINING_METADATA_SCHEMA = """
    features array<struct<name string, source string, categorical boolean>>, rows long, arrests long
"""


def predict_label(probability: Column) -> Column:
    """Convert an arrest probability to a 0/1 prediction."""
    return (probability > DECISION_THRESHOLD).cast("int")


@dataclass(frozen=True)
class ArrestModel:
    """A fitted MLlib pipeline that starts with the category indexer and ends with the predictor."""

    stages: PipelineModel
    features: tuple[Feature, ...]
    train_rows: int
    train_arrests: int

    @property
    def predictor(self) -> Transformer:
        """The final pipeline stage, which produces the predictions."""
        return self.stages.stages[-1]

    @property
    def is_constant(self) -> bool:
        """Whether training fell back to a constant predictor."""
        return not isinstance(self.predictor, PredictionModel)

    @property
    def train_rate(self) -> float | None:
        """The arrest rate in the training data."""
        return self.train_arrests / self.train_rows if self.train_rows else None

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and a ``status`` of ``incomplete``, ``unseen`` or ``scored``."""
        # The indexer maps every category not seen in training to the first unused index.
        feature_categories = zip(
            categorical(self.features), self.stages.stages[0].labelsArray
        )
        unseen_conditions = (
            col(feature.name) >= len(categories)
            for feature, categories in feature_categories
        )
        status = (
            when(~has_values(source_columns(self.features)), "incomplete")
            .when(reduce(or_, unseen_conditions), "unseen")
            .otherwise("scored")
        )
        return (
            PipelineModel(self.stages.stages[:-1])
            .transform(df)
            .withColumn("status", status)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status``, ``probability`` and ``prediction``; the last two are null if unscored.

        Requires no shuffle and supports streaming DataFrames.
        """
        predictions = self.predictor.transform(self.encode(df))
        raw_probability = col(PROBABILITY_COL)
        if isinstance(predictions.schema[PROBABILITY_COL].dataType, VectorUDT):
            raw_probability = vector_to_array(raw_probability)[1]
        clipped = greatest(lit(0.0), least(raw_probability, lit(1.0)))
        probability = when(col("status") == "scored", clipped).alias("probability")
        scored_df = predictions.select(*df.columns, "status", probability)
        return scored_df.withColumn("prediction", predict_label(col("probability")))

    def score_known(self, df: DataFrame, profiles: DataFrame) -> DataFrame:
        """Score ``df`` using its precomputed ``profiles``, dropping rows that cannot be scored.

        Each distinct profile is scored once and joined back to ``df``. For a large table this is
        far cheaper than evaluating every tree on every row.
        """
        join_keys = source_columns(self.features)
        scores = self.score(profiles.select(*join_keys).distinct())
        scores = scores.filter(col("status") == "scored").drop("status")
        return lookup_join(df, checkpoint_summary(scores), join_keys)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its category indexes, to a new directory."""
        self.stages.save(f"{path}/stages")
        metadata = list(map(asdict, self.features)), self.train_rows, self.train_arrests
        create_local_df(spark, [metadata], _TRAINING_METADATA_SCHEMA).write.parquet(
            f"{path}/training"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ArrestModel":
        """Load a model written by :meth:`save`."""
        metadata = (
            spark.read.schema(_TRAINING_METADATA_SCHEMA)
            .parquet(f"{path}/training")
            .first()
        )
        features = tuple(Feature(*feature) for feature in metadata.features)
        return cls(
            PipelineModel.load(f"{path}/stages"),
            features,
            metadata.rows,
            metadata.arrests,
        )
