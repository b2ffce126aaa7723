"""Learners that fit arrest models with MLlib on weighted profiles."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from blotter.functions.buckets import SEED
from blotter.models.model import PROBABILITY_COL, ArrestModel
from blotter.models.training import TrainingSet, build_assembler
from blotter.operators.features import vector_inputs
from blotter.plans.workspace import checkpointed

_CLASSIFIER_OUTPUT = {
    "probabilityCol": PROBABILITY_COL,
    "predictionCol": "",
    "rawPredictionCol": "",
}


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """A model type and its hyperparameters. Uses all features except those in ``ignored``."""

    ignored: tuple[str, ...] = ()
    # Just enough profiles for one pass over them to justify the overhead of a task.
    profiles_per_task: int = 16_000

    def fit(self, training: TrainingSet) -> ArrestModel:
        """Fit the model, or fall back to predicting the only observed label if it cannot be fit."""
        indexer = training.indexer()
        input_cols = vector_inputs(
            [f for f in training.features if f.name not in self.ignored]
        )
        if self.can_learn_from(training):
            # Checkpoint because MLlib samples its input, and Spark may refuse to recompute the
            # sample after losing shuffle output.
            examples = checkpointed(indexer.transform(self.examples(training)))
            pipeline = Pipeline(
                stages=[*self.encoders(input_cols), self.estimator(training)]
            )
            stages = pipeline.fit(examples).stages
        else:
            constant_sql = f"SELECT *, double({training.arrests > 0}) AS {PROBABILITY_COL} FROM __THIS__"
            stages = [
                build_assembler(input_cols),
                SQLTransformer(statement=constant_sql),
            ]
        stages = PipelineModel([indexer.setHandleInvalid("keep"), *stages])
        return ArrestModel(stages, training.features, training.rows, training.arrests)

    def examples(self, training: TrainingSet) -> DataFrame:
        """Return the weighted training examples for the estimator."""
        return training.labelled_examples(self.profiles_per_task)

    def can_learn_from(self, training: TrainingSet) -> bool:
        """Return whether the estimator can be fit. By default, this requires both classes."""
        return 0 < training.arrests < training.rows

    def encoders(self, input_cols: list[str]) -> list[Estimator | Transformer]:
        """Return the stages that encode the numeric ``input_cols`` as the ``features`` vector."""
        return [build_assembler(input_cols)]

    @abstractmethod
    def estimator(self, training: TrainingSet) -> Estimator:
        """Return the MLlib estimator configured for the training set."""


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """Logistic regression with an L2 penalty on standardised coefficients.

    By default the type index is treated as numeric, which imposes an artificial order on the types.
    With ``one_hot``, each type gets its own coefficient instead.
    """

    regularisation: float = 0.01
    max_iterations: int = 100
    one_hot: bool = False

    def encoders(self, input_cols: list[str]) -> list[Estimator | Transformer]:
        if not (self.one_hot and "type_index" in input_cols):
            return super().encoders(input_cols)
        # Adding 0 strips the column metadata, since OneHotEncoder rejects empty category names.
        strip_metadata = SQLTransformer(
            statement="SELECT *, type_index + 0 AS type_code FROM __THIS__"
        )
        encoder = OneHotEncoder(
            inputCol="type_code", outputCol="types", handleInvalid="keep"
        )
        other_cols = [name for name in input_cols if name != "type_index"]
        return [strip_metadata, encoder, build_assembler([*other_cols, "types"])]

    def estimator(self, training: TrainingSet) -> Estimator:
        # MLlib divides weighted variances by n - sum(w^2) / n, but these are frequency weights and
        # need n - 1. The correction is the same for every feature, so apply it to the penalty.
        num_rows = training.rows
        correction = max(num_rows - training.squared_rows / num_rows, 0) / max(
            num_rows - 1, 1
        )
        return LogisticRegression(
            family="binomial",
            regParam=self.regularisation * correction,
            maxIter=self.max_iterations,
            tol=1e-12,
            weightCol="weight",
            **_CLASSIFIER_OUTPUT,
        )


@dataclass(frozen=True, kw_only=True)
class Tree(Learner):
    """A single decision tree whose leaves predict arrest rates.

    It is trained as a regression tree on per-profile arrest rates. A split's variance reduction is
    half its row-level Gini impurity reduction, so both criteria choose the same split. MLlib's
    classifier ranks incidents noticeably worse: it misses the best groupings of types, and it
    merges sibling leaves that predict the same class even when their rates differ.
    """

    max_depth: int = 5
    min_bins: int = 64
    seed: int = SEED

    def examples(self, training: TrainingSet) -> DataFrame:
        return training.rate_examples(self.profiles_per_task)

    def estimator(self, training: TrainingSet) -> Estimator:
        return DecisionTreeRegressor(
            predictionCol=PROBABILITY_COL, leafCol="leaf", **self.growth(training)
        )

    def growth(self, training: TrainingSet) -> dict:
        """Return the params shared by all tree learners. ``maxBins`` must cover every category."""
        return {
            "maxDepth": self.max_depth,
            "maxBins": max(self.min_bins, *map(len, training.categories)),
            "seed": self.seed,
            "weightCol": "weight",
        }


@dataclass(frozen=True, kw_only=True)
class Forest(Tree):
    """A random forest averaging the rates of trees fit on bootstrap samples and feature subsets.

    MLlib bootstraps whole examples, so each profile is split into several based on its row count.
    """

    trees: int = 100
    # Use smaller tasks because each pass runs every example through every tree.
    profiles_per_task: int = 8_000

    def examples(self, training: TrainingSet) -> DataFrame:
        return training.rate_examples(self.profiles_per_task, in_parts=True)

    def estimator(self, training: TrainingSet) -> Estimator:
        return _ForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            predictionCol=PROBABILITY_COL,
            **self.growth(training),
        )


@dataclass(frozen=True, kw_only=True)
class ClassifierForest(Forest):
    """A random forest of binary classification trees, split by Gini impurity.

    This is the standard approach, but it ranks incidents worse than :class:`Forest`; see
    :class:`Tree`.
    """

    def examples(self, training: TrainingSet) -> DataFrame:
        return training.labelled_examples(self.profiles_per_task, in_parts=True)

    def estimator(self, training: TrainingSet) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            **_CLASSIFIER_OUTPUT,
            **self.growth(training),
        )


class _ForestModel(RandomForestRegressionModel):
    @property
    def trees(self) -> list[Transformer]:
        """The trees, fetched lazily. PySpark's eager fetch costs 50 JVM calls per tree."""
        return super().trees


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _ForestModel(java_model)


@dataclass(frozen=True, kw_only=True)
class Boosted(Tree):
    """Gradient-boosted trees with log loss."""

    trees: int = 50

    def can_learn_from(self, training: TrainingSet) -> bool:
        # Boosting also works on single-class data, converging on the label with each tree.
        return training.rows > 0

    def examples(self, training: TrainingSet) -> DataFrame:
        return training.labelled_examples(self.profiles_per_task)

    def estimator(self, training: TrainingSet) -> Estimator:
        gbt = GBTClassifier(
            maxIter=self.trees, predictionCol="", **self.growth(training)
        )
        return gbt.setProbabilityCol(PROBABILITY_COL).setRawPredictionCol("")


# Learners compared by the jobs; ties are broken in this order.
LEARNERS = {"logistic": Logistic(), "forest": Forest(), "boosted": Boosted()}
# Learners eligible for release to production.
RELEASABLE_LEARNERS = {**LEARNERS, "classifier-forest": ClassifierForest()}
