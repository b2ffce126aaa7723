"""Model explanations as DataFrames: importances, coefficients, rules and Shapley values."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    collect_set,
    desc,
    exp,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from blotter.functions.measures import place, total
from blotter.models.learners import Logistic, Tree
from blotter.models.model import ArrestModel
from blotter.models.training import TrainingSet, profile_rate
from blotter.operators.features import source_columns, vector_inputs
from blotter.plans.frames import create_local_df
from blotter.plans.workspace import checkpoint_summary


def feature_names(model: ArrestModel) -> list[str]:
    """Return the feature names in the order of the model's feature vector."""
    names = dict(
        zip(vector_inputs(model.features), (feature.name for feature in model.features))
    )
    return [names[column] for column in model.stages.stages[-2].getInputCols()]


def feature_importances(spark: SparkSession, model: ArrestModel) -> DataFrame:
    """Return a tree model's impurity-based feature importances in descending order."""
    names = feature_names(model)
    importances = (
        [0] * len(names)
        if model.is_constant
        else model.predictor.featureImportances.toArray()
    )
    ranking = sorted(
        zip(names, map(float, importances)), key=lambda pair: pair[1], reverse=True
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    # Coalesce to one partition so this small result is written as a single, ordered file.
    return create_local_df(
        spark, rows, "feature string, importance double, place int"
    ).coalesce(1)


def logistic_terms(training: TrainingSet, learner: Logistic = Logistic()) -> DataFrame:
    """Fit a logistic regression and return its coefficients, odds ratios and final objective.

    The result is empty unless the training set contains both classes, since otherwise the objective
    has no attainable minimum.
    """
    model, rows = learner.fit(training), []
    if not model.is_constant:
        predictor = model.predictor
        coefficients = dict(zip(feature_names(model), predictor.coefficients))
        terms = {"intercept": predictor.intercept, **coefficients}
        objective = predictor.summary.objectiveHistory[-1]
        rows = [(term, float(value), objective) for term, value in terms.items()]
    schema = "term string, coefficient double, objective double"
    return create_local_df(training.profiles.sparkSession, rows, schema).select(
        "term", "coefficient", exp("coefficient").alias("odds_ratio"), "objective"
    )


def tree_rules(training: TrainingSet, max_depth: int = 5) -> DataFrame:
    """Fit a decision tree and return one rule per leaf, ranked by descending arrest rate.

    Each rule lists the ranges and categories observed in the leaf's training rows, so every
    training row matches exactly one rule.
    """
    model = Tree(max_depth=max_depth).fit(training)
    predictions = model.stages.transform(training.profiles)
    leaves = predictions.groupBy(
        lit("root").alias("leaf") if model.is_constant else "leaf"
    ).agg(
        F.min("event_hour").alias("hour_min"),
        F.max("event_hour").alias("hour_max"),
        F.min("district").alias("district_min"),
        F.max("district").alias("district_max"),
        sort_array(collect_set("primary_type")).alias("type_values"),
        sort_array(collect_set(col("domestic_text") == "true")).alias(
            "domestic_values"
        ),
        total("records").alias("records"),
        profile_rate().alias("arrest_rate"),
    )
    return leaves.select(
        place(desc("arrest_rate"), "leaf").alias("leaf_id"), *leaves.columns[1:]
    )


def contributions(model: ArrestModel, population: DataFrame) -> DataFrame:
    """Decompose the score of each profile in ``population`` into exact Shapley values.

    The value of a feature coalition is the mean score of the incidents that match on those
    features. A feature's Shapley value is its marginal contribution averaged over all feature
    permutations, so ``base_probability`` and the contributions sum to ``probability``.
    """
    feature_cols = source_columns(model.features)
    profiles = population.groupBy(*feature_cols).agg(F.sum("records").alias("records"))
    scored_df = checkpoint_summary(
        model.score(profiles).filter(col("status") == "scored")
    )

    # ``known`` is a bitmask of the features in the coalition; all other features are set to null.
    num_features = len(feature_cols)
    mask = col("known")
    in_coalition = [bit_get(mask, lit(i)) == 1 for i in range(num_features)]
    masked_features = struct(
        *(
            when(bit, col(name)).alias(name)
            for bit, name in zip(in_coalition, feature_cols)
        )
    )
    coalitions = scored_df.withColumn(
        "known", explode(sequence(lit(0), lit(2**num_features - 1)))
    )
    coalitions = coalitions.withColumn("seen", masked_features)
    mean_score = F.sum(col("records") * col("probability")) / F.sum("records")
    coalition_values = coalitions.groupBy("known", "seen").agg(
        mean_score.alias("worth")
    )

    # Shapley weights: the fraction of permutations in which a feature directly follows a given
    # coalition of each size.
    weights = lit(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    size = bit_count(mask)
    coalition_value = col("worth")
    shapley_values = (
        F.sum(
            coalition_value
            * when(bit, get(weights, size - 1)).otherwise(-get(weights, size))
        )
        for bit in in_coalition
    )
    return (
        coalitions.join(coalition_values, ["known", "seen"])
        .groupBy(*feature_cols, "probability")
        .agg(
            F.max(when(mask == 0, coalition_value)).alias("base_probability"),
            *(
                value.alias(f"{f.name}_contribution")
                for f, value in zip(model.features, shapley_values)
            ),
        )
    )
