"""Experiments that measure model performance and the factors that affect it.

Each takes incidents with the model input columns and an ``split_name`` result in ``split_name``.
The input is scanned once regardless of the number of models; the fits run concurrently on the
profile counts.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    element_at,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.buckets import bucket_threshold, hash_bucket
from blotter.functions.measures import place, total
from blotter.models.learners import Boosted, Forest, Learner
from blotter.models.model import ArrestModel, predict_label
from blotter.models.training import (
    TrainingSet,
    count_profiles,
    profile_rate,
    train_and_test,
)
from blotter.operators import roc
from blotter.operators.evaluate import CONFUSION_CELLS, evaluate
from blotter.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    Feature,
    source_columns,
)
from blotter.operators.prepare import drop_missing
from blotter.plans.frames import create_local_df, union_all
from blotter.plans.overlap import map_concurrently
from blotter.plans.workspace import checkpoint_summary

_CATEGORICAL_COLUMNS = source_columns(CATEGORICAL_FEATURES)


def score_profiles(model: ArrestModel, profiles: DataFrame, **tags) -> DataFrame:
    """Add the model's ``score`` and ``prediction`` to profiles, plus a literal column per tag."""
    scored = model.score(profiles).withColumnRenamed("probability", "score")
    return checkpoint_summary(
        scored.withColumns({name: lit(value) for name, value in tags.items()})
    )


def rate_baseline(split_df: DataFrame) -> DataFrame:
    """Return one row of test metrics for scoring incidents by their type's training arrest rate."""
    counts = split_df.groupBy(*_CATEGORICAL_COLUMNS, "label", "split_name").agg(
        F.count("*").alias("records")
    )
    train_records = when(col("split_name") == "train", col("records"))
    scored = checkpoint_summary(counts).withColumn(
        "score", _type_rate(train_records, Window.partitionBy())
    )
    test = train_and_test(scored)[1].withColumn(
        "prediction", predict_label(col("score"))
    )
    return evaluate(test, weight="records").select(
        "n_skipped", *CONFUSION_CELLS, "accuracy", "auc"
    )


def cross_validate(
    split_df: DataFrame,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate forest size and depth on the training set, then test the best setting once."""
    spark = split_df.sparkSession
    fold = (hash_bucket("incident_id", salt="fold") % num_folds).alias("fold")
    train, test = train_and_test(count_profiles(split_df, "split_name", fold))
    fold_train_dfs = [
        train.filter(col("fold") != fold_index) for fold_index in range(num_folds)
    ]
    training_sets = map_concurrently(spark, TrainingSet.of, fold_train_dfs)

    def score_fold(trial: tuple[int, int, int]) -> DataFrame:
        trees, depth, fold_index = trial
        forest = Forest(trees=trees, max_depth=depth).fit(training_sets[fold_index])
        held_out = train.filter(col("fold") == fold_index)
        return score_profiles(forest, held_out, tree_count=trees, max_depth=depth)

    # Submit the largest forests first.
    trials = sorted(product(tree_counts, depths, range(num_folds)), reverse=True)
    grid = create_local_df(spark, trials, "tree_count int, max_depth int, fold long")
    fold_metrics = sort_array(collect_list(struct("fold", "auc")))
    is_best = place(desc_nulls_last("mean_auc"), "max_depth", "tree_count") == 1
    cv_results = checkpoint_summary(
        _with_test_metrics(
            grid, map_concurrently(spark, score_fold, trials), grid.columns
        )
        .groupBy("tree_count", "max_depth")
        .agg(fold_metrics["auc"].alias("fold_aucs"))
        .withColumn("mean_auc", _mean_ignoring_nulls(col("fold_aucs")))
        .withColumn("is_best", is_best)
    )
    best = cv_results.filter("is_best").first()
    best_model = Forest(trees=best.tree_count, max_depth=best.max_depth).fit(
        TrainingSet.of(train)
    )
    test_auc = roc.auc(score_profiles(best_model, test), weight="records").first().auc
    return cv_results.withColumn(
        "test_auc", when(col("is_best"), test_auc).cast("double")
    )


def sample_size_curve(
    split_df: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 100),
    learner: Learner = Forest(),
) -> DataFrame:
    """Train on nested samples of the training set and evaluate each model on the full test set."""
    bucketed = split_df.withColumn("bucket", hash_bucket("incident_id", salt="sample"))
    samples = (
        when(col("bucket") < bucket_threshold(pct / 100), pct)
        for pct in sorted(percents)
    )
    smallest_pct = coalesce(*samples).alias("smallest_pct")
    train, test = train_and_test(count_profiles(bucketed, "split_name", smallest_pct))
    trials = {pct: (train.filter(col("smallest_pct") <= pct), test) for pct in percents}
    return _compare_training_sets(split_df.sparkSession, trials, "sample_pct", learner)


def backtest(complete_df: DataFrame, learner: Learner = Forest()) -> DataFrame:
    """For each year after the first, evaluate a model trained only on earlier years.

    ``baseline_auc`` is the AUC of scoring by each type's arrest rate in those earlier years.
    """
    year = col("report_year")
    profiles = count_profiles(complete_df.filter(year.isNotNull()), year)
    years = sorted(value for (value,) in profiles.select(year).distinct().collect())
    trials = {
        value: (profiles.filter(year < value), profiles.filter(year == value))
        for value in years[1:]
    }
    metrics = _compare_training_sets(
        complete_df.sparkSession, trials, "report_year", learner
    )

    counts = profiles.groupBy(year, *_CATEGORICAL_COLUMNS, "label").agg(
        F.sum("records").alias("records")
    )
    prior_years = Window.orderBy(year.cast("long")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    scored = counts.withColumn("score", _type_rate(col("records"), prior_years))
    baseline = roc.auc(scored, ["report_year"], "records").withColumnRenamed(
        "auc", "baseline_auc"
    )
    joined = metrics.join(baseline, "report_year", "left")
    return joined.select(
        year, "n_train", "n_scored", "n_skipped", "baseline_auc", "auc"
    )


def ablation(split_df: DataFrame) -> DataFrame:
    """Report the forest's test AUC loss per dropped feature and the best remaining feature's AUC."""
    spark = split_df.sparkSession
    train, test = train_and_test(count_profiles(split_df, "split_name"))
    training_set = TrainingSet.of(train)
    dropped_features = ["none", *(feature.name for feature in FEATURES)]

    def score_without_feature(name: str) -> DataFrame:
        forest = Forest(ignored=(name,)).fit(training_set)
        return score_profiles(forest, test, dropped_feature=name, alone=False)

    scores = map_concurrently(spark, score_without_feature, dropped_features)
    for feature in FEATURES:
        tags = {"dropped_feature": lit(feature.name), "alone": lit(True)}
        scores.append(
            _score_by_train_rate(scores[0], training_set, feature.source).withColumns(
                tags
            )
        )
    trials = product(dropped_features, (False, True))
    grid = create_local_df(spark, trials, "dropped_feature string, alone boolean")

    name = col("dropped_feature")
    is_single_feature = col("alone")
    global_window = Window.partitionBy()

    def get_trial_auc(feature: str, single_feature: bool) -> Column:
        is_trial = (name == feature) & (is_single_feature == single_feature)
        return F.max(when(is_trial, col("auc"))).over(global_window)

    remaining_aucs = (
        when(name != f.name, get_trial_auc(f.name, single_feature=True))
        for f in FEATURES
    )
    return (
        _with_test_metrics(grid, scores, grid.columns)
        .withColumn("single_feature_auc", greatest(*remaining_aucs))
        .withColumn(
            "auc_loss", get_trial_auc("none", single_feature=False) - col("auc")
        )
        .filter(~is_single_feature)
        .select(name, "n_scored", "single_feature_auc", "auc", "auc_loss")
    )


def feature_trials(
    split_df: DataFrame, candidates: Sequence[Feature], learner: Learner = Forest()
) -> DataFrame:
    """Add each candidate to the default features and report its test AUC and gain over ``none``.

    An extra feature changes the feature subset size at each tree split, so ``none`` gets a constant
    one. All trials use the same rows: those with every candidate's value and no unseen category.
    """
    spark = split_df.sparkSession
    all_features = (*FEATURES, *candidates)
    profiles = count_profiles(split_df, "split_name", features=all_features).withColumn(
        "none", lit(0)
    )
    train, test = train_and_test(drop_missing(profiles, source_columns(all_features)))
    scorable = TrainingSet.of(train, all_features).feature_stages().transform(test)
    trials = [Feature("none", "none"), *candidates]

    def run_trial(feature: Feature) -> DataFrame:
        model = learner.fit(TrainingSet.of(train, (*FEATURES, feature)))
        return score_profiles(
            model, scorable.select(test.columns), added_feature=feature.name
        )

    grid = create_local_df(
        spark, ([feature.name] for feature in trials), "added_feature string"
    )
    baseline_auc = F.max(when(col("added_feature") == "none", col("auc"))).over(
        Window.partitionBy()
    )
    test_count = train_and_test(profiles)[1].agg(total("records")).first()[0]
    return _with_test_metrics(
        grid, map_concurrently(spark, run_trial, trials), grid.columns
    ).withColumns(
        {
            "n_skipped": test_count - col("n_scored"),
            "auc_gain": col("auc") - baseline_auc,
        }
    )


def boosting_curve(split_df: DataFrame, learner: Boosted = Boosted()) -> DataFrame:
    """Compute log loss and test AUC after each boosting iteration."""
    profiles = count_profiles(split_df, "split_name")
    model = learner.fit(TrainingSet.of(train_and_test(profiles)[0]))
    staged = _staged_margins(model, profiles)

    # The log-odds of an arrest are twice the margin.
    signed_logit = 2 * col("margin") * (2 * col("label") - 1)
    loss = col("records") * (
        log1p(exp(-F.abs(signed_logit))) + greatest(-signed_logit, lit(0.0))
    )
    is_test = col("split_name") == "test"
    losses = [
        total(loss, ~is_test).alias("train_loss"),
        total(loss, is_test).alias("test_loss"),
    ]
    scored = staged.withColumn("score", when(is_test, col("margin")))
    metrics = roc.auc(scored, ["round_no"], "records", losses)

    rounds = [(round_no, model.train_rows) for round_no in range(1, learner.trees + 1)]
    grid = create_local_df(split_df.sparkSession, rounds, "round_no int, n_train long")
    n_scored = zeroifnull(col("positives") + col("negatives"))
    curve = grid.join(metrics, "round_no", "left").select(
        *grid.columns,
        n_scored.alias("n_scored"),
        try_divide("train_loss", "n_train").alias("train_log_loss"),
        try_divide("test_loss", n_scored).alias("test_log_loss"),
        col("auc").alias("test_auc"),
    )
    return curve.withColumn(
        "is_best", place(asc_nulls_last("test_log_loss"), "round_no") == 1
    )


def _staged_margins(model: ArrestModel, profiles: DataFrame) -> DataFrame:
    """Return the cumulative weighted sum of tree predictions per scorable profile and ``round_no``."""
    scored = model.encode(profiles).filter(col("status") == "scored")
    weighted_predictions = []
    if not model.is_constant:
        gbt_model = model.predictor
        for i, (tree, weight) in enumerate(zip(gbt_model.trees, gbt_model.treeWeights)):
            scored = (
                tree.setFeaturesCol("features")
                .setPredictionCol(f"vote_{i}")
                .transform(scored)
            )
            weighted_predictions.append(weight * col(f"vote_{i}"))
    margins = aggregate(
        array(*weighted_predictions).cast("array<double>"),
        array(lit(0.0)),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )
    staged = checkpoint_summary(
        scored.select("split_name", "label", "records", margins.alias("margins"))
    )
    exploded = posexplode("margins").alias("round_no", "margin")
    return staged.select("split_name", "label", "records", exploded).filter(
        col("round_no") > 0
    )


def _compare_training_sets(
    spark: SparkSession,
    trials: Mapping[int, tuple[DataFrame, DataFrame]],
    key: str,
    learner: Learner,
) -> DataFrame:
    """Fit and evaluate the learner on each pair of train and test profiles."""
    schema = f"{key} int, n_train long"
    if not trials:
        return create_local_df(
            spark, [], f"{schema}, n_scored long, n_skipped long, auc double"
        )

    def run_trial(value: int) -> tuple[tuple[int, int], DataFrame]:
        train, test = trials[value]
        model = learner.fit(TrainingSet.of(train))
        return (value, model.train_rows), score_profiles(model, test, **{key: value})

    # Submit the largest training sets first.
    train_sizes, scores = zip(
        *map_concurrently(spark, run_trial, sorted(trials, reverse=True))
    )
    return _with_test_metrics(
        create_local_df(spark, train_sizes, schema), scores, [key]
    )


def _with_test_metrics(
    grid: DataFrame, scores: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Add ``n_scored``, ``n_skipped`` and ``auc`` to each trial's row, even without test rows."""
    is_unscored = col("score").isNull()
    counts = {
        "n_scored": total("records", ~is_unscored),
        "n_skipped": total("records", is_unscored),
    }
    measures = [count.alias(name) for name, count in counts.items()]
    metrics = roc.auc(union_all(scores), keys, "records", measures).drop(
        *roc.LABEL_COUNTS
    )
    return grid.join(metrics, list(keys), "left").fillna(0, list(counts))


def _type_rate(train_records: Column, window: WindowSpec) -> Column:
    """Return each type's training arrest rate over the window, or null for an unseen category."""
    type_window, flag_window = (
        window.partitionBy(source) for source in _CATEGORICAL_COLUMNS
    )
    rate = F.sum(train_records * col("label")).over(type_window) / F.sum(
        train_records
    ).over(type_window)
    return when(F.count(train_records).over(flag_window) > 0, rate)


def _score_by_train_rate(
    scores: DataFrame, training_set: TrainingSet, source: str
) -> DataFrame:
    """Rescore a model's scored profiles with the training arrest rate of their ``source`` value."""
    rates = training_set.profiles.groupBy(source).agg(profile_rate().alias("rate"))
    overall_rate = try_divide(lit(training_set.arrests), lit(training_set.rows))
    joined = scores.filter(col("status") == "scored").join(rates, source, "left")
    return joined.withColumn("score", coalesce("rate", overall_rate)).drop("rate")


def _mean_ignoring_nulls(values: Column) -> Column:
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )
