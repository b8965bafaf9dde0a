"""Forecast search results with models trained on earlier seasons.

Both models use target encodings of the dog, class and judge: their mean label in the training
seasons, smoothed towards the global mean. To prevent leakage, training rows are encoded out of
fold, with folds assigned by date, and holdout labels are never used in any feature.

The models are fitted on all training rows, including duplicates. Two safeguards keep a heavily
duplicated search from biasing the fit: its duplicates have a total weight of one in the target
encodings, and the duplicate count is a feature that absorbs their effect. Holdout searches are
assigned a count of one.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from scentboard.operators.copies import split_duplicate_candidates
from scentboard.operators.performance import compute_exact_median
from scentboard.operators.selection import filter_valid_dates, drop_null_measures
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.inputs import repartition_if_small
from scentboard.sources.scratch import (
    discard,
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)
from scentboard.vocabulary import ANONYMOUS_DOGS, MAX_SEARCH_SCORE, SEARCH_TYPES

log = logging.getLogger(__name__)

FIRST_HOLDOUT_SEASON = 2025

# Each key yields one feature per prefix: its first column, then both columns together.
TARGET_ENCODING_KEYS = (("klass", "typ_av_sok"), ("domare",), ("dog", "typ_av_sok"))

# Target encodings are smoothed with this many pseudo-observations at the global mean.
PRIOR_SEARCHES = 10
NUM_FOLDS = 5
# Ridge penalties for standardised and unscaled features, respectively.
RIDGE_PENALTY, UNSCALED_PENALTY = 1e-4, 1e-6
MIN_PROBABILITY = 1e-6

_HOLDOUT_FOLD = -1

# Rows that match on all of these columns are treated as duplicates.
_SEARCH_KEY_COLUMNS = (
    "comp_id",
    "datum",
    "typ_av_sok",
    "stamtavlenamn",
    "start_position",
)
_RESULT_COLUMNS = ("placering", "poang", "fel", "tid")


@dataclass(frozen=True)
class Forecast:
    """Holdout predictions, with evaluation metrics for the model and a constant baseline.

    ``quality`` is empty if either the training set or the holdout set is empty.
    """

    predictions: DataFrame
    quality: dict[str, float]


def forecast_full_scores(
    searches: DataFrame, first_held_out: int = FIRST_HOLDOUT_SEASON
) -> Forecast:
    """Predict each holdout single search's full-score ``probability`` by logistic regression."""
    is_full_score = (col("poang") >= MAX_SEARCH_SCORE).cast("double")
    examples, summary = _build_examples(
        drop_null_measures(searches, "poang"), is_full_score, first_held_out
    )
    columns = ["search_id", (col("label") == 1).alias("full_score"), "probability"]
    if not (summary["training"] and summary["held_out"]):
        return Forecast(
            _filter_holdout(examples).withColumn("probability", lit(0.5))[columns], {}
        )

    examples = _with_features(examples, summary["voted_mean"])
    # With so few features, Newton's method needs far fewer passes than a quasi-Newton solver.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=UNSCALED_PENALTY, tol=1e-2
    )
    log_odds = _fit(estimator, examples)
    predictions = _filter_holdout(examples).withColumn(
        "probability", _clamp_probability(1 / (1 + exp(-log_odds)))
    )

    def log_loss(probability: Column) -> Column:
        return avg(
            -F.log(when(col("label") == 1, probability).otherwise(1 - probability))
        )

    metrics = _compute_metrics(
        predictions,
        log_loss=log_loss(col("probability")),
        constant_log_loss=log_loss(_clamp_probability(lit(summary["mean"]))),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["area_under_roc"] = evaluator.evaluate(predictions)
    log.info("Full scores from %d on: %s", first_held_out, metrics)
    return Forecast(predictions[columns], metrics)


def forecast_search_times(
    searches: DataFrame, first_held_out: int = FIRST_HOLDOUT_SEASON
) -> Forecast:
    """Predict the duration (``predicted_seconds``) of each holdout single search with a full score.

    The regression is fitted on log time, so it estimates the typical duration rather than the
    arithmetic mean, which is inflated by a few very slow searches.
    """
    successful = searches.filter((col("poang") >= MAX_SEARCH_SCORE) & (col("tid") > 0))
    examples, summary = _build_examples(
        successful, F.log("tid"), first_held_out, keep=["tid"]
    )
    columns = ["search_id", "tid", "predicted_seconds"]
    if not (summary["training"] and summary["held_out"]):
        null_prediction = lit(None).cast("double")
        return Forecast(
            _filter_holdout(examples).withColumn("predicted_seconds", null_prediction)[
                columns
            ],
            {},
        )

    examples = _with_features(examples, summary["voted_mean"])
    log_time = _fit(LinearRegression(regParam=RIDGE_PENALTY, solver="normal"), examples)
    clamped_log_time = _clamp(log_time, summary["least"], summary["greatest"])
    predictions = _filter_holdout(examples).withColumn(
        "predicted_seconds", exp(clamped_log_time)
    )

    with discarding_intermediates(searches.sparkSession):
        pooled_training = _filter_training(examples).withColumn("fold", lit(0))
        _, median = compute_exact_median(pooled_training, ["fold"], "tid").first()
    metrics = _compute_metrics(
        predictions,
        mean_absolute_error=avg(F.abs(col("tid") - col("predicted_seconds"))),
        constant_mean_absolute_error=avg(F.abs(col("tid") - median)),
    )
    log.info("Search times from %d on: %s", first_held_out, metrics)
    return Forecast(predictions[columns], metrics)


def _build_examples(
    searches: DataFrame, label: Column, first_held_out: int, keep: Sequence[str] = ()
) -> tuple[DataFrame, dict]:
    """Return validly dated single searches with ``label`` and ``fold``, plus training statistics.

    Rows are kept narrow because they go through one join per encoding key: dogs and judges are
    hashed, only holdout rows retain ``search_id``, and extra columns are limited to ``keep``.
    """
    pedigree_name = col("stamtavlenamn")
    # Identify dogs without a pedigree by handler and call name.
    fallback_dog_id = when(
        pedigree_name.isin(*ANONYMOUS_DOGS), xxhash64("forare", "hund_namn")
    )
    is_training = year("held_on") < first_held_out
    fold = when(is_training, pmod(xxhash64("held_on"), NUM_FOLDS))
    single_searches = searches.filter(col("typ_av_sok").isin(*SEARCH_TYPES))
    examples = filter_valid_dates(_with_duplicate_count(single_searches)).select(
        when(~is_training, col("search_id")).alias("search_id"),
        *keep,
        "klass",
        "typ_av_sok",
        when(col("domare").isNotNull(), xxhash64("domare")).alias("domare"),
        fallback_dog_id.otherwise(xxhash64(pedigree_name)).alias("dog"),
        fold.otherwise(_HOLDOUT_FOLD).alias("fold"),
        label.alias("label"),
        when(is_training, col("copies")).otherwise(1).alias("copies"),
    )
    training_label = _training_label()
    return materialize_with_metrics(
        examples,
        "examples",
        training=F.count(training_label),
        held_out=F.count("*") - F.count(training_label),
        mean=avg(training_label),
        voted_mean=F.sum(training_label * _training_weight())
        / F.sum(_training_weight()),
        least=F.min(training_label),
        greatest=F.max(training_label),
    )


def _with_duplicate_count(searches: DataFrame) -> DataFrame:
    """Add each search's occurrence count as ``copies``, without shuffling unique rows."""
    dedup_columns = [*_SEARCH_KEY_COLUMNS, *_RESULT_COLUMNS]
    candidates, unique = split_duplicate_candidates(
        searches, dedup_columns, "search_id"
    )
    candidates = candidates.withColumn("content", xxhash64(*dedup_columns))
    counts = candidates.groupBy("content").agg(F.count("*").alias("copies"))
    with_counts = skew_safe_join(candidates.drop("copies"), counts, "content").drop(
        "content"
    )
    return unique.drop("content").withColumn("copies", lit(1)).unionByName(with_counts)


def _training_label() -> Column:
    return when(col("fold") != _HOLDOUT_FOLD, col("label"))


def _training_weight() -> Column:
    return when(col("fold") != _HOLDOUT_FOLD, 1 / col("copies"))


def _filter_training(examples: DataFrame) -> DataFrame:
    return examples.filter(col("fold") != _HOLDOUT_FOLD)


def _filter_holdout(examples: DataFrame) -> DataFrame:
    return examples.filter(col("fold") == _HOLDOUT_FOLD)


def _compute_target_encodings(
    examples: DataFrame, key: Sequence[str], global_mean: float
) -> DataFrame:
    """Return smoothed out-of-fold mean deviations per key and fold, in the array ``record``."""
    fold_stats = examples.groupBy(*key, "fold").agg(
        coalesce(F.sum(_training_weight()), lit(0.0)).alias("count"),
        coalesce(
            F.sum(_training_weight() * (_training_label() - global_mean)), lit(0.0)
        ).alias("excess"),
    )

    def smoothed_mean(columns: Sequence[str]) -> Column:
        count, deviation_sum = (
            F.sum(name).over(Window.partitionBy(*columns)) - col(name)
            for name in ("count", "excess")
        )
        return deviation_sum / (count + PRIOR_SEARCHES)

    encodings = array(*[smoothed_mean(key[: index + 1]) for index in range(len(key))])
    return materialize(
        fold_stats.select(*key, "fold", encodings.alias("record")), "track-records"
    )


def _with_features(examples: DataFrame, global_mean: float) -> DataFrame:
    """Materialize the examples with a ``features`` column and discard the input table."""

    def build_features() -> DataFrame:
        df = examples
        encoding_columns = {key: f"{key[0]}_record" for key in TARGET_ENCODING_KEYS}
        # The small class table needs no shuffle; join it last to keep its encodings out of shuffles.
        for key in sorted(TARGET_ENCODING_KEYS, key=lambda key: key[0] == "klass"):
            df = skew_safe_join(
                df, _compute_target_encodings(examples, key, global_mean), *key, "fold"
            )
            df = df.withColumnRenamed("record", encoding_columns[key])
        features = concat(
            array(col("copies").cast("double") - 1), *encoding_columns.values()
        )
        columns_to_drop = chain(
            ["copies"], encoding_columns.values(), *TARGET_ENCODING_KEYS
        )
        return df.withColumn("features", features).drop(*columns_to_drop)

    featurized = materialize_tidily(examples.sparkSession, "features", build_features)
    discard(examples)
    return featurized


def _fit(
    estimator: LinearRegression | GeneralizedLinearRegression, examples: DataFrame
) -> Column:
    """Fit on the training rows and return the linear predictor as a column expression."""
    training = repartition_if_small(
        _filter_training(examples).select("label", "features")
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(
        (col("features")[index] * weight for index, weight in weights), model.intercept
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _clamp_probability(probability: Column) -> Column:
    return _clamp(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)


def _compute_metrics(df: DataFrame, **aggregates: Column) -> dict[str, float]:
    return (
        df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )
