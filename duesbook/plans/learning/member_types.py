"""Predicting a member's correct type without their birth date."""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.text import clean_text
from duesbook.operators.joins import fits_broadcast
from duesbook.plans.billing.assessment import assess_fees
from duesbook.plans.register.cleaning import select_unique_members
from duesbook.runtime import run_in_parallel, materialize

NUM_FOLDS = 3
MIN_LEAF_MEMBERS = 5
INSTALMENT_PLANS = [1, 2, 4, 12]
_MAX_AGE = 120
_AGE_BOUND_COLUMNS = ["at_least", "at_most", "latest_at_least", "latest_at_most"]


def predict_member_types(
    members: DataFrame, fees: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return a ``predicted_type`` for each member with a unique ID, and the ``known_type`` if exactly one matches.

    A decision tree uses the registered type and age bounds inferred from payments as features. Predictions are
    out-of-fold: each fold is scored by a tree trained on the other folds, which prevents label leakage.
    """
    unambiguous = assess_fees(members, fees, as_of).filter(F.col("band_count") == 1)
    member_features = materialize(
        select_unique_members(members, "member_type")
        .join(
            unambiguous.select("member_id", F.col("expected_type").alias("known_type")),
            "member_id",
            "left",
        )
        .join(_infer_age_bounds(fees, payments, as_of), "member_id", "left")
        .withColumns(
            {
                "member_type": clean_text("member_type"),
                "fold": F.pmod(F.xxhash64("member_id"), NUM_FOLDS),
            }
        )
        .fillna(-1, _AGE_BOUND_COLUMNS)
    )
    examples = ops.known_rows(member_features, "known_type")
    weighted_examples = materialize(
        ops.key_counts(
            examples,
            ["fold", "member_type", *_AGE_BOUND_COLUMNS, "known_type"],
            "weight",
        )
    )
    # Safe to collect: each age has at most one known type, so there are no more types than ages.
    label_counts = (
        weighted_examples.groupBy("fold", "known_type")
        .agg(F.sum("weight").alias("members"))
        .collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = member_features.filter(F.col("fold") == fold)
        types = sorted({row.known_type for row in label_counts if row.fold != fold})
        if not types:
            predicted_type = F.lit(
                min((row.known_type for row in label_counts), default="")
            )
            return holdout_df.select(
                "member_id", "known_type", predicted_type.alias("predicted_type")
            )
        label = F.array_position(F.lit(types), F.col("known_type")) - 1.0
        train_df = weighted_examples.filter(F.col("fold") != fold).withColumns(
            {"features": _build_features(types), "label": label}
        )
        classifier = _build_classifier(
            sum(row.members for row in label_counts if row.fold != fold)
        )
        predictions = classifier.fit(train_df).transform(
            holdout_df.withColumn("features", _build_features(types))
        )
        predicted_type = F.get(F.lit(types), F.col("prediction").cast("int"))
        return predictions.select(
            "member_id", "known_type", predicted_type.alias("predicted_type")
        )

    fold_predictions = run_in_parallel(
        members.sparkSession,
        *[partial(predict_fold, fold) for fold in range(NUM_FOLDS)]
    )
    return reduce(DataFrame.union, fold_predictions)


def _build_classifier(member_count: int) -> DecisionTreeClassifier:
    min_leaf_fraction = min(MIN_LEAF_MEMBERS / member_count, 0.1)
    return DecisionTreeClassifier(
        weightCol="weight",
        maxDepth=8,
        maxBins=128,
        minWeightFractionPerNode=min_leaf_fraction,
        seed=0,
    )


def _infer_age_bounds(fees: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Infer bounds on each payer's current age from payments that match a band's fee or instalment.

    Bounds are computed both across all matched periods and for the latest one.
    """
    years_since = as_of.year - F.col("period").cast("long")
    expected_amounts = (
        ops.FeeSchedule(fees)
        .bands.withColumn("parts", F.explode(F.lit(INSTALMENT_PLANS)))
        .select(
            "period",
            F.floor(F.col("fee") / F.col("parts")).alias("whole_amount"),
            (F.col("min_age") + years_since).alias("at_least"),
            (F.coalesce("max_age", F.lit(_MAX_AGE)) + years_since).alias("at_most"),
        )
    )
    paid_amounts = payments.select(
        "member_id", "period", F.floor("amount").alias("whole_amount")
    )
    matched = ops.lookup_join(
        paid_amounts,
        expected_amounts,
        ["period", "whole_amount"],
        broadcast=fits_broadcast(fees),
    )
    by_period = matched.groupBy("member_id", "period").agg(
        F.min("at_least").alias("lo"), F.max("at_most").alias("hi")
    )
    bound_aggs = [
        F.max("lo"),
        F.min("hi"),
        F.max_by("lo", "period"),
        F.max_by("hi", "period"),
    ]
    return (
        by_period.groupBy("member_id")
        .agg(*bound_aggs)
        .toDF("member_id", *_AGE_BOUND_COLUMNS)
    )


def _build_features(types: list[str]) -> Column:
    """Build a vector of the age bounds and one flag per type for a fuzzy match with the registered type."""
    type_matches = [
        F.coalesce(F.levenshtein("member_type", F.lit(name), 2) >= 0, F.lit(False))
        for name in types
    ]
    return array_to_vector(
        F.array(
            *[
                value.cast("double")
                for value in [*map(F.col, _AGE_BOUND_COLUMNS), *type_matches]
            ]
        )
    )
