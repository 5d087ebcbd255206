"""K-means segmentation of paying members."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import run_in_parallel, materialize, materialize_with_metrics

FEATURE_COLUMNS = ["age", "period_count", "instalments"]
MAX_INSTALMENTS = 12.0


def payer_segments(
    members: DataFrame,
    payments: DataFrame,
    as_of: date,
    num_segments: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster valid paying members by age, number of periods paid and payments per period.

    Features are standardized. K-means is fitted ``num_runs`` times on the distinct feature vectors, weighted by
    member count, and the model with the lowest training cost is used.
    """
    by_period = ops.key_counts(
        ops.known_rows(payments, "member_id", "period"), ["member_id", "period"]
    )
    payment_stats = by_period.groupBy("member_id").agg(
        F.count("*").cast("int").alias("period_count"),
        F.least(F.sum("row_count") / F.count("*"), F.lit(MAX_INSTALMENTS)).alias(
            "instalments"
        ),
    )
    payers, feature_stats = materialize_with_metrics(
        payment_stats.join(valid_members(members, as_of), "member_id").select(
            "member_id", *FEATURE_COLUMNS
        ),
        **{f"mean_{name}": F.avg(name) for name in FEATURE_COLUMNS},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    nonconstant_cols = [
        name
        for name in FEATURE_COLUMNS
        if (feature_stats[f"spread_{name}"] or 0) > 1e-9
    ]
    if not nonconstant_cols:
        return payers.withColumn("segment", F.lit(0))

    scaled = [
        (F.col(name) - feature_stats[f"mean_{name}"]) / feature_stats[f"spread_{name}"]
        for name in nonconstant_cols
    ]
    features = array_to_vector(F.array(*scaled))
    points = materialize(ops.key_counts(payers, nonconstant_cols, "weight")).withColumn(
        "features", features
    )
    estimators = [
        KMeans(k=num_segments, weightCol="weight", maxIter=50, tol=0.01, seed=seed)
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        members.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("segment")
        .transform(payers.withColumn("features", features))
        .drop("features")
    )
