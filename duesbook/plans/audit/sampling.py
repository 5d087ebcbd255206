"""Sample reconciled payments for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.operators.windows import OrderedGroups
from duesbook.runtime import materialize
from duesbook.schemas import MISSING

STRATUM_COLUMNS = ["period", "flagged"]


def audit_sample(
    reconciled: DataFrame,
    seed: int = 0,
    flagged_one_in: int = 10,
    unflagged_one_in: int = 100,
) -> DataFrame:
    """Sample an exact fraction, rounded up, of each period's flagged and unflagged payments with a member ID.

    Payments are ranked by a hash of the seed and member ID, and the lowest hashes are selected. Selection is
    therefore uniform within each stratum and independent of row order.
    """
    population = materialize(
        reconciled.filter(F.col("member_id") != MISSING)
        .groupBy("member_id", "period", "amount")
        .agg(F.bool_or(F.col("wrong_type") | F.col("wrong_amount")).alias("flagged"))
    )
    hashed = population.withColumn("lot", F.xxhash64(F.lit(seed), "member_id"))
    ranked = OrderedGroups(STRATUM_COLUMNS, ["lot", "member_id"]).with_position(
        hashed, "place"
    )
    with_sizes = ops.lookup_join(
        ranked,
        materialize(ops.key_counts(population, STRATUM_COLUMNS, "stratum_size")),
        STRATUM_COLUMNS,
    )
    sampling_interval = F.when(F.col("flagged"), flagged_one_in).otherwise(
        unflagged_one_in
    )
    return with_sizes.filter(
        (F.col("place") - 1) * sampling_interval < F.col("stratum_size")
    ).drop("lot", "place")
