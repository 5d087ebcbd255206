"""Split a backlog into batches for processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, range_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal-width ranges of ``range_col``, which must be a non-null integer column.

    If rows are numbered in ingestion order, each range filter skips the other batches' files.
    """
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return [df] * num_batches
    bounds = [
        min_value + (max_value - min_value) * batch // num_batches
        for batch in range(1, num_batches + 1)
    ]
    first = df.filter(F.col(range_col) <= bounds[0])
    return [
        first,
        *[
            df.filter((F.col(range_col) > lo) & (F.col(range_col) <= hi))
            for lo, hi in zip(bounds, bounds[1:])
        ],
    ]
