"""The clean and rejected rows produced by a validation check."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    clean: DataFrame
    rejected: DataFrame

    def labelled(self) -> DataFrame:
        """Union the clean and rejected rows, labelled by a ``bucket`` column."""
        clean = self.clean.withColumn("bucket", F.lit("clean"))
        return clean.unionByName(self.rejected.withColumn("bucket", F.lit("rejected")))
