"""Data quality checks for missing values and key constraint violations in the raw tables."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from duesbook import operators as ops
from duesbook.functions.text import comparable, exact_column


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and blank strings in every column, scanning each table once."""
    return reduce(
        DataFrame.union, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(field: StructField) -> Column:
        value = exact_column(field.name)
        is_blank = (
            F.trim(value) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
        )

    return df.agg(F.array(*map(profile_column, df.schema)).alias("columns")).select(
        F.lit(table_name).alias("table_name"),
        F.inline("columns"),
        (F.array_max("columns.null_count") > 0).alias("table_has_missing"),
    )


def key_constraint_check(
    members: DataFrame, fees: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one validation result for each declared primary and foreign key."""
    members = members.withColumn("member_type", comparable("member_type"))
    fees = fees.withColumn("member_type", comparable("member_type"))
    results = [
        check_primary_key("members_key", members, "member_id"),
        check_primary_key("fees_key", fees, "member_type", "period"),
        check_foreign_key("payments_member", payments, "member_id", members),
        check_foreign_key("payments_period", payments, "period", fees),
        check_foreign_key("members_type", members, "member_type", fees),
    ]
    return reduce(DataFrame.union, results)


def check_primary_key(rule_name: str, df: DataFrame, *key: str) -> DataFrame:
    """Validate a primary key. Every row with a duplicated key counts as a violation."""
    return _summarize_check(
        rule_name, ops.key_counts(df, key, "rows"), key, broken=F.col("rows") > 1
    )


def check_foreign_key(
    rule_name: str, df: DataFrame, key: str, parent: DataFrame
) -> DataFrame:
    """Validate a foreign key. Both tables are aggregated to distinct keys before comparison."""
    all_keys = df.select(key, F.lit(False).alias("in_parent")).union(
        parent.select(key, F.lit(True))
    )
    counts = all_keys.groupBy(key).agg(
        F.count_if(~F.col("in_parent")).alias("rows"),
        F.bool_or("in_parent").alias("found"),
    )
    return _summarize_check(rule_name, counts, (key,), broken=~F.col("found"))


def _summarize_check(
    rule_name: str, key_counts: DataFrame, key: tuple[str, ...], broken: Column
) -> DataFrame:
    has_null = reduce(or_, [F.col(name).isNull() for name in key])

    def count_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return key_counts.agg(
        F.lit(rule_name).alias("rule_name"),
        count_rows(F.lit(True)).alias("row_count"),
        count_rows(has_null).alias("null_rows"),
        count_rows(~has_null & broken).alias("broken_rows"),
        (count_rows(has_null | broken) == 0).alias("passed"),
    )
