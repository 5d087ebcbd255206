"""Streaming jobs on the bank payment feed. Every job deduplicates redelivered messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.money import to_total_amount, total
from duesbook.plans.billing.balances import period_totals
from duesbook.plans.register.cleaning import valid_members
from duesbook.runtime import run_in_parallel, materialize
from duesbook.schemas import (
    BALANCE,
    DATE,
    INT,
    LONG,
    MONEY,
    PAYMENTS,
    TEXT,
    TIMESTAMP,
    TOTAL,
    build_schema,
)
from duesbook.sources.batch_tables import AppendLog, KeyedTable
from duesbook.streaming.job import StreamJob

LATE_AFTER_DAYS = 7


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["message_id"])


class PaymentRating(StreamJob):
    """Checks each payment against the lowest fee for the payer's age, using a register snapshot taken at startup."""

    SCHEMA = build_schema(
        message_id=LONG,
        member_id=LONG,
        period=INT,
        amount=MONEY,
        age=INT,
        fee=MONEY,
        balance=BALANCE,
        status=TEXT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        fees: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, folder)
        self._rated = AppendLog(spark, f"{folder}/rated_payments", self.SCHEMA)
        self._schedule = ops.FeeSchedule(fees)
        self._ages = materialize(
            valid_members(members, as_of).select("member_id", "age")
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_messages(
            feed.select("message_id", "member_id", "period", "amount")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with_fees = self._schedule.with_lowest_fee(
            ops.lookup_join(batch_df, self._ages, "member_id", "left")
        )
        status = (
            F.when(F.col("age").isNull(), "no_member")
            .when(F.col("fee").isNull(), "no_fee")
            .when(F.col("amount").isNull(), "no_amount")
            .when(F.col("balance") > 0, "underpaid")
            .when(F.col("balance") < 0, "overpaid")
            .otherwise("correct")
        )
        self._rated.append(
            ops.with_balance(with_fees, "fee", "amount", "balance").withColumn(
                "status", status
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self._rated.read()


class UniquePayments(StreamJob):
    """Stores a member's only payment in ``clean``. If the member pays again, both payments go to ``rejected``."""

    SCHEMA = build_schema(build_schema(message_id=LONG), PAYMENTS)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = KeyedTable(spark, f"{folder}/clean", self.SCHEMA, "member_id")
        self.rejected = AppendLog(spark, f"{folder}/rejected", self.SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        """Emit new messages, plus one row per payer with a ``repeated`` flag for multiple payments so far."""
        messages = deduplicate_messages(feed.select(*self.SCHEMA.names))
        payers = feed.groupBy("member_id").agg(
            (F.min("message_id") < F.max("message_id")).alias("repeated")
        )
        return messages.unionByName(payers, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        messages = ops.known_rows(batch_df, "message_id").drop("repeated")
        repeat_payers = batch_df.filter("repeated").select("member_id")

        def update_clean() -> None:
            self.clean.replace(
                ops.rows_without_keys(messages, "member_id", repeat_payers),
                repeat_payers,
                batch,
            )

        def append_rejected() -> None:
            retracted = self.clean.read(before=batch, keys=repeat_payers)
            self.rejected.append(
                ops.rows_with_keys(messages, "member_id", repeat_payers).union(
                    retracted
                ),
                batch,
            )

        run_in_parallel(self.spark, update_clean, append_rejected)

    def read(self) -> DataFrame:
        return ops.Split(self.clean.read(), self.rejected.read()).labelled()


class MemberBalances(StreamJob):
    """Maintains a running balance for each valid member and period in the feed, starting from the ledger totals."""

    KEY = ["member_id", "period"]
    SCHEMA = build_schema(
        member_id=LONG,
        period=INT,
        opening_paid=TOTAL,
        feed_paid=TOTAL,
        message_count=LONG,
        last_booked_at=TIMESTAMP,
        fee=MONEY,
        balance=TOTAL,
    )
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        fees: DataFrame,
        payments: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, folder)
        self._balances = KeyedTable(spark, f"{folder}/balances", self.SCHEMA, self.KEY)
        self._schedule, self._ages, self._opening = run_in_parallel(
            spark,
            lambda: ops.FeeSchedule(fees),
            lambda: materialize(
                valid_members(members, as_of).select("member_id", "age")
            ),
            lambda: materialize(period_totals(payments).drop("payment_count")),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            deduplicate_messages(ops.known_rows(feed, *self.KEY))
            .groupBy(*self.KEY)
            .agg(
                total("amount").alias("feed_paid"),
                F.count("*").alias("message_count"),
                F.max("booked_at").alias("last_booked_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        accounts = ops.lookup_join(batch_df, self._opening, self.KEY, "left")
        accounts = accounts.join(
            ops.rows_with_keys(self._ages, "member_id", batch_df), "member_id"
        )
        with_fees = self._schedule.with_lowest_fee(
            accounts.withColumn("opening_paid", to_total_amount("paid"))
        )
        balance = F.col("fee") - F.col("opening_paid") - F.col("feed_paid")
        self._balances.replace(with_fees.withColumn("balance", balance), batch=batch)

    def read(self) -> DataFrame:
        return self._balances.read()


class DailyReceipts(StreamJob):
    """Aggregates receipts by payment date, updating past dates when late payments arrive."""

    SCHEMA = build_schema(
        paid_date=DATE,
        message_count=LONG,
        payer_count=LONG,
        received=TOTAL,
        late_count=LONG,
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = KeyedTable(
            spark, f"{folder}/daily_receipts", self.SCHEMA, "paid_date"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        # Streaming doesn't support distinct counts. Explode each message into two rows, one keyed by message ID and
        # one by date and payer, so a single deduplication leaves one row per message and one per payer and date.
        is_late = F.datediff(F.to_date("booked_at"), "paid_date") > LATE_AFTER_DAYS
        is_message = F.col("is_message")
        exploded = feed.withColumn(
            "is_message", F.explode(F.array(F.lit(True), F.lit(False)))
        ).select(
            "paid_date",
            F.when(is_message, F.col("message_id")).alias("message_id"),
            F.when(~is_message, F.col("member_id")).alias("member_id"),
            F.when(is_message, F.col("amount")).alias("amount"),
            (is_message & is_late).alias("is_late"),
        )
        return (
            exploded.dropDuplicates(["paid_date", "message_id", "member_id"])
            .groupBy("paid_date")
            .agg(
                F.count("message_id").alias("message_count"),
                F.count("member_id").alias("payer_count"),
                total("amount").alias("received"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._days.replace(batch_df, batch=batch)

    def read(self) -> DataFrame:
        return self._days.read()
