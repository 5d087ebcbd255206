"""Test that streaming jobs match their SQL specs despite out-of-order data, redelivery, mid-batch failures and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from duesbook.schemas import TABLES
from duesbook.sources.tables import Tables
from duesbook.streaming.headcount import TypeHeadcount
from duesbook.streaming.intake import WorkbookIngestion
from duesbook.streaming.payments import (
    DailyReceipts,
    MemberBalances,
    PaymentRating,
    UniquePayments,
)
from duesbook.streaming.unknown_payers import UnknownPayers
from tests.support import workbooks
from tests.support.books import (
    GOLDEN_FEES,
    GOLDEN_MEMBERS,
    GOLDEN_PAYMENTS,
    make_edge_case_tables,
    make_overlapping_batches,
)
from tests.support.failures import failing_on_write_to
from tests.support.rows import (
    AS_OF,
    arrow_table,
    timestamp_at,
    bag,
    make_change,
    column,
    make_message,
    write_tables,
)
from tests.support.sql import run_spec_rows

ROWS = make_edge_case_tables(seed=3)
FEED, CHANGES = "payment_feed", "member_changes"

# Each entry holds the job class, its static inputs, its streaming sources and the last table it writes in a batch.
JOBS = {
    "stream_rate_payments": (
        PaymentRating,
        lambda t: (t.members, t.fees, AS_OF),
        [FEED],
        "rated_payments",
    ),
    "stream_sole_payments": (UniquePayments, lambda t: (), [FEED], "rejected"),
    "stream_member_balances": (
        MemberBalances,
        lambda t: (t.members, t.fees, t.payments, AS_OF),
        [FEED],
        "balances",
    ),
    "stream_daily_receipts": (DailyReceipts, lambda t: (), [FEED], "daily_receipts"),
    "stream_type_headcount": (
        TypeHeadcount,
        lambda t: (t.members,),
        [CHANGES],
        "headcount",
    ),
    "stream_match_unknown_payers": (
        UnknownPayers,
        lambda t: (t.members,),
        [FEED, CHANGES],
        "unknown",
    ),
}


class Inbox(Tables):
    """Input directories for file-based streaming sources."""

    def deliver(self, name, rows):
        folder = f"{self.folder}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        path = f"{folder}/{len(os.listdir(folder))}.parquet"
        pq.write_table(arrow_table(TABLES[name], rows), path)
        return path


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few shuffle partitions, since each partition reopens its state stores on restart."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/inbox")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables"), **ROWS))


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_spec_after_failures_and_restarts(
    spark, tmp_path, tables, inbox, name
):
    job_class, get_static_inputs, sources, last_table = JOBS[name]

    def restart_job():
        streams = [inbox.stream(source, files_per_batch=1) for source in sources]
        return job_class(spark, f"{tmp_path}/job", *get_static_inputs(tables)).catch_up(
            *streams
        )

    def deliver_batches(*batch_indices):
        for source in sources:
            for batch_index in batch_indices:
                inbox.deliver(
                    source, make_overlapping_batches(ROWS[source])[batch_index]
                )

    deliver_batches(0)
    restart_job()
    deliver_batches(1, 2)
    with failing_on_write_to(tmp_path / "job" / last_table):
        restart_job()
    assert bag(restart_job()) == run_spec_rows(tables.folder, name)


def test_second_payment_retracts_first_but_redelivery_does_not(spark, tmp_path, inbox):
    job = UniquePayments(spark, f"{tmp_path}/job")
    inbox.deliver(
        FEED,
        [
            make_message(1, 9000, 10),
            make_message(2, 9000, 20),
            make_message(3, 9000, None),
        ],
    )
    job.catch_up(inbox.stream(FEED))
    assert column(job.clean.read(), "message_id") == [1, 2, 3]

    backdated_path = inbox.deliver(
        FEED, [make_message(2, 9000, 20), make_message(4, 0, 10)]
    )
    os.utime(backdated_path, (1e9, 1e9))
    job.catch_up(inbox.stream(FEED))
    assert column(job.clean.read(), "message_id") == [2, 3]
    assert column(job.rejected.read(), "message_id") == [1, 4]


def test_late_enrolments_resolve_unmatched_payment_then_improve_match(
    spark, tmp_path, tables, inbox
):
    job = UnknownPayers(spark, f"{tmp_path}/job", tables.members)
    inbox.deliver(FEED, [make_message(1, 200, 5000)])
    for change_id, hours, expected_match in [(1, 368.5, None), (2, 368, 2), (3, 32, 3)]:
        inbox.deliver(CHANGES, [make_change(change_id, hours, "upsert", 5000)])
        assert column(
            job.catch_up(inbox.stream(FEED), inbox.stream(CHANGES)), "change_id"
        ) == [expected_match]
        assert job.unknown.read().count() == (expected_match is None)


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path, inbox):
    golden = workbooks.build_workbook(
        workbooks.club_sheets(GOLDEN_MEMBERS, GOLDEN_PAYMENTS, GOLDEN_FEES)
    )
    uploads = [
        (workbook_id, 7, "list.xlsx", timestamp_at(0), data)
        for workbook_id, data in enumerate([golden, golden[:99], golden])
    ]
    job = WorkbookIngestion(spark, f"{tmp_path}/job", AS_OF)
    inbox.deliver("workbooks", uploads[:2])
    with failing_on_write_to(tmp_path / "job" / "log"):
        job.catch_up(inbox.stream("workbooks"))
    inbox.deliver("workbooks", uploads)

    log_df = job.catch_up(inbox.stream("workbooks"))
    assert bag(log_df) == bag(
        [
            (0, 7, "ok", 7, 4, 4, 1401),
            (1, 7, "unreadable", 0, 0, 0, 0),
            (2, 7, "ok", 7, 4, 4, 1401),
        ]
    )
    assert [table.read().count() for table in job.outputs.values()] == [14, 4, 2, 6]


def test_running_query_processes_new_files(spark, tmp_path, inbox):
    job = DailyReceipts(spark, f"{tmp_path}/job")
    inbox.deliver(FEED, [make_message(1, 0, 10)])
    query = job.start(inbox.stream(FEED), every="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver(FEED, [make_message(2, 0, 10)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(job.read().select("message_count", "payer_count", "received")) == bag(
        [(2, 1, 1800)]
    )
