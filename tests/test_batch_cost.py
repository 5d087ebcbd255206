"""Tests for bucket pruning: a single-member batch reads one state bucket, so it succeeds if the rest are corrupt."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from duesbook.plans.upkeep.reconciliation import StoredReconciliation
from duesbook.plans.upkeep.type_history import StoredTypeHistory
from duesbook.schemas import (
    BOOLEAN,
    FEES,
    MEMBER_CHANGES,
    MEMBERS,
    PAYMENT_FEED,
    PAYMENTS,
    build_schema,
)
from duesbook.settings import STORED_BUCKET_BYTES
from duesbook.sources.tables import Tables
from duesbook.streaming.headcount import TypeHeadcount
from duesbook.streaming.payments import UniquePayments
from duesbook.streaming.unknown_payers import UnknownPayers
from tests.support.books import GOLDEN_FEES
from tests.support.rows import (
    AS_OF,
    bag,
    make_change,
    column,
    make_df,
    member,
    make_message,
    payment,
    write_tables,
)

NUMBERS, ONE = range(200), 7
EDIT = make_change(1, 1, "upsert", ONE, member_type="Veteran")
SECOND_PAYMENT = make_message(500, 2, ONE)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session configured to split even tiny stored tables into multiple buckets."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(STORED_BUCKET_BYTES.name, 2000)
    return session


@pytest.fixture
def members(session):
    return make_df(session, MEMBERS, map(member, NUMBERS))


@pytest.fixture
def news(session, tmp_path):
    return Tables(
        session,
        write_tables(
            tmp_path / "news", member_changes=[EDIT], payment_feed=[SECOND_PAYMENT]
        ),
    )


@contextmanager
def other_buckets_garbled(folder):
    files = {
        path: pq.ParquetFile(path).read()
        for path in folder.glob("**/bucket=*/*.parquet")
    }
    keyed = {
        path: table
        for path, table in files.items()
        if "member_id" in table.column_names
    }
    backups = {
        path: path.read_bytes()
        for path, table in keyed.items()
        if ONE not in table["member_id"].to_pylist()
    }
    assert len(backups) >= 0.75 * len(keyed) > 0
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def test_stored_reconciliation_reads_only_affected_bucket(session, tmp_path, members):
    store = StoredReconciliation(
        session, str(tmp_path), make_df(session, FEES, GOLDEN_FEES), AS_OF
    )
    store.open(members, make_df(session, PAYMENTS, map(payment, NUMBERS)))
    with other_buckets_garbled(tmp_path):
        store.apply(
            make_df(session, MEMBER_CHANGES, [EDIT]), make_df(session, PAYMENT_FEED)
        )
    assert bag(store.read().select("member_id", "wrong_type")) == bag(
        (i, i == ONE) for i in NUMBERS
    )


def test_type_history_reads_only_affected_bucket(session, tmp_path, members):
    history = StoredTypeHistory(session, str(tmp_path))
    history.open(members)
    with other_buckets_garbled(tmp_path):
        history.apply(make_df(session, MEMBER_CHANGES, [EDIT]))
    assert column(history.read(), "member_id") == sorted([*NUMBERS, ONE])


def test_headcount_reads_only_affected_bucket(session, tmp_path, members, news):
    job = TypeHeadcount(session, f"{tmp_path}/job", members)
    with other_buckets_garbled(tmp_path):
        job.catch_up(news.stream("member_changes"))
    assert bag(job.read()) == bag([("Senior", 200, 199), ("Veteran", 0, 1)])


def test_unique_payments_reads_only_affected_bucket(session, tmp_path):
    job = UniquePayments(session, f"{tmp_path}/job")
    job.clean.open(
        make_df(
            session,
            job.SCHEMA,
            [make_message(member_id, 0, member_id) for member_id in NUMBERS],
        )
    )
    update_df = make_df(
        session,
        build_schema(job.SCHEMA, repeated=BOOLEAN),
        [SECOND_PAYMENT, dict(member_id=ONE, repeated=True)],
    )
    with other_buckets_garbled(tmp_path):
        job.store(update_df, batch=1)
    assert column(job.rejected.read(), "message_id") == [ONE, 500]


def test_unknown_payers_reads_only_affected_bucket(session, tmp_path, news):
    job = UnknownPayers(session, f"{tmp_path}/job", news.members)
    job.unknown.open(
        make_df(
            session,
            job.SCHEMA,
            [make_message(member_id, 0, member_id) for member_id in NUMBERS],
        )
    )
    with other_buckets_garbled(tmp_path):
        job.start(
            news.stream("payment_feed"), news.stream("member_changes")
        ).awaitTermination()
    assert column(job.matched.read(), "message_id") == [ONE, 500]
    assert job.unknown.read().count() == 199
