"""Test that member statements shuffle the ledger once and give the same results with or without hot keys."""

from datetime import date

import pytest

from duesbook.plans.ledger import history
from duesbook.schemas import PAYMENTS
from tests.support.rows import bag, make_df, payment, count_shuffles

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_ledger_is_shuffled_once(shuffling_spark):
    statements = history.member_statements(
        make_df(shuffling_spark, PAYMENTS, map(payment, range(50)))
    )
    assert count_shuffles(statements, "member_id") == 1


def test_hot_key_is_preaggregated_to_one_row_per_statement_line(cramped_spark):
    hot_key_rows = [payment(99, 1), payment(99, 2, paid_date=JANUARY)] * 100
    entries = history._statement_entries(
        make_df(cramped_spark, PAYMENTS, [*hot_key_rows, *map(payment, range(50))])
    )
    assert bag(entries.filter("member_id = 99")) == bag(
        [(99, 2024, JANUARY, 100, 200), (99, 2024, FEBRUARY, 100, 100)]
    )
    assert entries.count() == 52


@pytest.mark.parametrize("session", ["shuffling_spark", "cramped_spark"])
def test_counts_duplicate_rows_and_treats_null_amounts_as_zero(request, session):
    spark = request.getfixturevalue(session)
    included = [
        payment(1, None, paid_date=JANUARY),
        *[payment(1)] * 2,
        payment(1, None),
        payment(1, -50, 2023),
    ]
    excluded = [
        *[payment(None)] * 3,
        payment(1, period=None),
        payment(2, paid_date=None),
    ]
    statements = history.member_statements(
        make_df(spark, PAYMENTS, [*included, payment(-1, None), *excluded])
    )
    assert bag(statements) == bag(
        [
            (-1, 2024, FEBRUARY, 1, 1, 0, 0, 0),
            (1, 2024, JANUARY, 1, 1, 0, 0, 0),
            (1, 2023, FEBRUARY, 2, 1, -50, -50, -50),
            (1, 2024, FEBRUARY, 3, 3, 1800, 1800, 1750),
        ]
    )
    assert not bag(history.member_statements(make_df(spark, PAYMENTS)))
