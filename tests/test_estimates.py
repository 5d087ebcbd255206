"""Tests that compare sketch-based estimates and the audit sample with exact results."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from duesbook.plans.audit.sampling import audit_sample
from duesbook.plans.ledger.estimates import estimate_distinct_payers
from tests.support.rows import bag, column
from tests.support.sql import connect

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium", "awkward", "lopsided"]
)


@parametrize_datasets
def test_distinct_payer_estimates_are_within_five_percent(result_of, folders, folder):
    ids_by_month = defaultdict(list)
    for member_id, day in (
        connect(folders[folder])
        .sql("SELECT member_id, paid_date FROM payments")
        .fetchall()
    ):
        if member_id is not None and day:
            ids_by_month[day.year * 12 + day.month].append(member_id)

    rows = list(bag(result_of("approx_distinct_payers", folder)).elements())
    assert sorted(day.year * 12 + day.month for day, *_ in rows) == sorted(ids_by_month)
    for day, payment_count, payers, payers_12_months in rows:
        month = day.year * 12 + day.month
        trailing_year_ids = {
            member_id for lag in range(12) for member_id in ids_by_month[month - lag]
        }
        assert payment_count == len(ids_by_month[month])
        assert payers == pytest.approx(len(set(ids_by_month[month])), rel=0.05, abs=2)
        assert payers_12_months == pytest.approx(
            len(trailing_year_ids), rel=0.05, abs=2
        )


def test_estimates_ignore_duplicates_and_row_order(spark):
    payments = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS member_id", "DATE '2024-01-05' AS paid_date"
    )
    baseline = estimate_distinct_payers(payments).first()
    with_duplicates = estimate_distinct_payers(
        payments.union(payments).repartition(5)
    ).first()
    assert baseline[2:] == with_duplicates[2:]
    assert baseline.payers == pytest.approx(200_000, rel=0.05)


@parametrize_datasets
def test_frequent_member_ids_are_counted_exactly(result_of, folders, folder):
    expected = connect(folders[folder]).sql(
        """SELECT member_id, count(*) AS n, sum(count(*)) OVER () AS total FROM payments
        WHERE member_id IS NOT NULL GROUP BY member_id QUALIFY n * 1000 >= total"""
    )
    assert bag(result_of("approx_frequent_member_ids", folder)) == bag(
        expected.fetchall()
    )


@parametrize_datasets
def test_quantile_rank_error_is_within_one_percent(result_of, folders, folder):
    query = """SELECT period, list(balance ORDER BY balance) FROM reconcile_fees
        WHERE wrong_amount AND -1 NOT IN (amount, fee) GROUP BY period"""
    balances = dict(connect(folders[folder], "reconcile_fees").sql(query).fetchall())
    rows = sorted(bag(result_of("approx_balance_quantiles", folder)).elements())
    assert [row[:2] for row in rows] == [
        (p, percent) for p in sorted(balances) for percent in (5, 25, 50, 75, 95, 99)
    ]
    for period, percent, count, balance in rows:
        min_rank = floor((percent - 1) * count / 100)
        max_rank = ceil((percent + 1) * count / 100)
        assert count == len(balances[period])
        assert balance in balances[period][max(min_rank - 1, 0) : max_rank]


@parametrize_datasets
def test_sample_has_exact_quota_per_stratum(result_of, folders, folder):
    query = """SELECT member_id, period, amount, bool_or(wrong_type OR wrong_amount) AS flagged,
        count(*) OVER (PARTITION BY period, flagged) FROM reconcile_fees WHERE member_id <> -1 GROUP BY 1, 2, 3"""
    population = connect(folders[folder], "reconcile_fees").sql(query).fetchall()
    sample = bag(result_of("audit_sample", folder))
    assert sample <= bag(population)
    quotas = {
        (period, flagged): ceil(size / (10 if flagged else 100))
        for _, period, _, flagged, size in population
    }
    assert Counter((period, flagged) for _, period, _, flagged, _ in sample) == quotas


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    constants = dict(period=2024, amount=900, wrong_type=True, wrong_amount=False)
    df = (
        spark.range(40_000)
        .toDF("member_id")
        .withColumns({name: F.lit(v) for name, v in constants.items()})
    )
    sampled_ids = column(audit_sample(df, seed=1), "member_id")
    assert len(sampled_ids) == 4000
    assert all(
        330 < count < 470
        for count in Counter(member_id // 4000 for member_id in sampled_ids).values()
    )
    assert column(audit_sample(df.repartition(7), seed=1), "member_id") == sampled_ids
    assert (
        len(set(column(audit_sample(df, seed=2), "member_id")) & set(sampled_ids)) < 500
    )
