"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from duesbook.plans.learning.anomalies import unusual_payments
from duesbook.plans.learning.forecast import forecast_receipts
from duesbook.plans.learning.member_types import predict_member_types
from duesbook.plans.learning.risks import predict_lapse_risk, predict_wrong_amount_risk
from duesbook.plans.learning.same_person import score_pairs
from duesbook.schemas import FEES, MEMBERS, PAYMENTS
from duesbook.sources.tables import Tables
from tests.support.books import GOLDEN_FEES
from tests.support.rows import (
    AS_OF,
    bag,
    make_fee,
    make_df,
    member,
    payment,
    count_shuffles,
)
from tests.support.sql import connect

# Reference SQL for each model's expected output, excluding the prediction columns.
GIVEN_COLUMNS = {
    "learn_same_person": """WITH sole AS (SELECT member_id FROM unique_rows WHERE member_id IS NOT NULL)
        SELECT * EXCLUDE (reviewed_on) FROM reviewed_pairs WHERE member_id_a IN (FROM sole)
        AND member_id_b IN (FROM sole) AND (same_person IS NULL OR reviewed_on >= '2024-01-01')""",
    "learn_type_without_birth_date": """SELECT member_id, expected_type FROM unique_rows
        LEFT JOIN (FROM assess_member_fees WHERE band_count = 1) USING (member_id) WHERE member_id IS NOT NULL""",
    "learn_lapse_risk": """WITH payers AS (SELECT DISTINCT member_id, period FROM payments
            SEMI JOIN valid_members USING (member_id) WHERE amount > 0 AND year(paid_date) <= period)
        SELECT *, if(period = 2023, member_id NOT IN (SELECT member_id FROM payers WHERE period = 2024), NULL)
        FROM payers WHERE period IN (2023, 2024)""",
    "learn_wrong_amount_risk": """SELECT member_id, balance <> 0 FROM member_period_balances
        WHERE period = 2024 AND balance IS NOT NULL""",
    "payer_segments": """SELECT member_id, age, count(DISTINCT period) AS periods, least(count(*) / periods, 12)
        FROM valid_members JOIN payments USING (member_id) WHERE period IS NOT NULL GROUP BY member_id, age""",
    "forecast_monthly_receipts": """SELECT city, make_date(2024, month, 1) AS paid_month,
            coalesce(sum(amount) FILTER (date_trunc('month', paid_date) = paid_month), 0)
        FROM payments JOIN standard_members USING (member_id), range(1, 13) months(month)
        WHERE copies = 1 AND amount IS NOT NULL GROUP BY city, month HAVING min(paid_date) < '2024-01-01'""",
}
SPECS = [
    "unique_rows",
    "valid_members",
    "standard_members",
    "assess_member_fees",
    "member_period_balances",
]


@pytest.fixture(scope="module", autouse=True)
def start_all_models(result_of):
    for name in [*GIVEN_COLUMNS, "unusual_payments"]:
        for folder in ("medium", "awkward", "lopsided"):
            result_of.prefetch(name, folder)


@pytest.fixture(scope="module")
def tables(spark, folders):
    return Tables(spark, folders["medium"])


def probabilities(table, key):
    return dict(zip(table[key].to_pylist(), table["probability"].to_pylist()))


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [
        ("learn_same_person", "same_person", 0.9),
        ("learn_lapse_risk", "lapsed", 0.65),
        ("learn_wrong_amount_risk", "wrong_amount", 0.6),
    ],
)
def test_roc_auc_meets_threshold(result_of, name, label, least):
    pdf = (
        result_of(name, "medium").select([label, "probability"]).drop_null().to_pandas()
    )
    positives = pdf[label].sum()
    negatives = (~pdf[label]).sum()
    rank_sum = pdf.probability.rank()[pdf[label]].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= least


def test_pair_scores_ignore_member_order_and_holdout_labels(result_of, tables):
    is_holdout = F.col("reviewed_on") >= "2024-01-01"
    swapped_ids = {
        "member_id_a": F.col("member_id_b"),
        "member_id_b": F.col("member_id_a"),
    }
    pairs = tables.reviewed_pairs.withColumns(
        swapped_ids | {"same_person": F.col("same_person") != is_holdout}
    )
    scored = score_pairs(tables.members, pairs, date(2024, 1, 1)).toArrow()
    assert probabilities(scored, "review_id") == probabilities(
        result_of("learn_same_person", "medium"), "review_id"
    )


def test_future_payments_do_not_leak_into_lapse_risk(result_of, tables):
    scored_df = predict_lapse_risk(
        tables.members, tables.payments.where("paid_date < '2024-01-01'"), AS_OF
    )
    expected = (
        result_of("learn_lapse_risk", "medium").to_pandas().query("period == 2023")
    )
    actual = probabilities(scored_df.where("period = 2023").toArrow(), "member_id")
    assert actual == dict(zip(expected.member_id, expected.probability))


def test_target_year_payments_do_not_leak_into_wrong_amount_risk(result_of, tables):
    extra_df = tables.payments.where("period >= 2024").withColumn("amount", F.lit(7))
    scored = predict_wrong_amount_risk(
        tables.members, tables.fees, tables.payments.union(extra_df), AS_OF
    ).toArrow()
    expected = result_of("learn_wrong_amount_risk", "medium")
    assert probabilities(scored, "member_id") == probabilities(expected, "member_id")


def test_predicted_types_outperform_registered_type_baseline(result_of, folders):
    query = "SELECT member_id, member_type FROM valid_members"
    registered_types = dict(
        connect(folders["medium"], "valid_members").sql(query).fetchall()
    )
    rows = bag(result_of("learn_type_without_birth_date", "medium").drop_null())
    error_count = sum(label != predicted for _, label, predicted in rows)
    assert error_count < 0.9 * sum(
        label != registered_types[member_id] for member_id, label, _ in rows
    )


def test_own_label_does_not_leak_into_type_prediction(spark):
    fees = make_df(
        spark,
        FEES,
        [make_fee("Junior", 2025, 400, "0-17"), make_fee("Senior", 2025, 900, "17+")],
    )
    members = [member(member_id) for member_id in range(2, 30)] + [
        member(1, "1.3.2012", member_type="Junior")
    ]
    payments = make_df(spark, PAYMENTS, [payment(1, 400, 2025)])
    predictions_df = predict_member_types(
        make_df(spark, MEMBERS, members), fees, payments, AS_OF
    )
    assert bag(predictions_df.where("member_id = 1")) == bag([(1, "Junior", "Senior")])


def test_segments_are_compact_and_converged(result_of):
    pdf = result_of("payer_segments", "medium").to_pandas()
    features = pdf[["age", "period_count", "instalments"]].to_numpy(float)
    segments = pdf.segment.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(points)), segments].sum() <= 0.35 * (points**2).sum()


def test_constant_growth_rate_is_forecast_exactly(spark):
    payments = [
        payment(1, month * 2 ** (year - 2020), paid_date=date(year, month, 9))
        for year in range(2020, 2024)
        for month in range(1, 13)
    ]
    payments.append(payment(1, 10**6, paid_date=date(2024, 1, 1)))
    rows = forecast_receipts(
        make_df(spark, MEMBERS, [member(1)]), make_df(spark, PAYMENTS, payments), 2024
    ).collect()
    assert {row.paid_month.month: row.forecast for row in rows} == pytest.approx(
        {m: m * 16 for m in range(1, 13)}
    )


def test_city_with_only_old_payments_still_has_forecast(spark):
    members = make_df(spark, MEMBERS, [member(1), member(2, city="Oslo")])
    payments = [
        payment(1, paid_date=date(2023, 2, 1)),
        payment(2, paid_date=date(2014, 2, 1)),
    ]
    rows = (
        forecast_receipts(members, make_df(spark, PAYMENTS, payments), 2024)
        .where("month(paid_month) = 2")
        .collect()
    )
    forecasts = {row.city: row.forecast for row in rows}
    assert (
        forecasts["Oslo"] == pytest.approx(forecasts["Moss"] / 2**9)
        and forecasts["Oslo"] > 0
    )


def test_flags_only_injected_anomalies(spark):
    adult_ids = range(400)
    junior_ids = range(400, 800)
    members = [member(i) for i in adult_ids] + [
        member(i, "1.3.2012") for i in junior_ids
    ]
    ledger = {i: payment(i) for i in adult_ids} | {
        i: payment(i, 400) for i in junior_ids
    }
    anomalies = {
        1: (payment(1, 90_000), "amount"),
        2: (payment(2, -900), "amount"),
        3: (payment(3, paid_date=date(2026, 7, 1)), "timing"),
        400: (payment(400, 900), "amount"),
    }
    ledger |= {member_id: row for member_id, (row, _) in anomalies.items()}
    # A November payment is as rare as the injected late payment, but it matches this member's history.
    ledger[4] = payment(4, paid_date=date(2024, 11, 1))
    rows = [*ledger.values(), payment(4, 850, 2023, paid_date=date(2023, 11, 1))]

    tables = (
        make_df(spark, MEMBERS, members),
        make_df(spark, FEES, GOLDEN_FEES),
        make_df(spark, PAYMENTS, rows),
    )
    ranked = unusual_payments(*tables, AS_OF).orderBy("rank").collect()
    flagged = {row.member_id: row.reason for row in ranked if row.unusual}
    assert flagged == {
        member_id: reason for member_id, (_, reason) in anomalies.items()
    }
    assert ranked[0].member_id == 1


def test_flags_extreme_amounts_regardless_of_member_history(spark):
    instalments = [
        payment(0, 90_000, paid_date=date(2024, month, 1)) for month in (2, 8)
    ]
    rows = [*instalments, payment(9999, 90_000), *map(payment, range(1, 400))]
    members = make_df(spark, MEMBERS, map(member, range(400)))
    tables = members, make_df(spark, FEES, GOLDEN_FEES), make_df(spark, PAYMENTS, rows)
    top_df = (
        unusual_payments(*tables, AS_OF)
        .where("rank <= 3")
        .select("member_id", "reason", "unusual")
    )
    assert bag(top_df) == bag(
        [(0, "amount", True), (0, "amount", True), (9999, "amount", True)]
    )


def test_payments_are_shuffled_only_by_member_and_for_ranking(
    shuffling_spark, monkeypatch
):
    members = make_df(shuffling_spark, MEMBERS, map(member, range(100)))
    payments = make_df(shuffling_spark, PAYMENTS, map(payment, range(30_000)))
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args):
        if writer._df.sparkSession is shuffling_spark:
            shuffle_counts.append(count_shuffles(writer._df, "member_id", "period"))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    ranked_df = unusual_payments(
        members, make_df(shuffling_spark, FEES, GOLDEN_FEES), payments, AS_OF
    )
    assert sum(shuffle_counts) + count_shuffles(ranked_df, "member_id", "period") == 2


def test_hot_key_handling_does_not_change_anomaly_scores(spark, result_of, folders):
    tables = Tables(spark, folders["lopsided"])
    expected_df = unusual_payments(tables.members, tables.fees, tables.payments, AS_OF)
    assert bag(result_of("unusual_payments", "lopsided")) == bag(expected_df)


@pytest.mark.parametrize("folder", ["medium", "awkward", "lopsided"])
def test_every_payment_is_ranked_by_descending_score(result_of, folders, folder):
    ranked = result_of("unusual_payments", folder).sort_by("rank")
    scores = ranked["score"].to_pylist()
    assert ranked["rank"].to_pylist() == list(range(1, len(ranked) + 1))
    assert scores == sorted(scores, reverse=True)
    ledger = bag(connect(folders[folder]).sql("FROM payments").fetchall())
    assert bag(ranked.select(PAYMENTS.names)) == ledger
