"""Monthly fee income forecasts by city."""

from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.money import total
from duesbook.functions.text import clean_text
from duesbook.plans.register.cleaning import select_unique_members
from duesbook.runtime import materialize

MONTHS = list(range(1, 13))
# Exponential decay factor: each year's weight relative to the following year.
DECAY = 0.5
# Payment count at which a city's own seasonality and the pooled seasonality get equal weight.
HALF_CREDIBILITY_PAYMENTS = 2000


def forecast_receipts(members: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return the monthly ``forecast`` and ``actual`` income in ``year`` for each city with earlier payments.

    Prior years are projected to ``year`` using the overall growth rate, then averaged with recent years weighted
    most. Each city's seasonality is shrunk towards the pooled seasonality, more strongly for small cities.
    """
    valid_payments = ops.known_rows(payments, "member_id", "amount", "paid_date")
    date_cols = [
        (year - F.year("paid_date")).alias("years_ago"),
        F.month("paid_date").alias("month"),
    ]
    cities = select_unique_members(members, "city").withColumn(
        "city", clean_text("city")
    )
    history = materialize(
        ops.lookup_join(
            valid_payments.select("member_id", "amount", *date_cols),
            cities,
            "member_id",
        )
        .groupBy("city", "years_ago", "month")
        .agg(total("amount").alias("paid"), F.count("*").alias("payments"))
    )
    years_ago_col = F.col("years_ago")
    is_prior_year = years_ago_col > 0
    rows = (
        history.filter(is_prior_year)
        .groupBy("years_ago", "month")
        .agg(F.sum("paid"))
        .collect()
    )
    monthly_totals = {
        (years_ago, month): float(paid) for years_ago, month, paid in sorted(rows)
    }
    weights = year_weights(monthly_totals)

    calendar = (
        history.filter(is_prior_year)
        .select("city")
        .distinct()
        .withColumn("month", F.explode(F.lit(MONTHS)))
    )
    city_months = (
        history.unionByName(calendar, allowMissingColumns=True)
        .groupBy("city", "month")
        .agg(
            total(F.when(years_ago_col == 0, F.col("paid"))).alias("actual"),
            F.sum(
                F.when(
                    is_prior_year, F.col("paid") * _map_lookup(weights, years_ago_col)
                ).otherwise(0.0)
            ).alias("own"),
            F.sum(F.when(is_prior_year, F.col("payments")).otherwise(0)).alias(
                "payments"
            ),
            F.bool_or(years_ago_col.isNull()).alias("in_calendar"),
        )
        .filter("in_calendar")
    )
    city_window = Window.partitionBy("city")
    credibility = F.sum("payments").over(city_window) / (
        F.sum("payments").over(city_window) + HALF_CREDIBILITY_PAYMENTS
    )
    pooled = F.sum("own").over(city_window) * _map_lookup(
        month_shares(monthly_totals, weights), F.col("month")
    )
    forecast = F.greatest(
        credibility * F.col("own") + (1 - credibility) * pooled, F.lit(0.0)
    )
    paid_month = F.make_date(F.lit(year), "month", F.lit(1))
    return city_months.select(
        "city", paid_month.alias("paid_month"), "actual", forecast.alias("forecast")
    )


def estimate_yearly_growth(monthly_totals: dict[tuple[int, int], float]) -> float:
    """Estimate the year-over-year growth factor from totals keyed by (years ago, month), defaulting to 1.

    Only months present in both years are compared, so a partial first year doesn't inflate the estimate.
    """
    weighted_log_sum = total_weight = 0.0
    for lag in sorted({lag for lag, _ in monthly_totals}):
        common_months = [
            month
            for month in MONTHS
            if (lag, month) in monthly_totals and (lag + 1, month) in monthly_totals
        ]
        current_total, previous_total = (
            sum(monthly_totals[years_ago, month] for month in common_months)
            for years_ago in (lag, lag + 1)
        )
        if current_total > 0 and previous_total > 0:
            weighted_log_sum += (
                DECAY**lag * len(common_months) * log(current_total / previous_total)
            )
            total_weight += DECAY**lag * len(common_months)
    return exp(weighted_log_sum / total_weight) if total_weight else 1.0


def year_weights(monthly_totals: dict[tuple[int, int], float]) -> dict[int, float]:
    """Return weights, keyed by years ago, for computing the forecast as a weighted sum of prior years.

    Regardless of growth, no year outweighs a later one, so a date with a mistyped century can't dominate.
    """
    growth = estimate_yearly_growth(monthly_totals)
    lags = {lag for lag, _ in monthly_totals}
    min_lag = min(lags, default=1)
    effective_years = sum(DECAY ** (lag - min_lag) for lag, _ in monthly_totals) / len(
        MONTHS
    )
    return {
        lag: growth**min_lag
        * min(DECAY * growth, 1) ** (lag - min_lag)
        / effective_years
        for lag in lags
    }


def month_shares(
    monthly_totals: dict[tuple[int, int], float], weights: dict[int, float]
) -> dict[int, float]:
    """Return each month's share of annual income across all cities."""
    sums = [
        max(
            sum(w * monthly_totals.get((lag, month), 0) for lag, w in weights.items()),
            0.0,
        )
        for month in MONTHS
    ]
    return {
        month: paid / sum(sums) if any(sums) else 1 / len(MONTHS)
        for month, paid in zip(MONTHS, sums)
    }


def _map_lookup(mapping: dict[int, float], key: Column) -> Column:
    keys = F.lit(list(mapping)).cast("array<int>")
    values = F.lit(list(mapping.values())).cast("array<double>")
    return F.map_from_arrays(keys, values)[key]
