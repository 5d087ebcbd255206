"""Unit tests for the cleaning, join and rating operators."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.bands import is_age_in_band
from duesbook.functions.dates import calendar_age_on
from duesbook.operators.batches import split_into_batches
from duesbook.schemas import FEES
from tests.support.rows import AS_OF, bag, column, make_fee, make_df

small_numbers = st.none() | st.integers(-1, 6)
pairs = st.lists(st.tuples(small_numbers, small_numbers), min_size=4, max_size=30)


def apply_operator(spark, operator, inputs, data_type="string"):
    """Apply ``operator`` to a DataFrame with ``inputs`` in column ``value`` and map each input to its output."""
    rows = (
        operator(make_df(spark, f"at int, value {data_type}", enumerate(inputs)))
        .orderBy("at")
        .collect()
    )
    return dict(zip(inputs, [row.value for row in rows], strict=True))


def test_rejects_all_rows_with_duplicate_keys_including_nulls(spark):
    df = make_df(
        spark,
        "key int, note string",
        [(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "c")],
    )
    assert bag(ops.unique_rows(df, "key")) == bag([(2, None)])
    assert column(ops.duplicate_rows(df, "key"), "note") == ["a", "a", "b", "c"]
    assert column(ops.duplicate_keys(df, "key"), "key") == [None, None, 1, 1]


@given(rows=pairs)
def test_split_duplicates_preserves_all_input_rows(spark, rows):
    clean, rejected = ops.split_duplicates(
        make_df(spark, "a int, b int", rows).repartition(3), ["a", "b"]
    )
    assert bag(clean) == bag(row for row, count in Counter(rows).items() if count == 1)
    assert bag(clean) + bag(rejected) == bag(rows)


def test_split_with_explicit_keys_may_overlap_or_omit_rows(spark):
    df = make_df(spark, "key int", [(1,), (2,), (2,), (None,)])
    keys = make_df(spark, "key int", [(1,), (1,), (None,)])
    clean, rejected = ops.split_duplicates(df, "key", keys)
    assert column(clean, "key") == column(rejected, "key") == [None, 1]
    assert ops.rows_with_keys(df, "key", keys.limit(0)).isEmpty()
    assert column(ops.rows_without_keys(df, "key", keys), "key") == [2, 2]


def test_parse_date_requires_full_match_and_valid_date(spark):
    valid = {
        "01.02.2000": date(2000, 2, 1),
        "1.2.2000": date(2000, 2, 1),
        "29.02.2000": date(2000, 2, 29),
    }
    invalid = [
        "31.02.2000",
        "01.02.20",
        "2000-02-01",
        "01.02.2000 x",
        " 1.2.2000",
        "1.2.2000\n",
        "001.2.2000",
    ]
    invalid += ["1.2.+20000", "1.2.0000", "١.٢.٢٠٠٠", "", None]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_operator(spark, lambda df: ops.parse_date(df, "value"), expected)
        == expected
    )


def test_parse_date_accepts_date_columns_and_custom_formats(spark):
    assert apply_operator(
        spark, lambda df: ops.parse_date(df, "value"), [AS_OF], "date"
    ) == {AS_OF: AS_OF}
    expected = {"2025/01/01": AS_OF, "1.1.2025": None}
    assert (
        apply_operator(
            spark, lambda df: ops.parse_date(df, "value", "yyyy/MM/dd"), expected
        )
        == expected
    )


def test_split_invalid_dates_accepts_run_date_and_rejects_future_dates(spark):
    df = make_df(
        spark, "born string", [("01.01.2025",), ("02.01.2025",), ("soon",), (None,)]
    )
    clean, rejected = ops.split_invalid_dates(df, "born", AS_OF)
    assert column(clean, "born") == [AS_OF]
    assert column(rejected, "born") == [None, None, date(2025, 1, 2)]


def test_with_age_uses_365_day_years(spark):
    expected = {
        "06.01.2007": 18,
        "07.01.2007": 17,
        "01.01.2025": 0,
        "02.01.2026": -2,
        "never": -1,
        None: -1,
    }
    assert (
        apply_operator(
            spark, lambda df: ops.with_age(df, "value", "value", AS_OF), expected
        )
        == expected
    )


def test_calendar_age_increments_on_birthday(spark):
    age = calendar_age_on("value", date(2025, 2, 28))
    expected = {date(2000, 2, 28): 25, date(2000, 2, 29): 24, date(2000, 1, 31): 25}
    assert (
        apply_operator(spark, lambda df: df.withColumn("value", age), expected, "date")
        == expected
    )


def test_normalize_strings_removes_spaces_and_capitalizes(spark):
    expected = {
        "o'NEIL": "O'neil",
        "12 B gate": "12bgate",
        "per-Åge": "Per-åge",
        " ": "",
        None: None,
    }
    expected |= {
        "a\tB": "A\tb",
        "a\N{NO-BREAK SPACE}B": "A\N{NO-BREAK SPACE}b",
        "ßa": "Ssa",
        "ΟΔΟΣ": "Οδος",
    }
    assert apply_operator(spark, ops.normalize_strings, expected) == expected


@given(texts=st.sets(st.text("aB øÅßǆİΣς'-\t1", max_size=6), min_size=30, max_size=60))
def test_normalize_strings_follows_unicode_casing_rules(spark, texts):
    expected = {text: text.replace(" ", "").capitalize() for text in texts}
    assert apply_operator(spark, ops.normalize_strings, expected) == expected


def test_clean_table_fills_missing_values_only_in_numeric_columns(spark):
    schema = "` Medlems Type` string, `BELØP, kr.` decimal(12,2), ratio double, INNBETALT_DATO date"
    cleaned = ops.clean_table(
        make_df(
            spark,
            schema,
            [("ung VOKSEN", None, float("nan"), None), (None, 5, 1.5, AS_OF)],
        )
    )
    assert cleaned.columns == ["Medlemstype", "Beløp,kr.", "Ratio", "Innbetalt_dato"]
    assert bag(cleaned) == bag([("Ungvoksen", -1, -1, None), (None, 5, 1.5, AS_OF)])


def test_normalize_headers_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="Ab"):
        ops.normalize_headers(make_df(spark, "`a b` int, AB int"))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], False),
        ([("", -1.0)], False),
        ([(None, 1.0)], True),
        ([("a", float("nan"))], True),
    ],
)
def test_has_missing(spark, rows, expected):
    assert (
        ops.has_missing(make_df(spark, "a string, b double", rows)).first().has_missing
        is expected
    )


def test_rename_columns_and_project_report(spark):
    swapped = ops.rename_columns(
        make_df(spark, "a int, b int, c int", [(1, 2, 3)]),
        {"a": "b", "b": "a", "x": "y"},
    )
    assert ops.project_report(swapped, ["A", "b"]).first().asDict() == {"A": 2, "b": 1}


def test_left_joins_keep_unmatched_rows_and_match_null_keys(spark):
    left = make_df(spark, "key int, a string", [(1, "x"), (2, "y"), (None, "z")])
    right = make_df(spark, "b string, key long", [("p", 1), ("q", 1), ("r", None)])
    expected = bag([(1, "x", "p"), (1, "x", "q"), (2, "y", None), (None, "z", "r")])
    assert (
        bag(ops.enrich_left(left, right, "key"))
        == bag(ops.join_period(left, right, "key"))
        == expected
    )
    with pytest.raises(ValueError, match="full"):
        ops.lookup_join(left, right, "key", "full")


@given(
    rows=pairs,
    bands=st.lists(
        st.tuples(small_numbers, st.integers(0, 4), small_numbers),
        min_size=6,
        max_size=20,
    ),
)
def test_band_join_matches_filtered_period_join(spark, rows, bands):
    df = make_df(spark, "period int, age int", rows)
    bands = make_df(spark, "period int, lo int, hi int", bands)
    filtered = ops.join_period(df, bands).filter(
        is_age_in_band(F.col("age"), "lo", "hi")
    )
    assert bag(ops.band_join(df, bands, "period", "age", "lo", "hi")) == bag(filtered)


def test_parses_valid_age_groups(spark):
    expected = [
        ("10-17", 10, 17),
        ("17 - 10", 17, 10),
        ("06-12", 6, 12),
        ("0-99999999999", 0, 2**31 - 1),
    ]
    expected += [
        (text, 61, None) for text in ("60+", "+60", "60 + år", "fra 60+ (maks 99)")
    ]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    assert bag(ops.parse_band(df, "text", "lo", "hi")) == bag(expected)


@pytest.mark.parametrize(
    "text", ["18", "10-17år", "-5", "1-2-3", "10-17+", "+", "10–17", "", None]
)
def test_malformed_age_group_raises_with_offending_value(spark, text):
    fees = make_df(
        spark,
        FEES,
        [make_fee("Senior", 2024, 900, "18-60"), make_fee("Unused", None, 1, text)],
    )
    with pytest.raises(PySparkException, match="unreadable age group"):
        ops.parse_band(fees, "age_group").collect()
    with pytest.raises(ValueError) as exc_info:
        ops.FeeSchedule(fees)
    assert repr(text) in str(exc_info.value)


def test_nulls_are_flagged_as_mismatches(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (3, 1), (None, 1), (None, None)])
    df = ops.flag_amount_mismatch(
        ops.flag_type_mismatch(df, "a", "b", "type"), "a", "b", "amount"
    )
    expected = [
        (False, False, 0),
        (True, True, 2),
        (True, True, None),
        (True, True, None),
    ]
    assert bag(ops.with_balance(df, "a", "b", "balance").drop("a", "b")) == bag(
        expected
    )


@given(
    bands=st.lists(
        st.tuples(st.integers(1, 95), st.none() | st.integers(0, 95), small_numbers),
        min_size=3,
    )
)
def test_with_lowest_fee_handles_overlapping_bands(spark, bands):
    fees = [
        make_fee("Any", 2024, amount, f"{lo - 1}+" if hi is None else f"{lo}-{hi}")
        for lo, hi, amount in bands
    ]
    ages = [(2024, age) for age in [*range(-1, 100), 2000]]

    def get_expected(age):
        amounts = [
            amount
            for lo, hi, amount in bands
            if lo <= age and (hi is None or age <= hi)
        ]
        return min(
            (amount for amount in amounts if amount is not None), default=None
        ), len(amounts)

    unmatched = [(2023, 30), (None, 30), (2024, None)]
    schedule = ops.FeeSchedule(make_df(spark, FEES, fees))
    priced = schedule.with_lowest_fee(
        make_df(spark, "period int, age int", ages + unmatched)
    )
    assert bag(priced) == bag(
        [(*row, *get_expected(row[1])) for row in ages]
        + [(*row, None, 0) for row in unmatched]
    )


@pytest.mark.parametrize(
    "numbers", [[], [7], [1, 2, 2, 3, 10], [-(2**63), 0, 2**63 - 1]]
)
def test_split_into_batches_preserves_all_rows(spark, numbers):
    batches = split_into_batches(
        make_df(spark, "n long", [(n,) for n in numbers]), "n", 3
    )
    assert len(batches) == 3
    assert [n for batch in batches for n in column(batch, "n")] == numbers
