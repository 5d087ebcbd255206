"""Generic DataFrame transformations, parameterized by column name."""

from duesbook.operators.dates import (
    invalid_date_rows,
    parse_date,
    split_invalid_dates,
    valid_date_rows,
    with_age,
)
from duesbook.operators.duplicates import (
    duplicate_keys,
    duplicate_rows,
    key_counts,
    one_row_per_key,
    repeated_keys,
    split_duplicates,
    unique_rows,
)
from duesbook.operators.joins import (
    band_join,
    enrich_left,
    join_period,
    lookup_join,
    rows_with_keys,
    rows_without_keys,
)
from duesbook.operators.rating import (
    FeeSchedule,
    flag_amount_mismatch,
    flag_type_mismatch,
    parse_band,
    with_balance,
)
from duesbook.operators.split import Split
from duesbook.operators.standardize import (
    clean_table,
    fill_missing,
    has_missing,
    known_rows,
    normalize_headers,
    normalize_strings,
    project_report,
    rename_columns,
)

__all__ = [
    "FeeSchedule",
    "Split",
    "band_join",
    "clean_table",
    "duplicate_keys",
    "duplicate_rows",
    "enrich_left",
    "fill_missing",
    "flag_amount_mismatch",
    "flag_type_mismatch",
    "has_missing",
    "invalid_date_rows",
    "join_period",
    "key_counts",
    "known_rows",
    "lookup_join",
    "normalize_headers",
    "normalize_strings",
    "one_row_per_key",
    "parse_band",
    "parse_date",
    "project_report",
    "rename_columns",
    "repeated_keys",
    "rows_with_keys",
    "rows_without_keys",
    "split_duplicates",
    "split_invalid_dates",
    "unique_rows",
    "valid_date_rows",
    "with_age",
    "with_balance",
]
