"""Record linkage for the member register, trained on manually reviewed pairs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.text import comparable, empty_to_null
from duesbook.plans.learning.logistic import fit_probability
from duesbook.plans.register.cleaning import select_unique_members
from duesbook.runtime import materialize
from duesbook.schemas import MEMBER_DETAIL_COLUMNS

_UNKNOWN, _DIFFERENT, _CLOSE, _EQUAL = range(4)
# Maximum edit distance at which two values count as a close match.
_MAX_EDITS_BY_COLUMN = {"first_name": 2, "last_name": 2, "birth_date": 1, "street": 2}


def score_pairs(members: DataFrame, pairs: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the match ``probability`` for pairs that are unlabelled or reviewed on or after ``train_cutoff``.

    The only features are per-column agreement levels, so the score is symmetric in the two records.
    """
    records = select_unique_members(members, *MEMBER_DETAIL_COLUMNS).select(
        "member_id", F.struct(*MEMBER_DETAIL_COLUMNS)
    )
    for side in "ab":
        pairs = ops.lookup_join(
            pairs, records.toDF(f"member_id_{side}", side), f"member_id_{side}"
        )
    output_cols = ["review_id", "member_id_a", "member_id_b", "same_person"]
    is_train = F.col("same_person").isNotNull() & (F.col("reviewed_on") < train_cutoff)
    levels = [_agreement_level(name).alias(name) for name in MEMBER_DETAIL_COLUMNS]
    comparisons = materialize(
        pairs.select(*output_cols, is_train.alias("is_example"), *levels)
    )

    features = [
        F.col(name) == level
        for name in MEMBER_DETAIL_COLUMNS
        for level in (_UNKNOWN, _EQUAL)
    ]
    features += [F.col(name) == _CLOSE for name in _MAX_EDITS_BY_COLUMN]
    probability = fit_probability(
        comparisons.filter("is_example"), features, "same_person"
    )
    return comparisons.filter("NOT is_example").select(
        *output_cols, probability.alias("probability")
    )


def _agreement_level(col_name: str) -> Column:
    left, right = (
        _normalize_value(col_name, F.col(side)[col_name].cast("string"))
        for side in "ab"
    )
    level = F.when(left.isNull() | right.isNull(), _UNKNOWN).when(left == right, _EQUAL)
    if col_name in _MAX_EDITS_BY_COLUMN:
        is_fuzzy_match = F.levenshtein(left, right, _MAX_EDITS_BY_COLUMN[col_name]) >= 0
        level = level.when(
            is_fuzzy_match | left.contains(right) | right.contains(left), _CLOSE
        )
    return level.otherwise(_DIFFERENT)


def _normalize_value(col_name: str, text: Column) -> Column:
    """Normalize text for comparison, reducing a birth date to its sorted numeric parts and a gender to its initial."""
    if col_name == "birth_date":
        text = F.array_join(
            F.sort_array(F.regexp_extract_all(text, F.lit("[1-9][0-9]*"), 0)), "."
        )
    text = comparable(text)
    return empty_to_null(F.left(text, F.lit(1)) if col_name == "gender" else text)
