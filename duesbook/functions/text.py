"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that headers may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces (U+0020) from ``text``. Tabs, line breaks and non-breaking spaces are preserved."""
    return F.replace(text, F.lit(" "))


def clean_text(text: Column | str) -> Column:
    """Normalize ``text``: remove spaces, capitalize the first character and lowercase the rest."""
    return F.initcap(remove_spaces(text))


def comparable(text: Column | str) -> Column:
    """Normalize ``text`` for comparisons that ignore case and spaces."""
    return F.lower(remove_spaces(text))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))
