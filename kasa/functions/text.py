"""Cleaning of text extracted from pages and feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
# A plain decimal: optional sign, digits, optionally a dot and 1-4 decimals.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,4})?$"


def parse_price(text: Column) -> Column:
    """Read text as ``decimal(18,4)``; NULL unless it is a plain decimal with
    at most four places that fits the type."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(PRICE_TYPE))


def normalize_price_text(text: Column) -> Column:
    """Commas become dots, then the last two characters are dropped.

    Counting is by character, so a trailing currency sign and its blank go
    together; text shorter than two characters gives ''.
    """
    dotted = F.translate(text, ",", ".")
    return F.left(dotted, F.greatest(F.length(dotted) - 2, F.lit(0)))


def reorder_date_text(text: Column) -> Column:
    """Day-month-year text to year-month-day text, by position.

    Parts after the third are ignored; NULL when there are fewer than three.
    """
    parts = F.split(text, "-", -1)
    return F.when(
        F.size(parts) >= 3,
        F.concat(F.get(parts, 2), F.lit("-"), F.get(parts, 1), F.lit("-"),
                 F.get(parts, 0)))


def trim_blanks(text: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
