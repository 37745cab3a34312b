"""Strict typing of the text cells of a sale record.

Each parser takes an already cleaned cell and returns NULL for anything that is
not a valid value, so the validation rules only test for NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import EXACT_PRICE, MONEY_PRICE, MONEY_TOTAL

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_INT_SHAPE = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional point and fraction (at least one digit),
# optional exponent.
_PRICE_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_TOTAL = "999999999999.99"


def sale_date(clean: Column) -> Column:
    """Year-month-day with a 4-digit year 0001-9999 and 1-2 digit month and day
    that exist in the Gregorian calendar; NULL otherwise."""
    shaped = clean.rlike(_DATE_SHAPE) & ~clean.startswith("0000")
    return F.when(shaped, F.try_to_date(clean, "yyyy-M-d"))


def quantity(clean: Column) -> Column:
    """Optional sign and ASCII digits with a value in 1..2147483647; NULL otherwise."""
    value = F.when(clean.rlike(_INT_SHAPE), clean.try_cast("int"))
    return F.when(value > 0, value)


def _is_positive_price(clean: Column) -> Column:
    mantissa = F.regexp_extract(clean, r"^[+-]?([0-9.]*)", 1)
    return clean.rlike(_PRICE_SHAPE) & ~clean.startswith("-") & mantissa.rlike("[1-9]")


def exact_price(clean: Column) -> Column:
    """Exact positive price to 12 decimal places; NULL if not a price or too wide."""
    return F.when(_is_positive_price(clean), clean.try_cast(EXACT_PRICE))


def stored_price(clean: Column) -> Column:
    """Price rounded half-up to cents as stored; NULL if not a price, 0.00 or too wide."""
    value = F.when(_is_positive_price(clean), clean.try_cast(MONEY_PRICE))
    return F.when(value > 0, value)


def exact_line_total(qty: Column, exact: Column) -> Column:
    """Quantity times exact price, rounded half-even to cents (unbounded width)."""
    return F.bround(qty.cast("decimal(10,0)") * exact, 2)


def line_total(qty: Column, exact: Column) -> Column:
    """The stored line total: the exact total when it fits decimal(14,2), else NULL."""
    total = exact_line_total(qty, exact)
    return F.when(total <= F.lit(_MAX_TOTAL).cast("decimal(14,2)"), total.cast(MONEY_TOTAL))
