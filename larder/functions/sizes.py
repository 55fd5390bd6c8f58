"""Parse and convert pack sizes such as ``12.25 OZ``: an amount and a unit separated by exactly one space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, split, when

from larder.functions.casts import null_unless_matches

# litres = amount * multiplier / divisor. Millilitres use a divisor because 0.001 is not exact in floating point.
# CT is a count, not a volume; its nominal factor only ensures that products sold by count have a size.
LITRES_PER_UNIT = {
    "OZ": (0.0295735, 1),
    "LT": (1, 1),
    "ML": (1, 1000),
    "CT": (0.00001, 1),
}
VOLUME_UNITS = ("OZ", "LT", "ML")

# Inclusive bounds for a plausible pack size.
MIN_LITRES = 0
MAX_LITRES = 2

DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

CONVERTED = "converted"
UNKNOWN_UNIT = "unknown_unit"
MALFORMED = "malformed"


def split_size(size: Column) -> tuple[Column, Column]:
    """Split a size into amount and unit strings. Both are null unless it contains exactly one space."""
    parts = split(size, " ")
    has_two_parts = F.size(parts) == 2
    return when(has_two_parts, get(parts, 0)), when(has_two_parts, get(parts, 1))


def to_litres(amount: Column, unit: Column) -> Column:
    """Convert to unrounded litres, or null if the case-sensitive unit is unknown or the amount is not a finite number."""
    numeric_amount = null_unless_matches(amount, DECIMAL_PATTERN).try_cast("double")
    conversions = [
        when(unit == name, numeric_amount * multiplier / divisor)
        for name, (multiplier, divisor) in LITRES_PER_UNIT.items()
    ]
    return when(F.abs(numeric_amount) < float("inf"), coalesce(*conversions))


def size_status(unit: Column, litres: Column) -> Column:
    """Return the conversion status of a size. An unknown unit takes precedence over a malformed amount."""
    return (
        when(litres.isNotNull(), CONVERTED)
        .when(~unit.isin(*LITRES_PER_UNIT), UNKNOWN_UNIT)
        .otherwise(MALFORMED)
    )


def is_implausible(litres: Column) -> Column:
    """Return whether the unrounded volume is outside the plausible range, or null if ``litres`` is null."""
    return ~litres.between(MIN_LITRES, MAX_LITRES)
