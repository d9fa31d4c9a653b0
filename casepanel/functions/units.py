"""Reading numbers out of unit-suffixed text such as '-3 °c', '25 km/h', '0.0 mm' or '81%'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit suffixes of the weather readings, removed as literal substrings before parsing.
TEMP_UNIT = " °c"
GUST_UNIT = "km/h"
RAIN_UNIT = "mm"
HUMIDITY_UNIT = "%"

# Decimal type parsed readings are held in while aggregating; sums stay exact.
READING_DECIMAL = "decimal(18,6)"


def strip_unit(col, unit: str) -> Column:
    """Remove every occurrence of ``unit`` and trim spaces from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.replace(c, F.lit(unit), F.lit("")))


def parse_decimal(col, unit: str) -> Column:
    """The reading as a decimal number, or NULL when the rest is not a number ('n/a', '12 °C')."""
    return strip_unit(col, unit).try_cast(READING_DECIMAL)


def parse_whole_number(col, unit: str) -> Column:
    """The reading as an int, or NULL when the rest is not a whole number ('80.5%', 'n/a')."""
    return strip_unit(col, unit).try_cast("int")
