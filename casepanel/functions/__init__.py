"""Column expressions shared by the operators: exact rounding, unit parsing, calendar fields."""

from casepanel.functions.numeric import (integer_ratio, integer_ratio_hundredths, ratio,
                                         ratio_hundredths, round_half_away)
from casepanel.functions.units import parse_decimal, parse_whole_number, strip_unit
from casepanel.functions.calendar import month_start, season, week_start, weekend_flag

__all__ = ["integer_ratio", "integer_ratio_hundredths", "ratio", "ratio_hundredths", "round_half_away", "parse_decimal", "parse_whole_number",
           "strip_unit", "month_start", "season", "week_start", "weekend_flag",
           ]
