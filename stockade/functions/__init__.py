"""Column expressions and small DataFrame helpers shared by the jobs."""

from stockade.functions.rules import first_reason, is_blank, char_length
from stockade.functions.numeric import ratio_half_up
from stockade.functions.ordering import add_position, top_n_with_position
from stockade.functions.timefn import ts_lit, date_lit, day_start, minus_calendar_years

__all__ = [
    "first_reason", "is_blank", "char_length", "ratio_half_up", "add_position", "top_n_with_position",
    "ts_lit", "date_lit", "day_start", "minus_calendar_years",
]
