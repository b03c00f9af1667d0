"""Column expressions shared by the operators (all JVM-side built-ins except
the report number formatter)."""

from tickwise.functions.columns import (
    change, known_label, pct_label, round_half_up, round_to, utc_date, year_of,
    year_range_filter,
)
from tickwise.functions.formatting import plain_number

__all__ = ["change", "known_label", "pct_label", "plain_number", "round_half_up", "round_to",
           "utc_date", "year_of", "year_range_filter"]
