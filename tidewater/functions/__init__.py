"""Column expressions shared by the operators."""

from tidewater.functions.numbers import load_number, mean_rounded, strict_int
from tidewater.functions.times import iso_instant, iso_utc_text, utc_date, utc_wallclock

__all__ = [
    "iso_instant",
    "iso_utc_text",
    "load_number",
    "mean_rounded",
    "strict_int",
    "utc_date",
    "utc_wallclock",
]
