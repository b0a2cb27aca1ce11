"""Scalar column expressions shared by the reports."""

from shelfshare.functions.text import utc_seconds_text
from shelfshare.functions.weeks import (
    is_canonical,
    is_readable,
    prior_year_label,
    prior_year_week,
    week_number,
    week_year,
)

__all__ = [
    "is_canonical",
    "is_readable",
    "prior_year_label",
    "prior_year_week",
    "utc_seconds_text",
    "week_number",
    "week_year",
]
