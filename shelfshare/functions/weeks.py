"""Column expressions over week labels.

A week label is text of the form ``yyWww``: a two-digit year, a separator and
a week number, for example ``27W20``.  Labels arrive dirty, so every rule here
is a plain Spark expression that runs inside whole-stage codegen and never
parses a calendar.

* A label is *readable* when its first two characters, and its characters from
  the fourth on, each read as a base-10 integer after trimming surrounding
  spaces.  Readable labels order by ``(year, week)`` numerically, year first.
  Years stay two-digit numbers, so ``99`` sorts after ``01``.
* The *prior-year* label keeps the week part as written and decrements the
  year modulo 100, zero-padded: ``27W20`` -> ``26W20``, ``00W05`` -> ``99W05``.
* A label is *canonical* when it is exactly two ASCII digits, ``W`` and a
  two-digit week from 01 to 53.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfshare.functions.text import narrow

# An integer written in ASCII digits, with an optional sign.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Exactly yyWww with a week from 01 to 53.
_CANONICAL_LABEL = r"^[0-9]{2}W(0[1-9]|[1-4][0-9]|5[0-3])\z"
# The same with a full year, another separator or a week of one digit; a prefix of 20 is dropped.
_REPAIRABLE_LABEL = r"^(?:20)?([0-9]{2})[Ww-](0?[1-9]|[1-4][0-9]|5[0-3])\z"
# Upper bound for "the rest of the string" in substring().
_REST = 1 << 30


def _as_col(week: Column | str) -> Column:
    return F.col(week) if isinstance(week, str) else week


def _integer_or_null(text: Column) -> Column:
    """The trimmed text as a bigint, or NULL when it is not an integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def week_year(week: Column | str) -> Column:
    """Numeric year of a label: its first two characters, trimmed."""
    return _integer_or_null(F.substring(_as_col(week), 1, 2))


def week_number(week: Column | str) -> Column:
    """Numeric week of a label: its characters from the fourth on, trimmed."""
    return _integer_or_null(F.substring(_as_col(week), 4, _REST))


def is_readable(week: Column | str) -> Column:
    """True when both the year and the week part read as integers; NULL label is false."""
    w = _as_col(week)
    return F.coalesce(week_year(w).isNotNull() & week_number(w).isNotNull(), F.lit(False))


def is_canonical(week: Column | str) -> Column:
    """True for labels exactly in yyWww form with week 01..53; NULL label is false."""
    return F.coalesce(_as_col(week).rlike(_CANONICAL_LABEL), F.lit(False))


def repaired_week(week: Column | str) -> Column:
    """The canonical form of labels such as `` 2027w9`` or ``27-09`` (``27W09``); NULL for all that cannot be repaired.

    Most labels are canonical and pass after a single match; only the others are folded and taken apart.
    """
    label = narrow(_as_col(week))
    number = F.lpad(F.regexp_extract(label, _REPAIRABLE_LABEL, 2), 2, "0")
    repaired = F.concat(F.regexp_extract(label, _REPAIRABLE_LABEL, 1), F.lit("W"), number)
    return F.when(is_canonical(week), _as_col(week)).when(label.rlike(_REPAIRABLE_LABEL), repaired)


def prior_year_week(week: Column | str, trim: bool = False) -> Column:
    """Label of the same week one year earlier.

    NULL when the label is NULL or its first two characters are not an
    integer; with ``trim``, spaces around that integer do not matter, as in a
    readable label.  Otherwise ``(year - 1) mod 100`` written with two digits,
    followed by characters 3 to 5 of the label exactly as given.
    """
    w = _as_col(week)
    head = F.trim(F.substring(w, 1, 2)) if trim else F.substring(w, 1, 2)
    year = F.when(head.rlike(_INTEGER_TEXT), head.try_cast("bigint"))
    prior = F.lpad(F.pmod(year - F.lit(1), F.lit(100)).cast("string"), 2, "0")
    return F.when(year.isNotNull(), F.concat(prior, F.substring(w, 3, 3)))


def prior_year_label(week: str) -> str:
    """The prior-year label of one resolved label, computed on the driver.

    Used only for the literal that filters the scan; it follows the same rule
    as :func:`prior_year_week` for readable labels.
    """
    head = week[:2].strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", head) is None:
        raise ValueError(f"week label {week!r} has no numeric year")
    return f"{(int(head) - 1) % 100:02d}{week[2:5]}"


def year_and_week(week: str) -> tuple[int, int]:
    """The numeric (year, week) of one readable label."""
    return int(week[:2].strip(" ")), int(week[3:].strip(" "))


def starts_with_year(week: Column | str, year: int) -> Column:
    """True for all labels whose first two characters read as ``year``.

    Written as plain prefixes, so that a Parquet scan can skip row groups of other years.
    """
    heads = [a + b for a in " +-0123456789" for b in " +-0123456789"]
    readable = [h for h in heads if re.fullmatch(r"[+-]?[0-9]+", h.strip(" ")) and int(h.strip(" ")) == year]
    return reduce(Column.__or__, [_as_col(week).startswith(h) for h in readable], F.lit(False))
