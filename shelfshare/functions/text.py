"""Formatting expressions that must not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_seconds_text(epoch_seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    The day comes from integer division by 86400, so no time-zone rule is
    consulted: 1779321600 gives ``2026-05-21 00:00:00``.
    """
    secs = epoch_seconds.cast("bigint")
    day = F.date_from_unix_date(F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast("int"))
    of_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        F.floor(of_day / 3600).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )


# Full-width forms of the ASCII characters from ! to ~ lie this far above them.
_FULL_WIDTH = 0xFEE0
_WIDE = "".join(chr(c + _FULL_WIDTH) for c in range(ord("!"), ord("~") + 1))
_OTHER_SPACES = "\u3000\u00a0"  # ideographic and no-break space


def narrow(text: Column) -> Column:
    """``text`` with full-width characters as ASCII, other spaces as plain ones, and none at its ends."""
    ascii_forms = "".join(chr(ord(c) - _FULL_WIDTH) for c in _WIDE)
    return F.trim(F.translate(text, _WIDE + _OTHER_SPACES, ascii_forms + " " * len(_OTHER_SPACES)))


def spelling_key(text: Column) -> Column:
    """The same text for all spellings of a name that differ in width, A-Z case or outer spaces only."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(narrow(text), upper, upper.lower())
