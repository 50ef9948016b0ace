"""Reading trip times stored as text.

The older monthly layout stores times as text in several shapes.  Accepted text,
after surrounding spaces are removed, is a date ``YYYY-MM-DD`` and a time
``HH:MM:SS`` joined by a space or ``T``; the seconds may carry a fraction (kept to
the microsecond) and the whole may end in a zone offset such as ``+02:00`` or
``-05:00`` (or ``Z``).  Text without an offset is taken as written; text with an
offset is moved to offset zero, so ``10:00:00+02:00`` reads as ``08:00:00``.
Anything else, impossible dates such as 30 February and the non-existent year
0000 read as NULL and never raise, whatever the session's ANSI setting.

Everything is built from Spark's own expressions, so parsing stays inside
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T' or space, time, optional fraction, optional offset.
TIME_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_time_text(text: Column | str) -> Column:
    """Parse time text into ``timestamp_ntz`` at offset zero; unreadable text gives NULL.

    One regular expression validates the whole text.  Spark's own cast then reads
    the date, time and fraction (it accepts the ``T`` and ignores a trailing
    offset), and the offset, always the last six characters when present, is
    subtracted.  Each part is referenced once, so the expression stays small
    enough for whole-stage code generation.
    """
    c = F.col(text) if isinstance(text, str) else text
    s = F.trim(c)
    local = s.try_cast("timestamp_ntz")
    sign_char = F.substring(s, -6, 1)
    sign = F.when(sign_char == "-", F.lit(-1)).when(sign_char == "+", F.lit(1)).otherwise(F.lit(0))
    hours = F.substring(s, -5, 2).try_cast("int")
    mins = F.substring(s, -2, 2).try_cast("int")
    minutes = F.when(sign == 0, F.lit(0)).otherwise(sign * (hours * 60 + mins))
    at_zero = local - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    readable = s.rlike(TIME_TEXT_PATTERN) & (F.substring(s, 1, 4) != "0000")
    return F.when(readable, at_zero)
