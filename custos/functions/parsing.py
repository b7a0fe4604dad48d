"""Reading raw review text into typed values without ever failing a row.

Spark runs with ANSI mode on by default, so a plain cast of bad text raises.
Every reader here first checks the text's shape with a regular expression and
then uses a ``try_`` function, so unreadable text becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is an optional sign and digits, optionally followed by a point and
# more digits; its value is the signed integer part.
RATING_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_RATING_INTEGER_PART = r"^([+-]?[0-9]+)"

# A strict integer: optional sign and digits only.
INTEGER_SHAPE = r"^[+-]?[0-9]+$"

# A review date: yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss,
# a fraction of up to six digits and a zone (Z, +HH:MM, -HH:MM, +HHMM, -HHMM).
DATE_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from rating and date text: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL text.

    Java's ``$`` also matches before a final line break, so the pattern is
    anchored again with ``\\z`` to make the match cover the entire value.
    """
    return _col(c).rlike(f"^(?:{pattern})\\z")


def parse_rating(c: Column | str) -> Column:
    """Rating text to int: the signed integer part of a decimal number.

    ``' 4 '`` gives 4, ``'4.9'`` gives 4, ``'-4.9'`` gives -4; empty text,
    words, ``'4,5'`` and values outside the 32-bit range give NULL.
    """
    t = trimmed(c)
    return F.when(
        t.rlike(RATING_SHAPE),
        F.regexp_extract(t, _RATING_INTEGER_PART, 1).try_cast("int"),
    )


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is a sign and digits that fit a 32-bit int."""
    t = trimmed(c)
    return t.rlike(INTEGER_SHAPE) & t.try_cast("int").isNotNull()


def parse_review_date(c: Column | str) -> Column:
    """Review date text to a UTC instant, NULL when it cannot be read.

    The trimmed text must have the shape ``DATE_SHAPE``; a bare date becomes
    midnight UTC and a text without a zone gets ``Z``. That canonical text is
    cast to a timestamp, which checks the calendar (no 2024-02-30, no hour
    24, offsets within range) and does not depend on the session time zone.
    One regular expression per value keeps the reader cheap: it runs on
    every raw row of every load.
    """
    t = trimmed(c)
    after_seconds = F.substr(t, F.lit(20))
    has_zone = F.translate(after_seconds, "0123456789.", "") != F.lit("")
    canonical = (
        F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00Z")))
        .when(has_zone, t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(DATE_SHAPE), canonical.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
