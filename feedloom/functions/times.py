"""Reading the feed's time texts.

Feed times arrive as text. Two shapes are accepted, both taken as UTC:

* ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and an optional ``Z`` or
  ``+00:00`` suffix;
* ``yyyy-MM-dd HH:mm:ss``.

Anything else (junk words, ``MM/dd/yyyy``, empty text) or a shape naming no
real date, such as ``0000-00-00T00:00:00Z``, reads as null. The result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions._cols import as_col

# Accepted time shapes, as Java regular expressions.
ISO_SHAPE = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00)?\z"
SPACE_SHAPE = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000


def feed_time(c: str | Column) -> Column:
    """Parse a feed time text into a timestamp, null when unreadable."""
    c = as_col(c)
    canonical = F.when(c.rlike(ISO_SHAPE), F.regexp_replace(c, ISO_SHAPE, "$1T$2Z")).when(
        c.rlike(SPACE_SHAPE), F.regexp_replace(c, SPACE_SHAPE, "$1T$2Z")
    )
    # An explicit Z makes the cast independent of spark.sql.session.timeZone.
    return canonical.try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The UTC month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")
