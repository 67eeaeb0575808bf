"""Text measures and personal-data patterns for message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions._cols import as_col

# E-mail address: local part of ASCII letters, digits or . _ % + -, an '@',
# then two or more dot-separated labels, the last of two or more letters.
# A match starts where a run of local characters starts or the last match
# ended, and nothing read is given back: labels up to one that two letters
# follow are taken for good. So the time grows with the length of a body, and
# a host of any number of labels needs no deeper stack.
EMAIL_PATTERN = (
    r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++@"
    r"(?:(?:[a-z0-9-]++\.(?![a-z]{2}))*+[a-z0-9-]++\.(?=[a-z]{2}))++[a-z]{2,}"
)
# Phone number: '+' then 7 to 15 digits, each digit after the first
# optionally preceded by one '-' or space.
PHONE_PATTERN = r"\+[0-9]([- ]?[0-9]){6,14}"


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points (``char_length`` counts code points)."""
    return F.char_length(as_col(c))


def has_email_address(c: str | Column) -> Column:
    return as_col(c).rlike(EMAIL_PATTERN)


def has_phone_number(c: str | Column) -> Column:
    return as_col(c).rlike(PHONE_PATTERN)
