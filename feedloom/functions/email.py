"""E-mail derived features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions._cols import as_col


def email_domain(c: str | Column) -> Column:
    """The historical ``email_domain`` feature, odd cut rule kept.

    Split at every ``@`` and take the second piece (null without an ``@``),
    then cut it before the first character that is followed by ``com``,
    matching case exactly. So ``a@example.com`` gives ``example``,
    ``a@telecom.test`` gives ``tel`` and ``a@EXAMPLE.COM`` stays whole.
    The cut is a regular-expression split on ``.com``, whose dot matches any
    character; downstream reports depend on this exact value.
    """
    second = F.get(F.split(as_col(c), "@"), 1)
    return F.get(F.split(second, ".com"), 0)


def email_host(c: str | Column) -> Column:
    """The real host of an address: text after the last ``@``, trimmed, lower-case.

    Null when the address is null, has no ``@`` or ends with it.
    """
    c = as_col(c)
    host = F.lower(F.trim(F.substring_index(c, "@", -1)))
    return F.when(c.contains("@") & (host != F.lit("")), host)


# One '@', no white space, a non-empty local part and two or more
# non-empty dot-separated labels after the '@'.
WELL_FORMED_EMAIL = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"


def email_is_well_formed(c: str | Column) -> Column:
    """True when the address has the shape described by ``WELL_FORMED_EMAIL``."""
    return as_col(c).rlike(WELL_FORMED_EMAIL)
