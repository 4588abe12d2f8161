"""Contact keys derived from e-mail addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove white space (Unicode-aware) from both ends of the text."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def email_domain(email) -> Column:
    """Text after the last ``@``, trimmed and lower-cased; null without ``@`` or when nothing follows."""
    e = _col(email)
    d = F.lower(trim_space(F.substring_index(e, "@", -1)))
    return F.when((F.instr(e, "@") > 0) & (d != F.lit("")), d)


def email_key(email) -> Column:
    """The e-mail trimmed and lower-cased; null when that leaves nothing."""
    k = F.lower(trim_space(_col(email)))
    return F.when(k != F.lit(""), k)


def phone_key(phone, min_digits: int = 7) -> Column:
    """The digits of the phone in order; null with fewer than ``min_digits`` digits."""
    d = F.regexp_replace(_col(phone), r"[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)
