"""Composed addresses: ``<number> <street>, <city>, <state>, <country>``.

A missing part is written as the text ``None``, the way the producer prints an
absent value; splitting turns that text back into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"
SEPARATOR = ", "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_address(number, street, city, state, country, null_text: str = NULL_TEXT) -> Column:
    """Join the five parts; a null part is written as ``null_text``."""
    def part(c):
        return F.coalesce(_col(c).cast("string"), F.lit(null_text))
    return F.concat(part(number), F.lit(" "), part(street), F.lit(SEPARATOR), part(city),
                    F.lit(SEPARATOR), part(state), F.lit(SEPARATOR), part(country))


def _none_to_null(c: Column) -> Column:
    return F.when(c != F.lit(NULL_TEXT), c)


def split_address(address) -> dict[str, Column]:
    """Parts of a composed address as columns street_number, street, city, state, country.

    The last three ``", "``-separated parts are country, state and city; the leading
    parts, joined again, form the street line, split at its first space into number
    and street (null street without a space).  Fewer than four parts gives nulls, as
    does any part equal to ``None``.  Nothing is trimmed or re-cased.
    """
    a = _col(address)
    parts = F.split(a, SEPARATOR, -1)
    n = F.size(parts)
    ok = a.isNotNull() & (n >= 4)
    line = F.array_join(F.slice(parts, F.lit(1), n - 3), SEPARATOR)
    has_space = F.instr(line, " ") > 0
    cols = {
        "street_number": F.substring_index(line, " ", 1),
        "street": F.when(has_space, F.regexp_extract(line, r"(?s)^[^ ]* (.*)\z", 1)),
        "city": F.element_at(parts, -3),
        "state": F.element_at(parts, -2),
        "country": F.element_at(parts, -1),
    }
    return {k: F.when(ok, _none_to_null(v)) for k, v in cols.items()}


def country_of(address) -> Column:
    """Text after the last ``", "``; null without a separator or when it is ``None``."""
    a = _col(address)
    return F.when(F.instr(a, SEPARATOR) > 0, _none_to_null(F.substring_index(a, SEPARATOR, -1)))
