"""JSON parsing into variants, with exact rules for what counts as one JSON value.

Spark's ``try_parse_json`` stops after the first complete value and ignores text
after it.  Wrapping the text as ``[<text>,0]`` and asking for the array length
catches that: the wrapped text is a two-element array exactly when the original is
a single JSON value, with only white space around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(text) -> Column:
    """The text parsed as a variant; null when the text does not start with valid JSON.

    Build it inside ``keyfeed.session.last_duplicate_key_wins`` so that repeated
    names keep their last value instead of failing the parse.
    """
    return F.try_parse_json(_col(text))


def is_single_json_value(text) -> Column:
    """True when the text is exactly one JSON value, white space around it allowed."""
    t = _col(text)
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2, F.lit(False))


def exact_variant(text) -> Column:
    """The text as a variant, or null unless it is exactly one JSON value."""
    t = _col(text)
    return F.when(is_single_json_value(t), parse_variant(t))


def is_object(v) -> Column:
    """True when the variant holds a JSON object (false for null input)."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def is_empty_object(v) -> Column:
    return is_object(v) & (F.to_json(_col(v)) == F.lit("{}"))


def is_nested(v) -> Column:
    """True when the variant holds an object or an array."""
    c = _col(v)
    return (F.try_variant_get(c, "$", "struct<>").isNotNull()
            | F.try_variant_get(c, "$", "array<variant>").isNotNull())


def is_json_null(v) -> Column:
    """True when the variant is a JSON null (not an SQL null)."""
    return F.coalesce(F.is_variant_null(_col(v)), F.lit(False))


def get_variant(v, path: str) -> Column:
    """The value at ``path``; SQL null when the path is absent or a parent is not an object."""
    return F.try_variant_get(_col(v), path, "variant")


# How a variant writes numbers that are too long for it to keep every digit.
ROUNDED = r"^-?[0-9](\.[0-9]+)?E[0-9]+\z"


def get_text(v, path: str, text=None, at: str | None = None) -> Column:
    """The value at ``path`` as text: strings as their text, numbers and booleans as
    their JSON literal, objects and arrays as compact JSON; null when absent or null.

    A variant rounds integers of over 38 digits.  With ``text``, the JSON that ``v`` was parsed
    from, their digits are taken from there, at path ``at`` (``path`` unless given).
    """
    found = F.try_variant_get(_col(v), path, "string")
    if text is None:
        return found
    return F.when(found.rlike(ROUNDED), F.coalesce(F.get_json_object(_col(text), at or path), found)).otherwise(found)


def json_path(name: str) -> str:
    """A variant path for a top-level name, quoted so any name is safe."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def type_name(v) -> Column:
    """Coarse JSON type of a variant: object, array, string, number, boolean, null; SQL null when absent."""
    c = _col(v)
    s = F.schema_of_variant(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .otherwise("number"))
