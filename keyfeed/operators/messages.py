"""Topic message codec: wire records to UTF-8 JSON values and back.

Decoding reads the value as text, parses it once into a variant, and reads every
field from the variant by exact name, so a string gives its text, a number or
boolean its JSON literal and an object or array its compact JSON.  The first
refusal reason is computed next to the fields, in the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.functions import ids
from keyfeed.functions import json as js
from keyfeed.session import last_duplicate_key_wins

# Refusal reasons of the load, in the order they are tested (the first that applies wins).
TOPIC_REASONS = ["null_value", "malformed", "null_key", "bad_key"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_value(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON bytes of one object with the given fields, nulls written as JSON null.

    A variant field is written with its own JSON type, so a numeric post code stays
    a number and a text one keeps its quotes and leading zeros.
    """
    record = F.struct(*[c.alias(n) for n, c in fields.items()])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def encode_json(df: DataFrame, columns=schemas.WIRE_FIELDS, json_columns=(),
                keep=()) -> DataFrame:
    """Add ``value``: the listed columns as one JSON object.

    ``json_columns`` hold JSON text (such as ``40123`` or ``"00123"``) that is
    embedded as a JSON value rather than as a string.
    """
    fields = {}
    for c in columns:
        fields[c] = F.try_parse_json(F.col(c)) if c in json_columns else F.col(c)
    return df.select(*keep, encode_value(fields).alias("value"))


def decode_text(df: DataFrame, value: str = "value", keep=schemas.MESSAGE_ORDER) -> DataFrame:
    """The message value as UTF-8 text in column ``text``; other topic columns are dropped
    except the ``keep`` columns.  Invalid bytes become replacement characters."""
    return df.select(*keep, _col(value).cast("string").alias("text"))


def field_text(v, text, name: str) -> Column:
    """A top-level field as text.  Scalars come from the variant; an object or array is
    taken from the original text, so its names keep the order they were sent in."""
    path = js.json_path(name)
    return F.when(js.is_nested(js.get_variant(v, path)), F.get_json_object(text, path)) \
        .otherwise(js.get_text(v, path, text))


def decode_columns(v, value, fields=schemas.WIRE_FIELDS, text=None) -> dict[str, Column]:
    """Columns of a decoded message: the fields, ``written_id``, ``id`` and ``reason``.

    ``v`` is the value parsed as a variant, ``value`` the raw bytes and ``text`` the
    value as text.  ``written_id`` is the id as sent, ``id`` its lower-cased form.
    Values that are null or not one JSON object give null fields.
    """
    text = _col(value).cast("string") if text is None else text
    obj = js.is_object(v)
    written = F.when(obj, field_text(v, text, "id"))
    lowered = F.lower(written)
    reason = (F.when(_col(value).isNull(), "null_value")
              .when(~obj, "malformed")
              .when(written.isNull(), "null_key")
              .when(~ids.is_uuid_text(lowered), "bad_key"))
    out = {}
    for f in fields:
        out[f] = lowered if f == "id" else F.when(obj, field_text(v, text, f))
    out["written_id"] = written
    out["reason"] = reason
    return out


def decode_json(df: DataFrame, fields=schemas.WIRE_FIELDS, keep=("partition", "offset", "timestamp"),
                value: str = "value", extra=()) -> DataFrame:
    """Decode topic messages into the wire fields and the first refusal reason.

    The value is parsed once into a variant that every field reads (and that
    filters on the reason do not re-parse).  ``extra`` names additional decoded
    columns to return (``written_id``).
    """
    from keyfeed.session import materialize, spread

    keep = list(keep)
    carry = keep + ([value] if value not in keep else [])
    with last_duplicate_key_wins(df.sparkSession):
        parsed = materialize(spread(df.select(*carry)), carry,
                             _text=F.col(value).cast("string"))
        parsed = materialize(parsed, carry + ["_text"], _v=js.parse_variant(F.col("_text")))
        cols = decode_columns(F.col("_v"), value, fields, text=F.col("_text"))
        out = materialize(parsed, keep, **{f: cols[f] for f in fields},
                          **{e: cols[e] for e in extra}, reason=cols["reason"])
    return out


def expand_struct(df: DataFrame, struct_col: str, keep=()) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(*keep, f"{struct_col}.*")


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages without a refusal reason."""
    return decoded.filter(F.col("reason").isNull())
