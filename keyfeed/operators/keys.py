"""Keyed-table semantics: key validation, column conformance and latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed.functions import ids


def validate_key(df: DataFrame, key: str = "id", reason: str = "reason") -> DataFrame:
    """Lower-case the key and set ``reason`` to null_key or bad_key where it is unusable.

    A reason already set is kept, so the first one that applies wins.
    """
    k = F.lower(F.col(key))
    new = F.when(k.isNull(), "null_key").when(~ids.is_uuid_text(k), "bad_key")
    r = F.coalesce(F.col(reason), new) if reason in df.columns else new
    return df.withColumn(key, k).withColumn(reason, r)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, by name: absent ones become typed nulls,
    extra ones are dropped."""
    present = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields]
    return df.select(*cols)


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str],
                  keep_order: bool = False) -> DataFrame:
    """One row per key: the row greatest in ``order`` wins as a whole, nulls included.

    A single ``max_by`` over a struct keeps the winning row intact.  It aggregates
    partially before the shuffle, so a key that holds a large share of the rows is
    reduced to one row per task before it reaches its reducer.
    """
    win = F.max_by(F.struct(*[F.col(c) for c in columns + (order if keep_order else [])]),
                   F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(win.alias("_w")).select(key, "_w.*")


def order_struct(cols: list) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
