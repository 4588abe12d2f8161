"""Ordered sequences per key that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends every row of a hot key to one task.
These helpers partition by (key, bucket) instead, where the bucket is a coarse,
order-preserving slice of the sequence (an hour of time, a range of offsets).
Each task orders only its slice; the link across a slice boundary comes from a
one-row-per-slice summary, whose window per key is small (one row per slice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfeed.functions.time import utc_hour


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_previous(df: DataFrame, key: str, order: list[str], bucket: Column,
                  values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value column and ``has_prev``: the previous row's values
    for the same key in ``order`` (null and false for the first row of a key).

    ``bucket`` must not decrease along ``order`` within a key.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*_cols(order))
    marked = b.select("*", *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values],
                      F.lag(F.lit(True)).over(w).alias("_lag_any"))
    summary = b.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))).alias("_last"))
    ws = Window.partitionBy(key).orderBy("_bucket")
    prev_bucket = summary.select(key, "_bucket", F.lag("_last").over(ws).alias("_pb"))
    j = marked.join(prev_bucket, [key, "_bucket"], "left")
    inside = F.coalesce(F.col("_lag_any"), F.lit(False))
    out = j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(inside, F.col(f"_lag_{v}")).otherwise(F.col(f"_pb.{v}")).alias(prefix + v)
          for v in values],
        (inside | F.col("_pb").isNotNull()).alias("has_prev"),
    )
    return out


def rank_in_group(df: DataFrame, key: str, order: list[str], bucket: Column,
                  out: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its key in ``order``.

    Positions are the row number inside the (key, bucket) slice plus the rows of the
    key's earlier slices, from a running sum over per-slice counts.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*_cols(order))
    numbered = b.withColumn("_rn", F.row_number().over(w))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    j = numbered.join(before, [key, "_bucket"], "left")
    return j.select(*[F.col(c) for c in df.columns], (F.col("_rn") + F.col("_before")).alias(out))


def running_max_before(df: DataFrame, key: str, order: list[str], bucket: Column, value: str,
                       out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key earlier in ``order``."""
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumn("_in", F.max(value).over(w))
    maxes = b.groupBy(key, "_bucket").agg(F.max(value).alias("_m"))
    ws = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = maxes.select(key, "_bucket", F.max("_m").over(ws).alias("_mb"))
    j = inside.join(before, [key, "_bucket"], "left")
    return j.select(*[F.col(c) for c in df.columns],
                    F.greatest(F.col("_in"), F.col("_mb")).alias(out))


def running_sums_before(df: DataFrame, key: str, order: list[str], bucket: Column,
                        sums: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``sums``, the sum of that column over earlier rows of the same key."""
    b = df.select("*", bucket.alias("_bucket"), *[c.alias(f"_v_{n}") for n, c in sums.items()])
    w = Window.partitionBy(key, "_bucket").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.select("*", *[F.sum(f"_v_{n}").over(w).alias(f"_in_{n}") for n in sums])
    totals = b.groupBy(key, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    ws = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_bucket", *[F.sum(f"_t_{n}").over(ws).alias(f"_b_{n}") for n in sums])
    zero = F.lit(0)
    return inside.join(before, [key, "_bucket"], "left").select(
        *[F.col(c) for c in df.columns],
        *[(F.coalesce(f"_in_{n}", zero) + F.coalesce(f"_b_{n}", zero)).alias(n) for n in sums])


def hour_bucket(ts: str = "timestamp") -> Column:
    return utc_hour(ts)


def time_bucket(ts: str = "timestamp", seconds: int = 3600) -> Column:
    """Order-preserving slice of a timestamp: the UTC-aligned ``seconds``-wide interval.

    Narrower slices spread a key whose messages arrive in bursts over more tasks, at
    the cost of more slice summaries per key.
    """
    width = seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    return us - F.pmod(us, F.lit(width))


def offset_bucket(offset: str = "offset", size: int = 1 << 20) -> Column:
    return F.floor(F.col(offset) / F.lit(size))
