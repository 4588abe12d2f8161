"""History jobs: how each id's row evolved along its messages on the topic.

Each id's accepted messages are ordered by (timestamp, partition, offset).  The
previous message of an id comes from ``keyfeed.operators.sequence.with_previous``,
which splits each id's sequence into time slices (an hour wide by default,
``slice_seconds``), so an id that carries a large share of the topic is spread over
many tasks.  Results do not depend on the slice width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.operators import sequence as seq
from keyfeed.plans.load import accepted_messages, staged_accepted
from keyfeed.session import stage

VALUES = schemas.VALUE_COLUMNS

# Width of the time slices that split each id's sequence over tasks.
SLICE_SECONDS = 3600


def _with_previous(spark: SparkSession, folder: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    acc = staged_accepted(spark, folder, ["id", *schemas.MESSAGE_ORDER, *VALUES])
    return seq.with_previous(acc, "id", schemas.MESSAGE_ORDER,
                             seq.time_bucket("timestamp", slice_seconds), VALUES)


def _stack_changes(df: DataFrame) -> DataFrame:
    """One row per (message, column) whose value differs from the previous message."""
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col("has_prev") & ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("changed"))
        for c in VALUES])).alias("x")
    return df.select("id", "timestamp", per_col).filter("x.changed").select(
        "id", "x.column_name", "timestamp")


def profile_field_changes(spark: SparkSession, folder: str,
                          slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per id and column: how often the value changed, and when it last changed."""
    ch = _stack_changes(_with_previous(spark, folder, slice_seconds))
    return ch.groupBy("id", "column_name").agg(
        F.count(F.lit(1)).alias("changes"), F.max("timestamp").alias("last_changed_at"))


def user_history_versions(spark: SparkSession, folder: str,
                          slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Versioned history per id: one row per run of identical consecutive states.

    A version starts at a message whose ten columns differ from the previous
    message's.  Version numbers are the running count of starts, computed per time
    slice plus the starts of earlier slices; each version ends where the next starts.
    """
    prev = _with_previous(spark, folder, slice_seconds)
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = stage(prev.filter(~(F.col("has_prev") & same)).select(
        "id", *schemas.MESSAGE_ORDER, *VALUES), "version_starts")
    ranked = stage(seq.rank_in_group(starts, "id", schemas.MESSAGE_ORDER,
                                     seq.time_bucket("timestamp", slice_seconds), "version"),
                   "versions")
    following = ranked.select("id", (F.col("version") - 1).alias("version"),
                              F.col("timestamp").alias("valid_to"))
    out = ranked.join(following, ["id", "version"], "left")
    return out.select("id", F.col("version").cast("int").alias("version"), *VALUES,
                      F.col("timestamp").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def null_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Values lost because the winning message of an id carried null in that column.

    Per id and column: the latest earlier non-null value and its time, where the
    winner's value is null.  One aggregate with partial combining finds both, over one row
    per message.
    """
    acc = accepted_messages(spark, folder).select("id", *schemas.MESSAGE_ORDER, *VALUES)
    order = F.struct(*schemas.MESSAGE_ORDER)
    last_values = [F.max_by(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("lost_value"), F.col("timestamp").alias("lost_at")),
                            F.when(F.col(c).isNotNull(), order)).alias(c) for c in VALUES]
    nulls = F.max_by(F.array(*[F.col(c).isNull() for c in VALUES]), order).alias("nulls")
    found = acc.groupBy("id").agg(nulls, *last_values)
    lost = F.array(*[F.when(F.col("nulls")[i], F.col(c)) for i, c in enumerate(VALUES)])
    return found.select("id", F.explode(lost).alias("lost")).where("lost is not null").select("id", "lost.*")
