"""The nested schema that landed responses follow, found from their bodies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.functions import json as js
from keyfeed.session import last_duplicate_key_wins, spread, stage
from keyfeed.sources import landed


def json_paths(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Every JSON value of every document: the ``keep`` columns, path, json_type and value_count.

    ``documents`` has a variant ``value``.  A member's path is its object's, a dot and its name; an
    element's is its array's and ``[]``.  One level of nesting is opened at a time, over all
    documents at once.  Values of one path and type in one document give one row per level.
    """
    level = documents.select(*keep, F.lit("$").alias("path"), "value")
    found = []
    while True:
        level = stage(level.withColumn("json_type", js.type_name("value")), "json_level")
        found.append(level.groupBy(*keep, "path", "json_type").agg(F.count("*").alias("value_count")))
        nested = level.where(F.col("json_type").isin("object", "array"))
        if nested.isEmpty():
            return reduce(DataFrame.unionByName, found)
        members = documents.sparkSession.tvf.variant_explode(F.col("_outer").outer())
        opened = nested.withColumnRenamed("value", "_outer").lateralJoin(members)
        step = F.when(F.col("json_type") == "object", F.concat(F.lit("."), "key")).otherwise("[]")
        level = opened.select(*keep, F.concat("path", step).alias("path"), "value")


def infer_response_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per path and JSON type in the bodies: values, responses, and when first and last seen.

    Bodies that are one JSON value count, whatever their status.
    """
    bodies = spread(landed.read_responses(spark, folder).select("fetch_seq", "fetched_at", "body").distinct())
    with last_duplicate_key_wins(spark):
        parsed = bodies.select("fetch_seq", "fetched_at", js.exact_variant("body").alias("value")).where("value is not null")
        paths = json_paths(parsed, ["fetch_seq", "fetched_at"])
    each = paths.groupBy("path", "json_type", "fetch_seq", "fetched_at").agg(F.sum("value_count").alias("value_count"))
    return each.groupBy("path", "json_type").agg(
        F.sum("value_count").alias("value_count"), F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
