"""Jobs over the keyed users table: profiles of its columns, extracts and key checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed import schemas
from keyfeed.plans import load as load_sql
from keyfeed.functions import address as addr
from keyfeed.functions import contact
from keyfeed.functions import ids
from keyfeed.operators import keys
from keyfeed.plans.load import accepted_messages, current_users, merged_users
from keyfeed.sources import landed


def column_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Null share of each non-key column of the loaded table."""
    users = current_users(spark, folder)
    row = users.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.VALUE_COLUMNS])
    stacked = row.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
        for c in schemas.VALUE_COLUMNS])).alias("s"))
    return stacked.select(
        "s.column_name", F.col("rows").cast("long").alias("rows"),
        F.col("s.nulls").cast("long").alias("nulls"),
        F.when(F.col("rows") > 0, F.col("s.nulls") / F.col("rows")).otherwise(F.lit(0.0))
        .alias("null_share"))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per e-mail domain (trimmed, lower-cased; null when there is none)."""
    return current_users(spark, folder).groupBy(contact.email_domain("email").alias("domain")) \
        .agg(F.count(F.lit(1)).alias("users"))


def users_by_country_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per country (from the address) and gender."""
    return current_users(spark, folder).groupBy(
        addr.country_of("address").alias("country"), F.col("gender")) \
        .agg(F.count(F.lit(1)).alias("users"))


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Current users per registration month (YYYY-MM; null when the date has no such form)."""
    month = F.substring("registered_date", 1, 7)
    ok = month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    return current_users(spark, folder).groupBy(F.when(ok, month).alias("month")) \
        .agg(F.count(F.lit(1)).alias("users"))


def split_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each current user's address split into number, street, city, state and country."""
    parts = addr.split_address("address")
    return current_users(spark, folder).select(
        "id", "address", *[parts[k].alias(k) for k in
                           ["street_number", "street", "city", "state", "country"]])


def _same(a, b):
    return a.eqNullSafe(b)


def table_vs_topic_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per id in the stored table or the topic: only_table, only_topic, same or changed.

    Both sides are keyed by id, so the comparison is one full outer join on the key.
    """
    stored = landed.read_stored_users(spark, folder).withColumn("id", F.lower("id"))
    a = keys.latest_by_key(stored, "id", ["written_at"], schemas.VALUE_COLUMNS) \
        .withColumn("_in", F.lit(True))
    b = current_users(spark, folder).withColumn("_in", F.lit(True))
    j = a.alias("a").join(b.alias("b"), "id", "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~_same(F.col(f"a.{c}"), F.col(f"b.{c}")), F.lit(c))
        for c in sorted(schemas.VALUE_COLUMNS)]))
    status = (F.when(F.col("b._in").isNull(), "only_table")
              .when(F.col("a._in").isNull(), "only_topic")
              .when(F.size(diffs) == 0, "same").otherwise("changed"))
    return j.select("id", status.alias("status"), diffs.alias("_d")).select(
        "id", "status", F.when(F.col("status") == "changed", F.col("_d"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def users_changed_since(spark: SparkSession, folder: str,
                        since: dt.datetime = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Incremental extract: rows of the merged users table written at or after ``since``."""
    return merged_users(spark, folder, since)


def users_as_of(spark: SparkSession, folder: str,
                as_of: dt.datetime = dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The users table rebuilt from messages up to ``as_of`` only."""
    acc = accepted_messages(spark, folder).filter(F.col("timestamp") <= F.lit(as_of))
    return keys.latest_by_key(acc, "id", schemas.MESSAGE_ORDER, schemas.VALUE_COLUMNS) \
        .select(*schemas.TABLE_COLUMNS)


def stored_users_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose id is not a UUID, not lower case, or collides ignoring case."""
    s = landed.read_stored_users(spark, folder).select("id", "written_at") \
        .withColumn("_k", F.lower("id"))
    per_key = s.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    j = s.join(per_key, "_k")
    problem = (F.when(~ids.is_uuid_text(F.col("_k")), "bad_key")
               .when(F.col("id") != F.col("_k"), "not_lower")
               .when(F.col("_n") > 1, "case_collision"))
    return j.select("id", problem.alias("problem"), "written_at").filter(F.col("problem").isNotNull())


def wire_only_dob(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: the dob of its winning message, and whether any message carried one."""
    acc = accepted_messages(spark, folder)
    return acc.groupBy("id").agg(
        F.max_by(F.col("dob"), F.struct(*schemas.MESSAGE_ORDER)).alias("dob"),
        F.max(F.col("dob").isNotNull()).alias("has_dob_history"))


# DuckDB SQL over the landed tables (as views named after them) that states what
# the jobs above return; the tests compare each job with its statement.
COLUMN_NULL_RATES_SQL = load_sql.DECODED_TOPIC_SQL + """, r AS (SELECT count(*) AS n FROM users)
SELECT 'first_name' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE first_name IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE first_name IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'last_name' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE last_name IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE last_name IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'gender' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE gender IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE gender IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'address' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE address IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'post_code' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE post_code IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE post_code IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'email' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE email IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'username' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE username IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE username IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'registered_date' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE registered_date IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE registered_date IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'phone' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE phone IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE phone IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users UNION ALL SELECT 'picture' AS column_name, (SELECT n FROM r) AS rows, count(*) FILTER (WHERE picture IS NULL) AS nulls, CASE WHEN (SELECT n FROM r) > 0 THEN count(*) FILTER (WHERE picture IS NULL) / (SELECT n FROM r) ELSE 0.0 END AS null_share FROM users
"""
EMAIL_DOMAIN_COUNTS_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT CASE WHEN strpos(email, '@') > 0
     AND lower(trim(regexp_extract(email, '@([^@]*)$', 1))) <> ''
     THEN lower(trim(regexp_extract(email, '@([^@]*)$', 1))) END AS domain, count(*) AS users
  FROM users GROUP BY 1
"""
USERS_BY_COUNTRY_GENDER_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT CASE WHEN strpos(address, ', ') > 0
     AND regexp_extract(address, '.*, (.*)$', 1) <> 'None' THEN regexp_extract(address, '.*, (.*)$', 1) END AS country,
  gender, count(*) AS users FROM users GROUP BY ALL
"""
REGISTRATION_COHORTS_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT CASE WHEN regexp_matches(left(registered_date, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$')
  THEN left(registered_date, 7) END AS month, count(*) AS users FROM users GROUP BY 1
"""
USERS_AS_OF_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM accepted WHERE "timestamp" <= TIMESTAMPTZ '2025-04-15 00:00:00+00') WHERE rn = 1
"""
WIRE_ONLY_DOB_SQL = load_sql.DECODED_TOPIC_SQL + """SELECT id, arg_max_null(dob, ("timestamp", "partition", "offset")) AS dob,
  bool_or(dob IS NOT NULL) AS has_dob_history FROM accepted GROUP BY id
"""
USERS_CHANGED_SINCE_SQL = load_sql.MERGED_USERS_CTE_SQL + """SELECT * FROM merged WHERE written_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
"""
STORED_KEY_PROBLEMS_SQL = """SELECT id, CASE WHEN NOT regexp_matches(lower(id), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN 'bad_key'
    WHEN id <> lower(id) THEN 'not_lower'
    WHEN count(*) OVER (PARTITION BY lower(id)) > 1 THEN 'case_collision' END AS problem, written_at
  FROM stored_users QUALIFY problem IS NOT NULL
"""
