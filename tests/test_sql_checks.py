"""Each job against the DuckDB statement that says what it returns, on whole tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from keyfeed.plans import load, repair, run_health, topic_health, users

TABLES = ["ingest_runs", "api_responses", "topic_messages", "stored_users", "stream_commits"]

CASES = [
    ("decode_topic_messages", load.decode_topic_messages, load.DECODE_TOPIC_MESSAGES_SQL),
    ("topic_load_rejects", load.topic_load_rejects, load.TOPIC_LOAD_REJECTS_SQL),
    ("load_topic_to_users", load.load_topic_to_users, load.LOADED_USERS_SQL),
    ("latest_message_per_id", load.latest_message_per_id, load.LATEST_MESSAGE_PER_ID_SQL),
    ("merge_topic_into_stored_users", load.merge_topic_into_stored_users, load.MERGED_USERS_SQL),
    ("scan_created_users", load.scan_created_users, load.STORED_USERS_SCAN_SQL),
    ("message_outcomes_by_partition", topic_health.message_outcomes_by_partition, topic_health.OUTCOMES_BY_PARTITION_SQL),
    ("hot_ids", topic_health.hot_ids, topic_health.HOT_IDS_SQL),
    ("id_case_conflicts", topic_health.id_case_conflicts, topic_health.ID_CASE_CONFLICTS_SQL),
    ("messages_per_id_histogram", topic_health.messages_per_id_histogram, topic_health.MESSAGES_PER_ID_HISTOGRAM_SQL),
    ("id_activity_span", topic_health.id_activity_span, topic_health.ID_ACTIVITY_SPAN_SQL),
    ("exact_distinct_ids_daily", topic_health.exact_distinct_ids_daily, topic_health.DISTINCT_IDS_DAILY_SQL),
    ("daily_new_updated_ids", topic_health.daily_new_updated_ids, topic_health.NEW_UPDATED_IDS_DAILY_SQL),
    ("pending_after_checkpoint", topic_health.pending_after_checkpoint, topic_health.PENDING_MESSAGES_SQL),
    ("consumer_lag", topic_health.consumer_lag, topic_health.CONSUMER_LAG_SQL),
    ("offset_gaps", topic_health.offset_gaps, topic_health.OFFSET_GAPS_SQL),
    ("replayed_messages", topic_health.replayed_messages, topic_health.REPLAYED_MESSAGES_SQL),
    ("late_messages", topic_health.late_messages, topic_health.LATE_MESSAGES_SQL),
    ("duplicate_landings", run_health.duplicate_landings, run_health.DUPLICATE_LANDINGS_SQL),
    ("http_status_daily", run_health.http_status_daily, run_health.HTTP_STATUS_DAILY_SQL),
    ("response_latency_percentiles", run_health.response_latency_percentiles, run_health.LATENCY_PERCENTILES_SQL),
    ("missing_run_days", run_health.missing_run_days, run_health.MISSING_RUN_DAYS_SQL),
    ("column_null_rates", users.column_null_rates, users.COLUMN_NULL_RATES_SQL),
    ("email_domain_counts", users.email_domain_counts, users.EMAIL_DOMAIN_COUNTS_SQL),
    ("users_by_country_gender", users.users_by_country_gender, users.USERS_BY_COUNTRY_GENDER_SQL),
    ("registration_cohorts", users.registration_cohorts, users.REGISTRATION_COHORTS_SQL),
    ("users_as_of", users.users_as_of, users.USERS_AS_OF_SQL),
    ("wire_only_dob", users.wire_only_dob, users.WIRE_ONLY_DOB_SQL),
    ("users_changed_since", users.users_changed_since, users.USERS_CHANGED_SINCE_SQL),
    ("stored_users_key_check", users.stored_users_key_check, users.STORED_KEY_PROBLEMS_SQL),
    ("replay_quarantined_messages", repair.replay_quarantined_messages, repair.REPLAYED_MESSAGES_SQL),
    ("erase_mail_domain", repair.erase_mail_domain, repair.ERASED_ITEMS_SQL),
    ("undo_backfill", repair.undo_backfill, repair.UNDONE_BACKFILL_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp()) * 1_000_000 + v.microsecond)
    if isinstance(v, bool) or v is None or isinstance(v, str) or isinstance(v, dt.date):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return ("n", round(float(v), 9))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(request):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return get


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    want = _rows(duck(folder).execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert len(got) == len(want)
    assert got == want
