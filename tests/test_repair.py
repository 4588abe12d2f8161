"""Laws of the repairs, and the load into an external keyed store."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from keyfeed import schemas
from keyfeed.operators import tables
from keyfeed.plans import load, repair, users
from keyfeed.session import fresh_dir
from keyfeed.sources import landed
from keyfeed.sources.batch_log import BatchLog
from keyfeed.sources.stores import keyed_store

DAMAGED = {  # written id -> repaired id; all made up for the test
    "{0123ABCD-0123-4123-8123-0123456789AB}": "0123abcd-0123-4123-8123-0123456789ab",
    " 0123abcd012341238123 0123456789ab\t": "0123abcd-0123-4123-8123-0123456789ab",
    "0123abcd-0123-4123-8123-0123456789a": None,
    "0123abcd-0123-4123-8123-0123456789ag": None,
    "(0123abcd-0123-4123-8123-0123456789ab)": None,
    "": None,
    None: None,
}


def test_ids_in_other_notations(spark):
    rows = spark.createDataFrame([(k,) for k in DAMAGED], "id string").select("id", repair.repaired_id(F.col("id")).alias("fixed")).collect()
    assert {r.id: r.fixed for r in rows} == DAMAGED


def test_a_second_replay_changes_nothing(spark, sf001):
    topic = landed.stream_table(spark, sf001, "topic_messages", schemas.TOPIC_SCHEMA)
    table, name = load.load_topic(spark, topic, fresh_dir(spark, "test_replay"))
    quarantine = f"{load.NAMESPACE}.{load.TABLE}_rejects"
    before = tables.read_rejects(spark, quarantine, name).count()
    released = repair.replay_quarantine(spark, table, quarantine, name).count()
    assert 0 < released < before
    assert tables.read_rejects(spark, quarantine, name).count() == before - released
    current = sorted(tables.scan_table(spark, table, name).collect())
    assert repair.replay_quarantine(spark, table, quarantine, name).count() == 0
    assert sorted(tables.scan_table(spark, table, name).collect()) == current


def test_erasing_twice_finds_nothing_and_keeps_the_rest(spark, odd):
    out = fresh_dir(spark, "test_erased")
    gone = repair.erase_domain(spark, odd, "example.org", out)
    again = repair.erase_domain(spark, out, "example.org", fresh_dir(spark, "test_erased"))
    assert gone.count() > 0 and again.count() == 0
    kept = landed.read_topic(spark, out)
    assert kept.count() + gone.where("store = 'topic_messages'").count() == landed.read_topic(spark, odd).count()
    assert kept.exceptAll(landed.read_topic(spark, odd)).isEmpty()


def test_undoing_twice_finds_nothing(spark, sf001):
    out = fresh_dir(spark, "test_undone")
    undone = {r.id: r for r in repair.undo_source(spark, sf001, "backfill", out).collect()}
    before = {r.id: r for r in load.merged_users(spark, sf001).collect()}
    after = {r.id: r for r in landed.read_stored_users(spark, out).collect()}
    assert undone and {i: tuple(r) for i, r in before.items() if i not in undone} == {i: tuple(r) for i, r in after.items() if i not in undone}
    assert {i for i, r in undone.items() if r.action == "removed"} == before.keys() - after.keys()
    assert repair.undo_source(spark, out, "backfill", fresh_dir(spark, "test_undone")).count() == 0


def test_a_keyed_topic_gives_the_same_users(spark, sf001):
    topic = landed.read_topic(spark, sf001)
    parts = topic.select("partition").distinct().count()
    out = BatchLog(spark, f"{fresh_dir(spark, 'test_rekeyed')}/topic", schemas.TOPIC_SCHEMA)
    rows = repair.rekey_topic(topic, parts, "2025-04-15T00:00:00Z", out).collect()
    assert len({r.id for r in rows}) == len({(r.id, r.partition) for r in rows})
    for p in range(parts):
        own = sorted((r for r in rows if r.partition == p), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        assert own == sorted(own, key=lambda r: (r.timestamp, r.old_partition, r.old_offset))
    folder = fresh_dir(spark, "test_rekeyed")
    out.read().write.parquet(landed.table_path(folder, "topic_messages"))
    for time in ("2025-04-15T00:00:00Z", "2025-05-10T00:00:00Z"):
        a, b = (users.users_as_of(spark, f, time) for f in (sf001, folder))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_store_writes_are_the_changes_of_each_batch(spark, sf001):
    commits = landed.read_commits(spark, sf001).collect()
    last = max(c.batch_id for c in commits) + 1
    batches = {}
    for m in load.decode_topic_messages(spark, sf001).where("reason is null").collect():
        number = min((c.batch_id for c in commits if c.partition == m.partition and c.start_offset <= m.offset < c.end_offset), default=last)
        batches.setdefault(number, []).append(m)
    best, held, want = {}, {}, {}
    for number in sorted(batches):
        for m in batches[number]:
            order = (m.timestamp, m.partition, m.offset)
            if m.id not in best or order > best[m.id][0]:
                best[m.id] = (order, tuple(m[c] for c in schemas.TABLE_COLUMNS))
        for i in {m.id for m in batches[number]}:
            if held.get(i) != best[i][1]:
                want[number, i] = (i not in held, best[i][1])
                held[i] = best[i][1]
    got = repair.feed_external_store(spark, sf001).collect()
    assert {(r.batch_id, r.id): (r.is_new, tuple(r[c] for c in schemas.TABLE_COLUMNS)) for r in got} == want and len(got) == len(want)


def folder_store():
    """A keyed store for the test: a JSON file that a finished write brings up to date.

    Made in a function so that it ships to Spark's workers by value.
    """

    class FolderWriter(DataSourceWriter):
        def __init__(self, options, names):
            self.path, self.names = options["path"], names

        def write(self, rows):
            rows = [dict(zip(self.names, r)) for r in rows]
            marker = f"{self.path}/failed"
            if rows and not os.path.exists(marker):
                open(marker, "w").close()
                raise OSError("made up for the test")
            message = WriterCommitMessage()
            message.rows = rows
            return message

        def commit(self, messages):
            file = f"{self.path}/store.json"
            held = json.load(open(file)) if os.path.exists(file) else {}
            for m in messages:
                held |= {r["id"]: r for r in m.rows}
            json.dump(held, open(file, "w"))

        def abort(self, messages):
            open(f"{self.path}/aborted", "w").close()

    class FolderStore(DataSource):
        @classmethod
        def name(cls):
            return "folder_store"

        def writer(self, schema, overwrite):
            return FolderWriter(dict(self.options), schema.fieldNames())

    return FolderStore


def test_an_external_store_survives_a_failed_task(spark, tiny, tmp_path):
    spark.dataSource.register(folder_store())
    store = keyed_store("folder_store", path=str(tmp_path))
    source = fresh_dir(spark, "test_store")

    def run():
        return load.load_topic(spark, landed.stream_table(spark, tiny, "topic_messages", schemas.TOPIC_SCHEMA), source, store=store)

    with pytest.raises(Exception):
        run()
    assert os.path.exists(f"{tmp_path}/aborted") and not os.path.exists(f"{tmp_path}/store.json")
    table, name = run()
    with open(f"{tmp_path}/store.json") as f:
        held = json.load(f)
    assert held == {r.id: r.asDict() for r in tables.scan_table(spark, table, name).collect()}


def test_a_longer_backlog_needs_few_more_jobs(spark, tmp_path):
    """Beyond the write to the store, a further batch costs next to nothing."""
    jobs = []
    for n in (2, 12):
        folder = str(tmp_path / str(n))
        value = F.format_string('{"id": "00000000-0000-0000-0000-%012d", "phone": "%d"}', F.col("id") % 3, F.col("id"))  # made up for the test
        rows = spark.range(n * 4).select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("t").alias("topic"),
                                         F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
        rows.write.parquet(landed.table_path(folder, "topic_messages"))
        spark.range(n).select(F.col("id").alias("batch_id"), F.lit(0).alias("partition"), (F.col("id") * 4).alias("start_offset"), (F.col("id") * 4 + 4).alias("end_offset"),
                              F.current_timestamp().alias("committed_at")).write.parquet(landed.table_path(folder, "stream_commits"))
        spark.sparkContext.setJobGroup(folder, "feed")
        written = repair.feed_external_store(spark, folder)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert written.count() == 3 * n
    assert jobs[1] - jobs[0] <= 3 * 10
